"""Alerts on live traffic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.fence import prevent_filter_pushdown
from flowsieve.operators.points import messages_to_points
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.regression import scoring
from flowsieve.regression.model import LogisticModel
from flowsieve.sources.storage import StoragePath
from flowsieve.streaming.job import StreamJob


class LogisticAlerts(StreamJob):
    """Appends one row to `alerts` per model and message whose score meets the model's threshold.

    Duplicates get identical scores, so the deduplication state only stores the IDs of messages
    that raised an alert.
    """

    def __init__(self, folder: StoragePath, models: Mapping[int, LogisticModel]):
        super().__init__(folder)
        self._models = models

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        passthrough_cols = ["message_id", "sensor_id", "captured_at"]
        scored_df = scoring.classify_to_array(
            messages_to_points(stream_df), self._models, passthrough_cols
        )
        positive_predictions = F.filter(
            "verdicts", lambda result: result.prediction == 1
        )
        flagged_df = scored_df.withColumn(
            "verdicts", prevent_filter_pushdown(positive_predictions)
        ).filter("size(verdicts) > 0")
        alerts_df = scoring.explode_predictions(deduplicate_messages(flagged_df))
        writer = alerts_df.drop("prediction").writeStream.format("parquet")
        return writer.option("path", str(self.folder / "alerts"))

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._read(
            "alerts",
            "model_id bigint, message_id bigint, sensor_id bigint, captured_at timestamp,"
            " score double",
        )
