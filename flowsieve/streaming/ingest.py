"""Streaming ingestion of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators import parsing
from flowsieve.streaming.job import StreamJob
from flowsieve.workspace import staged_table


class LineIngest(StreamJob):
    """Parses each line once and writes it to `points`, or to `quarantine` with a reject reason."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return parsing.validate_lines(stream_df).writeStream.foreachBatch(
            self._write_batch
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged_table(batch_df, "checked-lines") as validated_df:
            self._append_batch(
                parsing.select_valid_records(validated_df), "points", batch_id
            )
            self._append_batch(
                parsing.rejected_lines(validated_df), "quarantine", batch_id
            )

    def result(self) -> DataFrame:
        """Return each line in both tables with its validation status and, if valid, its `label`."""
        valid_df = self._read("points", "line_id bigint, label int")
        rejected_df = self._read("quarantine", "line_id bigint, reason string")
        combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
        return combined_df.select(
            "line_id", parsing.validation_status().alias("outcome"), "label"
        )
