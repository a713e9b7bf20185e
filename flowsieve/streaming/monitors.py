"""Running metrics on live traffic and scores, each published as a small snapshot table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.labels import (
    anomaly_label,
    confusion_counts,
    error_rate,
    label_counts,
)
from flowsieve.functions.numbers import percent
from flowsieve.functions.periods import hour_start
from flowsieve.operators import chi_squared, curves
from flowsieve.operators.points import filter_labelled, messages_to_points
from flowsieve.operators.redelivery import deduplicate_messages, get_labelled_messages
from flowsieve.operators.runs import RUN_SIDE_KEYS, filter_valid_scores
from flowsieve.sources.storage import StoragePath
from flowsieve.sources.versions import VersionedTable
from flowsieve.streaming.counting import running_value_counts
from flowsieve.streaming.job import StreamJob
from flowsieve.trees import routing
from flowsieve.trees.model import Tree

SCORE_BINS = 1000


class Monitor(StreamJob):
    """Publishes a new version of `TABLE`, with schema `COLUMNS`, after each micro-batch."""

    TABLE: str
    COLUMNS: str

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        self._current = VersionedTable(folder / self.TABLE, self.COLUMNS)

    def result(self) -> DataFrame:
        """Return the last completed batch's snapshot, even if the next is running or has failed."""
        return self._current.read()

    def _keep_current(
        self, totals_df: DataFrame, output_mode: str = "complete"
    ) -> DataStreamWriter:
        """Return a writer that publishes the totals after each micro-batch.

        The totals are held in Spark's state store, so a replayed batch produces the same version.
        """
        return totals_df.writeStream.outputMode(output_mode).foreachBatch(self._publish)

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        self._current.publish(totals_df, batch_id)


class HourlyBalanceMonitor(Monitor):
    """Counts messages by label and UTC capture hour, including arbitrarily late data."""

    TABLE = "hours"
    COLUMNS = (
        "hour_start timestamp, normal_messages bigint, anomaly_messages bigint,"
        " unlabelled_messages bigint, anomaly_pct double"
    )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        messages_df = stream_df.filter(col("captured_at").isNotNull()).select(
            "message_id",
            hour_start("captured_at").alias("hour_start"),
            anomaly_label().alias("label"),
        )
        totals_df = (
            deduplicate_messages(messages_df)
            .groupBy("hour_start")
            .agg(
                expr("count_if(label = 0) AS normal_messages"),
                expr("count_if(label = 1) AS anomaly_messages"),
                expr("count_if(label IS NULL) AS unlabelled_messages"),
            )
        )
        anomaly_pct = percent(
            col("anomaly_messages"), expr("normal_messages + anomaly_messages")
        )
        return self._keep_current(totals_df.withColumn("anomaly_pct", anomaly_pct))


class TreeConfusionMonitor(Monitor):
    """Tracks each tree's confusion matrix and error rate on labelled messages."""

    TABLE = "trees"
    COLUMNS = "tree_id bigint, tp bigint, fp bigint, tn bigint, fn bigint, error double"

    def __init__(self, folder: StoragePath, trees: Mapping[int, Tree]):
        super().__init__(folder)
        self._trees = trees

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        points = filter_labelled(messages_to_points(stream_df))
        leaves_df = routing.assign_leaves(points, self._trees, ["message_id", "label"])
        predictions_df = routing.explode_leaves(deduplicate_messages(leaves_df))
        totals_df = predictions_df.groupBy("tree_id").agg(*confusion_counts())
        return self._keep_current(totals_df.withColumn("error", error_rate()))


class ChiSquaredMonitor(Monitor):
    """Tracks each feature's chi-squared statistic against the label.

    Label counts per distinct feature value are held in state, distributed across executors. Each
    micro-batch reads only the values it changes and incrementally updates the small frequency
    group table, `tiers`.
    """

    TABLE = "features"
    COLUMNS = (
        "feature int, n_messages bigint, n_values bigint, dof bigint, statistic double"
    )

    def __init__(self, folder: StoragePath):
        super().__init__(folder)
        self._tiers = VersionedTable(
            folder / "tiers", chi_squared.FREQUENCY_GROUP_SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._keep_current(
            running_value_counts(get_labelled_messages(stream_df)), "update"
        )

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        previous_groups_df = self._tiers.read(before=batch_id)
        self._tiers.publish(
            chi_squared.corrected_tiers(previous_groups_df, totals_df), batch_id
        )
        stats_df = chi_squared.chi_squared_from_frequency_groups(
            self._tiers.read(before=batch_id + 1)
        )
        super()._publish(
            stats_df.withColumnRenamed("n_records", "n_messages"), batch_id
        )


class RunningAucMonitor(Monitor):
    """Tracks label counts and AUC per run and train/test side, using 1,000 score bins each."""

    TABLE = "runs"
    COLUMNS = (
        "run_id bigint, side string, positives bigint, negatives bigint, auc double"
    )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        score_bin = expr(
            f"least(floor(score * {SCORE_BINS}), {SCORE_BINS - 1}) AS score_bin"
        )
        totals_df = (
            filter_valid_scores(stream_df)
            .groupBy(*RUN_SIDE_KEYS, score_bin)
            .agg(*label_counts())
        )
        return self._keep_current(totals_df)

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        auc_df = curves.auc_from_ranges(
            curves.with_tied_pairs(totals_df), RUN_SIDE_KEYS, "score_bin"
        )
        super()._publish(auc_df, batch_id)
