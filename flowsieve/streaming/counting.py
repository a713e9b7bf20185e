"""Running label counts per feature value, with the delta from the latest micro-batch."""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, max_by, struct

from flowsieve.functions.labels import summed_label_counts
from flowsieve.operators.points import explode_features

_GROUP_KEYS = ["feature", "feature_value"]
_COUNT_COLUMNS = ["positives", "negatives"]
_BATCHES_PER_CHUNK = 200


def running_value_counts(points: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per feature value, with the latest delta in `added`.

    In update mode, a micro-batch emits only the values it contains. Spark's aggregation state does
    not expose deltas, so each micro-batch is pre-aggregated to one row per value and the latest
    row is retained. That row is selected by batch timestamp, so the system clock must not move
    backwards between micro-batches.
    """
    values_df = explode_features(points, "label").selectExpr(
        "feature",
        "feature_value + 0D AS feature_value",  # Normalize -0.0 to 0.0
        "bigint(label) AS positives",
        "1L - label AS negatives",
    )
    schema = "feature int, feature_value double, positives bigint, negatives bigint"
    partial_counts_df = values_df.mapInArrow(_sum_in_chunks, schema).repartition(
        *_GROUP_KEYS
    )
    batch_counts_df = partial_counts_df.mapInArrow(_sum_by_key, schema).withColumn(
        "batch_time", current_timestamp()
    )
    latest_delta = max_by(struct(*_COUNT_COLUMNS), "batch_time").alias("added")
    return batch_counts_df.groupBy(*_GROUP_KEYS).agg(
        *summed_label_counts(), latest_delta
    )


def _sum_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield from _sum_by_key(chunk)


def _sum_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        groups = pa.Table.from_batches(buffered_batches).group_by(
            _GROUP_KEYS, use_threads=False
        )
        sums = groups.aggregate([(column, "sum") for column in _COUNT_COLUMNS])
        yield from sums.rename_columns(_GROUP_KEYS + _COUNT_COLUMNS).to_batches()
