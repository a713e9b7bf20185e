"""Cache labelled points as a DataFrame of small matrix blocks for iterative algorithms.

Converting rows to a matrix costs more than a training iteration, so it is done only once. Spark
then caches and spills the blocks, and recomputes them after executor loss, like any other rows.
"""

import functools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from flowsieve.regression.moments import Moments
from flowsieve.workspace import (
    cached,
    get_core_count,
    should_repartition,
    get_partition_count,
    limit_arrow_batch_size,
)

# Sized so that a block fits in the CPU cache.
POINTS_PER_BLOCK = 2500

# Maximum number of partial results per key that a single task or collect receives.
FAN_IN = 32

# Compression shrinks the sparse features to a sixth of their size in memory.
_CODEC = "lz4"

_BLOCK_SCHEMA = "shape array<bigint>, matrix binary"
_PARTIAL_SCHEMA = "key array<bigint>, numbers array<double>"

Key = tuple[int, ...]
Partials = Iterable[tuple[Key, np.ndarray]]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Subset:
    """A filter for points whose part ID in `division` (e.g. their fold number) is in `parts`."""

    division: str | None = None
    parts: tuple[int, ...] = ()


ALL_POINTS = Subset()


@dataclass(frozen=True)
class Block:
    """A task-local batch of points. `features` has a row per feature, `parts` a key per division."""

    features: np.ndarray
    labels: np.ndarray
    parts: Mapping[str, np.ndarray]

    def holds(self, subset: Subset) -> np.ndarray:
        """Return a boolean mask of the block's points that are in `subset`."""
        if subset.division is None:
            return np.ones(len(self.labels), bool)
        return np.isin(self.parts[subset.division], subset.parts, kind="sort")

    def select(self, subset: Subset) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and labels of the block's points in `subset`."""
        if subset.division is None:
            return self.features, self.labels
        indices = np.flatnonzero(self.holds(subset))
        return self.features.take(indices, axis=1), self.labels[indices]


class PointBlocks:
    """Cached blocks of points and their moments. Create instances with `cache_point_blocks`."""

    def __init__(
        self, blocks_df: DataFrame, divisions: Iterable[str], n_partitions: int
    ):
        self._frame = blocks_df
        self._divisions = tuple(divisions)
        self._n_partitions = n_partitions
        self._moments = self._measure_parts()

    def parts(self, division: str) -> list[int]:
        """Return the distinct part IDs of a division, in ascending order."""
        return list(self._moments[division])

    def moments(self, subset: Subset) -> Moments | None:
        """Return the moments of a subset, or None if it is empty. Does not scan the data."""
        moments_by_part = self._moments[subset.division or self._divisions[0]]
        parts = moments_by_part if subset.division is None else subset.parts
        part_moments = [
            moments_by_part[part] for part in parts if part in moments_by_part
        ]
        return functools.reduce(operator.add, part_moments) if part_moments else None

    def count(self, subset: Subset) -> int:
        """Return the number of points in a subset."""
        moments = self.moments(subset)
        return moments.count if moments else 0

    def has_both_labels(self, subset: Subset) -> bool:
        """Return whether a subset contains both classes, as required to fit a model."""
        moments = self.moments(subset)
        return moments is not None and 0 < moments.positives < moments.count

    def scan(
        self,
        partition_fn: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `partition_fn` to the blocks of each partition and return the output rows."""
        divisions = self._divisions
        return self._frame.mapInArrow(
            lambda batches: iter(partition_fn(_deserialize_blocks(batches, divisions))),
            schema,
        )

    def aggregate(
        self,
        map_fn: Callable[[Block], Partials],
        combine_fn: CombineFn = np.add,
        fan_in: int = FAN_IN,
    ) -> dict[Key, np.ndarray]:
        """Apply `map_fn` to each block and reduce the resulting fixed-size arrays by key.

        This is a tree aggregation. Each task combines its own blocks. While more than `fan_in`
        partial results remain, they are merged by salted key so no single task receives them all.
        """

        def aggregate_partition(blocks: Iterator[Block]) -> list[pa.RecordBatch]:
            partials = (partial for block in blocks for partial in map_fn(block))
            return _to_table(_reduce_by_key(partials, combine_fn)).to_batches()

        def merge_partials(group: pa.Table) -> pa.Table:
            merged = _to_table(_reduce_by_key(_from_table(group), combine_fn))
            return merged.append_column("source", group["salt"][:1])

        partials_df = self.scan(aggregate_partition, _PARTIAL_SCHEMA)
        partials_df = partials_df.selectExpr("*", "spark_partition_id() AS source")
        n_sources = self._n_partitions
        while n_sources > fan_in:
            n_sources = math.ceil(n_sources / fan_in)
            salted = partials_df.withColumn("salt", col("source") % n_sources).groupBy(
                "key", "salt"
            )
            partials_df = salted.applyInArrow(
                merge_partials, f"{_PARTIAL_SCHEMA}, source int"
            )
        return _reduce_by_key(_from_table(partials_df.toArrow()), combine_fn)

    def _measure_parts(self) -> dict[str, dict[int, Moments]]:
        divisions = self._divisions

        def compute_block_moments(block: Block) -> Partials:
            for division_idx, division in enumerate(divisions):
                for part in np.unique(block.parts[division]).tolist():
                    points = block.select(Subset(division, (part,)))
                    yield (division_idx, part), Moments.of(*points).to_numbers()

        def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                Moments.from_numbers(left) + Moments.from_numbers(right)
            ).to_numbers()

        moments = {division: {} for division in divisions}
        for (division_idx, part), values in sorted(
            self.aggregate(compute_block_moments, merge_moments).items()
        ):
            moments[divisions[division_idx]][part] = Moments.from_numbers(values)
        return moments


@contextmanager
def cache_point_blocks(
    points: DataFrame, divisions: Mapping[str, Column] | None = None
) -> Iterator[PointBlocks]:
    """Cache labelled points as blocks. Each division is a low-cardinality integer column."""
    divisions = divisions or {"whole": lit(0)}
    label_and_parts = array("label", *divisions.values()).cast("array<int>")
    input_df = points.select(label_and_parts.alias("label_and_parts"), "features")
    blocks_df = input_df.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA)
    n_partitions = get_partition_count(input_df)
    if should_repartition(points.sparkSession, n_partitions):
        n_partitions = get_core_count(points.sparkSession)
        blocks_df = blocks_df.repartition(n_partitions)
    with limit_arrow_batch_size(points.sparkSession), cached(blocks_df):
        yield PointBlocks(blocks_df, divisions, n_partitions)


def compute_moments(points: DataFrame) -> Moments | None:
    """Compute the moments of `points` in one scan, without caching. No label is required."""
    input_df = points.selectExpr("array(0, 0) AS label_and_parts", "features")
    blocks = PointBlocks(
        input_df.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA),
        ["whole"],
        get_partition_count(input_df),
    )
    return blocks.moments(ALL_POINTS)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize points as compressed matrices: a label row, then a row per division and feature."""
    for batch in batches:
        for start in range(0, len(batch), POINTS_PER_BLOCK):
            columns = batch.slice(start, POINTS_PER_BLOCK).columns
            matrix = np.hstack(
                [c.flatten().to_numpy().reshape(len(c), -1) for c in columns]
            ).T
            compressed = pa.compress(matrix.tobytes(), _CODEC, asbytes=True)
            yield pa.record_batch({"shape": [matrix.shape], "matrix": [compressed]})


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], divisions: tuple[str, ...]
) -> Iterator[Block]:
    for batch in batches:
        for shape, compressed in zip(batch["shape"].to_pylist(), batch["matrix"]):
            n_bytes = math.prod(shape) * np.dtype(float).itemsize
            matrix = np.frombuffer(
                pa.decompress(compressed.as_buffer(), n_bytes, _CODEC)
            )
            [labels], parts, features = np.split(
                matrix.reshape(shape), [1, 1 + len(divisions)]
            )
            yield Block(features, labels == 1, dict(zip(divisions, parts.astype(int))))


def _reduce_by_key(partials: Partials, combine_fn: CombineFn) -> dict[Key, np.ndarray]:
    results = {}
    for key, values in partials:
        results[key] = combine_fn(results[key], values) if key in results else values
    return results


def _to_table(results: Mapping[Key, np.ndarray]) -> pa.Table:
    keys = pa.array(list(results), pa.list_(pa.int64()))
    return pa.table(
        {"key": keys, "numbers": pa.array(results.values(), pa.list_(pa.float64()))}
    )


def _from_table(partials: pa.Table) -> Partials:
    """Yield partial results in task order, so that floating-point sums are deterministic."""
    sorted_partials = partials.sort_by("source")
    for key, list_scalar in zip(
        sorted_partials["key"].to_pylist(), sorted_partials["numbers"]
    ):
        yield tuple(key), list_scalar.values.to_numpy()
