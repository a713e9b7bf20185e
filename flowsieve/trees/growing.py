"""Train a binary Gini decision tree that matches MLlib's, using cached blocks of one byte per value.

MLlib converts every point to objects three times and caches about 250 bytes per point. Here the
points are binned once. Each scan then builds a histogram for the smaller child of each new split,
which Spark aggregates; the larger child's histogram is derived by subtraction from the parent's.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.trees.model import ROOT, Node, Tree, get_node_depth
from flowsieve.workspace import cached, get_core_count, limit_arrow_batch_size

# The bin index and the label are packed into a single byte.
MAX_BINS = 128

# Avoid splitting on gains that are only floating-point noise.
MIN_GAIN = 1e-12

# As in MLlib, bin edges come from a sample of about this many points, or n_bins squared if larger.
MIN_BINNING_POINTS = 10_000

# With 40 features and 32 bins, the histograms for this many nodes take 5 MB per task.
NODES_PER_SCAN = 256

# Approximate bounds on points per task. The minimum amortizes task startup overhead.
MIN_TASK_POINTS = 250_000
MAX_TASK_POINTS = 2_000_000


class _Split(NamedTuple):
    """A split that sends a point left if its bin for `feature` is at most `last_bin`."""

    feature: int
    last_bin: int


def grow_tree(
    train_df: DataFrame, n_points: int, max_depth: int, max_bins: int, seed: int
) -> Tree:
    """Fit a tree on all `n_points` rows, which must have finite `features` and a `label` of 0 or 1."""
    edges = _bin_edges(train_df, n_points, min(max_bins, n_points), seed)
    shape = len(edges), 1 + max(map(len, edges)), 2
    n_cores = min(
        get_core_count(train_df.sparkSession), math.ceil(n_points / MIN_TASK_POINTS)
    )
    n_tasks = n_cores * math.ceil(n_points / MAX_TASK_POINTS / n_cores)
    binned_df = train_df.mapInArrow(partial(_bin_points, edges=edges), "codes binary")
    splits, predictions, pending = {}, {}, []

    def process_node(node_no: int, counts: np.ndarray) -> None:
        totals = counts[0].sum(axis=0)
        predictions[node_no] = int(totals.argmax())
        if get_node_depth(node_no) < max_depth and (split := _find_best_split(counts)):
            splits[node_no] = split
            left_counts = counts[split.feature, : split.last_bin + 1].sum(axis=0)
            children = {2 * node_no: left_counts, 2 * node_no + 1: totals - left_counts}
            predictions.update(
                {
                    child: int(label_counts.argmax())
                    for child, label_counts in children.items()
                }
            )
            if get_node_depth(node_no) + 1 < max_depth and any(
                label_counts.all() for label_counts in children.values()
            ):
                pending.append(
                    (min(children, key=lambda child: children[child].sum()), counts)
                )

    with limit_arrow_batch_size(train_df.sparkSession), cached(
        binned_df.repartition(n_tasks)
    ) as blocks_df:
        process_node(ROOT, *_compute_bin_counts(blocks_df, splits, [ROOT], shape))
        while pending:
            # Process the deepest nodes first to bound the pending histograms, regardless of tree width.
            parent_counts = dict(pending[-NODES_PER_SCAN:])
            del pending[-NODES_PER_SCAN:]
            for child, counts in zip(
                parent_counts,
                _compute_bin_counts(blocks_df, splits, list(parent_counts), shape),
            ):
                process_node(child, counts)
                process_node(child ^ 1, parent_counts[child] - counts)

    def build_subtree(node_no: int) -> dict[int, Node]:
        if node_no not in splits:
            return {node_no: Node(prediction=predictions[node_no])}
        descendants = build_subtree(2 * node_no) | build_subtree(2 * node_no + 1)
        if len(set(descendants.values())) == 1:
            return {node_no: descendants[2 * node_no]}
        feature, last_bin = splits[node_no]
        return {node_no: Node(feature, edges[feature][last_bin])} | descendants

    return Tree(build_subtree(ROOT))


def _bin_edges(
    train_df: DataFrame, n_points: int, n_bins: int, seed: int
) -> list[list[float]]:
    """Compute approximately equal-frequency bin edges for each feature."""
    fraction = min(max(n_bins**2, MIN_BINNING_POINTS) / n_points, 1.0)
    features_df = train_df.select("features")
    sample = (
        _sample_for_binning(features_df, fraction, seed)
        if fraction < 1
        else features_df
    ).toArrow()["features"]
    matrix = sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    return [
        _compute_bin_edges(values, fraction * n_points, n_bins) for values in matrix.T
    ]


def _sample_for_binning(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows MLlib uses for binning. `DataFrame.sample` picks different rows for the same seed."""
    spark, jdf = df.sparkSession, df._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        jdf.sparkSession().createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _compute_bin_edges(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> list[float]:
    """Compute one feature's bin edges, inferring the zero count as `n_expected` minus the nonzero count."""
    nonzero = sample[sample != 0]
    counts = dict(
        zip(*(array.tolist() for array in np.unique(nonzero, return_counts=True)))
    )
    if n_expected - len(nonzero) > 100 * len(nonzero) * np.finfo(float).eps:
        counts[0.0] = n_expected - len(nonzero)
    values = sorted(counts)
    stride = n_expected / n_bins
    edges, cumulative_count, target = [], 0.0, stride
    for lower, upper in zip(values, values[1:]):
        cumulative_count += counts[lower]
        if len(values) <= n_bins or abs(cumulative_count - target) < abs(
            cumulative_count + counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += stride
    return edges


def _bin_points(
    batches: Iterator[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a byte matrix with one row per point and `2 * bin + label` in each cell."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = (
            batch["features"].flatten().to_numpy().reshape(len(batch), len(edges))
        )
        if not (np.isin(labels, (0, 1)).all() and np.isfinite(features).all()):
            raise ValueError(
                "a two-class tree needs finite features and labels of 0 or 1"
            )
        bins = np.zeros(features.T.shape, np.uint8)
        for feature_bins, values, feature_edges in zip(
            bins, np.ascontiguousarray(features.T), edges
        ):
            for edge in feature_edges:
                feature_bins += (values > edge).view(np.uint8)
        yield pa.record_batch(
            {"codes": [(2 * bins + labels.astype(np.uint8)).T.tobytes()]}
        )


def _compute_bin_counts(
    blocks_df: DataFrame,
    splits: Mapping[int, _Split],
    target_nodes: Sequence[int],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Route points through `splits` and count them by feature, bin and label for each target node."""
    node_nos = sorted(
        {ROOT, *(2 * parent + branch for parent in splits for branch in (0, 1))}
    )
    split_features, last_bins = np.array(
        [splits.get(node_no, (0, MAX_BINS)) for node_no in node_nos]
    ).T
    left_indices = np.searchsorted(
        node_nos,
        [2 * node_no if node_no in splits else node_no for node_no in node_nos],
    )
    output_indices = np.full(len(node_nos), -1)
    output_indices[np.searchsorted(node_nos, target_nodes)] = np.arange(
        len(target_nodes)
    )
    n_features = shape[0]
    n_codes = math.prod(shape[1:])
    depth = get_node_depth(max(target_nodes))

    def count_partition_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_features, len(target_nodes) * n_codes), np.int64)
        for block in (block for batch in batches for block in batch["codes"]):
            codes = np.frombuffer(block.as_buffer(), np.uint8)
            row_starts = np.arange(0, len(codes), n_features)
            node_indices = np.zeros_like(row_starts)
            for _ in range(depth):
                goes_right = (
                    codes[row_starts + split_features[node_indices]] >> 1
                    > last_bins[node_indices]
                )
                node_indices = left_indices[node_indices] + goes_right
            rows = np.flatnonzero(output_indices[node_indices] >= 0)
            offsets = output_indices[node_indices[rows]] * n_codes
            for feature_counts, values in zip(
                counts, codes.reshape(-1, n_features)[rows].T
            ):
                np.add.at(feature_counts, offsets + values, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": counts.ravel()[nonzero_cells]}
        )

    totals = (
        blocks_df.mapInArrow(count_partition_bins, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((n_features, len(target_nodes), *shape[1:]), np.int64)
    counts.put(*(column.to_numpy() for column in totals.columns))
    return counts.swapaxes(0, 1)


def _find_best_split(counts: np.ndarray) -> _Split | None:
    """Return the highest-gain split, or None below `MIN_GAIN`. Break ties by lowest feature, then bin."""
    left_counts = counts.cumsum(axis=1)
    totals = left_counts[0, -1]
    gains = _gini_impurity(totals)
    for child_counts in (left_counts, totals - left_counts):
        gains = gains - child_counts.sum(axis=-1) / totals.sum() * _gini_impurity(
            child_counts
        )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return _Split(*map(int, best)) if gains[best] >= MIN_GAIN else None


def _gini_impurity(label_counts: np.ndarray) -> np.ndarray:
    proportions = label_counts / np.maximum(label_counts.sum(axis=-1, keepdims=True), 1)
    squares = proportions * proportions
    return 1 - squares[..., 0] - squares[..., 1]
