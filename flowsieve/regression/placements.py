"""Compute per-point placement values for several models and their pairwise differences.

A placement value is the fraction of opposite-label points that a point is ranked correctly
against, with ties counting as half. Points are processed in single-label chunks. Each chunk's
margins are range-partitioned as sorted arrays, ranked, and regrouped by chunk, which avoids
shuffling one row per point and model. Chunk and range sizes scale with the square root of the
point count.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from flowsieve.functions.numbers import constant_array
from flowsieve.operators.ordering import SAMPLES_PER_RANGE, rows_per_range
from flowsieve.workspace import staged_table

_RANGE_KEYS = ["model", "range_no"]
_PLACEMENT_SCHEMA = (
    "model bigint, range_no bigint, label bigint, chunk bigint, places array<int>"
)
_MOMENT_SCHEMA = "a bigint, b bigint, label bigint, n bigint, mean_a double, mean_b double, scatter double"


@contextmanager
def placement_moments(scored: DataFrame, n_models: int) -> Iterator[DataFrame]:
    """Yield placement statistics with one row per label and pair of model indexes `a` < `b`.

    `scored` must be materialized and have `label` and `margins` columns. The result has the point
    count `n`, the mean placements `mean_a` and `mean_b`, and the sample `variance` of the placement
    differences. The last three are null unless both labels are present. The DataFrame is only valid
    inside the `with` block.
    """
    n_points = scored.count()
    partition_fn = partial(
        _partition_chunks_by_range,
        cuts=_estimate_range_boundaries(scored, n_points, n_models),
        size=rows_per_range(n_points),
    )
    slices_df = scored.mapInArrow(
        partition_fn, f"{_PLACEMENT_SCHEMA}, n bigint, margins array<double>"
    )
    with staged_table(slices_df, "margin-pieces") as staged_df:
        # Odd-numbered ranges hold margins equal to a boundary. Any margin frequent enough to cause
        # an oversized range becomes a boundary.
        is_tied = col("range_no") % 2 == 1
        ranked_df = (
            staged_df.filter(~is_tied)
            .groupBy(*_RANGE_KEYS)
            .applyInArrow(_rank_range, f"{_PLACEMENT_SCHEMA}, half_wins array<int>")
            .unionByName(
                staged_df.filter(is_tied).drop("n", "margins"), allowMissingColumns=True
            )
        )
        chunk_moments_df = (
            ranked_df.join(_count_opposite_labels(staged_df), [*_RANGE_KEYS, "label"])
            .groupBy("chunk")
            .applyInArrow(_compute_chunk_moments, _MOMENT_SCHEMA)
        )
        window_sql = "(PARTITION BY a, b, label)"
        mean_diff_sql = (
            f"sum(n * (mean_a - mean_b)) OVER {window_sql} / sum(n) OVER {window_sql}"
        )
        yield (
            chunk_moments_df.selectExpr(
                "*", f"mean_a - mean_b - {mean_diff_sql} AS shift"
            )
            .groupBy("a", "b", "label")
            .agg(
                expr("sum(n) AS n"),
                *[
                    expr(f"sum(n * mean_{model}) / sum(n) AS mean_{model}")
                    for model in "ab"
                ],
                expr(
                    "try_divide(sum(scatter + n * shift * shift), sum(n) - 1) AS variance"
                ),
            )
        )


def _estimate_range_boundaries(
    scored: DataFrame, n_points: int, n_models: int
) -> list[np.ndarray]:
    """Return approximate margin quantiles per model. They affect partitioning, not results."""
    n_ranges, cuts = math.ceil(n_points / rows_per_range(n_points)), {}
    if n_ranges > 1:
        sample_df = scored.sample(
            min(SAMPLES_PER_RANGE * n_ranges / n_points, 1.0), seed=0
        )
        fractions = constant_array((i / n_ranges for i in range(1, n_ranges)), "double")
        by_model = sample_df.selectExpr(
            "posexplode(margins) AS (model, margin)"
        ).groupBy("model")
        cuts = dict(
            by_model.agg(percentile_approx("margin", fractions, 4 * n_ranges)).collect()
        )
    return [np.unique(cuts.get(model, [])) for model in range(n_models)]


def _count_opposite_labels(pieces: DataFrame) -> DataFrame:
    """Count opposite-label points `below` and `within` each range, and in `total`, per label."""
    partition_sql = "PARTITION BY model, label"
    return (
        pieces.groupBy(*_RANGE_KEYS)
        .agg(expr("array(sum(n * label), sum(n * (1 - label))) AS others"))
        .selectExpr(*_RANGE_KEYS, "posexplode(others) AS (label, within)")
        .selectExpr(
            "*",
            f"sum(within) OVER ({partition_sql} ORDER BY range_no) - within AS below",
            f"sum(within) OVER ({partition_sql}) AS total",
        )
    )


def _iter_label_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(label, margins)` chunks of up to `size` same-label points, one row per point."""
    buffers = {}
    for batch in batches:
        margins = batch["margins"].flatten().to_numpy().reshape(len(batch), -1)
        for label in (0, 1):
            buffer = buffers.setdefault(label, [])
            buffer.append(margins[batch["label"].to_numpy() == label])
            while sum(map(len, buffer)) >= size:
                chunk, remainder = np.split(np.concatenate(buffer), [size])
                buffer[:] = [remainder]
                yield label, chunk
    for label, buffer in buffers.items():
        if len(remainder := np.concatenate(buffer)):
            yield label, remainder


def _partition_chunks_by_range(
    batches: Iterator[pa.RecordBatch], cuts: Sequence[np.ndarray], size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk, model and range: `n` margins and their in-chunk indexes, `places`."""
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, (label, chunk) in enumerate(
        _iter_label_chunks(batches, size), first_chunk_id
    ):
        for model, margins in enumerate(chunk.T):
            sort_indexes = np.argsort(margins).astype(np.int32)
            sorted_margins = margins[sort_indexes]
            offsets = [
                np.searchsorted(sorted_margins, cuts[model], side)
                for side in ("left", "right")
            ]
            counts = np.diff(
                np.r_[0, np.column_stack(offsets).ravel(), len(sort_indexes)]
            )
            nonempty_ranges = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "model": np.full(len(nonempty_ranges), model),
                    "range_no": nonempty_ranges,
                    "label": np.full(len(nonempty_ranges), label),
                    "chunk": np.full(len(nonempty_ranges), chunk_id),
                    "places": _to_list_array(sort_indexes, counts[nonempty_ranges]),
                    "n": counts[nonempty_ranges],
                    "margins": _to_list_array(sorted_margins, counts[nonempty_ranges]),
                }
            )


def _rank_range(pieces: pa.Table) -> pa.Table:
    """Compute `half_wins` within a range: 2 per smaller opposite-label margin and 1 per tie."""
    counts = pieces["n"].to_numpy()
    margins = _flatten_to_numpy(pieces["margins"])
    labels = np.repeat(pieces["label"].to_numpy() == 1, counts)
    half_wins = np.empty(len(margins), np.int32)
    for mask in (labels, ~labels):
        opposite = np.sort(margins[~mask])
        half_wins[mask] = sum(
            np.searchsorted(opposite, margins[mask], s) for s in ("left", "right")
        )
    result = pieces.drop_columns(["n", "margins"])
    return result.append_column(
        "half_wins", _to_list_array(half_wins, counts)
    ).combine_chunks()


def _compute_chunk_moments(pieces: pa.Table) -> pa.Table:
    """Compute the moments of one chunk's placement values for each pair of models."""
    counts = pieces["places"].combine_chunks().value_lengths().to_numpy()
    model, range_no, below, half_wins = (
        np.repeat(pieces[name].to_numpy(), counts)
        for name in (*_RANGE_KEYS, "below", "within")
    )
    half_wins[range_no % 2 == 0] = _flatten_to_numpy(pieces["half_wins"])
    label = pieces["label"][0].as_py()
    total = pieces["total"][0].as_py()
    placements = np.empty(len(model)).reshape(model.max() + 1, -1)
    n_lower = below + half_wins / 2
    placements[model, _flatten_to_numpy(pieces["places"])] = (
        n_lower if label else total - n_lower
    ) / (total or 1)
    a_idx, b_idx = np.triu_indices(len(placements), 1)
    n_points = placements.shape[1]
    means = placements.mean(axis=1)
    scatter = [
        n_points * np.var(placements[a] - placements[b]) for a, b in zip(a_idx, b_idx)
    ]
    moments = {
        "mean_a": means[a_idx],
        "mean_b": means[b_idx],
        "scatter": np.array(scatter),
    }
    constant_col = partial(np.full, len(a_idx))
    return pa.table(
        {
            "a": a_idx,
            "b": b_idx,
            "label": constant_col(label),
            "n": constant_col(n_points),
        }
        | {
            name: pa.array(values, mask=constant_col(total == 0))
            for name, values in moments.items()
        }
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
