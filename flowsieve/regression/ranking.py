"""Compute exact AUCs for many models, each on a subset of the points, in a single shuffle.

Tuning ranks dozens of scores per point, so scores are shuffled as sorted arrays instead of rows,
partitioned into ranges of bounded size. One task ranks each range, and `curves.auc_from_ranges`
combines the results. Ranking by margin (log-odds minus intercept) is equivalent to ranking by
score.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import percentile_approx

from flowsieve.functions.numbers import constant_array
from flowsieve.operators.curves import auc_from_ranges
from flowsieve.operators.ordering import SAMPLES_PER_RANGE, rows_per_range
from flowsieve.regression.blocks import Block, Partials, PointBlocks, Subset
from flowsieve.regression.model import LogisticModel

# Below this many scores (8 MB), estimating range boundaries is not worth the extra scan.
MIN_SCORES_PER_RANGE = 1_000_000

# AUC bounds use equal-width bins within BOUND_DEVIATIONS standard deviations of the mean.
N_BOUND_BINS = 2048
BOUND_DEVIATIONS = 4

# Well above the floating-point rounding error of an AUC.
_BOUND_TOLERANCE = 1e-9

_RANGE_SLICE_SCHEMA = (
    "curve bigint, range_no bigint, n_negatives bigint, n_positives bigint,"
    " negatives array<double>, positives array<double>"
)
_RANGE_COUNTS_SCHEMA = (
    "curve bigint, range_no bigint, positives bigint, negatives bigint, pairs double"
)


class Curve(NamedTuple):
    """A model and the subset of points to evaluate it on."""

    model: LogisticModel
    subset: Subset


@dataclass(frozen=True)
class _Margins:
    """A batch of margins and labels for the curve at index `curve`."""

    curve: int
    margins: np.ndarray
    labels: np.ndarray


def compute_aucs(
    blocks: PointBlocks,
    requests: Collection[Curve],
    scores_per_range: int | None = None,
) -> dict[Curve, float | None]:
    """Return the AUC of each curve, or None if its subset does not contain both labels."""
    if not requests:
        return {}
    curves = list(dict.fromkeys(requests))
    max_count = max(
        blocks.count(subset) for subset in {curve.subset for curve in curves}
    )
    scores_per_range = scores_per_range or max(
        rows_per_range(max_count), MIN_SCORES_PER_RANGE
    )
    n_ranges = math.ceil(max_count / scores_per_range)
    cuts = (
        _estimate_range_boundaries(blocks, curves, n_ranges, scores_per_range)
        if n_ranges > 1
        else {}
    )

    def partition_margins(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_margins(
            _make_margin_fn(curves)(partition), scores_per_range
        ):
            yield _partition_by_range(batch, cuts.get(batch.curve, ()))

    slices_df = blocks.scan(partition_margins, _RANGE_SLICE_SCHEMA)
    ranges_df = slices_df.groupBy("curve", "range_no").applyInArrow(
        _rank_range, _RANGE_COUNTS_SCHEMA
    )
    aucs = dict(
        auc_from_ranges(ranges_df, ["curve"], "range_no")
        .select("curve", "auc")
        .collect()
    )
    return {curve: aucs.get(curve_id) for curve_id, curve in enumerate(curves)}


def compute_auc_bounds(
    blocks: PointBlocks, requests: Collection[Curve]
) -> tuple[dict[Curve, float | None], dict[Curve, float | None]]:
    """Return lower and upper bounds on the results of `compute_aucs`, using margin histograms.

    Pairs in different bins have a known order. Pairs in the same bin count as discordant for the
    lower bound and concordant for the upper bound.
    """
    lower = {
        curve: 0.5 if blocks.has_both_labels(curve.subset) else None
        for curve in requests
    }
    upper = dict(lower)
    curves = [curve for curve, auc in lower.items() if auc and curve.model.terms]
    margin_stats = [blocks.moments(subset).of_margin(model) for model, subset in curves]
    compute_margins = _make_margin_fn(curves)

    def compute_histograms(block: Block) -> Partials:
        for batch in compute_margins([block]):
            mean, stddev = margin_stats[batch.curve]
            normalized = (batch.margins - mean) / (
                2 * BOUND_DEVIATIONS * stddev or 1
            ) + 0.5
            bins = np.clip(normalized * N_BOUND_BINS, 0, N_BOUND_BINS - 1).astype(int)
            yield (batch.curve,), np.bincount(
                2 * bins + batch.labels, minlength=2 * N_BOUND_BINS
            )

    for (curve_id,), counts in blocks.aggregate(compute_histograms).items():
        negatives, positives = counts.reshape(-1, 2).T
        n_pairs = positives.sum() * negatives.sum()
        cum_negatives = np.cumsum(negatives)
        lower[curves[curve_id]] = (
            positives @ (cum_negatives - negatives) / n_pairs - _BOUND_TOLERANCE
        )
        upper[curves[curve_id]] = positives @ cum_negatives / n_pairs + _BOUND_TOLERANCE
    return lower, upper


def _make_margin_fn(
    curves: Sequence[Curve],
) -> Callable[[Iterable[Block]], Iterator[_Margins]]:
    """Build a function that computes each curve's margins, block by block.

    Terms are added one at a time because a matrix product may round identical points differently.
    """
    ids_by_subset = defaultdict(list)
    weights = defaultdict(lambda: np.zeros((len(curves), 1)))
    for curve_id, (model, subset) in enumerate(curves):
        ids_by_subset[subset].append(curve_id)
        for feature, weight in model.terms:
            weights[feature][curve_id] = weight
    terms = {
        subset: [
            (f, weights[f][curve_ids])
            for f in sorted(weights)
            if weights[f][curve_ids].any()
        ]
        for subset, curve_ids in ids_by_subset.items()
    }

    def compute_margins(partition: Iterable[Block]) -> Iterator[_Margins]:
        for block in partition:
            for subset, curve_ids in ids_by_subset.items():
                features, labels = block.select(subset)
                margins = np.zeros((len(curve_ids), len(labels)))
                for feature, model_weights in terms[subset]:
                    margins += model_weights * features[feature]
                for curve_id, model_margins in zip(curve_ids, margins):
                    yield _Margins(curve_id, model_margins, labels)

    return compute_margins


def _coalesce_margins(
    batches: Iterator[_Margins], max_scores: int
) -> Iterator[_Margins]:
    """Concatenate each curve's margins across blocks to avoid emitting tiny range slices."""
    while True:
        buffers, n_scores = defaultdict(list), 0
        while n_scores < max_scores and (batch := next(batches, None)):
            buffers[batch.curve].append((batch.margins, batch.labels))
            n_scores += len(batch.labels)
        if not buffers:
            return
        for curve_id, buffer in buffers.items():
            yield _Margins(curve_id, *map(np.concatenate, zip(*buffer)))


def _estimate_range_boundaries(
    blocks: PointBlocks, curves: Sequence[Curve], n_ranges: int, scores_per_range: int
) -> dict[int, np.ndarray]:
    """Return approximate margin quantiles per curve. They affect partitioning, not results."""

    def sample_margins(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in _coalesce_margins(
            _make_margin_fn(curves)(partition), scores_per_range
        ):
            is_sampled = (
                rng.random(len(batch.labels)) < SAMPLES_PER_RANGE / scores_per_range
            )
            curve_ids = np.full(is_sampled.sum(), batch.curve)
            yield pa.record_batch(
                {"curve": curve_ids, "margin": batch.margins[is_sampled]}
            )

    fractions = constant_array((i / n_ranges for i in range(1, n_ranges)), "double")
    quantiles = percentile_approx("margin", fractions, 4 * n_ranges)
    cuts_df = (
        blocks.scan(sample_margins, "curve bigint, margin double")
        .groupBy("curve")
        .agg(quantiles)
    )
    return {curve_id: np.unique(cuts) for curve_id, cuts in cuts_df.collect()}


def _partition_by_range(batch: _Margins, cuts: Sequence[float]) -> pa.RecordBatch:
    """Return one row per non-empty range, with a count and an array of margins for each label.

    Odd-numbered ranges hold margins equal to a boundary, which includes any margin frequent enough
    to cause an oversized range. These ties need no ranking, so only their counts are shuffled.
    """

    def split_by_range(margins: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        sorted_margins = np.sort(margins)
        cut_indexes = [
            np.searchsorted(sorted_margins, cuts, side) for side in ("left", "right")
        ]
        counts = np.diff(
            np.r_[0, np.column_stack(cut_indexes).ravel(), len(sorted_margins)]
        )
        is_ranked = np.arange(len(counts)) % 2 == 0
        offsets = np.r_[0, np.cumsum(counts * is_ranked)].astype(np.int32)
        return counts, pa.ListArray.from_arrays(
            offsets, sorted_margins[np.repeat(is_ranked, counts)]
        )

    n_negatives, negatives = split_by_range(batch.margins[~batch.labels])
    n_positives, positives = split_by_range(batch.margins[batch.labels])
    nonempty_ranges = np.flatnonzero(n_negatives + n_positives)
    return pa.record_batch(
        {
            "curve": np.full(len(nonempty_ranges), batch.curve),
            "range_no": nonempty_ranges,
            "n_negatives": n_negatives[nonempty_ranges],
            "n_positives": n_positives[nonempty_ranges],
            "negatives": negatives.take(nonempty_ranges),
            "positives": positives.take(nonempty_ranges),
        }
    )


def _rank_range(pieces: pa.Table) -> pa.Table:
    """Count the labels and concordant pairs within one range, with ties counting as half."""
    labels = ("positives", "negatives")
    n_positives, n_negatives = (
        pieces[f"n_{label}"].to_numpy().sum() for label in labels
    )
    if pieces["range_no"][0].as_py() % 2:
        pairs = n_positives * (n_negatives / 2)
    else:
        positives, negatives = (
            np.sort(pieces[label].combine_chunks().flatten().to_numpy())
            for label in labels
        )
        pairs = (
            sum(
                np.searchsorted(negatives, positives, s).sum()
                for s in ("left", "right")
            )
            / 2
        )
    return pa.table(
        {
            "curve": pieces["curve"][:1],
            "range_no": pieces["range_no"][:1],
            "positives": [n_positives],
            "negatives": [n_negatives],
            "pairs": [pairs],
        }
    )
