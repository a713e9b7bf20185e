"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is linear in its features, and the probability that one document is preferred
to another is the sigmoid of the difference in strength. The weights therefore minimise the logistic
loss on feature differences. Strengths are only relative, so the decision threshold between good and
bad documents is a quantile of the strengths across the corpus.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    struct,
    zip_with,
)

from flowsieve.functions.numbers import constant_array
from flowsieve.llm.batches import map_texts
from flowsieve.llm.documents import text_or_empty
from flowsieve.llm.expressions import total
from flowsieve.llm.learning import bounded_sample, fit_logistic, sigmoid
from flowsieve.llm.text_features import FEATURE_NAMES, extract_text_features
from flowsieve.workspace import materialize, create_local_dataframe, staged_table

MAX_PAIRS = 100_000
PAIRS_PER_DOCUMENT = 5
RIDGE = 1.0
CALIBRATION_RIDGE = 0.01

# Strengths are binned at a width of 0.01. Out-of-range values are clamped to the outermost bins,
# so the histogram has at most 200,001 rows.
BINS_PER_UNIT = 100
MAX_BIN_INDEX = 100_000


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Train a ranker on `labels` and return the output of `score_documents`.

    `labels` comes from `get_consistent_labels`, with 1 for good and 0 for bad. Training uses at
    most `max_pairs` pairs, while the fraction to reject is estimated from all documents and all
    labels. If either class is missing, no model can be trained and every score is 0.5.
    """
    features = extract_document_features(docs)
    with staged_table(labels.select("doc_id", "label"), "quality-labels") as labels_df:
        weights = fit_ranker(
            features, sample_preference_pairs(labels_df, max_pairs), max_pairs
        )
        return score_documents(
            features, weights, estimate_bad_share(features, weights, labels_df)
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id` and `features`, computed from the text only."""
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    features = map_texts(
        texts,
        lambda batch: [(extract_text_features(text),) for text in batch],
        "features array<float>",
    )
    return materialize(features, "text-features")


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to `max_pairs` id pairs (good `winner`, bad `loser`) evenly from both classes."""
    max_per_label = max(max_pairs // PAIRS_PER_DOCUMENT, 1)

    def sample_ids(label: int) -> list[int]:
        sample = bounded_sample(
            labels.where(col("label") == label), col("doc_id"), max_per_label
        )
        return [row.doc_id for row in sample.collect()]

    good, bad = sample_ids(1), sample_ids(0)
    n_pairs = (
        min(PAIRS_PER_DOCUMENT * max(len(good), len(bad)), max_pairs)
        if good and bad
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(bad, n_pairs))
    pairs = zip(np.resize(good, n_pairs).tolist(), losers.tolist(), strict=True)
    return create_local_dataframe(
        labels.sparkSession, pairs, "winner bigint, loser bigint"
    )


def fit_ranker(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> list[float]:
    """Fit one weight per feature on a sample of up to `max_pairs` (`winner`, `loser`) id pairs.

    Pairs with an unknown id are skipped, and feature rows are deduplicated by `doc_id`.
    """
    sample = bounded_sample(pairs, struct("winner", "loser"), max_pairs)
    pairs_pdf = sample.select("winner", "loser").dropna().toArrow().to_pandas()
    ids = np.unique(pairs_pdf.to_numpy()).reshape(-1, 1).tolist()
    ids_df = broadcast(
        create_local_dataframe(features.sparkSession, ids, "doc_id bigint")
    )
    matched = (
        features.join(ids_df, "doc_id", "semi").groupBy("doc_id").agg(F.min("features"))
    )
    doc_ids, vectors = matched.toArrow().columns
    matrix = (
        vectors.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    by_id = pd.DataFrame(matrix, doc_ids.to_numpy(), dtype=float)

    diffs = (
        by_id.reindex(pairs_pdf.winner).to_numpy()
        - by_id.reindex(pairs_pdf.loser).to_numpy()
    )
    diffs = diffs[~np.isnan(diffs).any(axis=1)]
    scale = np.sqrt(np.square(diffs).sum(axis=0) / max(len(diffs), 1))
    scale[scale == 0] = 1
    return (fit_logistic(diffs / scale, np.ones(len(diffs)), RIDGE) / scale).tolist()


def estimate_bad_share(
    features: DataFrame, weights: list[float], labels: DataFrame
) -> float:
    """Calibrate strengths on the labels and return the corpus's mean probability of being bad.

    The raw fraction of bad labels is unreliable unless they are a large, representative sample.
    """
    grouped = features.join(labels, "doc_id").groupBy(
        _strength_bin(weights).alias("step"), "label"
    )
    bins, is_good, n_labelled = _collect_sorted_columns(grouped.count())
    if len(set(is_good)) < 2:
        return 0.0
    mean_bin = np.average(bins, weights=n_labelled)

    def design_matrix(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(values - mean_bin) / BINS_PER_UNIT, np.ones(len(values))]
        )

    calibration = fit_logistic(
        design_matrix(bins), 1 - is_good, CALIBRATION_RIDGE, n_labelled
    )
    corpus_bins, counts = _strength_histogram(features, weights)
    return float(
        np.average(sigmoid(design_matrix(corpus_bins) @ calibration), weights=counts)
    )


def score_documents(
    features: DataFrame, weights: list[float], reject_share: float
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` and `predicted` (1 if `score` >= 0.5) for each row.

    The score is the probability of being preferred to a document at the `reject_share` quantile of
    all strengths. Ties, such as duplicate rows, all fall on whichever side of the threshold best
    approximates `reject_share`. Null texts are scored as empty, and null ids are preserved.
    """
    bins, counts = _strength_histogram(features, weights)
    threshold = 0.0
    if len(bins) and any(weights):
        edges = np.concatenate(
            [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
        )
        n_below = np.concatenate([[0], np.cumsum(counts)])
        threshold = (
            float(edges[np.argmin(abs(n_below - reject_share * n_below[-1]))])
            / BINS_PER_UNIT
        )
    score = 1 / (1 + exp(threshold - col("strength")))
    return features.select("doc_id", _strength(weights).alias("strength")).select(
        "*", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def _strength(weights: list[float]) -> Column:
    return total(
        zip_with("features", constant_array(weights, "double"), lambda x, w: x * w)
    )


def _strength_bin(weights: list[float]) -> Column:
    bin_index = floor(_strength(weights) * BINS_PER_UNIT)
    return greatest(lit(-MAX_BIN_INDEX), least(lit(MAX_BIN_INDEX), bin_index))


def _strength_histogram(features: DataFrame, weights: list[float]) -> list[np.ndarray]:
    return _collect_sorted_columns(
        features.groupBy(_strength_bin(weights).alias("step")).count()
    )


def _collect_sorted_columns(counts: DataFrame) -> list[np.ndarray]:
    table = counts.toArrow().sort_by([(name, "ascending") for name in counts.columns])
    return [column.to_numpy() for column in table.columns]
