"""Tests for the quality model: pairwise preference training and quantile-based score thresholding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowsieve.llm import preferences
from flowsieve.llm.learning import (
    bounded_sample,
    fit_logistic,
    get_consistent_labels,
    sigmoid,
)
from flowsieve.llm.text_features import FEATURE_NAMES
from flowsieve.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    labels,
    generate_text,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate uppercase, pipe-separated or repetitive text, depending on the seed."""
    text = generate_text(seed, 40 + seed % 200)
    repetitive_text = " ".join(word for word in text.split()[:20] for _ in range(6))
    return (text.upper(), text.replace(" ", " | "), repetitive_text)[seed % 3]


MIXED_QUALITY_ROWS = [
    (n, generate_text(n, 40 + n % 200) if n % 5 else generate_low_quality_text(n))
    for n in range(100, 400)
]


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(100, 250)])
    predictions = preferences.classify_quality(
        create_documents_df(spark, MIXED_QUALITY_ROWS + EDGE_CASE_ROWS), labels_df
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        n for n, _ in MIXED_QUALITY_ROWS + EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    held_out = [row for row in predictions if (row.doc_id or 0) >= 250]
    assert np.mean([row.predicted == (row.doc_id % 5 > 0) for row in held_out]) >= 0.98
    assert len({row.score for row in predictions if row.doc_id in (0, 1)}) == 1
    assert len({row.score for row in predictions if row.doc_id in (11, 50)}) == 1


def test_ranker_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = rng.normal(size=len(FEATURE_NAMES)) / 2
    values = rng.normal(size=(500, len(FEATURE_NAMES)))
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.random(len(a)) < sigmoid((values[a] - values[b]) @ true_weights)
    pair_rows = [
        *zip(np.where(a_wins, a, b), np.where(a_wins, b, a)),
        (None, 1),
        (9999, 1),
    ]
    features_df = create_local_dataframe(
        spark, enumerate(values.tolist()), "doc_id long, features array<float>"
    )
    pairs_df = create_local_dataframe(spark, pair_rows, "winner bigint, loser bigint")
    weights = preferences.fit_ranker(features_df, pairs_df)
    np.testing.assert_allclose(weights, true_weights, atol=0.06)

    for reject_fraction, n_rejected in ((0.0, 0), (0.3, 150), (1.0, 500)):
        rejected_df = preferences.score_documents(
            features_df, weights, reject_fraction
        ).filter("predicted = 0")
        assert rejected_df.count() == pytest.approx(
            n_rejected, abs=reject_fraction % 1 * 10
        )


def test_sampled_pairs_prefer_high_quality_and_respect_max_pairs(spark):
    labels_df = labels(spark, [(n, n % 2) for n in range(1000)])
    pairs = preferences.sample_preference_pairs(labels_df, max_pairs=50).collect()
    assert len(pairs) == 50 and {(p.winner % 2, p.loser % 2) for p in pairs} == {(1, 0)}


@pytest.mark.parametrize("known", [[], [(3, 1), (4, 1)], [(998, 0), (999, 1)]])
def test_scores_default_to_one_half_without_valid_pairs(spark, known):
    result_df = preferences.classify_quality(
        create_documents_df(spark, EDGE_CASE_ROWS[:6]), labels(spark, known)
    )
    assert collect_row_counts(result_df, "score", "predicted") == {(0.5, 1): 6}


def test_empty_input_returns_no_rows(spark):
    labels_df = labels(spark, [(1, 0), (2, 1)])
    assert preferences.classify_quality(
        create_documents_df(spark, []), labels_df
    ).isEmpty()


def test_drops_null_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
    ]
    assert collect_row_counts(
        get_consistent_labels(labels(spark, rows), "label"), "*"
    ) == {(1, 1): 1, (5, 0): 1}


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 9000, 1, n), col("id"), 300) for n in (1, 7)
    )
    assert (
        single_partition_df.collect() == multi_partition_df.collect()
        and single_partition_df.count() == 300
    )


def test_fit_logistic_converges_on_separable_data():
    inputs = np.array([[50.0, 1], [60, 1], [-40, 1]])
    targets = np.array([1, 1, 0])
    weights = fit_logistic(inputs, targets, ridge=0.01)
    gradient = inputs.T @ (sigmoid(inputs @ weights) - targets) + 0.01 * weights
    np.testing.assert_allclose(gradient, 0, atol=1e-6)
