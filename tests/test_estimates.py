"""Test that each estimate is within its documented error bound of the exact result."""

import numpy as np
import pandas as pd
import pytest

from flowsieve.operators.profiling import estimate_distinct_values
from flowsieve.plans import (
    evaluation,
    evaluation_sql,
    inputs_sql,
    preparation,
    preparation_sql,
)
from tests import brute_force, samples
from tests.brute_force import collect_sorted_by_key, run_sql

parametrize_score_logs = pytest.mark.parametrize(
    "folder", ["small", "awkward", "hard_log"], indirect=True
)


@pytest.fixture(scope="module")
def hard_log(tmp_path_factory) -> str:
    """Write large synthetic runs: rare positives, narrow score range, many ties, perfect separation."""
    rng, n_rows = np.random.default_rng(5), 40_000
    imbalanced_labels = rng.random(n_rows) < 0.002
    balanced_labels = rng.random(n_rows) < 0.5
    base_scores = brute_force.sigmoid(rng.normal(balanced_labels, 1))
    runs = [
        (imbalanced_labels, brute_force.sigmoid(rng.normal(3 * imbalanced_labels, 1))),
        (balanced_labels, 0.3 + 1e-10 * base_scores),
        (
            balanced_labels,
            np.where(
                rng.random(n_rows) < 0.3 + 0.3 * balanced_labels, 0.6, base_scores
            ),
        ),
        (balanced_labels, (base_scores + balanced_labels) / 2),
    ]
    rows = [
        {"run_id": run_id, "side": "train", "label": float(label), "score": score}
        for run_id, (labels, scores) in enumerate(runs)
        for score, label in sorted(zip(scores, labels))
    ]
    folder = tmp_path_factory.mktemp("hard-log")
    for part, start in enumerate(range(0, len(rows), 15_000)):
        file = folder / "score_log.parquet" / f"{part}.parquet"
        samples.write_rows(file, "score_log", rows[start : start + 15_000])
    return str(folder)


def compute_exact_result(folder: str, sql: str, *keys: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas().set_index(list(keys)).sort_index()


@parametrize_score_logs
def test_auc_estimate(spark, folder):
    actual = collect_sorted_by_key(
        evaluation.auc_estimate(spark, folder), "run_id", "side"
    )
    expected = compute_exact_result(folder, evaluation_sql.AUC_EXACT, "run_id", "side")
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=0.003)


@parametrize_score_logs
def test_reduced_roc_is_within_tolerance_of_exact_curve(spark, folder):
    actual = collect_sorted_by_key(
        evaluation.roc_reduced(spark, folder), "run_id", "side", "point_no"
    )
    curves = compute_exact_result(
        folder, evaluation_sql.ROC_CURVE, "run_id", "side", "flagged"
    )
    curves = curves.dropna(subset=["fpr", "tpr"]).groupby(["run_id", "side"])
    assert len(actual) == 101 * len(curves)
    for key, curve in curves:
        points = actual.loc[key]
        np.testing.assert_allclose(points.fpr, np.arange(101) / 100)
        assert points.tpr.is_monotonic_increasing
        assert points.tpr[0] >= 0 and points.tpr[100] == 1
        # On a monotonically increasing curve, the nearest point has the same FPR + TPR.
        nearest_fpr = np.interp(
            points.fpr + points.tpr, curve.fpr + curve.tpr, curve.fpr
        )
        np.testing.assert_allclose(points.fpr, nearest_fpr, rtol=0, atol=0.0015)


@parametrize_score_logs
def test_estimated_threshold_is_near_optimal(spark, folder):
    actual = collect_sorted_by_key(
        evaluation.best_threshold_estimate(spark, folder), "run_id"
    )
    optimal = compute_exact_result(
        folder, evaluation_sql.BEST_THRESHOLD, "run_id"
    ).query("tp > 0")
    sql = f"WITH {inputs_sql.LOGGED_SCORES_CTE} FROM scores WHERE side = 'train'"
    scores = compute_exact_result(folder, sql, "run_id")
    assert actual.index.equals(optimal.index)
    for run in actual.itertuples():
        rows = scores.loc[run.Index]
        assert run.n_rows == len(rows)
        assert run.f_measure == pytest.approx(
            brute_force.f1_score(rows.score, rows.label, run.threshold)
        )
        assert run.f_measure >= optimal.f_measure[run.Index] - 0.005


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.auc_estimate,
        evaluation.roc_reduced,
        evaluation.best_threshold_estimate,
    ],
)
def test_empty_score_log_returns_no_estimates(spark, no_traffic, plan):
    assert plan(spark, no_traffic).collect() == []


@pytest.mark.parametrize("folder", ["small", "awkward", "no_traffic"], indirect=True)
def test_distinct_estimate(spark, folder):
    actual = collect_sorted_by_key(
        preparation.feature_distinct_estimate(spark, folder), "feature"
    )
    expected = compute_exact_result(folder, preparation_sql.FEATURE_PROFILE, "feature")
    assert actual.n_finite.equals(expected.n_finite)
    np.testing.assert_allclose(actual.distinct_estimate, expected.n_distinct, rtol=0.05)


def test_high_cardinality_feature_is_flagged(spark):
    records = spark.range(300_000).selectExpr(
        "id / 7 AS wide", "double(id % 9000) AS narrow"
    )
    actual = collect_sorted_by_key(
        estimate_distinct_values(records, ["wide", "narrow"]), "feature"
    )
    np.testing.assert_allclose(actual.distinct_estimate, [300_000, 9000], rtol=0.05)
    assert list(actual.too_many) == [True, False]
