"""Test margin rankings, paired AUC tests, correlations and bin edges against pandas."""

import statistics
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.plans import inputs, preparation, regression, selection
from flowsieve.regression.fitting import fit_model
from flowsieve.regression.margins import compare_aucs
from flowsieve.regression.model import TUNED_SETTINGS, LogisticModel
from tests import brute_force, samples
from tests.brute_force import collect_sorted_by_key


def margins(rows: pd.DataFrame, model: LogisticModel) -> pd.Series:
    terms = (weight * rows[FEATURE_COLUMNS[feature]] for feature, weight in model.terms)
    return sum(terms, pd.Series(model.intercept, rows.index))


def read_feature_columns(folder: str) -> pd.DataFrame:
    return pd.read_parquet(
        f"{folder}/connections.parquet", columns=list(FEATURE_COLUMNS)
    )


@pytest.mark.parametrize("folder", ["small", "awkward"], indirect=True)
def test_messages_are_ranked_by_margin(spark, folder):
    actual = collect_sorted_by_key(
        regression.feed_margin_ranking(spark, folder), "model_id", "message_id"
    )
    messages = brute_force.load_valid_messages(folder)
    models = inputs.load_stored_models(spark, folder)
    assert len(actual) == len(messages) * len(models)
    for model_id, model in models.items():
        ranking = actual.loc[model_id]
        np.testing.assert_allclose(ranking.margin, margins(messages, model), rtol=1e-12)
        np.testing.assert_array_equal(
            ranking.place, ranking.margin.rank(method="min", ascending=False)
        )


@pytest.mark.parametrize("folder", ["tiny", "awkward"], indirect=True)
def test_paired_auc_matches_brute_force_pairwise_comparison(spark, folder):
    actual = collect_sorted_by_key(
        regression.paired_auc_test(spark, folder), "model_a", "model_b"
    )
    records = brute_force.load_labeled_records(folder)
    concordance = {}
    for model_id, model in inputs.load_stored_models(spark, folder).items():
        negative, positive = (
            margins(records[records.label == label], model).values for label in (0, 1)
        )
        concordance[model_id] = (positive[:, None] > negative) + (
            positive[:, None] == negative
        ) / 2
    assert list(actual.index) == list(combinations(concordance, 2))
    for (a, b), row in actual.iterrows():
        placement_diffs = [
            (concordance[a] - concordance[b]).mean(axis=axis) for axis in (0, 1)
        ]
        std_error = np.sqrt(
            sum(diffs.var(ddof=1) / len(diffs) for diffs in placement_diffs)
        )
        expected = (
            *concordance[a].shape,
            concordance[a].mean(),
            concordance[b].mean(),
            std_error,
        )
        assert tuple(row)[:5] == pytest.approx(expected, abs=1e-12)
        assert row.significant == (abs(row.auc_a - row.auc_b) > 1.96 * std_error)


@pytest.mark.parametrize("folder", ["one_label", "no_traffic"], indirect=True)
def test_paired_auc_metrics_are_null_without_both_labels(spark, folder):
    actual = regression.paired_auc_test(spark, folder).collect()
    assert actual and {(row.positives, *row[4:]) for row in actual} == {
        (0, None, None, None, None)
    }


@pytest.mark.parametrize("folder", ["small", "awkward", "no_traffic"], indirect=True)
def test_correlations_match_pandas(spark, folder):
    actual = collect_sorted_by_key(
        selection.feature_correlations(spark, folder), "feature_a", "feature_b"
    )
    finite_rows = read_feature_columns(folder)[
        np.isfinite(read_feature_columns(folder)).all(axis=1)
    ]
    non_constant = finite_rows.nunique().to_numpy() > 1
    assert len(actual) == 820 and (actual.n_records == len(finite_rows)).all()
    for method in ("pearson", "spearman"):
        expected = np.where(
            np.outer(non_constant, non_constant), finite_rows.corr(method), np.nan
        )
        np.testing.assert_allclose(
            actual[method], expected[np.triu_indices(41, 1)], atol=1e-10
        )


@pytest.mark.parametrize("folder", ["small", "awkward", "no_traffic"], indirect=True)
def test_bin_edges_are_observed_values_within_quantile_tolerance(spark, folder):
    actual = selection.feature_bin_edges(spark, folder).collect()
    matrix = read_feature_columns(folder).to_numpy()
    assert len(actual) == 31 * np.isfinite(matrix).any(axis=0).sum()
    for feature, edge_no, n_values, edge in actual:
        values = matrix[np.isfinite(matrix[:, feature]), feature]
        assert n_values == len(values) and edge in values
        assert (
            (values < edge).mean() - 0.001
            <= edge_no / 32
            <= (values <= edge).mean() + 0.001
        )


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark, tmp_path):
    """Features 0 to 2 are scaled copies of feature 3, and each contains one extreme outlier."""
    base = [1e100] + [float(n % 7 + 5 * (n % 2 == 0)) for n in range(1, 3000)]
    scales = (1e60, 1e207, 1e-290, 1.0)
    rows = [
        samples.make_record(
            n, [v * s for s in scales] + [0.0] * 37, ("odd", "normal")[n % 2]
        )
        for n, v in enumerate(base)
    ]
    folder = samples.write_tables(tmp_path, connections=rows)
    profile = collect_sorted_by_key(
        preparation.feature_profile(spark, folder), "feature"
    )
    standardized = collect_sorted_by_key(
        preparation.standardized_features(spark, folder), "record_id"
    )
    weights = fit_model(
        inputs.load_history(spark, folder), TUNED_SETTINGS
    ).model.weights
    mean = statistics.mean(base)
    stddev = statistics.stdev(base)
    for feature, scale in enumerate(scales):
        stats = profile.loc[feature, ["mean_value", "sd_value"]]
        np.testing.assert_allclose(stats, [mean * scale, stddev * scale], rtol=1e-12)
        np.testing.assert_allclose(
            standardized[f"c{feature}"], np.divide(base, stddev), rtol=1e-12
        )
        np.testing.assert_allclose(weights[feature] * scale, weights[3], rtol=1e-6)
    assert weights[3] > 0
    correlations = (
        selection.feature_correlations(spark, folder).where("feature_b < 4").collect()
    )
    np.testing.assert_allclose(
        [(row.pearson, row.spearman) for row in correlations], np.ones((6, 2))
    )


def test_paired_auc_scans_input_once_and_is_exact_across_ranges(spark):
    points = spark.range(0, 40_000, 1, 3).selectExpr(
        "int(sin(id) + pmod(hash(id), 10) / 5 > 1) AS label",
        "array(sin(id), if(id % 3 = 0, round(sin(id) + cos(id), 2), 0)) AS features",
    )
    weights_by_model = {9: (1.0, 0.0), 4: (0.0, -1.0), 6: (0.0, 0.0), 11: (2.0, 0.0)}
    models = {
        model_id: LogisticModel(0.0, (0, 1), weights)
        for model_id, weights in weights_by_model.items()
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = compare_aucs(
        points.mapInArrow(count_rows, points.schema), models
    ).collect()
    assert rows_read.value == 40_000 and len(actual) == 6

    rows = points.toArrow().to_pandas()
    placements = {}
    label_counts = rows.label.value_counts()
    for model_id, weights in weights_by_model.items():
        margin = pd.Series(np.stack(rows.features) @ weights)
        fraction_below = (margin.rank() - margin.groupby(rows.label).rank()) / (
            1 - rows.label
        ).map(label_counts)
        placements[model_id] = fraction_below.where(rows.label == 1, 1 - fraction_below)
    for row in actual:
        a = placements[row.model_a]
        b = placements[row.model_b]
        std_error = np.sqrt(((a - b).groupby(rows.label).var() / label_counts).sum())
        expected = (
            label_counts[1],
            label_counts[0],
            a[rows.label == 1].mean(),
            b[rows.label == 1].mean(),
            std_error,
        )
        assert row[2:7] == pytest.approx(expected, abs=1e-12)
