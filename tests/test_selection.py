"""Tests for p-values and feature selection against a reference implementation and MLlib."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col

from flowsieve.functions.statistics import chi_squared_p_value
from flowsieve.operators.chi_squared import rank_features
from flowsieve.plans import inputs, selection
from flowsieve.workspace import create_local_dataframe
from tests import brute_force
from tests.brute_force import collect_sorted_by_key

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["tiny", "awkward", "one_label"], indirect=True
)


def test_p_values_match_reference_across_degrees_of_freedom(spark):
    cases = [
        (3.84, 1),
        (0.0, 3),
        (40.0, 2),
        (17.5, 30),
        (10_400.0, 10_001),
        (201_000.0, 200_000),
    ]
    df = create_local_dataframe(
        spark, [*cases, (1e12, 1), (0.0, 0)], "statistic double, dof bigint"
    )
    actual = [
        p for (p,) in df.select(chi_squared_p_value(df.statistic, df.dof)).collect()
    ]
    expected = [brute_force.chi_squared_tail(*case) for case in cases]
    np.testing.assert_allclose(actual, [*expected, 0.0, 1.0], rtol=1e-8)


def test_statistics_match_mllib(spark, tiny):
    vectors_df = inputs.load_history(spark, tiny).withColumn(
        "features", array_to_vector("features")
    )
    expected = collect_sorted_by_key(
        ChiSquareTest.test(vectors_df, "features", "label", True), "featureIndex"
    )
    actual = collect_sorted_by_key(selection.chi2_statistics(spark, tiny), "feature")
    assert list(actual.dof) == list(expected.degreesOfFreedom)
    np.testing.assert_allclose(actual.statistic, expected.statistic, rtol=1e-9)


@parametrize_datasets
def test_selects_features_with_p_value_below_fpr_threshold(spark, folder):
    expected = brute_force.chi_squared_p_values(
        *brute_force.to_features_and_labels(brute_force.load_labeled_records(folder))
    )
    actual = collect_sorted_by_key(
        selection.chi2_fpr_features(spark, folder), "feature"
    )
    np.testing.assert_allclose(actual.p_value, expected, rtol=1e-8)
    assert list(actual.selected) == [p_value < 0.05 for p_value in expected]


@parametrize_datasets
def test_top_features_are_ranked_by_p_value_then_index(spark, folder):
    expected = brute_force.feature_ranking(
        *brute_force.to_features_and_labels(brute_force.load_labeled_records(folder))
    )[:30]
    actual = collect_sorted_by_key(
        selection.chi2_top_features(spark, folder), "feature_rank"
    )
    assert list(actual.index) == list(range(1, 31))
    assert list(actual.feature) == expected
    assert list(actual.slot) == [
        sorted(expected).index(feature) for feature in expected
    ]


@parametrize_datasets
def test_feed_is_projected_to_features_selected_on_history(spark, folder):
    ranking = brute_force.feature_ranking(
        *brute_force.to_features_and_labels(brute_force.load_labeled_records(folder))
    )
    expected = brute_force.load_valid_messages(folder)[
        [f"c{feature}" for feature in sorted(ranking[:30])]
    ]
    actual = collect_sorted_by_key(
        selection.selected_features_on_feed(spark, folder), "message_id"
    )
    assert list(actual.columns) == [f"s{slot}" for slot in range(30)]
    assert actual.index.equals(expected.index)
    np.testing.assert_array_equal(actual, expected)


def test_overlapping_subsets_are_ranked_independently(spark, tiny):
    records = brute_force.load_labeled_records(tiny)
    id_col = col("record_id")
    actual = rank_features(
        inputs.load_history(spark, tiny), [id_col % 2 == 0, id_col % 3 > 0, id_col < 0]
    )
    for ranking, mask in zip(actual, [records.index % 2 == 0, records.index % 3 > 0]):
        assert ranking == brute_force.feature_ranking(
            *brute_force.to_features_and_labels(records[mask])
        )
    assert actual[2] == list(range(41))
