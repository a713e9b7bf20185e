"""Tests for decision tree structure, node counts and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import avg, expr

from flowsieve.errors import UntrainableDataError
from flowsieve.functions.sampling import side
from flowsieve.plans import inputs, preparation, selection, trees
from flowsieve.trees import growing
from flowsieve.trees.fitting import (
    TreeSettings,
    cache_deterministic_partitions,
    fit_arranged,
    fit_tree,
)
from flowsieve.trees.model import Node, Tree, load_trees, build_node_table
from flowsieve.trees.multiclass import compute_accuracy_by_class
from flowsieve.trees.routing import classify
from tests import brute_force, samples
from tests.brute_force import collect_sorted_by_key
from tests.settings import spark_settings

STUMP = Tree({1: Node(3, 1e-7), 2: Node(prediction=1), 3: Node(prediction=12)})


def test_rules_round_trip():
    assert STUMP.rules().splitlines() == [
        "If (feature 3 <= 1e-07)",
        " Predict: 1",
        "Else (feature 3 > 1e-07)",
        " Predict: 12",
    ]
    assert Tree.from_rules(STUMP.rules()) == STUMP


@pytest.mark.parametrize(
    "rules", ["", "If (feature 1 <= 2)\n Predict: 0", "Predict: 0\nPredict: 1"]
)
def test_rules_must_describe_exactly_one_tree(rules):
    with pytest.raises(ValueError, match="rules"):
        Tree.from_rules(rules)


def test_node_table_round_trip(spark, tiny):
    stored_trees = inputs.load_stored_trees(spark, tiny)
    assert load_trees(build_node_table(spark, stored_trees)) == stored_trees


def test_predictions_match_mllib(spark, tiny):
    points_df = inputs.load_history(spark, tiny).withColumn(
        "vector", array_to_vector("features")
    )
    classifier = DecisionTreeClassifier(
        featuresCol="vector", predictionCol="own", maxDepth=14
    )
    model = classifier.fit(points_df)
    predictions_df = classify(
        model.transform(points_df), Tree.from_rules(model.toDebugString), ["own"]
    )
    assert predictions_df.filter("prediction <> own").count() == 0


def test_stump_uses_best_gini_split(spark, tmp_path):
    low_cardinality_rows = [
        row | {"c0": 0.0, "c4": 0.0, "c7": 0.0} for row in samples.make_records()
    ]
    folder = samples.write_tables(tmp_path, connections=low_cardinality_rows)
    best_split = selection.gini_best_splits(spark, folder).orderBy("impurity").first()
    stump = fit_tree(
        inputs.load_history(spark, folder),
        "record_id",
        settings=TreeSettings(max_depth=1),
    )
    assert stump.nodes[1] == Node(best_split.feature, best_split.threshold + 0.5)


@pytest.mark.parametrize("folder", ["small", "awkward", "one_label"], indirect=True)
def test_node_counts_match_records_reaching_each_node(spark, folder):
    nodes = collect_sorted_by_key(trees.tree_fit_nodes(spark, folder), "node_no")
    features, labels = brute_force.to_features_and_labels(
        brute_force.load_labeled_records(folder)
    )
    weighted_gini = (
        nodes.n_anomalies * (nodes.n_records - nodes.n_anomalies) / nodes.n_records
    )
    node_masks = {1: np.ones(len(labels), bool)}
    n_correct = 0
    for node in nodes.itertuples():
        mask = node_masks.pop(node.Index)
        assert (node.n_records, node.n_anomalies) == (mask.sum(), labels[mask].sum())
        assert node.n_records > 0 and node.prediction == (labels[mask].mean() > 0.5)
        assert node.depth == node.Index.bit_length() - 1 <= 10
        if np.isnan(node.feature):
            n_correct += (labels[mask] == node.prediction).sum()
            continue
        left_mask = features[:, int(node.feature)] <= node.threshold
        node_masks |= {
            2 * node.Index: mask & left_mask,
            2 * node.Index + 1: mask & ~left_mask,
        }
        assert node.feature < 40
        assert (
            weighted_gini[2 * node.Index] + weighted_gini[2 * node.Index + 1]
            < weighted_gini[node.Index]
        )
    assert not node_masks
    assert (nodes.groupby("feature").threshold.nunique() <= 31).all()
    assert n_correct / len(labels) > 0.96


def test_each_leaf_predicts_majority_training_class(spark, small):
    actual = collect_sorted_by_key(
        trees.decision_tree_predictions(spark, small), "record_id"
    )
    classes = brute_force.load_labeled_records(small).class_name
    class_indices = classes.map(
        {name: n for n, name in enumerate(classes.value_counts().index[:2])}
    )
    assert actual.connection_type.to_dict() == class_indices.dropna().to_dict()
    is_correct = actual.prediction == actual.connection_type
    assert (actual.groupby("leaf_no").prediction.nunique() == 1).all()
    assert (
        is_correct[actual.side == "train"].groupby(actual.leaf_no).mean() >= 0.5
    ).all()
    assert is_correct[actual.side == "test"].mean() > 0.94
    assert actual.equals(
        collect_sorted_by_key(
            trees.decision_tree_predictions(spark, small), "record_id"
        )
    )


def test_saved_tree_reloads_and_reproduces_feed_predictions(spark, awkward, tmp_path):
    actual = collect_sorted_by_key(
        trees.fit_save_classify_feed(spark, awkward, str(tmp_path)), "message_id"
    )
    [saved_tree] = inputs.load_stored_trees(spark, str(tmp_path)).values()
    rules = saved_tree.rules()
    messages = brute_force.load_valid_messages(awkward)
    assert rules == fit_tree(inputs.load_history(spark, awkward), "record_id").rules()
    assert actual.index.equals(messages.index)
    features, _ = brute_force.to_features_and_labels(messages)
    assert list(actual.prediction) == [
        brute_force.apply_rules(rules, row) for row in features
    ]


def test_depth_sweep_matches_tree_fitted_with_same_max_depth(spark, small):
    sweep = collect_sorted_by_key(trees.tree_depth_sweep(spark, small), "max_depth")
    assert list(sweep.index) == list(range(1, 11))
    assert (sweep.total_records == len(brute_force.load_labeled_records(small))).all()
    assert (sweep.n_leaves <= 2**sweep.index).all()
    assert sweep.train_error.is_monotonic_decreasing
    assert sweep.test_error[1] < 0.16 and sweep.test_error[10] < 0.06

    points_df = inputs.load_history(spark, small).withColumn("side", side("record_id"))
    tree = fit_tree(
        points_df.filter("side = 'train'"),
        "record_id",
        settings=TreeSettings(max_depth=4),
    )
    error_rate = avg(expr("int(prediction <> label)"))
    errors = dict(
        classify(points_df, tree, ["side", "label"])
        .groupBy("side")
        .agg(error_rate)
        .collect()
    )
    assert errors == pytest.approx(
        {"train": sweep.train_error[4], "test": sweep.test_error[4]}
    )


def assert_consistent_class_counts(actual, records, splits):
    assert actual.n_records.to_dict() == records.class_name.value_counts().to_dict()
    train_counts = (splits[records.index] == "train").groupby(records.class_name).sum()
    assert actual.train_rows.to_dict() == train_counts.to_dict()
    assert actual.test_predicted.sum() == actual.test_rows.sum()
    assert (
        actual.test_correct <= actual[["test_rows", "test_predicted"]].min(axis=1)
    ).all()
    assert (actual.test_predicted[actual.train_rows == 0] == 0).all()
    np.testing.assert_allclose(
        actual.accuracy, actual.test_correct.sum() / actual.test_rows.sum()
    )


def test_multiclass_accuracy(spark, small):
    actual = collect_sorted_by_key(
        trees.multiclass_tree_accuracy(spark, small), "class_name"
    )
    splits = collect_sorted_by_key(
        preparation.train_test_split(spark, small), "record_id"
    ).side
    assert_consistent_class_counts(
        actual, brute_force.load_labeled_records(small), splits
    )
    assert actual.accuracy.iloc[0] > 0.93


def test_edge_case_class_names_are_all_reported(spark, awkward):
    points_df = inputs.load_history(spark, awkward).withColumn(
        "side", side("record_id")
    )
    actual = collect_sorted_by_key(
        compute_accuracy_by_class(points_df, "record_id"), "class_name"
    )
    splits = collect_sorted_by_key(
        preparation.train_test_split(spark, awkward), "record_id"
    ).side
    assert_consistent_class_counts(
        actual, brute_force.load_labeled_records(awkward), splits
    )


def test_distinguishes_rare_classes_with_high_label_cardinality(spark):
    points_df = spark.range(-6, 3300).selectExpr(
        "id",
        "if(id < 0, 'rare' || (-id % 2), 'common' || (id % 1100)) AS class_name",
        "array_repeat(if(id < 0, 1D + -id % 2, 0D), 41) AS features",
        "if(id < -4, 'test', 'train') AS side",
    )
    actual = collect_sorted_by_key(
        compute_accuracy_by_class(points_df, "id"), "class_name"
    )
    assert len(actual) == 1102 and list(actual.test_correct[["rare0", "rare1"]]) == [
        1,
        1,
    ]


def test_tree_is_independent_of_partitioning_and_parallelism(spark, small, monkeypatch):
    def fit_with(n_partitions: int, n_cores: int) -> Tree:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        points_df = inputs.load_history(spark, small).repartition(
            n_partitions, "captured_at"
        )
        with spark_settings(spark, {"spark.sql.shuffle.partitions": str(n_cores)}):
            return fit_tree(points_df, "record_id")

    assert fit_with(n_partitions=1, n_cores=2) == fit_with(n_partitions=7, n_cores=4)


def test_three_models_are_compared_on_same_train_test_split(spark, small):
    actual = collect_sorted_by_key(
        trees.tree_versus_logistic(spark, small), "model", "side"
    )
    labels = brute_force.load_labeled_records(small).label
    splits = collect_sorted_by_key(
        preparation.train_test_split(spark, small), "record_id"
    ).side[labels.index]
    assert len(actual) == 6 and (actual.total_records == len(labels)).all()
    for (model, split), row in actual.iterrows():
        assert row.tp + row.fn == labels[splits == split].sum()
        assert row.fp + row.tn == (1 - labels[splits == split]).sum()
        assert row.accuracy == pytest.approx(
            (row.tp + row.tn) / (splits == split).sum()
        )
        assert row.accuracy > (0.94 if model == "tree" else 0.83)


def test_training_raises_on_empty_or_single_class_input(spark, no_traffic, one_label):
    with pytest.raises(UntrainableDataError, match="no records"):
        trees.tree_fit_nodes(spark, no_traffic)
    with pytest.raises(UntrainableDataError, match="two classes"):
        trees.decision_tree_predictions(spark, one_label)


@pytest.mark.parametrize(
    ("n_points", "depth", "n_bins"),
    [(30_000, 10, 32), (900, 9, 128), (12, 3, 32), (50, 0, 2)],
)
def test_two_class_trees_match_mllib_without_calling_mllib_fit(
    spark, monkeypatch, n_points, depth, n_bins
):
    features_sql = (
        "sin(id), id % 7, id % 7, if(id % 9 = 0, -id, 0), 5, pmod(hash(id), 300)"
    )
    points_df = spark.range(n_points).selectExpr(
        "id",
        f"array({features_sql}) AS features",
        "int(sin(id) + id % 7 / 4 + pmod(hash(id, 1), 100) / 50 > 2) AS label",
    )
    classifier = DecisionTreeClassifier(
        maxDepth=depth, maxBins=n_bins, minInfoGain=1e-12, seed=7
    )
    with cache_deterministic_partitions(points_df, "id") as partitioned_df:
        model = classifier.fit(
            partitioned_df.withColumn("features", array_to_vector("features"))
        )
        monkeypatch.setattr(
            DecisionTreeClassifier, "fit", lambda *_: pytest.fail("used MLlib")
        )
        monkeypatch.setattr(growing, "NODES_PER_SCAN", 100)
        tree = fit_arranged(
            partitioned_df, "label", 2, TreeSettings(depth, n_bins, 6), seed=7
        )
    assert tree == Tree.from_rules(model.toDebugString)
