"""Plans for fitting decision trees and for applying and evaluating stored trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, stddev_samp

from flowsieve.functions.sampling import DEFAULT_SEED
from flowsieve.jobs.comparison import compare_models
from flowsieve.jobs.tree_job import run_multi_seed_tree_job, run_tree_job
from flowsieve.layout import TRAIN
from flowsieve.operators.indexing import filter_and_index_classes, get_top_two_classes
from flowsieve.operators.points import filter_by_side
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.plans.inputs import (
    load_feed_points,
    load_history,
    get_or_restore_delivery,
    load_split_history,
    load_stored_trees,
    temporary_delivery,
)
from flowsieve.sources.sinks import write_table
from flowsieve.sources.tables import CONNECTIONS, TREE_NODES
from flowsieve.trees import audit, routing
from flowsieve.trees.fitting import fit_tree
from flowsieve.trees.multiclass import compute_accuracy_by_class
from flowsieve.workspace import resolve_output_folder


def decision_tree_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the tree job on the archived lines and return one row of counts, accuracy and rules."""
    with temporary_delivery(spark, folder) as input_path:
        run_df = run_tree_job(
            spark,
            input_path,
            str(resolve_output_folder(spark, output, "tree-job")),
            seed,
        )
    return run_df.drop("seed", "duration_ms")


def decision_tree_repeated_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the tree job on ten train/test splits of the archived lines to measure its stability.

    Rerunning with the same `output` folder skips completed runs.
    """
    output_dir = resolve_output_folder(spark, output, "tree-runs")
    runs_df = run_multi_seed_tree_job(
        spark, get_or_restore_delivery(folder, output_dir), str(output_dir)
    )
    accuracy_stats = {
        "mean_test_accuracy": runs_df.select(avg("test_accuracy")).scalar(),
        "sd_test_accuracy": runs_df.select(stddev_samp("test_accuracy")).scalar(),
    }
    detail_columns = ("rejected_lines", "class_0", "class_1", "rules", "duration_ms")
    return runs_df.drop(*detail_columns).withColumns(accuracy_stats)


def decision_tree_predictions(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a tree on the two most frequent classes and return each record's leaf and prediction."""
    points_df = load_split_history(spark, folder, seed)
    indexed_df = filter_and_index_classes(points_df, get_top_two_classes(points_df))
    tree = fit_tree(filter_by_side(indexed_df, TRAIN), "record_id", "connection_type")
    return routing.classify(indexed_df, tree, ["record_id", "connection_type", "side"])


def tree_fit_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a tree on all labelled records and return its nodes with their record counts."""
    points_df = load_history(spark, folder)
    return audit.fitted_nodes(points_df, fit_tree(points_df, "record_id"))


def fit_save_classify_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a tree on historical data, save it, then reload it to classify the feed."""
    output_dir = resolve_output_folder(spark, output, "saved-tree")
    nodes_df = tree_fit_nodes(spark, folder).withColumn(
        "tree_id", lit(1).cast("bigint")
    )
    write_table(nodes_df, output_dir / TREE_NODES.file_name)
    [tree] = load_stored_trees(spark, str(output_dir)).values()
    predictions_df = routing.classify(
        load_feed_points(spark, folder), tree, ["message_id"]
    )
    return write_table(deduplicate_messages(predictions_df), output_dir / "verdicts")


def tree_depth_sweep(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute train and test error for maximum depths 1 to 10, to find where overfitting starts."""
    points_df = load_split_history(spark, folder, seed)
    return audit.depth_sweep(
        points_df, fit_tree(filter_by_side(points_df, TRAIN), "record_id")
    )


def multiclass_tree_accuracy(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a tree on all classes and report overall and per-class test accuracy."""
    return compute_accuracy_by_class(
        load_split_history(spark, folder, seed), "record_id"
    )


def tree_versus_logistic(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare confusion matrices of the tree and the untuned and tuned regressions on one split."""
    return compare_models(load_history(spark, folder), "record_id", seed)


def stored_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feed message with each stored tree."""
    return _predict_feed(spark, folder)


def stored_tree_detection_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored tree's detection rate by feed class, including previously unseen ones."""
    predictions_df = _predict_feed(spark, folder, "class_name")
    return audit.detection_by_class(predictions_df, CONNECTIONS.read(spark, folder))


def _predict_feed(spark: SparkSession, folder: str, *kept: str) -> DataFrame:
    points_df = load_feed_points(spark, folder)
    trees = load_stored_trees(spark, folder)
    leaves_df = routing.assign_leaves(points_df, trees, ["message_id", *kept])
    return routing.explode_leaves(deduplicate_messages(leaves_df))


def stored_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored tree's leaves as decision rules, with record and error counts."""
    return audit.leaf_rules(
        load_history(spark, folder), load_stored_trees(spark, folder)
    )


def stored_tree_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored tree's error rate and accuracy, unpruned and pruned to each depth."""
    return audit.errors_by_depth(
        load_history(spark, folder), load_stored_trees(spark, folder)
    )


def stored_tree_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored tree's feature importances as the decrease in Gini impurity."""
    return audit.feature_importance(
        load_history(spark, folder), load_stored_trees(spark, folder)
    )
