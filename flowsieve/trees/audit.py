"""Evaluate decision trees on labelled points by node, rule, depth and feature.

A single scan counts the points per leaf. All internal node metrics are derived from those counts,
because a node's number encodes its ancestors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, try_divide

from flowsieve.functions.statistics import weighted_gini_impurity
from flowsieve.layout import TEST, TRAIN
from flowsieve.trees.model import Tree, build_node_table
from flowsieve.trees.routing import classify_all

MAX_DEPTH = 10

_LABEL_CONDITIONS = {"positives": "label = 1", "negatives": "label = 0"}


def node_counts(
    points: DataFrame,
    trees: Mapping[int, Tree],
    conditions: Mapping[str, str] = _LABEL_CONDITIONS,
) -> DataFrame:
    """Return the node table with per-node counts of points matching each named SQL condition."""
    count_cols = list(conditions)
    flagged_df = points.withColumns(
        {name: expr(sql) for name, sql in conditions.items()}
    )
    path_expr = "transform(sequence(0, length(bin(leaf_no)) - 1), up -> shiftright(leaf_no, up))"
    counts_df = (
        classify_all(flagged_df, trees, count_cols)
        .groupBy("tree_id", "leaf_no")
        .agg(*[count_if(name).alias(name) for name in count_cols])
        .selectExpr("tree_id", f"explode({path_expr}) AS node_no", *count_cols)
        .groupBy("tree_id", "node_no")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    nodes_df = build_node_table(points.sparkSession, trees)
    return nodes_df.join(counts_df, ["tree_id", "node_no"], "left").fillna(
        0, count_cols
    )


def _misclassified_count() -> Column:
    return expr("if(prediction = 1, negatives, positives)")


def _leaves_by_depth(nodes_df: DataFrame, depth_limits: Sequence[int]) -> DataFrame:
    """Return, for each `max_depth`, the leaves of the tree when pruned to that depth."""
    exploded_df = nodes_df.withColumn("max_depth", explode(lit(list(depth_limits))))
    return exploded_df.filter(
        "depth = max_depth OR (feature IS NULL AND depth < max_depth)"
    )


def leaf_rules(points: DataFrame, trees: Mapping[int, Tree]) -> DataFrame:
    """Return each leaf as a readable decision rule with its total and misclassified counts."""
    leaves_df = node_counts(points, trees).filter(col("feature").isNull())
    return leaves_df.select(
        "tree_id",
        col("node_no").alias("leaf_no"),
        "prediction",
        "rule_text",
        expr("positives + negatives AS n_records"),
        _misclassified_count().alias("n_wrong"),
    )


def errors_by_depth(
    points: DataFrame, trees: Mapping[int, Tree], max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute error and accuracy per tree and pruning depth, using the stored node predictions."""
    return (
        _leaves_by_depth(node_counts(points, trees), range(max_depth + 1))
        .groupBy("tree_id", "max_depth")
        .agg(
            expr("sum(positives + negatives) AS n_records"),
            F.sum(_misclassified_count()).alias("n_wrong"),
        )
        .withColumn("error", try_divide("n_wrong", "n_records"))
        .withColumn("accuracy", 1 - col("error"))
    )


def feature_importance(points: DataFrame, trees: Mapping[int, Tree]) -> DataFrame:
    """Compute the Gini impurity decrease per tree and split feature, normalized by point count."""
    weighted_impurity = weighted_gini_impurity(col("positives"), col("negatives"))
    # Add each node's weighted impurity to its own split's gain and subtract it from its parent's.
    gain_terms_expr = (
        "stack(2, node_no, feature, mass, node_no DIV 2, int(NULL), -mass)"
    )
    gains_df = (
        node_counts(points, trees)
        .withColumn("mass", weighted_impurity)
        .selectExpr(
            "*", "max(positives + negatives) OVER (PARTITION BY tree_id) AS n_points"
        )
        .selectExpr(
            "tree_id", "n_points", f"{gain_terms_expr} AS (split_no, tested, gain)"
        )
        .groupBy("tree_id", "split_no")
        .agg(
            expr("max(tested) AS feature"),
            expr("try_divide(sum(gain), max(n_points)) AS gain"),
        )
    )
    return (
        gains_df.filter(col("feature").isNotNull())
        .groupBy("tree_id", "feature")
        .agg(
            expr("int(count(*)) AS n_splits"),
            expr("round(zeroifnull(sum(gain)), 9) AS gini_decrease"),
        )
    )


def detection_by_class(predictions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the fraction of messages predicted as anomalies per tree and `class_name`.

    `is_new` marks classes that do not appear in `history_df`.
    """
    known_classes_df = history_df.selectExpr(
        "class_name", "true AS is_known"
    ).distinct()
    return (
        predictions_df.filter("class_name IS NOT NULL")
        .groupBy("tree_id", "class_name")
        .agg(
            expr("count(*) AS n_messages"),
            expr("count_if(prediction = 1) AS n_flagged"),
        )
        .join(known_classes_df, "class_name", "left")
        .selectExpr(
            "tree_id",
            "class_name",
            "is_known IS NULL AS is_new",
            "n_messages",
            "n_flagged",
            "n_flagged / n_messages AS flagged_share",
        )
    )


def fitted_nodes(points: DataFrame, tree: Tree) -> DataFrame:
    """Return a tree's nodes with their point counts and majority-class predictions."""
    return node_counts(points, {0: tree}).selectExpr(
        "node_no",
        "depth",
        "feature",
        "threshold",
        "positives + negatives AS n_records",
        "positives AS n_anomalies",
        "int(positives > negatives) AS prediction",
    )


def depth_sweep(points: DataFrame, tree: Tree, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Compute train and test error per depth limit for a tree fitted on the training split.

    Trees are grown greedily from the root, so pruning to a depth is equivalent to training with
    that limit. A single fit therefore covers all depths.
    """
    conditions = {
        f"{side}_{label}": f"side = '{side}' AND label = {label}"
        for side in (TRAIN, TEST)
        for label in (0, 1)
    }
    return (
        _leaves_by_depth(
            node_counts(points, {0: tree}, conditions), range(1, max_depth + 1)
        )
        .groupBy("max_depth")
        .agg(
            expr("sum(train_0 + train_1) AS train_rows"),
            expr("sum(test_0 + test_1) AS test_rows"),
            expr("int(count(*)) AS n_leaves"),
            expr("sum(least(train_0, train_1)) AS train_wrong"),
            expr("sum(if(train_1 > train_0, test_0, test_1)) AS test_wrong"),
        )
        .selectExpr(
            "max_depth",
            "train_rows + test_rows AS total_records",
            "train_rows",
            "test_rows",
            "n_leaves",
            "try_divide(train_wrong, train_rows) AS train_error",
            "try_divide(test_wrong, test_rows) AS test_error",
        )
    )
