"""Train a multiclass decision tree and evaluate its overall and per-class holdout accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from flowsieve.layout import TEST, TRAIN
from flowsieve.operators.indexing import apply_class_index, build_class_index
from flowsieve.trees.fitting import fit_tree
from flowsieve.trees.routing import classify
from flowsieve.workspace import materialize


def compute_accuracy_by_class(df: DataFrame, key_col: str) -> DataFrame:
    """Fit a tree on rows whose `side` is 'train' and count records and test predictions per class.

    MLlib's split search needs about 10 kB per class in each task.
    """
    train_df = df.filter(col("side") == TRAIN)
    class_index = build_class_index(train_df)
    tree = fit_tree(
        apply_class_index(train_df, class_index),
        key_col,
        "connection_type",
        class_index.count(),
    )

    leaf_class_counts_df = materialize(
        classify(df, tree, ["class_name", "side"])
        .groupBy("leaf_no", "class_name")
        .agg(
            *[
                count_if(col("side") == split).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ]
        ),
        "leaf-classes",
    )
    majority_vote = expr("min(struct(-train_rows, class_name, test_rows)) AS vote")
    leaf_predictions_df = materialize(
        leaf_class_counts_df.groupBy("leaf_no")
        .agg(majority_vote, F.sum("test_rows").alias("test_predicted"))
        .selectExpr(
            "vote.class_name", "test_predicted", "vote.test_rows AS test_correct"
        ),
        "leaf-votes",
    )
    accuracy = leaf_predictions_df.selectExpr(
        "try_divide(sum(test_correct), sum(test_predicted))"
    ).scalar()
    count_cols = ("train_rows", "test_rows", "test_predicted", "test_correct")
    return (
        leaf_class_counts_df.unionByName(leaf_predictions_df, allowMissingColumns=True)
        .groupBy("class_name")
        .agg(*[zeroifnull(F.sum(column)).alias(column) for column in count_cols])
        .select(
            "class_name",
            expr("train_rows + test_rows AS n_records"),
            *count_cols,
            accuracy.alias("accuracy"),
        )
    )
