"""Index classes from 0 by descending frequency, breaking ties by the byte order of their names.

Class names are free text with unbounded cardinality, so the index is a DataFrame, not a list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count,
    desc,
    lit,
    nullif,
    when,
)

from flowsieve.errors import UntrainableDataError
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.operators.ordering import number_rows


def _class_counts(df: DataFrame) -> DataFrame:
    labelled_df = df.filter(col("class_name").isNotNull())
    return labelled_df.groupBy("class_name").agg(count("*").alias("n_records"))


def _index_order() -> list[Column]:
    return [desc("n_records"), asc("class_name")]


def build_class_index(df: DataFrame) -> DataFrame:
    """Return one row per class with `class_name`, `n_records` and its index, `connection_type`."""
    index_df = number_rows(_class_counts(df), _index_order(), "connection_type")
    return index_df.withColumn("connection_type", col("connection_type").cast("int"))


def get_top_classes(df: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` of the most frequent class names, in index order."""
    top_classes_df = _class_counts(df).orderBy(*_index_order()).limit(limit)
    return [row.class_name for row in top_classes_df.collect()]


def get_top_two_classes(df: DataFrame) -> list[str]:
    """Return the classes with index 0 and 1, raising an error if there are fewer than two."""
    classes = get_top_classes(df, 2)
    if len(classes) < 2:
        raise UntrainableDataError(
            f"training needs two classes, but the data holds {classes}"
        )
    return classes


def encode_class(classes: Sequence[str]) -> Column:
    """Encode `class_name` as its index in `classes`, or null if it is not listed."""
    class_names = lit(list(classes)).cast("array<string>")
    return (nullif(array_position(class_names, col("class_name")), lit(0)) - 1).cast(
        "int"
    )


def filter_and_index_classes(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Filter to the given classes and add their index in `classes` as `connection_type`."""
    filtered_df = df.filter(col("class_name").isin(list(classes)))
    return filtered_df.withColumn("connection_type", encode_class(classes))


def apply_class_index(df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add `connection_type` from the index, and a `status`: known, unseen or unlabelled."""
    status = (
        when(col("class_name").isNull(), "unlabelled")
        .when(col("connection_type").isNull(), "unseen")
        .otherwise("known")
    )
    lookup_df = index_df.select("class_name", "connection_type")
    return skew_safe_join(df, lookup_df, ["class_name"], "left").withColumn(
        "status", status
    )
