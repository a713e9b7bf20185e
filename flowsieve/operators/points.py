"""Build and transform points: rows whose `features` array holds 41 finite numbers.

Typed records, feed messages and parsed lines are all converted to points, so they share the same
selection, fitting and scoring code. A labelled point also has a `label` of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from flowsieve.functions.labels import anomaly_label
from flowsieve.functions.numbers import all_finite, is_finite
from flowsieve.layout import ALL_FEATURES, FEATURE_COLUMNS, N_FEATURES


def assemble_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Replace the feature columns with a single `features` array, without validating values."""
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"array({columns_sql}) AS features"
    )


def records_to_points(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Convert typed records to points, keeping only those whose features are all finite."""
    return assemble_features(df.filter(is_finite(*columns)), columns)


def messages_to_points(feed_df: DataFrame) -> DataFrame:
    """Return the feed messages with exactly 41 finite features, including duplicates."""
    return feed_df.filter((size("features") == N_FEATURES) & all_finite("features"))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null class and add their `label`."""
    return df.filter(col("class_name").isNotNull()).withColumn("label", anomaly_label())


def filter_by_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one side of a train/test split."""
    return df.filter(col("side") == side)


def feature_select_exprs(
    features: Sequence[int] = ALL_FEATURES, prefix: str = "c"
) -> list[str]:
    """Return select expressions that extract the given features into columns numbered from 0."""
    return [
        f"get(features, {feature}) AS {prefix}{i}" for i, feature in enumerate(features)
    ]


def explode_features(points_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `features` into `feature` and `feature_value` rows, keeping `passthrough_columns`."""
    return points_df.selectExpr(
        *passthrough_columns, "posexplode(features) AS (feature, feature_value)"
    )
