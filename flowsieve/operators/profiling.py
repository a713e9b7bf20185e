"""Profile the feature columns of typed records and scale them to unit variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, try_divide, when

from flowsieve.functions.numbers import finite_sql, is_finite
from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.operators.points import explode_features, assemble_features
from flowsieve.workspace import create_local_dataframe

# Above this cardinality, a feature should be binned rather than tested value by value.
MAX_CATEGORIES = 10_000

# 2^14 registers per HyperLogLog sketch: a standard error of 0.8% in 8 kB.
_SKETCH_BITS = 14

# Rescale magnitudes above 2^300 or below 2^-300 before squaring, to avoid overflow and underflow.
_PLAIN_LIMIT = 2.0**300
_HUGE_UNIT = 2.0**662
_TINY_UNIT = 2.0**-687


def profile_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute null, non-finite, finite and distinct counts, range, mean and stddev per feature.

    A single scan counts each distinct value. Values with the same frequency have equal weight, so
    Spark's numerically stable variance applies within each such group. The few groups are then
    merged.
    """
    value_counts_df = (
        explode_features(assemble_features(df, columns))
        .groupBy("feature", "feature_value")
        .agg(count("*").alias("repeats"))
    )
    # A zero-count null placeholder gives each feature a row even when the input is empty.
    placeholder_df = create_local_dataframe(
        df.sparkSession,
        [(feature, None, 0) for feature in range(len(columns))],
        "feature int, feature_value double, repeats bigint",
    )
    moments_df = (
        value_counts_df.unionByName(placeholder_df)
        .withColumn("finite", when(is_finite("feature_value"), col("feature_value")))
        .withColumn("unit", _scale_factor("finite"))
        .groupBy("feature", "repeats", "unit")
        .agg(
            expr("repeats * count_if(feature_value IS NULL) AS n_null"),
            expr("repeats * (count(feature_value) - count(finite)) AS n_non_finite"),
            expr("repeats * count(finite) AS n_finite"),
            count("finite").alias("n_distinct"),
            *_scaled_moment_aggs("finite"),
        )
    )
    return _merge_scaled_moments(
        moments_df, ("n_null", "n_non_finite", "n_finite", "n_distinct")
    )


def _scale_factor(column: str) -> Column:
    magnitude = F.abs(column)
    return (
        when(magnitude > _PLAIN_LIMIT, _HUGE_UNIT)
        .when(magnitude > 1 / _PLAIN_LIMIT, 1.0)
        .otherwise(_TINY_UNIT)
    )


def _scaled_moment_aggs(column: str) -> list[Column]:
    """Return partial aggregates for `_merge_scaled_moments`, over rows with the same `unit`."""
    scaled = col(column) / col("unit")
    return [
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        avg(scaled).alias("tier_mean"),
        stddev_pop(scaled).alias("tier_sd"),
    ]


def _merge_scaled_moments(
    moments_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Sum `count_columns` per feature and merge the range, mean and stddev of its finite values."""
    feature_window = Window.partitionBy("feature")
    scale_ratio = col("unit") / F.max("unit").over(feature_window)
    weighted_sum = F.sum(col("n_finite") * col("tier_mean")).over(feature_window)
    sum_squares = "sum(n_finite * (pow(tier_sd, 2) + pow(tier_mean - mean, 2)))"
    variance = (
        f"try_divide(if(min(low) = max(high), 0, {sum_squares}), sum(n_finite) - 1)"
    )
    return (
        moments_df.withColumns(
            {name: col(name) * scale_ratio for name in ("tier_mean", "tier_sd")}
        )
        .withColumn(
            "mean", try_divide(weighted_sum, F.sum("n_finite").over(feature_window))
        )
        .groupBy("feature")
        .agg(
            *[F.sum(column).alias(column) for column in count_columns],
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            expr("max(mean) * max(unit) AS mean_value"),
            expr(f"sqrt({variance}) * max(unit) AS sd_value"),
        )
    )


def estimate_distinct_values(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Estimate the number of distinct finite values per feature. Only sketches are shuffled.

    Most values are 0, so zeros bypass the sketch and their count is derived by subtraction.
    """
    # An all-null placeholder gives each feature a row even when the input is empty.
    placeholder_df = create_local_dataframe(
        df.sparkSession, [([None] * len(columns),)], "features array<double>"
    )
    points_df = assemble_features(df, columns).select("features").union(placeholder_df)
    hash_sql = (
        f"if({finite_sql('feature_value')}, xxhash64(feature_value), NULL) AS hashed"
    )
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(hashed, {_SKETCH_BITS}))"
    n_zeros_sql = f"({points_df.count()}L - count(*))"
    return (
        explode_features(points_df)
        .filter("feature_value IS DISTINCT FROM 0")
        .selectExpr("feature", hash_sql)
        .groupBy("feature")
        .agg(
            expr(f"count(hashed) + {n_zeros_sql} AS n_finite"),
            expr(f"{estimate_sql} + least({n_zeros_sql}, 1) AS distinct_estimate"),
        )
        .selectExpr("*", f"distinct_estimate > {MAX_CATEGORIES} AS too_many")
    )


def standardize(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Divide each of the finite `columns` by its sample standard deviation, without centring.

    A constant column becomes 0.
    """
    values_df = explode_features(assemble_features(df, columns))
    grouped = values_df.withColumn("unit", _scale_factor("feature_value")).groupBy(
        "feature", "unit"
    )
    moments_df = grouped.agg(
        count("*").alias("n_finite"), *_scaled_moment_aggs("feature_value")
    )
    stddev_df = _merge_scaled_moments(moments_df, ()).select("feature", "sd_value")
    scaled_exprs = {
        columns[feature]: (
            f"{columns[feature]} / double('{stddev!r}')" if stddev else "0D"
        )
        for feature, stddev in stddev_df.collect()
    }
    return df.selectExpr(
        *[f"{scaled_exprs.get(name, name)} AS {name}" for name in df.columns]
    )
