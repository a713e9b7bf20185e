"""Compute running totals and row numbers without sending a whole group to one task.

A window ordered over a whole group runs in a single task. Instead, rows are range-partitioned into
buckets of similar size. Each bucket is summed independently, then offset by the totals of the
preceding buckets. Boundaries are approximate, but they only distribute the work; results are exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from flowsieve.functions.numbers import constant_array, bisect_right
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import materialize

# Number of values sampled per range to estimate the range boundaries.
SAMPLES_PER_RANGE = 64


def rows_per_range(n_rows: int) -> int:
    """Return the target range size. Both range size and range count grow with sqrt(`n_rows`).

    This keeps tasks and the boundary list small: 10^12 rows give 62,500 ranges of 16 million.
    """
    return 16 * max(math.isqrt(n_rows), 1)


def range_bucket_id(df: DataFrame, column: str) -> Column:
    """Return an expression assigning ascending ids to approximate quantile buckets of `column`.

    Equal values share a bucket, so aggregate them into one row before shuffling by bucket id.
    """
    n_rows = df.count()
    n_ranges = math.ceil(n_rows / rows_per_range(n_rows))
    if n_ranges <= 1:
        return lit(0)
    sample_df = df.select(column).sample(SAMPLES_PER_RANGE * n_ranges / n_rows, seed=0)
    probs = constant_array((i / n_ranges for i in range(1, n_ranges)), "double")
    [(quantiles,)] = sample_df.select(
        percentile_approx(column, probs, 4 * n_ranges)
    ).collect()
    boundaries = sorted(set(quantiles or ()))
    return bisect_right(
        constant_array(boundaries, "double"), col(column), len(boundaries)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    count_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add `running_<count>`, including the current row, and `total_<count>` per group of `keys`.

    `df` must have one row per `keys` and `order_column`, and a `range_no` from `range_bucket_id`.
    """
    direction = "DESC" if descending else "ASC"
    range_keys = [*keys, "range_no"]
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucket_window = (
        f"{partition_by} ORDER BY range_no {direction} ROWS UNBOUNDED PRECEDING"
    )
    row_window = f"{partition_by}, range_no ORDER BY {order_column} {direction} ROWS UNBOUNDED PRECEDING"
    offsets_df = (
        df.groupBy(*range_keys)
        .agg(*[expr(f"sum({c}) AS {c}") for c in count_columns])
        .selectExpr(
            *range_keys,
            *[
                f"sum({c}) OVER ({bucket_window}) - {c} AS before_{c}"
                for c in count_columns
            ],
            *[f"sum({c}) OVER ({partition_by}) AS total_{c}" for c in count_columns],
        )
    )
    return (
        df.selectExpr(
            "*", *[f"sum({c}) OVER ({row_window}) AS within_{c}" for c in count_columns]
        )
        .join(offsets_df, range_keys)
        .selectExpr(
            *df.drop("range_no").columns,
            *[f"before_{c} + within_{c} AS running_{c}" for c in count_columns],
            *[f"total_{c}" for c in count_columns],
        )
    )


def close_id_gaps(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str] = (),
    folder: StoragePath | None = None,
) -> DataFrame:
    """Renumber a materialized `monotonically_increasing_id` consecutively from 0, without a sort.

    The `chunk` column, which is dropped, identifies a block of consecutive ids such as a partition
    or file split. Chunks are ordered by `order_by`, then by `chunk`. A single task sums their
    sizes, which is safe because one row per chunk is less than Spark already holds to schedule
    them. The offset table is materialized by `skew_safe_join`.
    """
    chunks_df = df.groupBy(*order_by, "chunk").agg(
        F.min(id_column).alias("first_id"), count("*").alias("n_rows")
    )
    n_preceding = F.sum("n_rows").over(Window.orderBy(*order_by, "chunk")) - col(
        "n_rows"
    )
    offsets_df = chunks_df.select(
        "chunk", (n_preceding - col("first_id")).alias("id_shift")
    )
    return (
        skew_safe_join(df, offsets_df, ["chunk"], folder=folder)
        .withColumn(id_column, col(id_column) + col("id_shift"))
        .select(*df.drop("chunk").columns)
    )


def number_rows(df: DataFrame, order_by: Sequence[Column], id_column: str) -> DataFrame:
    """Add a zero-based row number as `id_column`. `order_by` must define a total order."""
    sorted_df = df.orderBy(*order_by).select(
        "*",
        monotonically_increasing_id().alias(id_column),
        spark_partition_id().alias("chunk"),
    )
    return close_id_gaps(materialize(sorted_df, "sorted-rows"), id_column)
