"""Compute pairwise Pearson and Spearman correlations to detect redundant features."""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsieve.layout import N_FEATURES
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.operators.ordering import range_bucket_id, with_running_totals
from flowsieve.operators.points import explode_features
from flowsieve.regression.blocks import compute_moments
from flowsieve.workspace import create_local_dataframe, staged_table

COLUMNS = (
    "feature_a int, feature_b int, n_records bigint, pearson double, spearman double"
)

_FEATURE_VALUE_KEYS = ["feature", "feature_value"]


def correlate_features(
    points: DataFrame, key_col: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Return one `COLUMNS` row per feature pair. Correlations are null unless both features vary."""
    pairs = list(combinations(range(n_features), 2))
    value_moments = compute_moments(points)
    if value_moments is None:
        return create_local_dataframe(
            points.sparkSession, [(*pair, 0, None, None) for pair in pairs], COLUMNS
        )
    with staged_table(
        compute_average_ranks(points, key_col, n_features), "ranks"
    ) as ranks_df:
        matrices = value_moments.correlations, compute_moments(ranks_df).correlations
    rows = [
        (
            *pair,
            value_moments.count,
            *(None if math.isnan(m[pair]) else m[pair] for m in matrices),
        )
        for pair in pairs
    ]
    return create_local_dataframe(points.sparkSession, rows, COLUMNS)


def compute_average_ranks(
    points: DataFrame, key_col: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Replace each feature value with its exact rank, using the average rank for ties.

    Most values are 0, so zeros skip the join and are filled in with a precomputed rank per feature.
    """
    with staged_table(
        explode_features(points).groupBy(*_FEATURE_VALUE_KEYS).count(), "value-counts"
    ) as counts_df:
        bucketed_df = counts_df.withColumn(
            "range_no", range_bucket_id(counts_df, "feature_value")
        )
        ranks_df = with_running_totals(
            bucketed_df, ["feature"], "feature_value", ["count"]
        ).selectExpr(*_FEATURE_VALUE_KEYS, "running_count - (count - 1) / 2D AS rank")
        zero_rank_expr = "sum(count * (1 - signum(feature_value))) / 2 + 0.5D"
        zero_ranks = dict(
            counts_df.groupBy("feature").agg(expr(zero_rank_expr)).collect()
        )
        # Always keep feature 0 so that all-zero points are not dropped.
        values_df = explode_features(points, key_col).filter(
            "feature_value != 0 OR feature = 0"
        )
        ranked_df = skew_safe_join(values_df, ranks_df, _FEATURE_VALUE_KEYS)
    rank_exprs = ", ".join(
        f"coalesce(max(if(feature = {feature}, rank, NULL)), {zero_ranks.get(feature, 0.0)!r}D)"
        for feature in range(n_features)
    )
    return ranked_df.groupBy(key_col).agg(expr(f"array({rank_exprs}) AS features"))
