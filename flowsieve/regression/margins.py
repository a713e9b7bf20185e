"""Rank points by the margins of stored models, and test whether two models' AUCs differ.

Rows are counted per distinct margin, ranked using range buckets, and the ranks are joined back to
the points. This avoids sending a whole model or a frequent margin through a single task. The AUC
test needs no per-point rows, and relies on `placements` to avoid the same skew.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from flowsieve.functions.numbers import constant_array
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.operators.ordering import range_bucket_id, with_running_totals
from flowsieve.regression.model import LogisticModel
from flowsieve.regression.placements import placement_moments
from flowsieve.regression.scoring import margin
from flowsieve.workspace import materialize, create_local_dataframe, staged_table

# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

_MODEL_KEYS = ("model_id",)
_MODEL_PAIR_KEYS = ["model_a", "model_b"]


def rank_by_margin(margins_df: DataFrame) -> DataFrame:
    """Add `place`: the rank by descending `margin` per `model_id`, with ties as in SQL `RANK`."""
    staged_df = materialize(margins_df, "margins")
    with staged_table(
        staged_df.groupBy(*_MODEL_KEYS, "margin").count(), "margin-counts"
    ) as counts_df:
        bucketed_df = counts_df.withColumn(
            "range_no", range_bucket_id(counts_df, "margin")
        )
        totals_df = with_running_totals(
            bucketed_df, _MODEL_KEYS, "margin", ["count"], descending=True
        )
        ranks_df = totals_df.selectExpr(
            *_MODEL_KEYS, "margin", "running_count - count + 1 AS place"
        )
        return skew_safe_join(staged_df, ranks_df, [*_MODEL_KEYS, "margin"]).select(
            *staged_df.columns, "place"
        )


def compare_aucs(points: DataFrame, models: Mapping[int, LogisticModel]) -> DataFrame:
    """Run DeLong's test for each pair of models on the same labelled points.

    Returns the label counts, both AUCs, the `std_error` of their difference and whether it is
    `significant`. The AUCs require at least one point per class; the last two columns require two.
    """
    model_ids = sorted(models)
    margins_col = array(*[margin(models[model_id]) for model_id in model_ids]).cast(
        "array<double>"
    )
    pairs = [
        dict(zip(_MODEL_PAIR_KEYS, pair, strict=True))
        for pair in combinations(model_ids, 2)
    ]
    pair_schema = "model_a bigint, model_b bigint"
    pair_cols = [
        constant_array(model_ids, "bigint")[col(side)].alias(f"model_{side}")
        for side in "ab"
    ]
    with (
        staged_table(
            points.select("label", margins_col.alias("margins")), "margins"
        ) as scored_df,
        placement_moments(scored_df, len(model_ids)) as moments_df,
    ):
        pair_stats_df = moments_df.groupBy(*pair_cols).agg(
            expr("max(n) FILTER (WHERE label = 1) AS positives"),
            expr("max(n) FILTER (WHERE label = 0) AS negatives"),
            *[
                expr(f"max(mean_{side}) FILTER (WHERE label = 1) AS auc_{side}")
                for side in "ab"
            ],
            *[
                expr(f"max(variance) FILTER (WHERE label = {label}) AS v{label}")
                for label in (0, 1)
            ],
        )
        staged_stats_df = materialize(pair_stats_df, "model-pairs")
    variance_expr = "try_divide(v1, positives) + try_divide(v0, negatives)"
    return (
        create_local_dataframe(points.sparkSession, pairs, pair_schema)
        .join(staged_stats_df, _MODEL_PAIR_KEYS, "left")
        .fillna(0, ["positives", "negatives"])
        .selectExpr("* EXCEPT (v0, v1)", f"sqrt({variance_expr}) AS std_error")
        .selectExpr(
            "*", f"abs(auc_a - auc_b) > {CRITICAL_Z}D * std_error AS significant"
        )
    )
