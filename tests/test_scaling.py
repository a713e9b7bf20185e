"""Scalability tests: query plan shapes, data skew and recovery from cache loss."""

import re
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, desc, expr, rand, spark_partition_id

from flowsieve.layout import ALL_FEATURES, N_FEATURES
from flowsieve.operators import curves, lookup, ordering
from flowsieve.operators.redelivery import drop_recent_duplicates
from flowsieve.plans import (
    evaluation,
    inputs,
    intake,
    preparation,
    regression,
    selection,
    trees,
)
from flowsieve.regression.blocks import cache_point_blocks
from flowsieve.regression.fitting import FitRequest, fit_models
from flowsieve.regression.model import TUNED_SETTINGS, LogisticModel
from flowsieve.regression.scoring import classify_all, predict_margin_array
from flowsieve.session import HUGE_METHOD_LIMIT
from flowsieve.sources.tables import collect_model_rows
from flowsieve.workspace import (
    get_shared_folder,
    limit_arrow_batch_size,
    temporary_tables,
)
from tests import brute_force
from tests.brute_force import assert_same_rows, collect_sorted_by_key
from tests.settings import spark_settings

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

WIDE_SCANS = [
    intake.csv_typed_scan,
    intake.parse_lines,
    intake.file_validation_report,
    preparation.feature_profile,
    preparation.indexed_points,
    preparation.standardized_features,
    selection.chi2_statistics,
    selection.selected_features_on_feed,
    trees.stored_tree_predictions,
    trees.stored_tree_errors,
    regression.stored_logistic_scores,
    regression.stored_logistic_quality,
]


@pytest.fixture
def explain(spark, capsys):
    """Return a function that renders a query plan, with AQE off to plan every stage up front."""

    def get_query_plan(df, mode="simple") -> str:
        with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_query_plan


def get_max_method_size(codegen: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)))


@pytest.fixture(scope="module")
def skewed_scores(spark):
    """Return scores where a third are tied, a third are nearly tied and one run has most rows."""
    return spark.range(0, 150_000, 1, 5).selectExpr(
        "if(id % 10 = 0, 2, 1) AS run_id",
        "int(pmod(hash(id), 7) < 3) AS label",
        "CASE id % 3 WHEN 0 THEN 0.25D WHEN 1 THEN 0.5D + id * 1e-15 ELSE id / 150000 END AS score",
    )


@pytest.mark.parametrize("plan", WIDE_SCANS)
def test_wide_scans_use_whole_stage_codegen(spark, tiny, explain, plan):
    result_df = plan(spark, tiny)
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin", explain(result_df)
    )
    assert get_max_method_size(explain(result_df, "codegen")) <= HUGE_METHOD_LIMIT


@pytest.mark.parametrize("apply", [classify_all, predict_margin_array])
def test_multi_model_feed_scoring_uses_whole_stage_codegen(spark, tiny, explain, apply):
    models = {
        n: LogisticModel(n / 10, ALL_FEATURES, (0.1,) * N_FEATURES) for n in range(20)
    }
    scored_df = apply(inputs.load_feed_points(spark, tiny), models, ["message_id"])
    assert get_max_method_size(explain(scored_df, "codegen")) <= HUGE_METHOD_LIMIT


def test_parse_lines_splits_each_line_once(spark, tiny, explain):
    assert explain(intake.parse_lines(spark, tiny)).count("split(") == 1


def test_prediction_filter_does_not_duplicate_tree_expression(spark, tiny, explain):
    predictions_df = trees.stored_tree_predictions(spark, tiny)
    assert len(explain(predictions_df.where("prediction = 1"))) < 1.2 * len(
        explain(predictions_df)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny, explain):
    assert "struct<class_name:string>" in explain(
        preparation.class_balance(spark, tiny)
    )
    plan = explain(evaluation.errors_by_sensor(spark, tiny), "formatted")
    assert (
        "EqualTo(side,test)" in plan
        and "struct<record_id:bigint,sensor_id:bigint>" in plan
    )


def test_running_total_branches_share_one_scan(spark, tiny, explain):
    assert explain(evaluation.f_measure_curve(spark, tiny)).count("FileScan") == 1


@pytest.mark.parametrize(
    "plan", [trees.stored_tree_predictions, trees.stored_tree_detection_by_class]
)
def test_deduplication_does_not_shuffle_features(spark, tiny, explain, plan):
    shuffle_inputs = re.findall(
        r"\) Exchange\n(Input.*)", explain(plan(spark, tiny), "formatted")
    )
    assert shuffle_inputs and "features" not in "".join(shuffle_inputs)
    assert "first(features" not in explain(plan(spark, tiny))


def test_bin_edges_use_one_scan_and_one_shuffle(spark, tiny, explain):
    plan = explain(selection.feature_bin_edges(spark, tiny))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "connections" in plan
    )


def test_worst_mistakes_applies_group_limit_before_first_shuffle(spark, tiny, explain):
    pre_shuffle_plan = explain(evaluation.worst_mistakes(spark, tiny)).rpartition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "plan",
    [
        evaluation.auc_exact,
        evaluation.best_threshold,
        evaluation.confusion_and_error,
        evaluation.alarm_budget_thresholds,
        evaluation.run_spread,
    ],
)
def test_summaries_scan_score_log_once(spark, tiny, monkeypatch, plan):
    scores_df = inputs.logged_scores(spark, tiny)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = scores_df.mapInArrow(count_rows, scores_df.schema)
    monkeypatch.setattr(evaluation, "logged_scores", lambda *_: instrumented_df)
    plan(spark, tiny).collect()
    assert rows_read.value == scores_df.count()


def test_small_results_and_temporary_tables_leave_no_temp_files(spark, tiny):
    initial_names = set(get_shared_folder(spark).names())
    assert selection.gini_best_splits(spark, tiny).count() > 30
    with temporary_tables(spark):
        assert selection.chi2_contingency(spark, tiny).count() > 1000
    assert set(get_shared_folder(spark).names()) == initial_names


def test_range_buckets_balance_distinct_scores(skewed_scores):
    distinct_df = skewed_scores.select("score").distinct()
    sizes = (
        distinct_df.groupBy(ordering.range_bucket_id(skewed_scores, "score"))
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < distinct_df.count() / 8


def test_curves_are_exact_across_range_buckets(skewed_scores):
    rows = skewed_scores.toArrow().to_pandas()
    actual = collect_sorted_by_key(
        curves.threshold_counts(skewed_scores, ["run_id"]), "run_id", "threshold"
    )
    positives = rows.groupby(["run_id", "score"]).label.sum()
    np.testing.assert_array_equal(
        actual.tp, positives[::-1].groupby("run_id").cumsum()[::-1]
    )
    for run in curves.area_under_roc(skewed_scores, ["run_id"]).collect():
        run_rows = rows[rows.run_id == run.run_id]
        assert run.auc == pytest.approx(
            brute_force.auc(run_rows.score, run_rows.label), rel=1e-12
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_rows_are_numbered_across_partitions(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = ordering.number_rows(spark.range(5000), [desc("id")], "number")
        assert sorted(map(tuple, numbered_df.collect())) == [
            (n, 4999 - n) for n in range(5000)
        ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_skew_safe_join_is_correct_and_balanced(
    spark, monkeypatch, max_broadcast_bytes, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    join_key_expr = (
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id % 5000 END AS key"
    )
    skewed_df = spark.range(0, 30_000, 1, 10).selectExpr("id", join_key_expr)
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS entry")
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup.skew_safe_join(skewed_df, lookup_df, ["key"], how)
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).toArrow())
    assert max(sizes) < sum(sizes) / 8


def test_collect_model_rows_raises_instead_of_truncating(spark):
    assert len(collect_model_rows(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError, match="may hold 5 rows"):
        collect_model_rows(spark.range(6), max_rows=5)


def test_redelivered_messages_are_deduplicated_within_task():
    batches = [pa.record_batch({"message_id": [7, 100 + n, 7, 7]}) for n in range(5)]
    deduplicated = pa.Table.from_batches(drop_recent_duplicates(iter(batches)))
    assert sorted(deduplicated["message_id"].to_pylist()) == [
        7,
        100,
        101,
        102,
        103,
        104,
    ]


def test_fit_is_unchanged_after_cache_is_cleared(spark, awkward):
    with cache_point_blocks(inputs.load_history(spark, awkward)) as blocks:
        expected = fit_models(blocks, [FitRequest(TUNED_SETTINGS)])
        spark.catalog.clearCache()
        assert fit_models(blocks, [FitRequest(TUNED_SETTINGS)]) == expected


def test_arrow_batch_size_is_bounded_for_large_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    features = array(*[rand(seed) for seed in ALL_FEATURES]).alias("features")
    points_df = spark.range(0, 80_000, 1, 1).select(
        expr("int(id % 2) AS label"), features
    )

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    with cache_point_blocks(points_df) as blocks:
        sizes = [
            size
            for (size,) in blocks._frame.mapInArrow(
                get_batch_sizes, "n_bytes bigint"
            ).collect()
        ]
    assert sum(sizes) > 24 * 2**20 and max(sizes) < 6 * 2**20


def test_arrow_batch_limit_is_reference_counted_and_respects_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with ExitStack() as stack:
        with limit_arrow_batch_size(session):
            stack.enter_context(limit_arrow_batch_size(session))
        assert session.conf.get(config_key, None) is not None
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "1000b")
    with limit_arrow_batch_size(session):
        assert session.conf.get(config_key) == "1000b"
    assert session.conf.get(config_key) == "1000b"
