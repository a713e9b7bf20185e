"""Test that plans match their reference SQL queries on typical and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowsieve.plans import (
    evaluation,
    evaluation_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    regression,
    regression_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
    trees,
    trees_sql,
)
from tests.brute_force import assert_same_rows, run_sql

SQL_BY_PLAN = {
    intake.csv_typed_scan: intake_sql.CSV_TYPED_SCAN,
    intake.parse_lines: intake_sql.PARSE_LINES,
    intake.quarantine_lines: intake_sql.QUARANTINE_LINES,
    intake.file_validation_report: intake_sql.FILE_VALIDATION_REPORT,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.label_index: preparation_sql.LABEL_INDEX,
    preparation.indexed_points: preparation_sql.INDEXED_POINTS,
    preparation.label_index_on_feed: preparation_sql.LABEL_INDEX_ON_FEED,
    preparation.class_balance: preparation_sql.CLASS_BALANCE,
    preparation.standardized_features: preparation_sql.STANDARDIZED_FEATURES,
    selection.chi2_contingency: selection_sql.CHI2_CONTINGENCY,
    selection.chi2_statistics: selection_sql.CHI2_STATISTICS,
    selection.chi2_binned_statistics: selection_sql.CHI2_BINNED_STATISTICS,
    selection.feature_drift: selection_sql.FEATURE_DRIFT,
    selection.gini_best_splits: selection_sql.GINI_BEST_SPLITS,
    trees.stored_tree_predictions: trees_sql.STORED_TREE_PREDICTIONS,
    trees.stored_tree_detection_by_class: trees_sql.STORED_TREE_DETECTION_BY_CLASS,
    trees.stored_tree_rules: trees_sql.STORED_TREE_RULES,
    trees.stored_tree_errors: trees_sql.STORED_TREE_ERRORS,
    trees.stored_tree_feature_importance: trees_sql.STORED_TREE_FEATURE_IMPORTANCE,
    regression.stored_logistic_scores: regression_sql.STORED_LOGISTIC_SCORES,
    regression.stored_logistic_quality: regression_sql.STORED_LOGISTIC_QUALITY,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.auc_exact: evaluation_sql.AUC_EXACT,
    evaluation.f_measure_curve: evaluation_sql.F_MEASURE_CURVE,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.threshold_predictions: evaluation_sql.THRESHOLD_PREDICTIONS,
    evaluation.confusion_and_error: evaluation_sql.CONFUSION_AND_ERROR,
    evaluation.alarm_budget_thresholds: evaluation_sql.ALARM_BUDGET_THRESHOLDS,
    evaluation.run_result_table: evaluation_sql.RUN_RESULT_TABLE,
    evaluation.run_spread: evaluation_sql.RUN_SPREAD,
    evaluation.errors_by_sensor: evaluation_sql.ERRORS_BY_SENSOR,
    evaluation.worst_mistakes: evaluation_sql.WORST_MISTAKES,
    streams.stream_line_ingest: streams_sql.STREAM_LINE_INGEST,
    streams.stream_logistic_alerts: streams_sql.STREAM_LOGISTIC_ALERTS,
    streams.stream_tree_confusion: streams_sql.STREAM_TREE_CONFUSION,
    streams.stream_hourly_class_balance: streams_sql.STREAM_HOURLY_CLASS_BALANCE,
    streams.stream_chi2_statistics: streams_sql.STREAM_CHI2_STATISTICS,
    streams.stream_running_auc: streams_sql.STREAM_RUNNING_AUC,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, small, awkward, one_label, no_traffic, plan):
    def assert_matches_sql(folder: str) -> None:
        assert_same_rows(plan(spark, folder), run_sql(folder, SQL_BY_PLAN[plan]))

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, [small, awkward, one_label, no_traffic]))


@pytest.mark.parametrize(
    "plan",
    [
        trees.stored_tree_predictions,
        trees.stored_tree_errors,
        regression.stored_logistic_scores,
        regression.stored_logistic_quality,
        regression.feed_margin_ranking,
        regression.paired_auc_test,
        streams.stream_logistic_alerts,
        streams.stream_tree_confusion,
    ],
)
def test_plan_returns_no_rows_without_stored_models(spark, no_models, plan):
    assert plan(spark, no_models).collect() == []
