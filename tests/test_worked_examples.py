"""Tests that run plans on a small synthetic dataset and check hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from math import nan, sqrt

import pytest

from flowsieve.plans import (
    evaluation,
    intake,
    preparation,
    regression,
    selection,
    trees,
)
from tests import samples

ZEROS = [0.0] * 39

# (record_id, sensor_id, c0, c1, class_name). Rows 1-5 are valid for training; 2 and 3 tie on c0.
RECORDS = [
    (1, 10, 1.0, 0.0, "normal"),
    (2, 10, 2.0, -0.0, "normal"),
    (3, 20, 2.0, 0.0, "anomaly"),
    (4, None, 3.0, 1.0, "anomaly"),
    (5, 20, 7.0, 1.0, "Normal"),
    (6, 20, nan, 0.0, "normal"),
    (7, 10, None, 0.0, "anomaly"),
    (8, 10, 3.0, 0.0, None),
]
# c0 has the same distribution as in RECORDS; c1 has drifted substantially.
MESSAGES = [
    (1, [2.0, 5.0, *ZEROS], "normal"),
    (1, [2.0, 5.0, *ZEROS], "normal"),
    (2, [7.0, 5.0, *ZEROS], "probe"),
    (3, [1.0, 5.0, *ZEROS], "probe"),
    (4, [3.0, 5.0, *ZEROS], None),
    (5, [], "anomaly"),
    (6, [2.0, 5.0, *ZEROS], "normal"),
]
LINES = [
    (1, "a", samples.line([1, 2, *ZEROS], "normal")),
    (2, "a", samples.line([" +1 ", ".5", *ZEROS], "Normal")),
    (3, "a", ""),
    (4, "a", "1,normal"),
    (5, "b", samples.line(["NaN", 2, *ZEROS], "")),
    (6, "b", samples.line([1, 2, *ZEROS], "")),
]
NODES = [
    (1, 1, 0, 2.0, 1),
    (1, 2, None, None, 0),
    (1, 3, 1, 0.5, 1),
    (1, 6, None, None, 0),
    (1, 7, None, None, 1),
    (2, 1, None, None, 0),
]
# Run 1's best threshold is 0.4, where its false positive rate is exactly 0.1. Run 2 has no
# training split, and run 3 scores the negative above the positive.
SCORES = [
    *[(1, "train", None, *row) for row in [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4)]],
    *[
        (1, "train", None, *row)
        for row in [(0, 0.1)] * 9 + [(None, 0.5), (1, nan), (1, -1)]
    ],
    *[
        (1, "test", *row)
        for row in [(1, 0, 0.5), (2, 0, 0.2), (4, 1, 0.4), (None, 1, 0.95)]
    ],
    *[(1, "test", 3, 1, 0.4)] * 2,
    *[(2, "test", 1, 0, 0.7), (2, "test", 99, 1, 0.6)],
    *[(3, "train", 1, 0, 0.9), (3, "train", 3, 1, 0.2)],
]

# Maps each plan to a filter predicate and the expected rows (leading columns only).
EXPECTED = {
    intake.file_validation_report: (
        "true",
        [("a", 4, 2, 0, 0, 1, 1, 50), ("b", 2, 0, 1, 1, 0, 0, 100)],
    ),
    preparation.feature_profile: (
        "feature < 3",
        [
            (0, 1, 1, 6, 4, 1, 7, 3, sqrt(22 / 5)),
            (1, 0, 0, 8, 2, 0, 1, 0.25, sqrt(1.5 / 7)),
            (2, 0, 0, 8, 1, 0, 0, 0, 0),
        ],
    ),
    preparation.label_index: (
        "true",
        [("anomaly", 3, 0, 1), ("normal", 3, 1, 0), ("Normal", 1, 2, 1)],
    ),
    preparation.indexed_points: ("true", [(1, 1, 1), (2, 1, 2), (3, 0, 2), (4, 0, 3)]),
    preparation.label_index_on_feed: (
        "true",
        [
            *[(1, "known", 1), (5, "known", 0), (6, "known", 1)],
            *[(2, "unseen", None), (3, "unseen", None), (4, "unlabelled", None)],
        ],
    ),
    preparation.class_balance: ("true", [(0, 3, 300 / 7), (1, 4, 400 / 7)]),
    preparation.standardized_features: (
        "record_id > 4",
        [(5, 7 / sqrt(22 / 5), 1 / sqrt(4 / 15), 0), (8, 3 / sqrt(22 / 5), 0, 0)],
    ),
    selection.chi2_contingency: (
        "feature = 1",
        [(1, 0, 0, 2, 1.2), (1, 0, 1, 1, 1.8), (1, 1, 0, 0, 0.8), (1, 1, 1, 2, 1.2)],
    ),
    selection.chi2_binned_statistics: (
        "feature < 3",
        [(0, 4, 3, 35 / 12), (1, 2, 1, 20 / 9), (2, 1, 0, 0)],
    ),
    selection.feature_drift: (
        "feature < 3",
        [(0, 4, 0, 0), (1, 3, 10, 1), (2, 1, 0, 0)],
    ),
    selection.feature_bin_edges: (
        "feature = 0",
        [
            (0, n, 6, edge)
            for n, edge in enumerate([1] * 5 + [2] * 11 + [3] * 10 + [7] * 5, 1)
        ],
    ),
    selection.feature_correlations: (
        "feature_b < 3",
        [
            (0, 1, 6, 4 / sqrt(22 * 4 / 3), 10.5 / sqrt(16.5 * 12)),
            (0, 2, 6, None, None),
            (1, 2, 6, None, None),
        ],
    ),
    trees.stored_tree_rules: (
        "true",
        [
            (1, 2, 0, "c0 <= 2.000", 3, 1),
            (1, 6, 0, "c0 > 2.000 AND c1 <= 0.500", 0, 0),
            (1, 7, 1, "c0 > 2.000 AND c1 > 0.500", 2, 0),
            (2, 1, 0, "", 5, 3),
        ],
    ),
    trees.stored_tree_errors: (
        "tree_id = 1",
        [
            (1, 0, 5, 2, 0.4, 0.6),
            *[(1, depth, 5, 1, 0.2, 0.8) for depth in range(1, 11)],
        ],
    ),
    trees.stored_tree_feature_importance: (
        "true",
        [(1, 0, 1, 0.213333333), (1, 1, 1, 0)],
    ),
    trees.stored_tree_detection_by_class: (
        "true",
        [
            *[(1, "normal", False, 2, 0, 0), (1, "probe", True, 2, 1, 0.5)],
            *[(2, "normal", False, 2, 0, 0), (2, "probe", True, 2, 0, 0)],
        ],
    ),
    regression.stored_logistic_quality: (
        "true",
        [(1, 1, 5, 0.8, 11 / 12, 0.5, 6 / 7), (2, 0, 5, 0.4, 0.5, 0.5, 0.75)],
    ),
    regression.feed_margin_ranking: (
        "true",
        [
            *[(1, 2, 5, 1), (1, 4, 1, 2), (1, 1, 0, 3), (1, 6, 0, 3), (1, 3, -1, 5)],
            *[(2, message_id, 0, 1) for message_id in (1, 2, 3, 4, 6)],
        ],
    ),
    regression.paired_auc_test: (
        "true",
        [(1, 2, 3, 2, 11 / 12, 0.5, sqrt(1 / 72), True)],
    ),
    evaluation.confusion_and_error: (
        "run_id < 3",
        [
            (1, "train", "default", 0.5, 2, 1, 9, 1, 2 / 13, 11 / 13),
            (1, "train", "tuned", 0.4, 3, 1, 9, 0, 1 / 13, 12 / 13),
            (1, "test", "default", 0.5, 1, 1, 1, 3, 4 / 6, 2 / 6),
            (1, "test", "tuned", 0.4, 4, 1, 1, 0, 1 / 6, 5 / 6),
            *[
                (2, "test", threshold_type, 0.5, 1, 1, 0, 0, 0.5, 0.5)
                for threshold_type in ("default", "tuned")
            ],
        ],
    ),
    evaluation.alarm_budget_thresholds: (
        "budget > 0.01",
        [
            *[(1, "train", 0.05, 0.9, 0, 1 / 3), (1, "test", 0.05, 0.9, 0, 0.25)],
            *[(1, "train", 0.1, 0.4, 0.1, 1), (1, "test", 0.1, 0.4, 0.5, 1)],
            *[(3, "train", budget, None, 0, 0) for budget in (0.05, 0.1)],
        ],
    ),
    evaluation.run_spread: (
        "true",
        [
            ("train", "accuracy", 2, 11 / 26, 11 / 13 / sqrt(2), 0, 11 / 13),
            ("train", "auc", 2, 0.475, 0.95 / sqrt(2), 0, 0.95),
            ("test", "accuracy", 2, 5 / 12, 1 / 6 / sqrt(2), 1 / 3, 0.5),
            ("test", "auc", 2, 5 / 16, 5 / 8 / sqrt(2), 0, 5 / 8),
        ],
    ),
    evaluation.errors_by_sensor: (
        "true",
        [
            *[(1, 10, 2, 0, 1, 0.5), (1, 20, 2, 2, 0, 1), (1, None, 2, 1, 0, 0.5)],
            *[(2, 10, 1, 0, 1, 1), (2, None, 1, 0, 0, 0)],
        ],
    ),
    evaluation.worst_mistakes: (
        "true",
        [(1, 0, 1, 1, 0.5), (1, 1, 1, 3, 0.4), (1, 1, 2, 4, 0.4), (2, 0, 1, 1, 0.7)],
    ),
}


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    """Run the plans concurrently and map each one to a future holding its collected rows."""
    folder = samples.write_tables(
        tmp_path_factory.mktemp("worked"),
        connections=[
            samples.make_record(
                record_id, [c0, c1, *ZEROS], class_name, sensor_id=sensor_id
            )
            for record_id, sensor_id, c0, c1, class_name in RECORDS
        ],
        connection_feed=rows_to_dicts("message_id features class_name", MESSAGES),
        connection_lines=rows_to_dicts("line_id file_name line", LINES),
        score_log=rows_to_dicts("run_id side record_id label score", SCORES),
        tree_nodes=rows_to_dicts("tree_id node_no feature threshold prediction", NODES),
        logistic_models=rows_to_dicts(
            "model_id intercept threshold", [(1, -2, 0.5), (2, 0, 0.9)]
        ),
        logistic_weights=rows_to_dicts(
            "model_id feature weight", [(1, 0, 1), (1, 1, 0), (7, 0, 1)]
        ),
    )

    def run_plan(plan) -> list:
        return plan(spark, folder).filter(EXPECTED[plan][0]).collect()

    with ThreadPoolExecutor(4) as pool:
        return {plan: pool.submit(run_plan, plan) for plan in EXPECTED}


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_computed_results(results, plan):
    actual, (_, expected) = results[plan].result(), EXPECTED[plan]
    assert len(actual) == len(expected)
    for row in expected:
        assert pytest.approx(row, abs=1e-9) in [
            actual_row[: len(row)] for actual_row in actual
        ]
