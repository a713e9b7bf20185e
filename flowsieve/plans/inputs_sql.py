"""Shared DuckDB common table expressions (CTEs) used by the plans' SQL queries."""

from flowsieve.layout import FEATURE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
ALL_FINITE = " AND ".join(f"isfinite({column})" for column in FEATURE_COLUMNS)
LABEL = "(class_name <> 'normal')::INTEGER"

_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

CHECKED_LINES_CTE = f"""
split_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM connection_lines
),
parsed_lines AS (
    SELECT *, list_transform(fields[1:41], lambda field: CASE
        WHEN regexp_full_match(field, '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(field AS DOUBLE))
        THEN TRY_CAST(field AS DOUBLE) END) AS numbers
    FROM split_lines
),
checked_lines AS (
    SELECT *, fields[42] AS class_name, CASE
        WHEN replace(line, ' ', '') = '' THEN 'blank'
        WHEN len(fields) < 42 THEN 'too_few_fields'
        WHEN len(fields) > 42 THEN 'too_many_fields'
        WHEN list_count(numbers) < 41 THEN 'bad_number'
        WHEN fields[42] = '' THEN 'empty_class' END AS reason
    FROM parsed_lines
)"""

HISTORY_CTE = f"""
history AS (
    SELECT record_id, [{FEATURE_LIST}] AS features, {LABEL} AS label
    FROM connections WHERE class_name IS NOT NULL AND {ALL_FINITE}
)"""

MESSAGES_CTE = f"""
messages AS (
    SELECT DISTINCT message_id, sensor_id, captured_at, features, {LABEL} AS label
    FROM connection_feed
    WHERE len(features) = 41 AND len(list_filter(features, lambda x: isfinite(x))) = 41
),
labelled_messages AS (SELECT * FROM messages WHERE label IS NOT NULL)"""

FEATURE_CELLS_CTE = f"""
cells AS (
    SELECT unnest(range(41))::INTEGER AS feature, unnest([{FEATURE_LIST}]) + 0.0 AS cell
    FROM connections
)"""

LOGGED_SCORES_CTE = """
scores AS (
    SELECT run_id, side, record_id, label::INTEGER AS label, score
    FROM score_log WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
)"""


def value_counts(points: str) -> str:
    """Build the `value_counts` CTE: label counts per feature value, with per-feature totals."""
    return f"""
value_counts AS (
    SELECT feature, feature_value, count(*) AS n,
        count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 0) AS n0,
        sum(n) OVER whole AS total, sum(n1) OVER whole AS total1, sum(n0) OVER whole AS total0
    FROM (
        SELECT label, unnest(range(41))::INTEGER AS feature, unnest(features) + 0.0 AS feature_value
        FROM {points}
    )
    GROUP BY feature, feature_value
    WINDOW whole AS (PARTITION BY feature)
)"""


def chi_squared_cte(counts: str) -> str:
    """Build the `tested` CTE: Pearson's chi-squared statistic per feature.

    `counts` names a relation with the same count columns as `value_counts`.
    """
    return f"""
tested AS (
    SELECT feature::INTEGER AS feature, coalesce(sum(n), 0)::BIGINT AS n_records,
        count(n) AS n_values,
        CASE WHEN min(least(total0, total1)) > 0 THEN count(n) - 1 ELSE 0 END AS dof,
        CASE WHEN dof = 0 THEN 0 ELSE sum(
            pow(n0 - n * total0 / total, 2) / (n * total0 / total)
            + pow(n1 - n * total1 / total, 2) / (n * total1 / total)
        ) END AS statistic
    FROM range(41) AS features(feature) LEFT JOIN {counts} USING (feature)
    GROUP BY feature
)"""


def threshold_metrics_cte(scores: str, keys: str) -> str:
    """Build the CTEs for classification metrics, grouped by `keys`.

    `cuts` has the confusion counts and F1 at each distinct score, `aucs` the AUC per group,
    and `best_cuts` each group's threshold with the highest F1.
    """
    return f"""
cuts AS (
    SELECT {keys}, score AS threshold,
        count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 0) AS n0,
        (sum(n1) OVER from_top)::BIGINT AS tp, (sum(n0) OVER from_top)::BIGINT AS fp,
        (sum(n1) OVER whole - tp)::BIGINT AS fn, (sum(n0) OVER whole - fp)::BIGINT AS tn,
        2 * tp / (2 * tp + fp + fn) AS f_measure
    FROM {scores} GROUP BY {keys}, score
    WINDOW whole AS (PARTITION BY {keys}), from_top AS (PARTITION BY {keys} ORDER BY score DESC)
),
aucs AS (
    SELECT {keys}, sum(n1)::BIGINT AS positives, sum(n0)::BIGINT AS negatives,
        sum(n0 * (tp - n1 / 2)) / nullif(sum(n1) * sum(n0), 0) AS auc
    FROM cuts GROUP BY {keys}
),
best_cuts AS (
    SELECT * FROM cuts
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY f_measure DESC, threshold DESC) = 1
)"""


def tree_traversal_cte(points: str, key: str) -> str:
    """Build the `visits` CTE: the nodes on each point's decision path in every stored tree.

    The enclosing query must use WITH RECURSIVE.
    """
    return f"""
visits AS (
    SELECT point.{key}, point.label, point.features, 0 AS depth, node.*
    FROM {points} AS point JOIN tree_nodes AS node ON node.node_no = 1
    UNION ALL
    SELECT visit.{key}, visit.label, visit.features, visit.depth + 1, node.*
    FROM visits AS visit JOIN tree_nodes AS node
        ON node.tree_id = visit.tree_id AND node.node_no = 2 * visit.node_no
            + CASE WHEN visit.features[visit.feature + 1] <= visit.threshold THEN 0 ELSE 1 END
    WHERE visit.feature IS NOT NULL
)"""


def model_scores_cte(points: str) -> str:
    """Build the `model_scores` CTE: each stored model's ID, threshold and score for each point."""
    return f"""
models AS (
    SELECT model_id, intercept, threshold,
        list({{'feature': feature, 'weight': weight}} ORDER BY feature) AS terms
    FROM logistic_models LEFT JOIN logistic_weights USING (model_id) GROUP BY ALL
),
model_scores AS (
    SELECT *, 1 / (1 + exp(least(700, -intercept - coalesce(list_sum(
        list_transform(terms, lambda term: term.weight * features[term.feature + 1])
    ), 0)))) AS score
    FROM (SELECT *, unnest((SELECT list(models) FROM models), max_depth := 2) FROM {points})
)"""
