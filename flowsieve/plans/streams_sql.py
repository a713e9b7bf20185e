"""DuckDB reference queries for the streaming plans' results after all input is processed."""

from flowsieve.plans.inputs_sql import (
    CHECKED_LINES_CTE,
    LABEL,
    LOGGED_SCORES_CTE,
    MESSAGES_CTE,
    chi_squared_cte,
    threshold_metrics_cte,
    model_scores_cte,
    value_counts,
    tree_traversal_cte,
)

STREAM_LINE_INGEST = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id,
    CASE WHEN len(fields) <> 42 THEN 'wrong_width' ELSE coalesce(reason, 'accepted') END AS outcome,
    CASE WHEN reason IS NULL THEN {LABEL} END AS label
FROM checked_lines
"""

STREAM_LOGISTIC_ALERTS = f"""
WITH {MESSAGES_CTE}, {model_scores_cte("messages")}
SELECT model_id, message_id, sensor_id, captured_at, score
FROM model_scores WHERE score >= threshold
"""

STREAM_TREE_CONFUSION = f"""
WITH RECURSIVE {MESSAGES_CTE}, {tree_traversal_cte("labelled_messages", "message_id")}
SELECT tree_id,
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    (fp + fn) / count(*) AS error
FROM visits WHERE feature IS NULL GROUP BY tree_id
"""

STREAM_HOURLY_CLASS_BALANCE = """
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (class_name = 'normal') AS normal_messages,
    count(*) FILTER (class_name <> 'normal') AS anomaly_messages,
    count(*) FILTER (class_name IS NULL) AS unlabelled_messages,
    100 * anomaly_messages / nullif(count(class_name), 0) AS anomaly_pct
FROM (SELECT DISTINCT message_id, captured_at, class_name FROM connection_feed)
WHERE captured_at IS NOT NULL GROUP BY hour_start
"""

STREAM_CHI2_STATISTICS = f"""
WITH {MESSAGES_CTE}, {value_counts("labelled_messages")}, {chi_squared_cte("value_counts")}
SELECT feature, n_records AS n_messages, n_values, dof, statistic FROM tested
"""

STREAM_RUNNING_AUC = f"""
WITH {LOGGED_SCORES_CTE},
binned AS (SELECT run_id, side, label, least(floor(score * 1000), 999) AS score FROM scores),
{threshold_metrics_cte("binned", "run_id, side")}
SELECT run_id, side, positives, negatives, auc FROM aucs
"""
