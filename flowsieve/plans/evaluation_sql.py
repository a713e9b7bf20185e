"""DuckDB reference queries for the evaluation plans that have exact results."""

from flowsieve.plans.inputs_sql import LOGGED_SCORES_CTE, threshold_metrics_cte

_THRESHOLD_CTES = (
    f"{LOGGED_SCORES_CTE}, {threshold_metrics_cte('scores', 'run_id, side')}"
)

_TUNED_CTES = f"""{_THRESHOLD_CTES},
tuned AS (
    SELECT scores.*, coalesce(best.threshold, 0.5) AS threshold
    FROM scores LEFT JOIN best_cuts AS best ON best.run_id = scores.run_id AND best.side = 'train'
)"""

ROC_CURVE = f"""
WITH {_THRESHOLD_CTES}
SELECT run_id, side, tp + fp AS flagged, threshold,
    fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr
FROM cuts
UNION ALL
SELECT run_id, side, 0, NULL, 0 / nullif(negatives, 0), 0 / nullif(positives, 0) FROM aucs
"""

AUC_EXACT = f"""
WITH {_THRESHOLD_CTES}
SELECT run_id, side, positives, negatives, auc FROM aucs
"""

F_MEASURE_CURVE = f"""
WITH {_THRESHOLD_CTES}
SELECT run_id, side, threshold, tp, fp, fn,
    tp / (tp + fp) AS precision_value, tp / nullif(tp + fn, 0) AS recall_value, f_measure
FROM cuts
"""

BEST_THRESHOLD = f"""
WITH {_THRESHOLD_CTES}
SELECT run_id, threshold, f_measure, tp, fp, fn FROM best_cuts WHERE side = 'train'
"""

THRESHOLD_PREDICTIONS = f"""
WITH {_TUNED_CTES}
SELECT run_id, side, record_id, label, threshold, (score >= threshold)::INTEGER AS prediction
FROM tuned
"""

CONFUSION_AND_ERROR = f"""
WITH {_TUNED_CTES},
judged AS (
    SELECT *, 'tuned' AS cut FROM tuned UNION ALL SELECT *, 0.5, 'default' FROM scores
)
SELECT run_id, side, cut, threshold,
    count(*) FILTER (score >= threshold AND label = 1) AS tp,
    count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 0) AS tn,
    count(*) FILTER (score < threshold AND label = 1) AS fn,
    (fp + fn) / count(*) AS error, (tp + tn) / count(*) AS accuracy
FROM judged GROUP BY run_id, side, cut, threshold
"""

ALARM_BUDGET_THRESHOLDS = f"""
WITH {_THRESHOLD_CTES},
chosen AS (
    SELECT run_id, budget, min(threshold) FILTER (fp / (fp + tn) <= budget) AS threshold
    FROM (SELECT *, unnest([0.001, 0.01, 0.05, 0.1]::DOUBLE[]) AS budget FROM cuts)
    WHERE side = 'train' AND fp + tn > 0 GROUP BY run_id, budget
)
SELECT run_id, side, budget, threshold,
    avg(((score >= threshold) IS TRUE)::INTEGER) FILTER (label = 0) AS fpr,
    avg(((score >= threshold) IS TRUE)::INTEGER) FILTER (label = 1) AS tpr
FROM scores JOIN chosen USING (run_id) GROUP BY run_id, side, budget, threshold
"""

RUN_RESULT_TABLE = f"""
WITH {_THRESHOLD_CTES},
figures AS (
    SELECT run_id,
        coalesce(sum(negatives) FILTER (side = 'train'), 0) AS normal,
        coalesce(sum(positives) FILTER (side = 'train'), 0) AS anomalous,
        coalesce(sum(positives + negatives) FILTER (side = 'test'), 0) AS test_rows,
        max(auc) FILTER (side = 'train') AS train_auc,
        max(threshold) FILTER (side = 'train') AS best,
        max(auc) FILTER (side = 'test') AS test_auc
    FROM aucs JOIN best_cuts USING (run_id, side) GROUP BY run_id
)
SELECT run_id, unnest(range(1, 10))::INTEGER AS row_no,
    unnest([
        'Training set record count', 'Test set record count',
        'Training data NORMAL label count', 'Training data NORMAL label %',
        'Training data ANOMALY label count', 'Training data ANOMALY label %',
        'Training AUC', 'Best model threshold', 'Test AUC'
    ]) AS description,
    unnest([
        normal + anomalous, test_rows,
        normal, 100 * normal / nullif(normal + anomalous, 0),
        anomalous, 100 * anomalous / nullif(normal + anomalous, 0),
        train_auc, best, test_auc
    ]::DOUBLE[]) AS result_value
FROM figures
"""

RUN_SPREAD = f"""
WITH {_THRESHOLD_CTES},
metrics AS (
    SELECT side, 'auc' AS metric, auc AS figure FROM aucs WHERE auc IS NOT NULL
    UNION ALL
    SELECT side, 'accuracy', avg(((score >= 0.5) = (label = 1))::INTEGER)
    FROM scores GROUP BY run_id, side
)
SELECT side, metric, count(*) AS n_runs, avg(figure) AS mean_value,
    stddev_samp(figure) AS sd_value, min(figure) AS min_value, max(figure) AS max_value
FROM metrics GROUP BY side, metric
"""

ERRORS_BY_SENSOR = f"""
WITH {LOGGED_SCORES_CTE}
SELECT run_id, sensor_id, count(*) AS n_rows,
    count(*) FILTER (label = 1 AND score < 0.5) AS missed,
    count(*) FILTER (label = 0 AND score >= 0.5) AS false_alarms,
    (missed + false_alarms) / n_rows AS error
FROM scores LEFT JOIN connections USING (record_id)
WHERE side = 'test' GROUP BY run_id, sensor_id
"""

WORST_MISTAKES = f"""
WITH {LOGGED_SCORES_CTE},
mistakes AS (
    SELECT DISTINCT * FROM scores
    WHERE side = 'test' AND record_id IS NOT NULL AND (score >= 0.5) <> (label = 1)
)
SELECT run_id, label,
    (row_number() OVER (
        PARTITION BY run_id, label ORDER BY if(label = 1, score, -score), record_id
    ))::INTEGER AS place,
    record_id, score
FROM mistakes QUALIFY place <= 10
"""
