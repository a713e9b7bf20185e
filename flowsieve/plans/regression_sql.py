"""DuckDB reference queries for the plans that use stored regression models."""

from flowsieve.plans.inputs_sql import (
    ALL_FINITE,
    FEATURE_LIST,
    HISTORY_CTE,
    threshold_metrics_cte,
    model_scores_cte,
)

STORED_LOGISTIC_SCORES = f"""
WITH records AS (
    SELECT record_id, [{FEATURE_LIST}] AS features FROM connections WHERE {ALL_FINITE}
),
{model_scores_cte("records")}
SELECT model_id, record_id, score, (score >= threshold)::INTEGER AS prediction FROM model_scores
"""

STORED_LOGISTIC_QUALITY = f"""
WITH {HISTORY_CTE}, {model_scores_cte("history")},
scores AS (
    SELECT model_id, label, threshold AS own_cut, round(score, 9) AS score FROM model_scores
),
{threshold_metrics_cte("scores", "model_id")},
accuracies AS (
    SELECT model_id, count(*) AS n, avg(((score >= own_cut) = (label = 1))::INTEGER) AS accuracy
    FROM scores GROUP BY model_id
)
SELECT model_id,
    len(list_filter(terms, lambda term: term.weight <> 0))::INTEGER AS nonzero_weights,
    coalesce(n, 0) AS n_records, accuracy, auc,
    best_cuts.threshold AS best_threshold, f_measure AS best_f1
FROM models
LEFT JOIN accuracies USING (model_id)
LEFT JOIN aucs USING (model_id)
LEFT JOIN best_cuts USING (model_id)
"""
