"""DuckDB reference queries for the selection plans that do not require p-values."""

from flowsieve.plans.inputs_sql import (
    HISTORY_CTE,
    MESSAGES_CTE,
    chi_squared_cte,
    value_counts,
)

_VALUE_COUNTS_CTES = f"{HISTORY_CTE}, {value_counts('history')}"

CHI2_CONTINGENCY = f"""
WITH {_VALUE_COUNTS_CTES}
SELECT feature, feature_value, 0 AS label, n0 AS observed, n * total0 / total AS expected
FROM value_counts WHERE total0 > 0
UNION ALL
SELECT feature, feature_value, 1, n1, n * total1 / total FROM value_counts WHERE total1 > 0
"""

CHI2_STATISTICS = f"""
WITH {_VALUE_COUNTS_CTES}, {chi_squared_cte("value_counts")}
SELECT feature, n_values, dof, statistic FROM tested
"""

_BINNED_CHI2_CTES = f"""
binned AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY feature) <= 32 THEN row_number() OVER rising
        ELSE 32 * (sum(n) OVER rising - n) // total END AS bin
    FROM value_counts WINDOW rising AS (PARTITION BY feature ORDER BY feature_value)
),
bins AS (
    SELECT feature, bin, total, total0, total1, sum(n) AS n, sum(n0) AS n0, sum(n1) AS n1
    FROM binned GROUP BY ALL
),
{chi_squared_cte("bins")}"""

CHI2_BINNED_STATISTICS = f"""
WITH {_VALUE_COUNTS_CTES}, {_BINNED_CHI2_CTES}
SELECT feature, n_values::INTEGER AS n_bins, dof::INTEGER AS dof, statistic FROM tested
"""

FEATURE_DRIFT = f"""
WITH {HISTORY_CTE}, {MESSAGES_CTE},
pooled AS (SELECT features, 0 AS label FROM history UNION ALL SELECT features, 1 FROM messages),
{value_counts("pooled")}, {_BINNED_CHI2_CTES}
SELECT feature, n_values::INTEGER AS n_bins, statistic,
    sqrt(statistic / nullif(n_records, 0)) AS cramers_v
FROM tested
"""

GINI_BEST_SPLITS = f"""
WITH {_VALUE_COUNTS_CTES},
sides AS (
    SELECT feature, feature_value AS threshold, total,
        (sum(n) OVER rising)::BIGINT AS left_records,
        (total - left_records)::BIGINT AS right_records,
        (sum(n1) OVER rising)::BIGINT AS left_anomalies,
        (total1 - left_anomalies)::BIGINT AS right_anomalies
    FROM value_counts WINDOW rising AS (PARTITION BY feature ORDER BY feature_value)
),
lowest AS (
    SELECT *, 2 * (left_anomalies * (1 - left_anomalies / left_records)
        + right_anomalies * (1 - right_anomalies / right_records)) / total AS impurity
    FROM sides WHERE right_records > 0
    QUALIFY impurity <= min(impurity) OVER (PARTITION BY feature) + 1e-12
)
SELECT feature, threshold, impurity, left_records, right_records, left_anomalies, right_anomalies
FROM lowest QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
"""
