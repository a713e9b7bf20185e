"""DuckDB reference queries for the intake plans."""

from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.plans.inputs_sql import CHECKED_LINES_CTE, LABEL

_FEATURE_PROJECTION = ", ".join(
    f"numbers[{i}] AS {name}" for i, name in enumerate(FEATURE_COLUMNS, start=1)
)

CSV_TYPED_SCAN = f"""
WITH {CHECKED_LINES_CTE}
SELECT {_FEATURE_PROJECTION}, nullif(class_name, '') AS class_name
FROM checked_lines WHERE reason IS DISTINCT FROM 'blank'
"""

PARSE_LINES = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, {_FEATURE_PROJECTION}, {LABEL} AS label FROM checked_lines WHERE reason IS NULL
"""

QUARANTINE_LINES = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, file_name, line, len(fields)::INTEGER AS n_fields, reason,
    CASE WHEN reason = 'bad_number'
        THEN list_position(list_transform(numbers, lambda x: x IS NULL), true) - 1
    END AS bad_feature
FROM checked_lines WHERE reason IS NOT NULL
"""

FILE_VALIDATION_REPORT = f"""
WITH {CHECKED_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (len(fields) <> 42) AS wrong_width,
    count(*) FILTER (reason = 'bad_number') AS bad_number,
    count(*) FILTER (reason = 'empty_class') AS empty_class,
    count(*) FILTER (reason IS NULL AND class_name = 'normal') AS normal_lines,
    count(*) FILTER (reason IS NULL AND class_name <> 'normal') AS anomaly_lines,
    100 * count(reason) / count(*) AS rejected_pct
FROM checked_lines GROUP BY file_name
"""
