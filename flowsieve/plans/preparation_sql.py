"""DuckDB reference queries for the preparation plans that have exact results."""

from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.plans.inputs_sql import FEATURE_CELLS_CTE, ALL_FINITE, LABEL

_CLASS_INDEX_CTE = """
class_index AS (
    SELECT class_name, count(*) AS n_records,
        (row_number() OVER (ORDER BY n_records DESC, class_name) - 1)::INTEGER AS connection_type
    FROM connections WHERE class_name IS NOT NULL GROUP BY class_name
)"""

_TREE_COLUMNS = FEATURE_COLUMNS[:40]

_SCALED_COLUMNS = ", ".join(
    f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0 ELSE {c} / stddev_samp({c}) OVER () END"
    f" AS {c}"
    for c in FEATURE_COLUMNS
)

FEATURE_PROFILE = f"""
WITH {FEATURE_CELLS_CTE}
SELECT number::INTEGER AS feature,
    count(cells.feature) - count(cell) AS n_null, count(cell) - count(finite) AS n_non_finite,
    count(finite) AS n_finite, count(DISTINCT finite) AS n_distinct,
    min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_samp(finite) AS sd_value
FROM range(41) AS numbers(number)
LEFT JOIN (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS finite FROM cells) AS cells
    ON cells.feature = number
GROUP BY number
"""

LABEL_INDEX = f"""
WITH {_CLASS_INDEX_CTE}
SELECT *, {LABEL} AS label FROM class_index
"""

INDEXED_POINTS = f"""
WITH {_CLASS_INDEX_CTE}
SELECT record_id, connection_type, {", ".join(_TREE_COLUMNS)}
FROM connections JOIN class_index USING (class_name)
WHERE connection_type < 2 AND {" AND ".join(f"isfinite({column})" for column in _TREE_COLUMNS)}
"""

LABEL_INDEX_ON_FEED = f"""
WITH {_CLASS_INDEX_CTE}
SELECT DISTINCT message_id,
    CASE WHEN feed.class_name IS NULL THEN 'unlabelled'
        WHEN connection_type IS NULL THEN 'unseen' ELSE 'known' END AS status,
    connection_type
FROM connection_feed AS feed LEFT JOIN class_index USING (class_name)
"""

CLASS_BALANCE = f"""
SELECT label, count(class_name) AS n_records,
    100 * n_records / nullif(sum(n_records) OVER (), 0) AS pct
FROM (VALUES (0), (1)) AS labels(label) LEFT JOIN connections ON label = {LABEL}
GROUP BY label
"""

STANDARDIZED_FEATURES = f"""
SELECT record_id, {_SCALED_COLUMNS} FROM connections WHERE {ALL_FINITE}
"""
