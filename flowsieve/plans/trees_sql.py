"""DuckDB reference queries for the plans that use stored trees."""

from flowsieve.plans.inputs_sql import HISTORY_CTE, MESSAGES_CTE, tree_traversal_cte

_NODE_COUNTS_CTES = f"""
{HISTORY_CTE}, {tree_traversal_cte("history", "record_id")},
node_counts AS (
    SELECT node.*, count(label) AS n, count(*) FILTER (label = 1) AS n1,
        count(*) FILTER (label <> node.prediction) AS n_wrong
    FROM tree_nodes AS node LEFT JOIN visits USING (tree_id, node_no) GROUP BY ALL
)"""

STORED_TREE_PREDICTIONS = f"""
WITH RECURSIVE {MESSAGES_CTE}, {tree_traversal_cte("messages", "message_id")}
SELECT tree_id, message_id, node_no AS leaf_no, prediction FROM visits WHERE feature IS NULL
"""

STORED_TREE_DETECTION_BY_CLASS = f"""
WITH RECURSIVE {MESSAGES_CTE}, {tree_traversal_cte("labelled_messages", "message_id")}
SELECT tree_id, class_name,
    class_name NOT IN (SELECT class_name FROM connections WHERE class_name IS NOT NULL) AS is_new,
    count(*) AS n_messages, count(*) FILTER (prediction = 1) AS n_flagged,
    avg(prediction) AS flagged_share
FROM visits JOIN (SELECT DISTINCT message_id, class_name FROM connection_feed) USING (message_id)
WHERE feature IS NULL GROUP BY tree_id, class_name
"""

STORED_TREE_RULES = f"""
WITH RECURSIVE {_NODE_COUNTS_CTES},
paths AS (
    SELECT *, NULL::VARCHAR AS rule_text FROM tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT child.*, concat_ws(' AND ', nullif(parent.rule_text, ''), printf(
        'c%d %s %.3f', parent.feature, if(child.node_no % 2 = 0, '<=', '>'), parent.threshold
    ))
    FROM paths AS parent JOIN tree_nodes AS child
        ON child.tree_id = parent.tree_id AND child.node_no // 2 = parent.node_no
)
SELECT tree_id, node_no AS leaf_no, leaf.prediction, coalesce(rule_text, '') AS rule_text,
    n AS n_records, n_wrong
FROM node_counts AS leaf JOIN paths USING (tree_id, node_no) WHERE leaf.feature IS NULL
"""

STORED_TREE_ERRORS = f"""
WITH RECURSIVE {HISTORY_CTE}, {tree_traversal_cte("history", "record_id")},
limits AS (SELECT DISTINCT tree_id, unnest(range(11))::INTEGER AS max_depth FROM tree_nodes)
SELECT limits.tree_id, max_depth, count(label) AS n_records,
    count(*) FILTER (label <> prediction) AS n_wrong,
    n_wrong / nullif(n_records, 0) AS error, 1 - error AS accuracy
FROM limits LEFT JOIN (
    SELECT tree_id, label, prediction,
        unnest(range(depth, if(feature IS NULL, 10, depth) + 1)) AS max_depth
    FROM visits
) USING (tree_id, max_depth)
GROUP BY limits.tree_id, max_depth
"""

STORED_TREE_FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {_NODE_COUNTS_CTES},
masses AS (SELECT *, coalesce(2 * n1 * (n - n1) / nullif(n, 0), 0) AS mass FROM node_counts)
SELECT node.tree_id, node.feature, count(*)::INTEGER AS n_splits,
    round(coalesce(
        sum(node.mass - low.mass - high.mass) / nullif((SELECT count(*) FROM history), 0), 0
    ), 9) AS gini_decrease
FROM masses AS node
JOIN masses AS low ON low.tree_id = node.tree_id AND low.node_no = 2 * node.node_no
JOIN masses AS high ON high.tree_id = node.tree_id AND high.node_no = 2 * node.node_no + 1
WHERE node.feature IS NOT NULL
GROUP BY node.tree_id, node.feature
"""
