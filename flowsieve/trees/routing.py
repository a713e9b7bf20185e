"""Decision tree inference using built-in expressions, without joins, shuffles or Python UDFs.

Each tree is encoded as constant arrays with one element per node, so traversing a level is an
array lookup. Unlike nested CASE expressions, the generated code stays the same size regardless
of the number of trees and nodes, and small enough for the JVM to compile.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from flowsieve.functions.fence import prevent_filter_pushdown
from flowsieve.functions.numbers import constant_array
from flowsieve.trees.model import Tree

_TREE_TYPE = (
    "struct<tree_id: bigint, depth: int, node_nos: array<bigint>, predictions: array<int>,"
    " tested: array<int>, thresholds: array<double>, left_places: array<int>, place: int>"
)
_NEXT_NODE_EXPR = (
    "left_places[place] + if(features[tested[place]] <= thresholds[place], 0, 1)"
)


def classify_all(
    df: DataFrame, trees: Mapping[int, Tree], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `tree_id`, `passthrough_cols`, `leaf_no` and `prediction` for each tree and input row."""
    lookups = [_build_lookup_arrays(tree_id, tree) for tree_id, tree in trees.items()]
    traversal_df = df.select(
        *passthrough_cols, "features", inline(constant_array(lookups, _TREE_TYPE))
    )
    next_node = expr(_NEXT_NODE_EXPR)
    for _ in range(max((tree.depth for tree in trees.values()), default=0)):
        traversal_df = traversal_df.withColumn("place", next_node)
    return traversal_df.withColumn(
        "place", prevent_filter_pushdown(col("place"))
    ).selectExpr(
        "tree_id",
        *passthrough_cols,
        "node_nos[place] AS leaf_no",
        "predictions[place] AS prediction"
    )


def classify(df: DataFrame, tree: Tree, passthrough_cols: Sequence[str]) -> DataFrame:
    """Classify each row with a single tree, returning `passthrough_cols`, `leaf_no` and `prediction`."""
    return classify_all(df, {0: tree}, passthrough_cols).drop("tree_id")


def assign_leaves(
    df: DataFrame, trees: Mapping[int, Tree], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each row's `passthrough_cols` and a `leaves` array holding its leaf in each tree.

    These narrow rows are cheap to deduplicate before `explode_leaves` multiplies the row count.
    """
    lookups = [_build_lookup_arrays(tree_id, tree) for tree_id, tree in trees.items()]

    def find_leaf(tree: Column) -> Column:
        def get_next_node(node_index: Column, _level: Column) -> Column:
            goes_right = (
                col("features")[tree.tested[node_index]] > tree.thresholds[node_index]
            )
            return tree.left_places[node_index] + coalesce(
                goes_right.cast("int"), lit(1)
            )

        def build_leaf_struct(node_index: Column) -> Column:
            leaf_no = tree.node_nos[node_index]
            prediction = tree.predictions[node_index]
            return struct(
                tree.tree_id, leaf_no.alias("leaf_no"), prediction.alias("prediction")
            )

        return aggregate(
            array_repeat(lit(0), tree.depth),
            tree.place,
            get_next_node,
            build_leaf_struct,
        )

    leaves = transform(constant_array(lookups, _TREE_TYPE), find_leaf)
    return df.select(*passthrough_cols, leaves.alias("leaves"))


def explode_leaves(leaves_df: DataFrame) -> DataFrame:
    """Explode the output of `assign_leaves` into the format returned by `classify_all`."""
    exploded_df = leaves_df.selectExpr("* EXCEPT (leaves)", "inline_outer(leaves)")
    return exploded_df.filter("tree_id IS NOT NULL").selectExpr(
        "tree_id", "* EXCEPT (tree_id)"
    )


def _build_lookup_arrays(tree_id: int, tree: Tree) -> dict:
    """Flatten a tree into arrays indexed by `place`, a node's position in the sorted node numbers.

    The root is at index 0, and a right child directly follows its left sibling. Leaves point to themselves.
    """
    nodes = dict(sorted(tree.nodes.items()))
    node_indices = {node_no: index for index, node_no in enumerate(nodes)}
    return {
        "tree_id": tree_id,
        "depth": tree.depth,
        "node_nos": list(nodes),
        "predictions": [node.prediction for node in nodes.values()],
        "tested": [0 if node.is_leaf else node.feature for node in nodes.values()],
        "thresholds": [
            math.inf if node.is_leaf else node.threshold for node in nodes.values()
        ],
        "left_places": [
            node_indices[node_no if node.is_leaf else 2 * node_no]
            for node_no, node in nodes.items()
        ],
        "place": 0,
    }
