"""Decision tree model with heap-style node numbering: the root is 1, and node n has children 2n and 2n + 1."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.tables import TREE_NODES, collect_model_rows
from flowsieve.workspace import create_local_dataframe

ROOT = 1

_RULE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<cut>\S+)\)|Predict: (?P<prediction>\d+)"
)


@dataclass(frozen=True)
class Node:
    """A tree node. Values of `feature` at or below `threshold` go left; leaves have no feature."""

    feature: int | None = None
    threshold: float | None = None
    prediction: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


def get_node_depth(node_no: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_no.bit_length() - 1


@dataclass(frozen=True)
class Tree:
    """A decision tree, with nodes keyed by node number."""

    nodes: Mapping[int, Node]

    @property
    def depth(self) -> int:
        return get_node_depth(max(self.nodes))

    @classmethod
    def from_rules(cls, rules: str) -> "Tree":
        """Parse a tree from the output of `rules`, which matches MLlib's debug string format."""
        nodes, pending = {}, [ROOT]
        for rule in _RULE_PATTERN.finditer(rules):
            if not pending:
                raise ValueError("the rules describe more than one tree")
            node_no = pending.pop()
            if rule["prediction"] is not None:
                nodes[node_no] = Node(prediction=int(rule["prediction"]))
            else:
                nodes[node_no] = Node(int(rule["feature"]), float(rule["cut"]))
                pending += [2 * node_no + 1, 2 * node_no]
        if pending:
            raise ValueError("the rules do not describe a whole tree")
        return cls(nodes)

    def rules(self) -> str:
        """Format the tree as nested 'If', 'Else' and 'Predict' lines with full-precision thresholds."""
        return "\n".join(self._rule_lines(ROOT))

    def _rule_lines(self, node_no: int) -> Iterator[str]:
        node = self.nodes[node_no]
        indent = " " * get_node_depth(node_no)
        if node.is_leaf:
            yield f"{indent}Predict: {node.prediction}"
            return
        yield f"{indent}If (feature {node.feature} <= {node.threshold!r})"
        yield from self._rule_lines(2 * node_no)
        yield f"{indent}Else (feature {node.feature} > {node.threshold!r})"
        yield from self._rule_lines(2 * node_no + 1)

    def conditions(self, node_no: int) -> list[str]:
        """Return the split conditions on the path from the root to the node, e.g. 'c4 <= 28.500'."""
        conditions = []
        for levels_remaining in reversed(range(get_node_depth(node_no))):
            parent_no, is_right_child = divmod(node_no >> levels_remaining, 2)
            parent = self.nodes[parent_no]
            if not parent.is_leaf and parent.threshold is not None:
                comparison = ">" if is_right_child else "<="
                conditions.append(
                    f"c{parent.feature} {comparison} {parent.threshold:z.3f}"
                )
        return conditions


def load_trees(nodes_df: DataFrame) -> dict[int, Tree]:
    """Load the trees from a node table, keyed by tree ID."""
    trees = defaultdict(dict)
    for row in collect_model_rows(nodes_df):
        trees[row.tree_id][row.node_no] = Node(
            row.feature, row.threshold, row.prediction
        )
    return {tree_id: Tree(trees[tree_id]) for tree_id in sorted(trees)}


def build_node_table(spark: SparkSession, trees: Mapping[int, Tree]) -> DataFrame:
    """Build the node table that `load_trees` reads, with extra `depth` and `rule_text` columns."""
    rows = [
        (
            tree_id,
            node_no,
            node.feature,
            node.threshold,
            node.prediction,
            get_node_depth(node_no),
            " AND ".join(tree.conditions(node_no)),
        )
        for tree_id, tree in trees.items()
        for node_no, node in tree.nodes.items()
    ]
    return create_local_dataframe(
        spark, rows, f"{TREE_NODES.columns}, depth int, rule_text string"
    )
