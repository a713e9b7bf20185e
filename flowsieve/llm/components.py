"""Connected components by iterative graph contraction.

Each task runs union-find on its local edges, every node is then assigned a parent in its component,
and the edges are contracted onto those parents. Parents are chosen by a new random ranking in each
iteration, so a constant fraction of the nodes is eliminated for any graph, including long chains.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from flowsieve.workspace import materialize, create_local_dataframe, staged_table

# Number of Arrow batches (10,000 edges each by default) that a task merges at a time.
BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the bigint columns `a` and `b` to the `root` of its connected component.

    Every iteration is staged in the shared folder. High-degree nodes are reduced map-side before
    the shuffle, and the joins read staged tables so that Spark can split skewed partitions.
    """
    with ExitStack() as stack:
        parent_tables = []
        edges = stack.enter_context(staged_table(edges, "links"))
        while not edges.isEmpty():
            parent_tables.append(
                stack.enter_context(
                    staged_table(_find_parents(edges, len(parent_tables)), "hooks")
                )
            )
            edges = stack.enter_context(
                staged_table(_contract_edges(edges, parent_tables[-1]), "links")
            )
        if not parent_tables:
            return create_local_dataframe(
                edges.sparkSession, [], "node bigint, root bigint"
            )
        roots = parent_tables.pop()
        for parents in reversed(parent_tables):
            final_roots = roots.toDF("root", "final_root")
            roots = parents.join(final_roots, "root", "left").select(
                "node", coalesce("final_root", "root").alias("root")
            )
        return materialize(roots, "components")


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each `a`, `b` pair in place. `roots` maps elements to their set minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_parents(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [
        xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}") for endpoint in "ab"
    ]
    local_roots = edges.select("a", "b", *ranks).mapInArrow(
        _find_local_roots, "node bigint, root bigint, rank bigint"
    )
    return local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_MERGE):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        # The hash is one-to-one on 64-bit integers, so a rank uniquely identifies its node.
        ranks, first_indexes, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), True, True
        )
        nodes = np.concatenate([a, b])[first_indexes]
        roots = np.arange(len(ranks))
        union_sets(roots, endpoints[: len(a)], endpoints[len(a) :])
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    contracted = (
        edges.join(parents.toDF("a", "x"), "a")
        .join(parents.toDF("b", "y"), "b")
        .filter("x != y")
    )
    return contracted.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
