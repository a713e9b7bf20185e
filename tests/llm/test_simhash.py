"""Tests that SimHash groups match the connected components of an all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.llm.components import connected_components
from flowsieve.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from flowsieve.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    doc_id_sort_key,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def make_near_duplicate_chain() -> list[tuple[int, str]]:
    """Build a chain of two-word edits whose first and last texts are only transitively connected."""
    words = generate_text(9, 900).split()
    rng = random.Random(0)
    rows = []
    for doc_id in range(140, 100, -1):
        for _ in range(2):
            words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_groups_match_reference_and_dedup_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_ROWS + make_near_duplicate_chain()
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = Counter()
    representatives = Counter()
    for group in groups:
        members = [(doc_id, fp) for doc_id, fp in doc_fingerprints if fp in group]
        component_id = min((doc_id for doc_id, _ in members), key=doc_id_sort_key)
        expected.update(
            (doc_id, f"{fp:016x}", component_id, len(members)) for doc_id, fp in members
        )
        representatives[component_id,] += 1
    assert max(map(len, groups)) > 5

    docs_df = create_documents_df(spark, rows)
    result_df = group_near_duplicates(docs_df)
    assert (
        collect_row_counts(
            result_df, "doc_id", "fingerprint", "component_id", "group_size"
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and collect_row_counts(deduplicated_df, "doc_id") == representatives
    )


@pytest.mark.parametrize(
    ("max_distance", "slice_size"), [(4, 2048), (4, 4), (3, 2), (7, 64)]
)
def test_splitting_skewed_buckets_preserves_connectivity(
    spark, max_distance, slice_size
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40, 64), 5)) for _ in range(900)
    ]
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = create_local_dataframe(spark, zip(fingerprints), "node bigint")
    edges = list(
        map(
            tuple,
            find_spanning_edges(fingerprints_df, max_distance, slice_size).collect(),
        )
    )
    expected = find_near_duplicate_pairs(fingerprints, max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_dense_bucket_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(40), 2)]
    edges_df = find_spanning_edges(
        create_local_dataframe(spark, zip(fingerprints), "node bigint"), 4
    )
    assert len(fingerprints) - 1 <= edges_df.count() < 5 * len(fingerprints)


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**7, 10**9, 10**11, 10**15]),
)
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(
    bits, n_fingerprints
):
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in block_masks(n_fingerprints, 4))


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, n) for n in range(1000, 1300)]
        + [(500, 501)]
    )
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint").repartition(
        4, "b"
    )
    nodes_by_root = defaultdict(set)
    for row in connected_components(edges_df).collect():
        nodes_by_root[row.root].add(row.node)
    assert set(map(frozenset, nodes_by_root.values())) == find_connected_components(
        set(sum(edges, ())), edges
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()
