"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Fingerprints are deduplicated, then hashed into buckets (cells) by blocks of their bits, so that any
two within the maximum Hamming distance share a cell. Each task computes its fingerprints' distances
to fixed pivots. By the triangle inequality, a pair can be pruned if its distances to any pivot
differ by more than that maximum; only the remaining candidates are verified. Tasks emit a spanning
forest rather than every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from flowsieve.functions.numbers import constant_array
from flowsieve.llm.batches import map_texts, iter_group_batches
from flowsieve.llm.components import connected_components, union_sets
from flowsieve.llm.documents import select_kept_documents, row_key, text_or_empty
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.workspace import materialize, staged_table

N_BITS = 64
SHINGLE_SEED = 42
N_PIVOTS = 32

# Up to this mean size, comparing within cells is cheaper than shuffling into more, smaller cells.
MEAN_CELL_SIZE = 256
MAX_TABLES = 512

# Larger cells are split into slices of about this size, and tasks process one pair of slices (a
# tile) at a time. A cell that would need too many slices is first subdivided by its varying bits.
SLICE_SIZE = 2048
MAX_SLICES = 16
FINGERPRINTS_PER_SWEEP = 16_384


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Lowercasing and
    whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )
    n_ones = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * n_ones > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Each row has `doc_id`; `fingerprint` in hex; `component_id`, the group's smallest id;
    `group_size`; `kept`, true for the document with that id; and `row_key`. Null ids sort last.
    Texts that are null or have no words get fingerprint 0 and are matched normally. Duplicate rows
    are all counted and share the same `kept` value.
    """
    texts = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = map_texts(
        texts,
        lambda batch: [(compute_simhash(text, shingle_words),) for text in batch],
        "node bigint",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    with staged_table(
        fingerprints.select("node").distinct(), "distinct-fingerprints"
    ) as nodes:
        roots = connected_components(find_spanning_edges(nodes, max_distance))

    members = skew_safe_join(fingerprints, roots, ["node"], "left")
    members = members.withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        F.min("row_key").alias("leader"), F.count("*").alias("group_size")
    )
    canonical_key = coalesce("leader", "row_key")
    return skew_safe_join(
        members, groups.filter("group_size > 1"), ["root"], "left"
    ).select(
        "row_key.doc_id",
        lpad(lower(F.hex("node")), N_BITS // 4, "0").alias("fingerprint"),
        canonical_key.doc_id.alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `group_near_duplicates`."""
    return select_kept_documents(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each near-duplicate component of distinct `node` values."""
    masks = constant_array(block_masks(fingerprints.count(), max_distance), "bigint")
    cells = _subdivide_cells(fingerprints.withColumn("cell", lit(0)), masks)
    slice_pairs = _with_slice_counts(cells, max_distance, slice_size).select(
        "node",
        "cell",
        pmod(xxhash64("node"), "n_slices").alias("own"),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    tiles = slice_pairs.select(tile_id.alias("tile"), "node").repartition("tile")

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_group_batches(batches, "tile", FINGERPRINTS_PER_SWEEP):
            a, b = _sweep_tiles(
                rows["tile"].to_numpy(), rows["node"].to_numpy(), max_distance
            )
            yield pa.record_batch({"a": a, "b": b})

    return tiles.sortWithinPartitions("tile").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within `max_distance` match under at least one.

    The differing bits fall in at most `max_distance` blocks, so each mask omits that many. Larger
    inputs use more blocks to keep cells small. This affects performance but not the result.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"the distance must be from 0 to {N_BITS - 1} bits")
    n_blocks = max_distance + 1
    while (
        n_fingerprints > MEAN_CELL_SIZE * 2 ** (N_BITS * (1 - max_distance / n_blocks))
        and math.comb(n_blocks + 1, max_distance) <= MAX_TABLES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(start, N_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distances to the `N_PIVOTS` fixed pivots."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", n) for n in range(N_PIVOTS)], np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def _with_slice_counts(
    cells: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Add `n_slices` to each (`node`, `cell`) row, recursively subdividing oversized cells first.

    Slices are compared pairwise, so without subdivision the cost is quadratic in the cell size.
    """
    varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
    n_slices = ceil(F.count("*") / slice_size)
    should_subdivide = (n_slices > MAX_SLICES) & (
        bit_count(varying_bits) > max_distance
    )
    cell_stats = cells.groupBy("cell").agg(
        n_slices.alias("n_slices"),
        when(should_subdivide, varying_bits).alias("free_bits"),
    )
    large_cells = materialize(cell_stats.filter("n_slices > 1"), "crowded-cells")
    joined = skew_safe_join(cells, large_cells, ["cell"], "left").fillna(
        {"n_slices": 1}
    )
    leaf_cells = joined.filter("free_bits IS NULL").select("node", "cell", "n_slices")
    if large_cells.filter("free_bits IS NOT NULL").isEmpty():
        return leaf_cells
    masks = _round_robin_masks(col("free_bits"), max_distance + 1)
    subcells = materialize(
        _subdivide_cells(joined.filter("free_bits IS NOT NULL"), masks), "finer-cells"
    )
    return leaf_cells.union(_with_slice_counts(subcells, max_distance, slice_size))


def _subdivide_cells(cells: DataFrame, masks: Column) -> DataFrame:
    """Assign each `node` in a `cell` to one subcell per mask, keyed by its masked bits."""
    masked_bits = col("node").bitwiseAND(col("mask"))
    exploded = cells.select("node", "cell", explode(masks).alias("mask"))
    return exploded.select("node", xxhash64("cell", "mask", masked_bits).alias("cell"))


def _round_robin_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_masks` masks."""
    all_bits = array(*[shiftleft(lit(1).cast("bigint"), pos) for pos in range(N_BITS)])
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)
    return transform(
        sequence(lit(0), lit(n_masks - 1)),
        lambda mask_index: aggregate(
            F.filter(set_bits, lambda _, index: index % n_masks == mask_index),
            lit(0).cast("bigint"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _sweep_tiles(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs within each tile.

    Each tile is sorted by distance to the first pivot. Rows are compared at increasing lags until
    that distance alone rules out all remaining pairs.
    """
    distances = pivot_distances(fingerprints)
    order = np.lexsort((distances[:, 0], tiles))
    tiles, distances = tiles[order], distances[order]
    distinct, nodes = np.unique(fingerprints[order], return_inverse=True)
    bits = distinct.view(np.uint64)
    roots = np.arange(len(distinct))
    left = np.arange(len(order))
    for lag in count(1):
        left = left[left + lag < len(order)]
        right = left + lag
        in_range = distances[right, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (tiles[left] == tiles[right])]
        if not len(left):
            break
        unmerged = left[roots[nodes[left]] != roots[nodes[left + lag]]]
        lower_bound = np.abs(distances[unmerged] - distances[unmerged + lag]).max(
            axis=1
        )
        candidates = unmerged[lower_bound <= max_distance]
        a, b = nodes[candidates], nodes[candidates + lag]
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        union_sets(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[roots[non_roots]], distinct[non_roots]
