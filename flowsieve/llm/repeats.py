"""Remove duplicate substrings from a corpus using bucketed suffix sorting.

A suffix is a duplicate if its first `min_bytes` bytes match another suffix's, and those bytes are
removed. A full distributed suffix sort would shuffle many times the corpus size, so candidates are
pruned in stages:

1. Bucket each suffix by a long q-gram that it contains. Duplicate suffixes select the same q-gram,
   as do dozens of consecutive suffixes, which are shuffled as a single row called a run.
2. Discard buckets with only one run, as that run is unique. All other suffixes are candidates.
3. Deduplicate byte-identical runs, which remain candidates. For buckets containing a run that
   occurs only once, fetch the bytes and sort the suffixes by bucket-pointer refinement.
4. Exclude the suffixes found to be unique. The remaining candidates are the duplicates.

A bucket too large for one task is split with q = `min_bytes`, so it needs no further refinement.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from flowsieve.llm.batches import (
    find_equal_runs,
    lengths_to_offsets,
    iter_text_batches,
    iter_group_batches,
)
from flowsieve.llm.documents import ROW_KEY_TYPE, row_key, text_or_empty
from flowsieve.llm.expressions import let
from flowsieve.llm.suffixes import (
    GRAM_BYTES,
    find_anchored_runs,
    find_duplicate_suffixes,
)
from flowsieve.workspace import materialize, staged_table

# Sorting uses about 60 bytes of memory per byte of text.
MAX_BUCKET_BYTES = 2 * 2**20
RUNS_PER_SORT = 128

RANGE_SCHEMA = f"row_key {ROW_KEY_TYPE}, start int, n_suffixes int"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Each
    row has `doc_id`; `n_bytes`, the original UTF-8 length; `spans`, the maximal removed ranges as
    `start` and `end`; and `kept`, the remaining bytes, which may contain partial characters. Null,
    empty and short texts have nothing removed. Identical rows count as duplicates of each other,
    and null ids are preserved.

    Runs are considered equal when two 64-bit hashes match. `max_bucket_bytes` does not affect the
    result.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"repeats must have at least {GRAM_BYTES} bytes")
    texts = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    candidates = _runs_in_shared_buckets(texts, min_bytes)
    unresolved = _deduplicate_candidate_runs(candidates, min_bytes)
    fits = col("bucket_bytes") <= max_bucket_bytes
    small, large = (
        _with_run_bytes(unresolved.filter(c), texts, min_bytes) for c in (fits, ~fits)
    )
    unique = _find_unique_by_refinement(small, min_bytes).union(
        _find_unique_by_count(large, min_bytes)
    )

    def to_signed_ranges(ranges: DataFrame, sign: int) -> DataFrame:
        return ranges.select(
            "row_key", array("start", "n_suffixes", lit(sign)).alias("mark")
        )

    by_text = (
        to_signed_ranges(candidates, 1)
        .union(to_signed_ranges(unique, -1))
        .groupBy("row_key")
    )
    # Spark reuses one shuffle of `texts` for this join and the one in `_with_run_bytes`.
    joined = texts.join(
        by_text.agg(collect_set("mark").alias("marks")), "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id", "text", flatten("marks").alias("marks")
    ).mapInArrow(
        partial(_remove_spans_from_batches, depth=min_bytes),
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def _runs_in_shared_buckets(texts: DataFrame, depth: int) -> DataFrame:
    all_runs = texts.mapInArrow(
        partial(_find_runs, depth=depth),
        f"{RANGE_SCHEMA}, bucket bigint, digest bigint",
    )
    with staged_table(all_runs, "suffix-runs") as runs:
        bucket_ids = runs.groupBy("bucket").count().filter("count > 1").select("bucket")
        # Materializing both sides lets Spark split skewed buckets in the join.
        with staged_table(bucket_ids, "shared-buckets") as shared_buckets:
            return materialize(
                runs.join(shared_buckets, "bucket", "semi"), "suspect-runs"
            )


def _deduplicate_candidate_runs(candidates: DataFrame, depth: int) -> DataFrame:
    """Deduplicate runs, keeping only buckets in which at least one run occurs exactly once."""
    deduped = candidates.groupBy("bucket", "digest", "n_suffixes").agg(
        F.min(struct("row_key", "start")).alias("first"),
        (count("*") == 1).alias("single"),
    )
    with staged_table(
        deduped.select("bucket", "first.*", "n_suffixes", "single"), "runs"
    ) as runs:
        bucket_stats = runs.groupBy("bucket").agg(
            F.sum(col("n_suffixes") + (depth - 1)).alias("bucket_bytes"),
            bool_or("single").alias("is_open"),
        )
        with staged_table(
            bucket_stats.filter("is_open").drop("is_open"), "open-buckets"
        ) as buckets:
            return materialize(runs.join(buckets, "bucket"), "unsettled-runs")


def _with_run_bytes(runs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Add a `text` column covering the first `depth` bytes of every suffix in each run."""
    run_cols = runs.drop("row_key").columns
    runs_by_text = runs.groupBy("row_key").agg(
        collect_list(struct(*run_cols)).alias("runs")
    )
    runs_with_bytes = let(
        col("text"),
        lambda text: transform(
            "runs",
            lambda run: run.withField(
                "text", text.substr(run.start + 1, run.n_suffixes + (depth - 1))
            ),
        ),
    )
    return texts.join(runs_by_text, "row_key").select(
        "row_key", inline(runs_with_bytes)
    )


def _find_unique_by_refinement(runs: DataFrame, depth: int) -> DataFrame:
    by_bucket = (
        runs.drop("bucket_bytes").repartition("bucket").sortWithinPartitions("bucket")
    )
    return by_bucket.mapInArrow(partial(_refine_buckets, depth=depth), RANGE_SCHEMA)


def _find_unique_by_count(runs: DataFrame, depth: int) -> DataFrame:
    """Find unique suffixes by counting prefix hashes. Aggregating positions avoids a join back."""
    prefix_hashes = transform(
        sequence(lit(1), "n_suffixes"),
        lambda pos: xxhash64(col("text").substr(pos, lit(depth))),
    )
    suffixes = runs.select("*", posexplode(prefix_hashes).alias("step", "gram"))
    position = struct("row_key", (col("start") + col("step")).alias("start"))
    prefix_stats = suffixes.groupBy("bucket", "gram").agg(
        F.min(position).alias("place"),
        ((count("*") == 1) & bool_and("single")).alias("alone"),
    )
    return prefix_stats.filter("alone").select("place.*", lit(1).alias("n_suffixes"))


def _find_runs(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    # A larger maximum anchor offset gives fewer runs, but shorter q-grams and so more candidates.
    max_offset = min(2 * depth // 5, depth - GRAM_BYTES)
    q = depth - max_offset
    for batch in iter_text_batches(batches):
        row_indices = []
        starts = []
        lengths = []
        buckets = []
        digests = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            if len(text) >= depth:
                run_starts, counts, anchors = (
                    a.tolist() for a in find_anchored_runs(text, depth, max_offset)
                )
                row_indices += [row_index] * len(run_starts)
                starts += run_starts
                lengths += counts
                buckets += [
                    xxh3_64_intdigest(text[anchor : anchor + q]) for anchor in anchors
                ]
                digests += [
                    xxh3_64_intdigest(text[start : start + n + depth - 1])
                    for start, n in zip(run_starts, counts, strict=True)
                ]
        hashes = {"bucket": buckets, "digest": digests}
        yield pa.record_batch(
            _build_range_columns(batch["row_key"], row_indices, starts, lengths)
            | {
                name: np.array(values, np.uint64).view(np.int64)
                for name, values in hashes.items()
            }
        )


def _refine_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for runs in iter_group_batches(batches, "bucket", RUNS_PER_SORT):
        n_suffixes = runs["n_suffixes"].to_numpy()
        is_singleton = runs["single"].to_numpy()
        offsets = lengths_to_offsets(n_suffixes + (depth - 1))
        is_unique = _coverage(offsets[-1], offsets[:-1], n_suffixes, is_singleton) > 0
        is_unique[find_duplicate_suffixes(runs["text"].to_pylist(), depth)] = False
        positions, lengths = _find_true_runs(is_unique)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        starts = (
            runs["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
        )
        yield pa.record_batch(
            _build_range_columns(
                runs["row_key"].combine_chunks(), row_indices, starts, lengths
            )
        )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        texts = batch["text"].to_pylist()
        results = [
            (
                _remove_spans(text, ranges.values.to_numpy(), depth)
                if ranges.is_valid
                else ([], text)
            )
            for text, ranges in zip(texts, batch["marks"], strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array([spans for spans, _ in results], SPANS_TYPE),
                "kept": pa.array([remaining for _, remaining in results], pa.binary()),
            }
        )


def _remove_spans(
    text: bytes, ranges: np.ndarray, depth: int
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the removed spans and remaining bytes, given flat (start, length, sign) triples."""
    dup_starts, dup_lengths = _find_true_runs(
        _coverage(len(text), *ranges.reshape(-1, 3).T) > 0
    )
    is_removed = _coverage(len(text), dup_starts, dup_lengths + (depth - 1), 1) > 0
    starts, lengths = _find_true_runs(is_removed)
    spans = list(zip(starts.tolist(), (starts + lengths).tolist(), strict=True))
    return spans, np.frombuffer(text, np.uint8)[~is_removed].tobytes()


def _build_range_columns(
    row_keys: pa.Array, row_indices: Iterable, starts: Iterable, lengths: Iterable
) -> dict:
    return {
        "row_key": row_keys.take(np.array(row_indices, np.int64)),
        "start": np.array(starts, np.int32),
        "n_suffixes": np.array(lengths, np.int32),
    }


def _coverage(
    size: int, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray | int
) -> np.ndarray:
    """Return the total weight of the ranges covering each of `size` positions."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, starts + lengths, weights)
    return np.cumsum(deltas[:-1])


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = find_equal_runs(mask)
    return starts[mask[starts]], lengths[mask[starts]]
