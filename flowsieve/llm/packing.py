"""Pack documents into training sequences whose lengths are powers of two.

A 2,400-token document is split into chunks of 2,048, 256, 64 and 32: full-length chunks first, then
the binary decomposition of the remainder. Each chunk is one sequence, and sequences are bucketed by
length for batch sampling. This needs no padding, and no sequence crosses a document boundary.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowsieve.llm.batches import iter_text_batches
from flowsieve.llm.documents import text_or_empty
from flowsieve.llm.tokenizer import TOKEN_ID_DTYPE, Encoder
from flowsieve.operators.ordering import with_running_totals
from flowsieve.sources.storage import StoragePath

# To assign row numbers, each bucket is split into 2 ** 14 hash ranges that each fit in one task.
RANGE_BITS = 14

# Sequence ids are interleaved across buckets, with one bucket per power of two.
MAX_BUCKETS = 32
SEQUENCE_COLUMNS = ("sequence_id", "offset", "bucket_position")


def power_of_two_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Split `n_tokens` into the fewest powers of two up to `max_length`, in descending order."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full + powers


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids into power-of-two chunks.

    `tokenizer` is the definition returned by `read_tokenizer`. Each chunk has `doc_id`, `start`,
    `length`, `doc_tokens`, and `ids` packed as little-endian uint32. A null or empty text yields
    one chunk containing only `end_id`. Duplicate rows each yield their own chunks, and null
    document ids are preserved.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"the sequence length {max_length} is not a power of two")
    schema = StructType.fromDDL(
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    chunk_type = to_arrow_type(schema)
    width = TOKEN_ID_DTYPE.itemsize
    end_token = end_id.to_bytes(width, "little")

    def iter_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        start, n_tokens = 0, len(ids) // width
        for length in power_of_two_lengths(n_tokens, max_length):
            yield doc_id, start, length, n_tokens, ids[
                start * width : (start + length) * width
            ]
            start += length

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in iter_text_batches(batches):
            encoded = encoder.encode(batch["text"])
            chunks = []
            bounds = pairwise(encoded.id_offsets.tolist())
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), bounds, strict=True
            ):
                chunks += iter_chunks(
                    doc_id, encoded.ids[start:end].tobytes() + end_token
                )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, schema)


def bucket_sequences(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each chunk a `bucket_position`, a unique `sequence_id`, and an `offset` of 0.

    Positions are consecutive from 0 within each length bucket. The order is random but
    deterministic for a given seed, and duplicate chunks are ordered independently. The input is
    evaluated only once.
    """
    structs = chunks.drop(*SEQUENCE_COLUMNS).select(struct("*").alias("piece"))
    counts = structs.groupBy("piece").count()
    copies = counts.select("piece", explode(sequence(lit(1), "count")).alias("copy_no"))
    sort_key = xxhash64(
        lit(seed), "piece.doc_id", "piece.start", "piece.doc_tokens", "copy_no"
    )
    with_ranges = copies.select(
        struct(sort_key.alias("draw"), "piece").alias("place"),
        "piece.length",
        shiftright(sort_key, 64 - RANGE_BITS).alias("range_no"),
        lit(1).alias("sequences"),
    )
    position = col("running_sequences") - 1
    sequence_id = position * MAX_BUCKETS + bit_count(col("length") - 1)
    new_cols = zip(
        (sequence_id, lit(0).cast("bigint"), position), SEQUENCE_COLUMNS, strict=True
    )
    numbered = with_running_totals(with_ranges, ["length"], "place", ["sequences"])
    return numbered.select(
        "place.piece.*", *[column.alias(name) for column, name in new_cols]
    )


def write_buckets(sequences: DataFrame, folder: StoragePath) -> None:
    """Write sequences as Parquet, with one `length=<n>` partition per bucket."""
    with folder.replacing() as staging_path:
        sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
        sorted_sequences.write.partitionBy("length").parquet(str(staging_path))
