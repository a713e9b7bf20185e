"""Count tokens per document field or section, matching the tokenization a model would receive.

Encoding sections separately gives incorrect counts because tokens can span section boundaries.
Instead, each document is encoded once and token character spans are joined to section spans. An
overlap policy assigns each boundary-crossing token to one section, so counts sum to the total.
"""

from collections.abc import Iterable, Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from flowsieve.functions.fence import prevent_filter_pushdown
from flowsieve.llm.batches import find_equal_runs, lengths_to_offsets, iter_text_batches
from flowsieve.llm.expressions import extract_matches
from flowsieve.llm.tokenizer import Encoder

# Both patterns consume trailing whitespace and use possessive quantifiers to avoid backtracking.
LINE_PATTERN = r"[^\n]++\n*+|\n++"
SENTENCE_PATTERN = r"[^.!?\n]++[.!?]*+\s*+|[.!?\n]++\s*+"

TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, section_no bigint, section string, first_char bigint, n_chars bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


class TokenOverlapPolicy(Enum):
    """Policy for assigning a token that overlaps multiple sections."""

    FIRST = "the one with its first character"
    LAST = "the one with its last character"
    LARGEST = "the one with most of its characters, the first on a tie"


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending `separator` to all but the last."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    return array(
        *[
            _section_struct(lit(name), concat(col(name).cast("string"), lit(suffix)))
            for name, suffix in zip(columns, suffixes, strict=True)
        ]
    )


def split_lines(text: Column) -> Column:
    """Split text into 'line' sections, preserving trailing line breaks."""
    return transform(
        extract_matches(text, LINE_PATTERN),
        lambda line: _section_struct(lit("line"), line),
    )


def split_sentences(text: Column) -> Column:
    """Split text into 'sentence' sections that end after `.`, `!`, `?` or a line break."""
    return transform(
        extract_matches(text, SENTENCE_PATTERN),
        lambda sentence: _section_struct(lit("sentence"), sentence),
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer: str,
    policy: TokenOverlapPolicy = TokenOverlapPolicy.LARGEST,
) -> DataFrame:
    """Return one `TOKEN_COUNT_SCHEMA` row per section, without a shuffle.

    `sections` is an array of (`name`, `text`) structs whose concatenated texts form the document.
    `tokenizer` comes from `read_tokenizer`. `n_crossing` is how many of a section's `n_tokens`
    were assigned by `policy`. Sections with null or empty text have no tokens. A document without
    sections yields one empty section with a null name. Duplicate rows are counted separately, and
    null IDs are preserved.
    """
    default_sections = array(_section_struct(lit(None).cast("string"), lit("")))
    input_df = docs.select(
        col("doc_id").cast("bigint"), prevent_filter_pushdown(sections).alias("parts")
    )
    sections_df = input_df.withColumn(
        "parts", when(size("parts") > 0, input_df.parts).otherwise(default_sections)
    )
    texts = transform(
        "parts.text", lambda text: make_valid_utf8(coalesce(text, lit("")))
    )
    concatenated_df = sections_df.select(
        "doc_id", "parts.name", texts.alias("texts")
    ).select(
        "doc_id",
        "name",
        transform("texts", lambda text: length(text).cast("bigint")).alias("n_chars"),
        array_join("texts", "").alias("text"),
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in iter_text_batches(batches):
            yield _count_section_tokens(batch, encoder, policy)

    return concatenated_df.mapInArrow(count_tokens, TOKEN_COUNT_SCHEMA)


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, policy: TokenOverlapPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether it crosses a section boundary in `bounds`."""
    first_section = np.searchsorted(bounds, starts, "right") - 1
    last_section = np.searchsorted(bounds, ends, "left") - 1
    crosses_boundary = first_section != last_section
    if policy is not TokenOverlapPolicy.LARGEST:
        return (
            first_section if policy is TokenOverlapPolicy.FIRST else last_section
        ), crosses_boundary

    n_overlaps = (last_section - first_section + 1)[crosses_boundary]
    token_idx = np.repeat(np.flatnonzero(crosses_boundary), n_overlaps)
    section_offset = np.arange(len(token_idx)) - np.repeat(
        lengths_to_offsets(n_overlaps)[:-1], n_overlaps
    )
    section_idx = first_section[token_idx] + section_offset
    overlap = np.minimum(ends[token_idx], bounds[section_idx + 1]) - np.maximum(
        starts[token_idx], bounds[section_idx]
    )
    max_overlap_idx = np.lexsort((section_idx, -overlap, token_idx))[
        find_equal_runs(token_idx)[0]
    ]
    first_section[token_idx[max_overlap_idx]] = section_idx[max_overlap_idx]
    return first_section, crosses_boundary


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _count_section_tokens(
    batch: pa.RecordBatch, encoder: Encoder, policy: TokenOverlapPolicy
) -> pa.RecordBatch:
    encoded = encoder.encode(batch["text"])
    n_chars = batch["n_chars"].flatten().to_numpy()
    bounds = lengths_to_offsets(n_chars)
    section_idx, crosses_boundary = assign_tokens_to_sections(
        *encoder.character_spans(encoded), bounds, policy
    )

    n_sections = batch["n_chars"].value_lengths().to_numpy()
    doc_idx = np.repeat(np.arange(len(batch)), n_sections)
    first_section = lengths_to_offsets(n_sections)[doc_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section_no": np.arange(len(n_chars)) - first_section,
            "section": batch["name"].flatten(),
            "first_char": bounds[:-1] - bounds[first_section],
            "n_chars": n_chars,
            "n_tokens": np.bincount(section_idx, minlength=len(n_chars)),
            "n_crossing": np.bincount(
                section_idx[crosses_boundary], minlength=len(n_chars)
            ),
            "doc_tokens": np.diff(encoded.id_offsets)[doc_idx],
        }
    )
