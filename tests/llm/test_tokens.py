"""Tests that encoding, packing and per-section token counts match full-text tokenization."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flowsieve.llm import attribution
from flowsieve.llm.attribution import TokenOverlapPolicy, attribute_tokens
from flowsieve.llm.documents import DOCUMENTS
from flowsieve.llm.packing import (
    power_of_two_lengths,
    bucket_sequences,
    tokenize_and_chunk,
    write_buckets,
)
from flowsieve.llm.tokenizer import Encoder, read_tokenizer
from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from tests.settings import spark_settings

TOKENIZER_JSON = read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t\x1c\x85  aZé×1.,#'異\U0001f6a8",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]


def encode(text: str | None):
    return TOKENIZER.encode(text or "", add_special_tokens=False)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_per_word_encoding_matches_full_text_ids_and_spans(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string()))
    spans = np.column_stack(ENCODER.character_spans(encoded))
    char_offsets = accumulate(map(len, texts), initial=0)
    for text, char_offset, (start, end) in zip(
        texts, char_offsets, pairwise(encoded.id_offsets), strict=False
    ):
        assert encoded.ids[start:end].tolist() == encode(text).ids
        assert list(map(tuple, spans[start:end] - char_offset)) == encode(text).offsets


def test_rejects_tokenizer_without_per_word_encoding_support():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_lengths_split_into_full_sequences_then_powers_of_two(spark):
    assert power_of_two_lengths(2400, 2048) == [2048, 256, 64, 32]
    assert power_of_two_lengths(4096, 2048) == [2048, 2048]
    assert power_of_two_lengths(7, 2048) == [4, 2, 1]
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(
            create_documents_df(spark, []), TOKENIZER_JSON, 1, max_length=1000
        )


def test_written_buckets_contain_every_token_exactly_once(spark, tmp_path):
    sequences_df = bucket_sequences(
        tokenize_and_chunk(
            create_documents_df(spark, EDGE_CASE_ROWS), TOKENIZER_JSON, end_id=1
        )
    )
    write_buckets(sequences_df, StoragePath(spark, str(tmp_path / "buckets")))
    chunks = (
        spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    )
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, chunk.start + n, token)
        for chunk in chunks
        for n, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    )
    tokenized_docs = [
        (doc_id, [*encode(text).ids, 1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )

    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    assert max(chunk.length for chunk in chunks) == 2048
    for length, bucket_size in Counter(chunk.length for chunk in chunks).items():
        assert [c.bucket_position for c in chunks if c.length == length] == list(
            range(bucket_size)
        )
    assert all(c.length.bit_count() == 1 and len(c.ids) == 4 * c.length for c in chunks)


def test_texts_are_encoded_only_once(spark, tiny, capsys):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        bucket_sequences(
            tokenize_and_chunk(DOCUMENTS.read(spark, tiny), TOKENIZER_JSON, 1)
        ).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_bucket_layout_ignores_row_order_and_spreads_duplicates(spark):
    rows = [(n, "a b c") for n in range(200)] + [(7, "a b c")] * 9

    def collect_layout(input_rows: list) -> Counter:
        chunks_df = tokenize_and_chunk(
            create_documents_df(spark, input_rows), TOKENIZER_JSON, 1
        )
        return collect_row_counts(
            bucket_sequences(chunks_df), "doc_id", "bucket_position", "offset"
        )

    actual = collect_layout(rows)
    assert actual == collect_layout(rows[::-1]) and collect_layout([]) == {}
    duplicate_positions = [position for doc_id, position, _ in actual if doc_id == 7]
    assert (
        len(duplicate_positions) == 10
        and max(duplicate_positions) - min(duplicate_positions) > 50
    )


def reference_token_counts(
    sections: list[str], rule: TokenOverlapPolicy
) -> list[tuple[int, int]]:
    """Count total and boundary-crossing tokens per section using a character-to-section lookup."""
    section_by_char = [index for index, section in enumerate(sections) for _ in section]
    counts = [[0, 0] for _ in sections]
    for start, end in encode("".join(sections)).offsets:
        token_sections = section_by_char[start:end]
        max_overlap_section = Counter(token_sections).most_common(1)[0][0]
        assigned_section = {
            TokenOverlapPolicy.FIRST: token_sections[0],
            TokenOverlapPolicy.LAST: token_sections[-1],
        }.get(rule, max_overlap_section)
        counts[assigned_section][0] += 1
        counts[assigned_section][1] += token_sections[0] != token_sections[-1]
    return list(map(tuple, counts))


@pytest.mark.parametrize("rule", TokenOverlapPolicy)
def test_assigns_boundary_crossing_tokens_by_overlap_policy(spark, rule):
    text = generate_text(3, 200) + " 異常\U0001f6a8 information"
    layouts = [
        ["Hello ", "world"],
        ["in", "", "format", "ion"],
        ["wo", "rd"],
        [text[n : n + 3] for n in range(0, len(text), 3)],
    ]
    rows = [
        (n, [("part", section) for section in sections])
        for n, sections in enumerate(layouts)
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, parts array<struct<name string, text string>>"
    )
    section_counts_df = attribute_tokens(docs_df, col("parts"), TOKENIZER_JSON, rule)
    actual = [
        (r.n_tokens, r.n_crossing)
        for r in section_counts_df.orderBy("doc_id", "section_no").collect()
    ]
    assert actual == [
        count
        for sections in layouts
        for count in reference_token_counts(sections, rule)
    ]


@pytest.mark.parametrize("cut", [attribution.split_lines, attribution.split_sentences])
def test_section_counts_sum_to_document_totals(spark, cut):
    section_counts = attribute_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), cut(col("text")), TOKENIZER_JSON
    ).collect()
    actual = defaultdict(lambda: np.zeros(2))
    expected = defaultdict(lambda: np.zeros(2))
    for row in section_counts:
        actual[row.doc_id] += row.n_chars, row.n_tokens
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(text or ""), len(encode(text).ids)
    np.testing.assert_equal(dict(actual), dict(expected))
    first_sections = Counter(
        (r.doc_id, r.first_char, r.doc_tokens)
        for r in section_counts
        if r.section_no == 0
    )
    assert first_sections == Counter(
        (doc_id, 0, len(encode(text).ids)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_fields_map_to_sections_and_null_is_treated_as_empty(spark):
    rows = [(1, "Big", "news today"), (2, None, "news")]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, title string, body string"
    )
    sections = attribution.fields("title", "body", separator=" ")
    columns = ("doc_id", "section", "first_char", "n_tokens", "n_crossing")
    assert collect_row_counts(
        attribute_tokens(docs_df, sections, TOKENIZER_JSON), *columns
    ) == Counter(
        [
            (1, "title", 0, 1, 0),
            (1, "body", 4, 2, 1),
            (2, "title", 0, 0, 0),
            (2, "body", 0, 1, 0),
        ]
    )
    assert attribute_tokens(docs_df.limit(0), sections, TOKENIZER_JSON).isEmpty()
