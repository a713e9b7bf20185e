"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.llm.documents import DOCUMENTS
from flowsieve.llm.repeats import MAX_BUCKET_BYTES, remove_duplicate_substrings
from flowsieve.llm.suffixes import find_duplicate_suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.settings import spark_settings


def sliding_windows(text: bytes, depth: int) -> list[bytes]:
    return [text[start : start + depth] for start in range(len(text) - depth + 1)]


def reference_repeat_removal(rows: list[tuple], depth: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        window for _, text in texts for window in sliding_windows(text, depth)
    )
    results = Counter()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, depth)):
            if window_counts[window] > 1:
                removal_mask[start : start + depth] = b"\x01" * depth
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results[
            doc_id,
            len(text),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        ] += 1
    return results


def run_repeat_removal(spark, rows: list[tuple], *args) -> Counter:
    results = remove_duplicate_substrings(
        create_documents_df(spark, rows), *args
    ).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    )


def make_rows_with_repeats() -> list[tuple[int, str]]:
    """Build rows with intra- and cross-document repeats below, at and above the length threshold."""
    texts = [
        f"{n}<{generate_text(n, 80)[:size]}>{n}"
        for n, size in enumerate((397, 398, 399), 20)
    ]
    texts += [
        f"[<{generate_text(n, 80)[:size]}>]"
        for n, size in enumerate((397, 398, 399), 20)
    ]
    texts += [
        f"{generate_text(n, 70)} é{generate_text(30, 90)[n - 40 :]}異{generate_text(-n, 30)}"
        for n in range(40, 70)
    ]
    texts += [
        f"{generate_text(31, 90)} {generate_text(32, 20)} {generate_text(31, 90)}",
        "y" * 400,
        "z" * 401,
    ]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("max_bucket_bytes", [MAX_BUCKET_BYTES, 3000])
def test_matches_reference_on_injected_repeats_and_edge_cases(spark, max_bucket_bytes):
    rows = EDGE_CASE_ROWS + make_rows_with_repeats()
    assert run_repeat_removal(
        spark, rows, 400, max_bucket_bytes
    ) == reference_repeat_removal(rows, 400)


@pytest.mark.parametrize(
    ("depth", "max_bucket_bytes"), [(8, 10**6), (21, 10**6), (24, 80)]
)
def test_matches_reference_on_random_binary_strings(spark, depth, max_bucket_bytes):
    rng = random.Random(depth)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(600)))) for n in range(depth * 4)
    ]
    assert run_repeat_removal(
        spark, rows, depth, max_bucket_bytes
    ) == reference_repeat_removal(rows, depth)


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 7, b"ab" * 5, b"\xff"])).map(b"".join),
        max_size=5,
    ),
    st.integers(8, 40),
)
def test_finds_exactly_the_suffixes_with_a_shared_prefix(texts, depth):
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, depth)
    )
    expected = [
        sum(map(len, texts[:text_index])) + start
        for text_index, text in enumerate(texts)
        for start, window in enumerate(sliding_windows(text, depth))
        if window_counts[window] > 1
    ]
    assert sorted(find_duplicate_suffixes(texts, depth)) == expected


def test_texts_are_shuffled_only_once(spark, tiny, capsys):
    large_table_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, large_table_settings):
        remove_duplicate_substrings(DOCUMENTS.read(spark, tiny)).explain()
    assert (
        capsys.readouterr().out.count("ReadSchema: struct<doc_id:bigint,text:string>")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == {}
