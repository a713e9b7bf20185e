"""Test that quality rules compute correct metrics, keep prose and reject low-quality text."""

import math
import re
from collections import Counter

import pytest

from flowsieve.llm.divergence import QualityRules, check_quality, drop_low_quality
from flowsieve.llm.languages import ENGLISH, PROFILES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_base_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def jensen_shannon_distance(counts: list[int], reference_probs: list[float]) -> float:
    def entropy(probs) -> float:
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [
        (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
    ]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def test_base_metrics_match_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, " ".join(words)) for n, words in enumerate(boundary_cases)
    ]
    result_df = check_quality(create_documents_df(spark, rows))
    expected = Counter(
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in rows
    )
    assert collect_row_counts(result_df, *BASE_COLUMNS, "base_failed") == expected
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_class_and_word_distances_match_jensen_shannon(spark):
    docs_df = create_documents_df(spark, [(1, "The cat, of 12 € — THE end.")])
    [actual] = check_quality(docs_df, QualityRules(profiles=(ENGLISH,))).collect()
    word_counts = [{"the": 2, "of": 1}.get(word, 0) for word in ENGLISH.word_shares] + [
        2
    ]
    word_probs = [*ENGLISH.word_shares.values(), 1 - sum(ENGLISH.word_shares.values())]
    assert actual.class_distance == pytest.approx(
        jensen_shannon_distance([10, 4, 2, 7, 3, 1], ENGLISH.class_shares)
    )
    assert actual.word_distance == pytest.approx(
        jensen_shannon_distance(word_counts, word_probs)
    )


def test_keeps_prose_and_detects_language(spark):
    rows = [(n, generate_text(n, 200 + 20 * n, PROFILES[n % 4])) for n in range(24)]
    actual = collect_row_counts(
        check_quality(create_documents_df(spark, rows)), "doc_id", "kept", "language"
    )
    assert actual == Counter((n, True, PROFILES[n % 4].language) for n in range(24))


def test_distance_rules_reject_low_quality_text_only_above_length_thresholds(spark):
    text = generate_text(7, 300)
    uncommon_words = [
        w for w in text.split() if w.lower().strip(".") not in ENGLISH.word_shares
    ]
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(uncommon_words),
        str(list(range(200))),
    ]
    docs_df = create_documents_df(spark, enumerate(low_quality_texts))
    assert collect_row_counts(check_quality(docs_df), "base_failed", "kept") == {
        (False, False): 4
    }
    lenient_rules = QualityRules(guard_chars=10_000, guard_words=1000)
    assert collect_row_counts(check_quality(docs_df, lenient_rules), "kept") == {
        (True,): 4
    }


def test_drop_low_quality_preserves_columns_and_duplicates(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == {
        (11,): 2,
        (12,): 1,
        (50,): 1,
        (3,): 1,
        (None,): 2,
    }


def test_empty_text_has_no_language_and_empty_input_returns_no_rows(spark):
    result_df = check_quality(create_documents_df(spark, [(1, None), (2, "")]))
    assert collect_row_counts(result_df, "kept", "language", "class_distance") == {
        (False, None, None): 2
    }
    assert check_quality(create_documents_df(spark, [])).isEmpty()
