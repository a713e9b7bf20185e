"""Tests for licence scanning: exact marker matching and notice detection by position and key phrase."""

import re
from collections import Counter

from flowsieve.llm.licence_templates import MARKER_PHRASES, TEMPLATES
from flowsieve.llm.licences import inverse_document_frequencies, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)


def reference_marker_stats(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in MARKER_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def scan(spark, texts: list[str]) -> list:
    return (
        scan_licences(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_marker_stats_match_reference(spark):
    marker_texts = [
        "CC-BY cc_by cc by",
        "cc cc by by all rights",
        "ALL\nRIGHTS...reserved; General Public Licenses, general public license",
        "écc by, cc by, all rights reserved2",
        f"{generate_text(6, 5000)} all rights reserved",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(marker_texts, 100))
    result_df = scan_licences(create_documents_df(spark, rows))
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert collect_row_counts(result_df, *columns) == Counter(
        (doc_id, *reference_marker_stats(text)) for doc_id, text in rows
    )
    assert collect_row_counts(
        result_df.filter("n_base = 0"), "labels", "score"
    ).keys() == {("", 0.0)}


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(n, 60)} {t.wording}. {generate_text(-n, 60)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template, row in zip(TEMPLATES, scan(spark, texts), strict=True):
        assert {notice.label for notice in row.notices} == {template.label}
        assert row.score == 1.0 and 60 <= row.notices[0].start < 60 + len(
            template.wording.split()
        )


def test_reworded_notice_scores_lower_and_multiple_licences_are_reported(spark):
    reworded_row, multi_licence_row = scan(
        spark,
        [
            "Licensed to you under Apache License (v. 2.0)",
            "Released under the MIT License. Licensed under CC BY-NC 4.0. " * 300,
        ],
    )
    assert reworded_row.labels == "apache-2.0" and 0.5 <= reworded_row.score < 1
    assert (
        multi_licence_row.labels == "cc-by,cc-by-nc,mit"
        and multi_licence_row.n_base == 300
    )
    assert {notice.label: notice.start for notice in multi_licence_row.notices} == {
        "mit": 3,
        "cc-by-nc": 7,
    }


def test_misplaced_template_words_do_not_match_a_notice(spark):
    texts = [
        "Released the License under MIT",
        f"Licensed under the Apache License {generate_text(1, 40)} Version 2.0",
        "licensed under the GNU General Public License, version 9; 3",
    ]
    assert [(row.labels, row.score) for row in scan(spark, texts)] == [
        ("", 0),
        ("", 0),
        ("gpl", 0),
    ]


def test_idf_is_higher_for_rarer_terms(spark):
    docs_df = create_documents_df(spark, [(1, "mit mit apache"), (2, "MIT"), (3, None)])
    idf = inverse_document_frequencies(docs_df, TEMPLATES)
    assert idf["mit"] < idf["apache"] < idf["gnu"]


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
