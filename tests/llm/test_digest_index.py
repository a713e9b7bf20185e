"""Test that the digest index deduplicates documents by text across any number of batches."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from flowsieve.llm.digest_index import DigestIndex, drop_exact_duplicates
from flowsieve.sources.storage import StoragePath
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    doc_id_sort_key,
)
from tests.settings import spark_settings

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex.open(
        StoragePath(spark, str(tmp_path / "it's an index")), n_buckets=3
    )


def digest(text: str | None) -> str:
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def test_dedup_results_match_reference_grouping(spark, index):
    text_variants = ["a b", "a\tb", "a \r\n b", " a b", "a b\n", "a b", "A b", "\x0b"]
    rows = (
        EDGE_CASE_ROWS
        + [(-n - 1, text) for n, text in enumerate(text_variants)]
        + [(None, "a  b")]
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    expected = Counter(
        (
            doc_id,
            min(ids, key=doc_id_sort_key),
            len(ids),
            doc_id == min(ids, key=doc_id_sort_key),
            sha,
        )
        for sha, ids in groups.items()
        for doc_id in ids
    )
    assert (
        collect_row_counts(
            index.admit(create_documents_df(spark, rows)),
            *DEDUP_RESULT_COLUMNS,
            "text_sha256",
        )
        == expected
    )


def test_earlier_batch_takes_precedence_and_replay_is_idempotent(spark, index):
    index.admit(create_documents_df(spark, [(7, "old"), (8, "other")]))
    reopened_index = DigestIndex.open(index.folder, n_buckets=50)
    assert reopened_index.n_buckets == 3
    next_batch_df = create_documents_df(spark, [(1, "old"), (3, "new"), (2, "new")])
    for _ in range(2):
        actual = collect_row_counts(
            reopened_index.admit(next_batch_df), *DEDUP_RESULT_COLUMNS
        )
        assert actual == Counter([(1, 7, 1, False), (3, 2, 2, False), (2, 2, 2, True)])
        assert spark.read.parquet(str(index.folder)).count() == 3


def test_sort_merge_join_does_not_shuffle_index(spark, index, capsys):
    index.admit(create_documents_df(spark, [(n, f"text {n}") for n in range(100)]))
    for file in spark.read.parquet(str(index.folder)).inputFiles():
        digests = [
            row.digest for row in spark.read.parquet(file.replace("%20", " ")).collect()
        ]
        assert digests == sorted(digests)
    incoming_df = spark.range(10).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    with index.table() as table, spark_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        index.unseen(incoming_df, table).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("n_buckets", [None, 5])
def test_compaction_preserves_entries_and_reduces_file_count(
    spark, index, tmp_path, n_buckets
):
    def list_files(folder: StoragePath) -> list[str]:
        return spark.read.parquet(str(folder)).inputFiles()

    for start_id in (0, 50):
        index.admit(
            create_documents_df(
                spark, [(n, f"text {n}") for n in range(start_id, start_id + 50)]
            )
        )
    compacted_index = index.compacted(
        StoragePath(spark, str(tmp_path / "compact")), n_buckets
    )
    assert (
        len(list_files(compacted_index.folder))
        == compacted_index.n_buckets
        == (n_buckets or 3)
    )
    assert len(list_files(index.folder)) == 6

    next_batch_df = create_documents_df(
        spark, [(n + 1000, f"text {n}") for n in range(101)]
    )
    assert collect_row_counts(
        compacted_index.admit(next_batch_df), "keep_id"
    ) == Counter((n,) for n in [*range(100), 1100])
    with pytest.raises(FileExistsError):
        index.compacted(compacted_index.folder)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, index):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df, index)
    assert deduped_df.columns == docs_df.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 50)}
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_batch_returns_no_rows(spark, index):
    assert index.admit(create_documents_df(spark, [])).isEmpty()


def test_keeps_all_distinct_texts_with_null_ids(spark, index):
    # Use enough rows that a 32-bit hash would collide.
    docs_df = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert drop_exact_duplicates(docs_df, index).count() == 300_000
