"""Test that `select_kept_documents` returns the same full rows with broadcast and shuffle joins."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from flowsieve.llm.documents import select_kept_documents, row_key
from flowsieve.operators import lookup
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, create_documents_df
from tests.settings import spark_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("n_repeats", [1, 50])
@pytest.mark.parametrize("max_broadcast_bytes", [0, lookup.MAX_BROADCAST_BYTES])
def test_returns_each_kept_row_once(spark, monkeypatch, max_broadcast_bytes, n_repeats):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    duplicate_id_rows = [
        (60, "goes"),
        (None, "goes"),
        (60, "stays"),
        (None, "stays"),
    ] * n_repeats
    rows = [*dict.fromkeys(EDGE_CASE_ROWS), *duplicate_id_rows]
    docs_df = create_documents_df(spark, rows)
    keep_condition = ~col("text").eqNullSafe("goes")
    with spark_settings(spark, NO_AUTOMATIC_BROADCAST):
        result_df = select_kept_documents(
            docs_df,
            docs_df.select(row_key().alias("row_key"), keep_condition.alias("kept")),
        )
        assert result_df.columns == docs_df.columns
        assert collect_row_counts(result_df, "doc_id", "text") == Counter(
            {row for row in rows if row[1] != "goes"}
        )


def test_hot_key_rows_are_partially_aggregated_before_single_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    docs_df = spark.range(3000).selectExpr(
        "if(id % 30 = 0, id, 1) AS doc_id", "'same' AS text"
    )
    keep_flags_df = docs_df.select(
        row_key().alias("row_key"), expr("doc_id > 0 AS kept")
    )
    with spark_settings(spark, NO_AUTOMATIC_BROADCAST):
        result_df = select_kept_documents(docs_df, keep_flags_df)
        result_df.explain()
        assert result_df.count() == 100
    # Plan order, top down: the document shuffle, its partial aggregation, and the shuffle of the keys to drop.
    plan_steps = re.findall("Exchange|partial_first", capsys.readouterr().out)
    assert plan_steps == ["Exchange", "partial_first", "Exchange"]
