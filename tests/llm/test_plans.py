"""Tests for the corpus plans and pipeline on the supplied tables and on edge cases."""

import re
import zlib

import pytest
from pyspark.sql.functions import avg, col, lit, when

import corpus_pipeline
from flowsieve.llm import plans, plans_sql
from flowsieve.llm.documents import DOCUMENTS, LABELS
from flowsieve.operators import lookup
from flowsieve.workspace import materialize, get_shared_folder
from tests.brute_force import assert_same_rows, auc, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from tests.settings import spark_settings

TRAINING_PLANS = {
    plans.preference_quality: ("quality", 1, 3),
    plans.toxic_spans: ("toxic", 2, 4),
}


def test_exact_copies_matches_reference_sql(spark, small):
    assert_same_rows(
        plans.exact_copies(spark, small), run_sql(small, plans_sql.EXACT_COPIES)
    )


@pytest.mark.parametrize("plan", [plans.divergence_rules, plans.licence_scan])
def test_rules_and_scans_avoid_python_udfs_and_shuffles(spark, tiny, capsys, plan):
    plan(spark, tiny).explain()
    physical_plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan


@pytest.mark.parametrize(
    "plan", [plans.exact_copies, plans.simhash_groups, plans.source_mixture]
)
def test_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, tiny, monkeypatch, plan
):
    expected = plan(spark, tiny).toArrow()
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "N_HOT_KEYS", 3)
    assert_same_rows(plan(spark, tiny), expected)


def test_divergence_rules_keep_high_quality_and_reject_low_quality(spark, small):
    labelled_df = plans.divergence_rules(spark, small).join(
        LABELS.read(spark, small), "doc_id"
    )
    by_label = labelled_df.where("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


@pytest.mark.parametrize("plan", TRAINING_PLANS)
def test_predicts_held_out_labels_without_leakage(spark, small, tmp_path, plan):
    label_column, fold, n_folds = TRAINING_PLANS[plan]
    scored_df = materialize(plan(spark, small), "scored")
    labels_df = LABELS.read(spark, small)
    scored_pdf = scored_df.join(labels_df, "doc_id").toArrow().to_pandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % n_folds == fold for n in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert auc(held_out_pdf.score, held_out_pdf[label_column]) > 0.8
    assert (held_out_pdf.predicted == held_out_pdf[label_column]).mean() > 0.92

    is_held_out = col("doc_id").isin(held_out_pdf.doc_id.tolist())
    flipped_label = when(is_held_out, 1 - col(label_column)).otherwise(
        col(label_column)
    )
    labels_df.withColumn(label_column, flipped_label).write.parquet(
        str(tmp_path / LABELS.file_name)
    )
    masked_df = DOCUMENTS.read(spark, small).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / DOCUMENTS.file_name))
    rerun_scores = dict(plan(spark, str(tmp_path)).select("doc_id", "score").collect())
    assert rerun_scores == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect()), abs=1e-6
    )


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_text(8, 3000)
    variant_rows = [
        (60, long_text),
        (61, long_text.replace(" ", "  ")),
        (62, f"{long_text} more"),
        (63, long_text.upper()),
    ]
    rows = (
        EDGE_CASE_ROWS + variant_rows + [(n, generate_text(n)) for n in range(100, 140)]
    )
    docs_df = create_documents_df(spark, rows).withColumn(
        "source", when(col("doc_id") > 110, "web")
    )
    id_counts, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""), name)
        id_counts[name] = collect_row_counts(
            docs_df.where("start = 0") if name == "pack" else docs_df, "doc_id"
        )
    assert (63,) not in id_counts["quality_rules"] and id_counts[
        "quality_rules"
    ].total() == 50
    assert id_counts["quality_rules"] - id_counts["exact_dedup"] == {
        (11,): 1,
        (50,): 1,
        (61,): 1,
    }
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {(62,): 1}
    assert (
        id_counts["mix"].keys() < id_counts["near_dedup"].keys()
        and max(id_counts["mix"].values()) > 1
    )
    assert id_counts["pack"] == id_counts["mix"]


def test_stages_evaluate_rules_once_and_shuffle_text_at_most_once(
    spark, tiny, capsys, monkeypatch
):
    docs_df = DOCUMENTS.read(spark, tiny)
    corpus_pipeline.quality_rules(spark, docs_df, tiny).explain()
    assert capsys.readouterr().out.partition("FileScan")[0].count("array_min") == 1
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        corpus_pipeline.exact_dedup(spark, docs_df, tiny).explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
        corpus_pipeline.exact_dedup(spark, docs_df, tiny).explain()
    # One shuffle is for the documents, the other for the deduplication lookup table.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_main_writes_buckets_and_cleans_up_intermediate_tables(spark, tiny, tmp_path):
    tables_before = set(get_shared_folder(spark).names())
    corpus_pipeline.main([tiny, str(tmp_path / "out")])
    sequences = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences) > 100
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in sequences)
    assert set(get_shared_folder(spark).names()) == tables_before


def test_pipeline_handles_empty_input(spark, tiny, tmp_path):
    DOCUMENTS.read(spark, tiny).limit(0).write.parquet(
        str(tmp_path / DOCUMENTS.file_name)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
