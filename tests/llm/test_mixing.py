"""Tests for source mixing: target weights, Poisson sampling and independence from partitioning."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length, lit, spark_partition_id

from flowsieve.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    explicit_weights,
    tempered_weights,
)
from flowsieve.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, create_documents_df


def create_corpus_df(spark, n_partitions: int = 4):
    """Create a corpus of 90% short 'web', 5% longer 'books' and 5% null-source documents."""
    source_expr = "CASE id % 20 WHEN 0 THEN 'books' WHEN 1 THEN NULL ELSE 'web' END"
    return spark.range(0, 20_000, 1, n_partitions).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        "repeat('x', if(id % 20 = 0, 39, 9)) AS text",
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (m, p)
        for m in (0.01, 1.0, 3.7, 2000.0)
        for p in (1e-9, 0.2, 0.5, 0.93, 0.999999)
    ]
    cases_df = create_local_dataframe(
        spark, [*cases, (0.0, 0.999)], "mean double, p double"
    )
    actual = [
        row[0]
        for row in cases_df.select(
            poisson_quantile(cases_df["mean"], cases_df.p)
        ).collect()
    ]
    assert actual == [reference_quantile(*case) for case in cases] + [0]


def test_text_share_per_source_matches_target_weights(spark):
    mixed_df = mix_sources(
        create_corpus_df(spark),
        explicit_weights({"web": 2, "books": 5, None: 3}),
        epochs=2,
    )
    sizes = (
        mixed_df.groupBy("document.source")
        .agg(F.sum(length("document.text") + 1))
        .collect()
    )
    expected = {"web": 92_000, "books": 230_000, None: 138_000}
    assert dict(sizes) == pytest.approx(expected, rel=0.04)

    copy_counts_df = (
        mixed_df.filter("document.source = 'books'").groupBy("document.doc_id").count()
    )
    [(mean, variance)] = copy_counts_df.agg(avg("count"), F.variance("count")).collect()
    assert variance == pytest.approx(mean, rel=0.15)


def test_shuffled_order_depends_on_seed_not_partitioning(spark):
    def collect_order(n_partitions: int, seed: int) -> list:
        mixed_df = mix_sources(
            create_corpus_df(spark, n_partitions), tempered_weights(0.5), seed=seed
        )
        return mixed_df.select("document.doc_id", "copy_no").collect()

    baseline = collect_order(2, seed=1)
    assert baseline == collect_order(7, seed=1) != collect_order(2, seed=2) and len(
        set(baseline)
    ) == len(baseline)
    assert 9000 < sum(row.doc_id for row in baseline[:1000]) / 1000 < 11_000


def test_output_is_globally_sorted_and_balanced_without_range_sampling(spark, capsys):
    mixed_df = mix_sources(create_corpus_df(spark), tempered_weights(0.5))
    mixed_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    keys, partition_ids = zip(
        *mixed_df.select("shuffle_key", spark_partition_id()).collect()
    )
    assert list(keys) == sorted(keys)
    assert list(Counter(partition_ids).values()) == pytest.approx(
        [len(keys) / 8] * 8, rel=0.1
    )


def test_tempered_weights_range_from_proportional_to_uniform(spark):
    proportional_rates = compute_sampling_rates(
        create_corpus_df(spark), tempered_weights(1)
    ).collect()
    assert [row.rate for row in proportional_rates] == pytest.approx([1, 1, 1])
    uniform_rates = compute_sampling_rates(
        create_corpus_df(spark), tempered_weights(0)
    ).collect()
    assert [row.target_share for row in uniform_rates] == pytest.approx([1 / 3] * 3)


def test_edge_case_rows_are_sampled_unchanged(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_df = mix_sources(docs_df, tempered_weights(1), epochs=20).select("document.*")
    assert mixed_df.columns == docs_df.columns
    sampled_counts = collect_row_counts(mixed_df, "doc_id", "text")
    assert sampled_counts.keys() == set(EDGE_CASE_ROWS)
    assert all(
        sampled_counts[row] % input_count == 0
        for row, input_count in Counter(EDGE_CASE_ROWS).items()
    )


def test_empty_input_or_zero_weight_returns_no_rows(spark):
    assert mix_sources(
        create_corpus_df(spark).limit(0), tempered_weights(0.5)
    ).isEmpty()
    assert mix_sources(
        create_corpus_df(spark), explicit_weights({"absent": 1})
    ).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        explicit_weights({"web": -1})
