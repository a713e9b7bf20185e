"""Build training sequences from raw documents: filter, deduplicate, resample sources and pack.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns. Null text is treated as empty, null IDs and sources are passed through, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm import plans
from flowsieve.llm.digest_index import DigestIndex, drop_exact_duplicates
from flowsieve.llm.divergence import drop_low_quality
from flowsieve.llm.documents import DOCUMENTS
from flowsieve.llm.mixing import mix_sources, tempered_weights
from flowsieve.llm.packing import bucket_sequences, write_buckets
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.session import build_session
from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import (
    materialize,
    get_shared_folder,
    staged_table,
    temporary_tables,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and non-prose documents. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID (nulls last)."""
    with get_shared_folder(spark).scratch("digest-index") as index_folder:
        return drop_exact_duplicates(docs, DigestIndex.open(index_folder))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_HAMMING_DISTANCE)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle the rows."""
    return mix_sources(docs, tempered_weights(plans.SOURCE_EXPONENT)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into sequences of power-of-two lengths, treating duplicates independently."""
    return bucket_sequences(plans.build_checksummed_chunks(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", resample_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging Parquet tables in the shared folder."""
    *upstream_stages, (final_name, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with ExitStack() as stack:
        for name, stage in upstream_stages:
            # Delete a stage's input and temporary tables as soon as its output is written.
            with stack.pop_all(), temporary_tables(spark):
                docs = stack.enter_context(
                    staged_table(stage(spark, docs, sf_dir), name)
                )
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the sequences partitioned by length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args(argv)
    spark = build_session("flowsieve corpus pipeline")
    with temporary_tables(spark):
        write_buckets(run(spark, args.tables), StoragePath(spark, args.output))


if __name__ == "__main__":
    main()
