"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each incoming batch
is reduced to its distinct digests, which are sort-merge joined with the buckets. Neither the index
nor the text is shuffled, so a small batch stays cheap regardless of the index size.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
)

from flowsieve.llm.documents import (
    ROW_KEY_TYPE,
    select_kept_documents,
    row_key,
    text_or_empty,
)
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import materialize, staged_table

BUCKET_COUNT_FILE = "_buckets"
INDEX_ENTRY_SCHEMA = f"digest binary, keeper {ROW_KEY_TYPE}"

# Matches any whitespace run except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of `text` after collapsing ASCII whitespace runs to one space."""
    return unhex(sha2(regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " "), 256))


@dataclass(frozen=True)
class DigestIndex:
    """Maps each ingested text's digest to its canonical document. Supports a single writer."""

    folder: StoragePath
    n_buckets: int

    @classmethod
    def open(cls, folder: StoragePath, n_buckets: int | None = None) -> "DigestIndex":
        """Open or create the index in `folder`.

        A new index gets `n_buckets` buckets, by default one per shuffle partition.
        """
        bucket_count_path = folder / BUCKET_COUNT_FILE
        if not bucket_count_path.exists():
            default_buckets = folder.spark.conf.get("spark.sql.shuffle.partitions")
            bucket_count_path.publish_text(str(n_buckets or default_buckets))
        return cls(folder, int(bucket_count_path.read_text()))

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index and return a deduplication decision for each row.

        The columns are `doc_id`; `keep_id`, the canonical document for this text; `group_size`, the
        number of rows in the batch with this text; `kept`; `text_sha256`; and `row_key`. The
        canonical document is the one with the smallest id (nulls last) in the first batch that
        contained the text. Null and empty texts are equal. Duplicate rows are all counted and get
        the same decision.

        Idempotent: replaying a batch, e.g. after a failure, adds nothing and returns the same
        decisions.
        """
        digests = materialize(
            docs.select(
                row_key().alias("row_key"), text_digest(text_or_empty()).alias("digest")
            ),
            "digests",
        )
        digest_counts = digests.groupBy("digest").agg(
            F.min("row_key").alias("first_row"), count("*").alias("group_size")
        )
        # Stage the aggregate, or Spark might join first and send all copies of a text to one task.
        with staged_table(
            digest_counts, "digest-groups"
        ) as groups, self.table() as table:
            self.unseen(groups, table).select("digest", "first_row").write.insertInto(
                table
            )
            indexed_groups = self._merged(groups, table, "inner")
            duplicates = indexed_groups.filter(
                "group_size > 1 OR first_row != keeper"
            ).drop("first_row")
            joined = skew_safe_join(digests, duplicates, ["digest"], "left")
        canonical_key = coalesce("keeper", "row_key")
        return joined.select(
            "row_key.doc_id",
            canonical_key.doc_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_key == col("row_key")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )

    def unseen(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merged(df, table, "anti")

    def compacted(
        self, folder: StoragePath, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Write a compacted copy to the new `folder`, with one sorted file per bucket.

        Every batch adds a file to each bucket, and an index may outgrow its bucket count; pass
        `n_buckets` to rebucket it. The copy is published only once it is complete, and this index
        is left unchanged.
        """
        if folder.exists():
            raise FileExistsError(str(folder))
        # Read as plain Parquet: a bucketed scan would skip the shuffle and keep the many files.
        entries = folder.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(str(self.folder))
        with folder.replacing() as staging_path:
            new_index = DigestIndex.open(staging_path, n_buckets or self.n_buckets)
            with new_index.table() as table:
                new_index._by_bucket(entries).write.insertInto(table)
        return DigestIndex.open(folder)

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index in the catalog so Spark can use its bucketing, and yield the name.

        The table is external, so dropping it on exit does not delete the files.
        """
        spark = self.folder.spark
        name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {name} ({INDEX_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            "LOCATION {folder}",
            folder=self.folder.absolute(),
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    def _merged(self, df: DataFrame, table: str, how: str) -> DataFrame:
        entries = df.sparkSession.table(table)
        return self._by_bucket(df).hint("merge").join(entries, "digest", how)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the documents kept by `index.admit`, with all columns and no duplicate rows."""
    return select_kept_documents(docs, index.admit(docs))
