"""Corpus table definitions and the row key that identifies a document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from flowsieve.operators.lookup import fits_broadcast
from flowsieve.sources.tables import Table
from flowsieve.workspace import materialize

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

ROW_KEY_TYPE = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a composite key that identifies a document and sorts by id, nulls last.

    A 64-bit hash of the text distinguishes documents with a duplicate or null id. The key is cast
    to the stored key type, because an implicit cast in a join would cause an extra shuffle.
    """
    return struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty())).cast(
        ROW_KEY_TYPE
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row_key` marked as `kept` in `decisions`.

    `decisions` has one row per input row. The texts are shuffled at most once, and only if there
    are duplicate rows or too many dropped keys to broadcast. Duplicate rows are reduced map-side
    first, so that shuffle has no hot keys.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    key_counts = decisions.groupBy("row_key", "kept").count()
    dropped_or_duplicated = materialize(
        key_counts.filter("NOT kept OR count > 1"), "copied-rows"
    )
    if not dropped_or_duplicated.filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["row_key"])
    dropped_keys = dropped_or_duplicated.filter("NOT kept").select("row_key")
    if fits_broadcast(dropped_keys):
        dropped_keys = broadcast(dropped_keys)
    return keyed_docs.join(dropped_keys, "row_key", "anti").select("document.*")
