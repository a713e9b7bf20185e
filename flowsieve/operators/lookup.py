"""Join a large DataFrame with possibly skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import materialize

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 * 2**20

# Number of most frequent keys treated as hot. Any other key holds less than 0.1% of the rows.
N_HOT_KEYS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Scans it once to measure its size."""
    [(size_bytes,)] = df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).collect()
    return size_bytes <= MAX_BROADCAST_BYTES


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    folder: StoragePath | None = None,
) -> DataFrame:
    """Perform an 'inner' or 'left' join without sending all rows of a hot key to one task.

    The lookup table is materialized in the shared folder or `folder`, then measured. A small table
    is broadcast in full. For a large one, only the entries for hot keys are broadcast, and the
    remaining keys use a shuffle join.
    """
    keys = list(keys)
    materialized_df = materialize(lookup_df, "lookup", folder)
    if fits_broadcast(materialized_df):
        return df.join(broadcast(materialized_df), keys, how)

    # Struct equality is null-safe per field, so a null key can be hot like any other.
    join_key = struct(*keys)
    key_counts_df = df.groupBy(join_key.alias("hot_key")).count().orderBy(desc("count"))
    hot_keys_df = broadcast(
        materialize(key_counts_df.limit(N_HOT_KEYS), "hot-keys", folder)
    )
    is_hot = join_key == col("hot_key")
    hot_lookup_df = broadcast(materialized_df.join(hot_keys_df, is_hot, "semi"))
    hot_df = df.join(hot_keys_df, is_hot, "semi").join(hot_lookup_df, keys, how)
    return hot_df.unionByName(
        df.join(hot_keys_df, is_hot, "anti").join(materialized_df, keys, how)
    )
