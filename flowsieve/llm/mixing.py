"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target amount of text divided by its available amount. Each document
is replicated a Poisson-distributed number of times, with that rate as the mean. Sampling is based
on a hash of the document, so the mixture is deterministic across task retries and clusters.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.documents import row_key, text_or_empty
from flowsieve.llm.expressions import let
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.workspace import materialize


def explicit_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up target weights by source name. None matches null, and weights need not sum to 1."""
    if not all(0 <= weight < float("inf") for weight in (*weights.values(), default)):
        raise ValueError("weights must be finite and not negative")
    source = col("source")
    cases = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by its size raised to `exponent`: 1 is proportional, 0 is uniform."""
    return F.pow("source_chars", float(exponent))


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Compute the `target_share` of the mixture's text and the sampling `rate` per `source`.

    `weight` is an expression over `source` and `source_chars`. The mixture is `epochs` times the
    size of the corpus. A document's size is its character count plus one for the end-of-document
    marker. If all weights are 0, all rates are 0.
    """
    if not 0 <= epochs < float("inf"):
        raise ValueError("epochs must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        F.sum(length(text_or_empty()) + 1).alias("source_chars")
    )
    sources = materialize(sizes.withColumn("weight", weight), "source-sizes")
    [(total_chars, total_weight)] = sources.agg(
        F.sum("source_chars"), F.sum("weight")
    ).collect()
    share = col("weight") / total_weight if total_weight else lit(0.0)
    rate = share * (epochs * (total_chars or 0)) / col("source_chars")
    return sources.select("source", share.alias("target_share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample each document at its source's rate and return the rows in a random global order.

    The `document` struct holds all input columns. The other columns are `target_share` and `rate`
    from `compute_sampling_rates`, a zero-based `copy_no`, and the sort key `shuffle_key`. Null is
    treated as a separate source. Empty texts and null ids are sampled normally, and duplicate rows
    each get the same number of copies.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("origin")
    rates = compute_sampling_rates(docs, weight, epochs).select(
        join_key, "target_share", "rate"
    )
    hashed_docs = docs.select(
        join_key,
        xxhash64(lit(seed), row_key()).alias("draw"),
        struct("*").alias("document"),
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    n_copies = poisson_quantile(col("rate"), uniform)
    copies = skew_safe_join(hashed_docs, rates, ["origin"]).select(
        "*", posexplode(array_repeat(lit(True), n_copies)).alias("copy_no", "drawn")
    )
    key = xxhash64("draw", "copy_no").alias("shuffle_key")
    return _sort_by_shuffle_key(
        copies.select("document", "target_share", "rate", "copy_no", key)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    Terms are computed in log space because the first, exp(-mean), underflows for large means.
    """

    def invert_cdf(target: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            log_term = state.log_term + log(mean / k)
            next_state = _poisson_state(k, log_term, state.cumulative + exp(log_term))
            return when(state.cumulative > target, state).otherwise(next_state)

        # The tail probability beyond this count is below double precision.
        max_count = ceil(mean + 10 * sqrt(mean) + 20).cast("int")
        initial_state = _poisson_state(lit(0), -mean, exp(-mean))
        return aggregate(sequence(lit(1), max_count), initial_state, step).k

    return let(probability, invert_cdf)


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by `shuffle_key` using range partitioning.

    The hash is uniform, so the partition bounds are known in advance. `orderBy` would scan the
    corpus again to estimate them.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high_bits = shiftright("shuffle_key", 32) + 2**31
    partition_id = shiftright(high_bits * n_partitions, 32).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _poisson_state(k: Column, log_term: Column, cumulative: Column) -> Column:
    return struct(
        k.alias("k"), log_term.alias("log_term"), cumulative.alias("cumulative")
    )
