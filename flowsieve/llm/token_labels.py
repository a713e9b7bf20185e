"""Derive weak token-level labels from document-level labels.

A cue is a word, or a stem such as 'idiot*', that occurs far more often in toxic documents than in
others. Near-duplicates of one toxic document make all its rare words look like cues, so a cue is
kept only if it ranks among the strongest in more than one document. In toxic documents, words that
match a cue are tagged 1. All other words, and all words in non-toxic documents, are tagged 0.
"""

import re
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    desc,
    explode,
    flatten,
    inline,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from flowsieve.llm.batches import map_texts
from flowsieve.llm.crf import STEM_LENGTHS

TOKEN_PATTERN = re.compile(r"\w+")

MIN_TOXIC_DOCUMENTS = 3
MIN_TOXIC_SHARE = 0.7
NOMINATIONS_PER_DOCUMENT = 3
MIN_NOMINATIONS = 2
# A cue much weaker than the document's strongest cue is treated as a chance co-occurrence.
MIN_SHARE_OF_BEST = 0.6
# Z-score of the Wilson interval. Cues are ranked by the lower bound of their toxic fraction.
CONFIDENCE_Z = 2.0

PASSAGE_WORDS = 24


def get_candidate_cues(word: str) -> list[str]:
    """Return the lowercased word, followed by its stems that are shorter than the word."""
    word = word.lower()
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)),
    ]


def find_cues(examples: DataFrame) -> frozenset[str]:
    """Extract cues from deduplicated `text` and `label` rows, at most three per toxic document."""
    tokenized = map_texts(
        examples.select(xxhash64("text").alias("example"), "label", "text"),
        lambda texts: [
            ([*map(get_candidate_cues, set(TOKEN_PATTERN.findall(text)))],)
            for text in texts
        ],
        "words array<array<string>>",
    )
    doc_cues = tokenized.select(
        "label", explode(array_distinct(flatten("words"))).alias("cue")
    )
    n_toxic, n_total = F.sum("label"), count("*")
    is_predictive = (n_toxic >= MIN_TOXIC_DOCUMENTS) & (
        n_toxic >= MIN_TOXIC_SHARE * n_total
    )
    strengths = doc_cues.groupBy("cue").agg(
        when(is_predictive, _wilson_lower_bound(n_toxic, n_total)).alias("strength")
    )

    toxic_words = tokenized.filter("label = 1").selectExpr(
        "example", "explode(words) AS cues"
    )
    candidates = toxic_words.selectExpr(
        "example", "cues[0] AS word", "explode(cues) AS cue"
    )
    cues_by_word = candidates.join(strengths.dropna(), "cue").groupBy("example", "word")
    best_cues = cues_by_word.agg(F.max(struct("strength", "cue")).alias("best"))
    rank_window = Window.partitionBy("example").orderBy(desc("best"), "word")
    is_top_cue = (row_number().over(rank_window) <= NOMINATIONS_PER_DOCUMENT) & (
        col("best.strength")
        >= MIN_SHARE_OF_BEST * F.max("best.strength").over(rank_window)
    )
    top_cues = best_cues.withColumn("nominated", is_top_cue).filter("nominated")
    doc_counts = (
        top_cues.select("example", "best.cue").distinct().groupBy("cue").count()
    )
    return frozenset(
        row.cue for row in doc_counts.filter(col("count") >= MIN_NOMINATIONS).collect()
    )


def build_tagged_passages(examples: DataFrame, cues: frozenset[str]) -> DataFrame:
    """Split texts into passages of `words` and `tags`. `telling` flags those containing a cue."""

    def split_passages(text: str) -> Iterator[tuple]:
        words = TOKEN_PATTERN.findall(text)
        cue_words = {
            word for word in set(words) if not cues.isdisjoint(get_candidate_cues(word))
        }
        for passage in batched(words, PASSAGE_WORDS):
            yield passage, [word in cue_words for word in passage]

    chunked = map_texts(
        examples.select("label", "text"),
        lambda texts: [(list(split_passages(text)),) for text in texts],
        "passages array<struct<words: array<string>, cued: array<boolean>>>",
    )
    return chunked.select("label", inline("passages")).select(
        "words",
        transform("cued", lambda is_cue: is_cue.cast("int") * col("label")).alias(
            "tags"
        ),
        array_contains("cued", True).alias("telling"),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
