"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.llm.languages import ENGLISH, LanguageProfile
from flowsieve.workspace import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za mer lon tes dra".split()


def generate_text(
    seed: int, n_words: int = 150, profile: LanguageProfile = ENGLISH
) -> str:
    """Generate sentences of pseudowords mixed with the language's common words at their usual frequencies."""
    rng = random.Random(seed)
    frequencies = profile.word_shares
    sampled_words = rng.choices(
        [*frequencies, None],
        [*frequencies.values(), 1 - sum(frequencies.values())],
        k=n_words,
    )
    words = [
        word or "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        for word in sampled_words
    ]
    sentences = [
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "a b c\x1cd\x85e   f　 g",
    "ÀÉ İ K ß 異常 \U0001f6a8 é \x00 it's <|endoftext|> 12 ...",
    "same line\n\n\nsame line\nsame line\r\n \n \n",
    "ha " * 700,
    "x" * 3000,
    "### $$$ | <b> 100% & *",
    generate_text(1),
    generate_text(2, 30_000),
]

# The edge-case texts, then a duplicate row, a duplicate text, a duplicate ID with different text, and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (11, generate_text(1)),
    (50, generate_text(1)),
    (3, generate_text(3)),
    (None, generate_text(4)),
    (None, generate_text(5)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key kept count score label node root digest bucket start length offset features weight "
    "rate draw document origin parts name marks words n_words col spans copy_no keep_id"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(3)
    return docs_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row for order-independent comparisons."""
    return Counter(map(tuple, df.select(*columns).collect()))


def doc_id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
