"""Quality rules that reject texts whose character or word distribution diverges from prose.

Two histograms of a text, one of character classes and one of a language's most frequent words, are
compared with each language profile by Jensen-Shannon distance. Everything runs as one SQL
expression per row, so the rules need a single scan and no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowsieve.functions.numbers import constant_array
from flowsieve.llm.documents import text_or_empty
from flowsieve.llm.expressions import WORD_PATTERN, let, extract_matches, total
from flowsieve.llm.languages import PROFILES, LanguageProfile

LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
UPPERCASE_PATTERN = r"[\p{Lu}\p{Lt}]+"
DIGIT_PATTERN = r"\p{N}+"
PUNCTUATION_PATTERN = r"""[.,;:!?¡¿…'"()\p{Pd}\p{Pi}\p{Pf}]+"""
MARKUP_SYMBOL_PATTERN = r"[#*$%&|<>]+"

NGRAM_SIZE = 3
START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Distances range from 0 (identical histograms) to 1 (disjoint).

    Sampling noise alone puts a short text's histogram far from any profile, so each distance
    threshold applies only once the text reaches `guard_chars` characters or `guard_words` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.20
    max_word_distance: float = 0.30
    guard_chars: int = 200
    guard_words: int = 120
    profiles: tuple[LanguageProfile, ...] = PROFILES


def check_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id` and the fields of `quality_report` for every row.

    Rows are evaluated independently, so duplicate rows get the same result and a null id stays
    null. A null or empty text has counts of 0, a null language and null distances, and is rejected.
    """
    return docs.select("doc_id", inline(array(quality_report(text_or_empty(), rules))))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `check_quality`, including duplicates, with all their columns."""
    return docs.filter(quality_report(text_or_empty(), rules).kept)


def quality_report(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with a text's quality metrics and its pass/fail result.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their length.
    - `n_symbols`, `n_dup_lines`: markup symbols, and non-blank lines that duplicate an earlier one.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    - `base_failed`: the text has too few words, or too many of them are in duplicate trigrams.
    - `kept`: the text passes the base rules and meets both distance thresholds for some language.
    - `language`, `class_distance`, `word_distance`: the nearest language, with ties broken by name.
      Languages that meet the thresholds take precedence.
    """

    def build_report(counts: Column) -> Column:
        base = counts.base
        failed = (base.n_words < rules.min_words) | (
            100 * base.n_repeat_words > rules.max_repeat_percent * base.n_words
        )
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return let(
            when(base.n_words > 0, _min_profile_distance(counts, rules)),
            lambda nearest: struct(
                *[base[name].cast("bigint").alias(name) for name in metric_names],
                failed.alias("base_failed"),
                (~failed & ~nearest.too_far.eqNullSafe(True)).alias("kept"),
                nearest.language.alias("language"),
                nearest.class_distance.alias("class_distance"),
                nearest.word_distance.alias("word_distance"),
            ),
        )

    return let(
        let(
            extract_matches(text, WORD_PATTERN),
            lambda words: _count(text, words, rules),
        ),
        build_report,
    )


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the base-2 distance between a histogram and a distribution; null if all counts are 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(n: Column) -> Column:
        terms = zip_with(
            counts, probabilities, lambda k, q: kl_term(k / n, q) + kl_term(q, k / n)
        )
        return when(n > 0, sqrt(greatest(total(terms) / 2, lit(0.0))))

    return let(total(counts), compute_distance)


def _count(text: Column, words: Column, rules: QualityRules) -> Column:
    """Compute all the counts that require a pass over the text."""
    common_words = sorted(
        {word for profile in rules.profiles for word in profile.word_shares}
    )
    token_counts = let(
        extract_matches(lower(text), r"\p{L}+"),
        lambda tokens: struct(
            size(tokens).alias("n_all"),
            let(
                F.filter(tokens, lambda word: word.isin(common_words)), _frequencies
            ).alias("common"),
        ),
    )

    # Most characters are lowercase letters, so count the other classes in the short remainder.
    def build_counts(non_whitespace: Column, remainder: Column) -> Column:
        pattern_counts = array(
            *[
                _count_matching_chars(remainder, pattern)
                for pattern in (UPPERCASE_PATTERN, DIGIT_PATTERN, PUNCTUATION_PATTERN)
            ]
        )
        class_counts = let(
            pattern_counts,
            lambda n: array(
                length(non_whitespace) - length(remainder),
                n[0],
                n[1],
                length(text) - length(non_whitespace),
                n[2],
                length(remainder) - n[0] - n[1] - n[2],
            ),
        )
        base = struct(
            size(words).cast("bigint").alias("n_words"),
            length(non_whitespace).alias("word_chars"),
            _count_matching_chars(remainder, MARKUP_SYMBOL_PATTERN).alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            _count_words_in_duplicate_ngrams(words)
            .cast("bigint")
            .alias("n_repeat_words"),
        )
        return struct(
            base.alias("base"),
            class_counts.alias("classes"),
            token_counts.alias("spelled"),
        )

    return let(
        array_join(words, ""),
        lambda non_whitespace: let(
            regexp_replace(non_whitespace, LOWERCASE_PATTERN, ""),
            lambda remainder: build_counts(non_whitespace, remainder),
        ),
    )


def _min_profile_distance(counts: Column, rules: QualityRules) -> Column:
    profiles = constant_array(
        [
            {
                "language": profile.language,
                "class_shares": profile.class_shares,
                "words": list(profile.word_shares),
                "shares": [
                    *profile.word_shares.values(),
                    1 - sum(profile.word_shares.values()),
                ],
            }
            for profile in rules.profiles
        ],
        "struct<language: string, class_shares: array<double>, "
        "words: array<string>, shares: array<double>>",
    )
    word_counts = counts.spelled.common

    def apply_thresholds(
        language: Column, class_distance: Column, word_distance: Column
    ) -> Column:
        is_class_outlier = (total(counts.classes) >= rules.guard_chars) & (
            class_distance > rules.max_class_distance
        )
        is_word_outlier = (counts.base.n_words >= rules.guard_words) & (
            word_distance > rules.max_word_distance
        )
        return struct(
            (is_class_outlier | is_word_outlier).alias("too_far"),
            word_distance.alias("word_distance"),
            class_distance.alias("class_distance"),
            language.alias("language"),
        )

    def compare_to_profile(profile: Column) -> Column:
        profile_word_counts = transform(
            profile.words, lambda word: coalesce(word_counts[word], lit(0))
        )
        histogram = let(
            profile_word_counts,
            lambda n: array_append(n, counts.spelled.n_all - total(n)),
        )
        distances = array(
            jensen_shannon_distance(counts.classes, profile.class_shares),
            coalesce(
                let(histogram, lambda n: jensen_shannon_distance(n, profile.shares)),
                lit(1.0),
            ),
        )
        return let(
            distances, lambda pair: apply_thresholds(profile.language, pair[0], pair[1])
        )

    return array_min(transform(profiles, compare_to_profile))


def _frequencies(items: Column) -> Column:
    """Return a map from each distinct item to its count. Intended for low-cardinality arrays."""

    def build_entry(item: Column) -> Column:
        return struct(item, size(items) - size(array_remove(items, item)))

    return map_from_entries(transform(array_distinct(items), build_entry))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_words_in_duplicate_ngrams(words: Column) -> Column:
    """Count the word positions covered by duplicate n-grams, which sorting makes adjacent.

    Integers sort much faster than strings, so a first pass sorts packed keys (hash in the high
    bits, start offset in the low bits). Only the resulting candidates are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(NGRAM_SIZE)]

    def pack_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), START_BITS) + start

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - (NGRAM_SIZE - 1), lit(0)))
    packed_keys = transform(first_words, pack_key)
    candidates = _items_with_duplicate_keys(
        packed_keys, lambda key: shiftright(key, START_BITS)
    )
    duplicates = _items_with_duplicate_keys(
        transform(candidates, key_to_ngram), lambda ngram: ngram.words
    )
    spans = transform(
        duplicates, lambda ngram: sequence(ngram.start, ngram.start + (NGRAM_SIZE - 1))
    )
    return size(array_distinct(flatten(spans)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Sorting the items must also order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        duplicate_indexes = transform(
            sorted_items,
            lambda item, i: when(key(item) == key(get(sorted_items, i - 1)), i),
        )
        pairs = transform(array_compact(duplicate_indexes), lambda i: array(i - 1, i))
        return transform(array_distinct(flatten(pairs)), lambda i: sorted_items[i])

    return let(sort_array(items), find_adjacent_duplicates)
