"""Detect licence notices using a positional index of their rarest words.

The first scan computes the document frequency of each template word. The index lists a template's
words by descending IDF, each with its offsets in the template. The second scan probes the rarest
words that a document shares with each template: a word at position p with offset o votes for a
notice starting at p - o. Where different words agree, the template's key phrases are verified.

Both scans are row-level SQL expressions. Only the document frequency counts are shuffled.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from flowsieve.functions.numbers import constant_array
from flowsieve.llm.documents import text_or_empty
from flowsieve.llm.expressions import let, find_indexes, total
from flowsieve.llm.licence_templates import MARKER_PHRASES, TEMPLATES, LicenceTemplate

# Before splitting on spaces, lowercase A-Z and replace non-alphanumeric ASCII with a space.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALISATION_TABLE = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text against a template.

    The `n_probes` rarest template words in the text are looked up. At least `min_votes` of them
    must agree on the start position, within `slack` words. The words matched there must account
    for at least `min_score` of the template's total IDF.
    """

    n_probes: int = 6
    min_votes: int = 2
    slack: int = 2
    min_score: float = 0.5


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    markers: Mapping[str, str] = MARKER_PHRASES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the marker phrases and licence notices in every row, with `doc_id` and `n_words`.

    - `n_base`, `first_word`, `last_word`, `base_labels`: the number of marker phrase matches, the
      zero-based word positions where the first and last start, and their labels.
    - `notices`: per matching template, its `label`, `score`, and the `start` of its first key
      phrase. Only the highest-scoring match is returned, with ties broken by earliest position.
    - `labels`, `score`: the marker and notice labels, and the best notice score (0 if none).

    Labels are deduplicated, sorted and comma-separated. A null or empty text has counts of 0, null
    positions and empty labels. Duplicate rows get the same result, and a null id stays null.
    """
    idf = inverse_document_frequencies(docs, templates)
    index = _build_positional_index(templates, idf)

    def scan_document(words: Column) -> Column:
        notices = let(
            _licence_words(words, list(idf)),
            lambda doc_terms: transform(
                index, lambda t: _best_template_match(words, doc_terms, t, config)
            ),
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _marker_positions(words, markers).alias("marks"),
            array_compact(notices).alias("notices"),
        )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return docs.select(
        "doc_id", inline(array(let(_normalised_words(), scan_document)))
    ).select(
        "doc_id",
        "n_words",
        size("marks").cast("bigint").alias("n_base"),
        array_min("marks.start").cast("bigint").alias("first_word"),
        array_max("marks.start").cast("bigint").alias("last_word"),
        format_labels(col("marks.label")).alias("base_labels"),
        format_labels(concat("marks.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        "notices",
    )


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_phrase(template.wording)}
    )
    doc_terms = docs.select(
        explode(array_append(_licence_words(_normalised_words(), vocabulary), ""))
    )
    doc_freqs = dict(doc_terms.groupBy("col").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _normalised_words() -> Column:
    return array_remove(
        split(translate(text_or_empty(), *_NORMALISATION_TABLE), " "), ""
    )


def _tokenize_phrase(phrase: str) -> list[str]:
    return [
        word
        for word in phrase.translate(str.maketrans(*_NORMALISATION_TABLE)).split(" ")
        if word
    ]


def _licence_words(words: Column, vocabulary: list[str]) -> Column:
    return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))


def _build_positional_index(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
) -> Column:
    entries = []
    for template in templates:
        words = _tokenize_phrase(template.wording)
        postings = [
            {
                "word": word,
                "idf": idf[word],
                "offsets": [
                    offset for offset, token in enumerate(words) if token == word
                ],
            }
            for word in sorted(set(words), key=lambda word: (-idf[word], word))
        ]
        phrases = [_tokenize_phrase(phrase) for phrase in template.key_phrases]
        entries.append(
            {
                "label": template.label,
                "n_words": len(words),
                "postings": postings,
                "keys": phrases,
            }
        )
    return constant_array(
        entries,
        "struct<label: string, n_words: int, keys: array<array<string>>, "
        "postings: array<struct<word: string, idf: double, offsets: array<int>>>>",
    )


def _best_template_match(
    words: Column, doc_terms: Column, template: Column, config: MatchConfig
) -> Column:
    """Return the best verified match, or null. `doc_terms` holds the text's licence words."""
    postings = F.filter(
        template.postings, lambda posting: array_contains(doc_terms, posting.word)
    )
    starts = _candidate_starts(words, F.slice(postings, 1, config.n_probes), config)
    verified = transform(
        starts, lambda start: _verify_candidate(words, start, template, config.slack)
    )

    def build_notice(best_match: Column) -> Column:
        score = 1 - best_match.missing
        notice = struct(
            template.label.alias("label"), score.alias("score"), best_match.start
        )
        return when(score >= config.min_score, notice)

    has_key_words = forall(
        flatten(template.keys), lambda word: array_contains(doc_terms, word)
    )
    return when(has_key_words, let(array_min(verified), build_notice))


def _candidate_starts(words: Column, probes: Column, config: MatchConfig) -> Column:
    """Return the start positions supported by at least `min_votes` distinct probe words."""

    def get_votes(posting: Column) -> Column:
        def starts_within_slack(position: Column) -> Column:
            earliest = position - config.slack
            latest = position + config.slack
            return flatten(
                transform(posting.offsets, lambda o: sequence(earliest - o, latest - o))
            )

        positions = find_indexes(words, lambda word: word == posting.word)
        return array_distinct(flatten(transform(positions, starts_within_slack)))

    def filter_by_min_votes(votes: Column) -> Column:
        lookahead = config.min_votes - 1
        return array_distinct(
            F.filter(votes, lambda s, i: s == get(votes, i + lookahead))
        )

    return let(sort_array(flatten(transform(probes, get_votes))), filter_by_min_votes)


def _verify_candidate(
    words: Column, start: Column, template: Column, slack: int
) -> Column:
    """Return the candidate's `missing` IDF fraction and the `start` of its first key phrase.

    The result is null unless the candidate window contains all key phrases.
    """
    window_start = greatest(start - slack, lit(0))

    def check_window(window: Column) -> Column:
        missing_postings = F.filter(
            template.postings, lambda p: ~array_contains(window, p.word)
        )
        missing_fraction = total(missing_postings.idf) / total(template.postings.idf)
        return let(
            transform(template.keys, lambda phrase: _phrase_positions(window, phrase)),
            lambda phrase_starts: when(
                forall(phrase_starts, lambda starts: size(starts) > 0),
                struct(
                    missing_fraction.alias("missing"),
                    (window_start + coalesce(get(phrase_starts, 0)[0], lit(0))).alias(
                        "start"
                    ),
                ),
            ),
        )

    return let(
        F.slice(words, window_start + 1, template.n_words + 2 * slack), check_window
    )


def _phrase_matches_at(words: Column, phrase: Column, position: Column) -> Column:
    return forall(
        transform(
            phrase, lambda word, offset: word.eqNullSafe(get(words, position + offset))
        ),
        lambda is_match: is_match,
    )


def _phrase_positions(words: Column, phrase: Column) -> Column:
    candidates = find_indexes(words, lambda word: word == get(phrase, 0))
    return F.filter(
        candidates, lambda position: _phrase_matches_at(words, phrase, position)
    )


def _marker_positions(words: Column, markers: Mapping[str, str]) -> Column:
    """Return the `label` and `start` of every marker phrase match."""
    entries = [
        {"label": label, "words": _tokenize_phrase(phrase)}
        for phrase, label in markers.items()
    ]
    phrases = constant_array(entries, "struct<label: string, words: array<string>>")
    candidates = find_indexes(
        words, lambda word: word.isin([entry["words"][0] for entry in entries])
    )

    def match_markers_at(position: Column) -> Column:
        matches = F.filter(
            phrases, lambda phrase: _phrase_matches_at(words, phrase.words, position)
        )
        return transform(
            matches, lambda phrase: struct(phrase.label, position.alias("start"))
        )

    return flatten(transform(candidates, match_markers_at))
