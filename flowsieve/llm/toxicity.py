"""Detect toxic spans and score documents with a conditional random field (CRF).

The forward-backward algorithm gives each word's marginal probability of being toxic. Consecutive
words above a threshold form a toxic span. The document score is a logistic function of the top few
marginals, so additional non-toxic text neither inflates nor dilutes it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, make_valid_utf8, struct

from flowsieve.llm.batches import find_equal_runs, map_texts
from flowsieve.llm.crf import ChainCrf, Sequences, fit_crf
from flowsieve.llm.documents import text_or_empty
from flowsieve.llm.learning import bounded_sample, fit_logistic
from flowsieve.llm.token_labels import TOKEN_PATTERN, find_cues, build_tagged_passages
from flowsieve.workspace import staged_table

MAX_DOCUMENTS = 20_000
MAX_PASSAGES = 30_000

N_PEAKS = 3
SPAN_THRESHOLD = 0.5
CALIBRATION_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and its calibration: weights for the top `N_PEAKS` marginals, then intercept."""

    tagger: ChainCrf
    calibration: tuple[float, ...]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> ToxicityModel:
    """Train on up to `max_documents` sampled from `get_consistent_labels`, where 1 means toxic.

    Texts are deduplicated. With no toxic examples, the tagger tags nothing and all documents get
    the same low score. With no examples at all, that score is 0.
    """
    sampled_labels = broadcast(bounded_sample(labels, col("doc_id"), max_documents))
    texts = _select_utf8_texts(docs).join(
        sampled_labels.select("doc_id", "label"), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    with staged_table(deduplicated, "toxicity-examples") as examples:
        tagger = fit_tagger(
            build_tagged_passages(examples, find_cues(examples)), max_passages
        )
        rows = sorted(
            _apply_tagger(examples, tagger).select("peaks", "label").collect()
        )
    if not rows:
        return ToxicityModel(tagger, (*[0.0] * N_PEAKS, -np.inf))
    features = np.array([[*row.peaks, 1.0] for row in rows])
    calibration = fit_logistic(
        features, np.array([row.label for row in rows]), CALIBRATION_RIDGE
    )
    return ToxicityModel(tagger, tuple(calibration.tolist()))


def fit_tagger(passages: DataFrame, max_passages: int = MAX_PASSAGES) -> ChainCrf:
    """Fit the CRF on short passages of `words` with derived or manually annotated `tags`.

    The sample is stratified: up to half of `max_passages` are `telling` passages (those with a
    cue), which would be too rare in a uniform sample.
    """
    with staged_table(passages, "tagged-passages") as staged:
        with_cues, without_cues = (
            bounded_sample(
                staged.filter(condition), struct("words", "tags"), max_passages // 2
            )
            for condition in ("telling", "NOT telling")
        )
        rows = with_cues.collect() + without_cues.collect()
    tags = np.array([tag for row in rows for tag in row.tags], np.int64)
    return fit_crf(Sequences.of([row.words for row in rows]), tags)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and the toxic `spans` for each row, without a shuffle.

    Each span has zero-based `start` and `end` character offsets and its maximum `probability`. A
    text that is null or has no words gets no spans and the score of a fully non-toxic text.
    Duplicate rows get identical results, and null ids are preserved.
    """
    *weights, intercept = model.calibration
    logit = sum((col("peaks")[i] * w for i, w in enumerate(weights)), lit(intercept))
    score = 1 / (1 + exp(-logit))
    return _apply_tagger(_select_utf8_texts(docs), model.tagger).select(
        "doc_id", score.alias("score"), "spans"
    )


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))


def _apply_tagger(df: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Compute `peaks` and `spans`. The tagger (a fixed 4 MB) is serialized with the tasks."""

    def tag_batch(texts: list[str]) -> Iterator[tuple]:
        sequences = Sequences.of([TOKEN_PATTERN.findall(text) for text in texts])
        # Round off floating-point noise that depends on the other texts in the batch.
        marginals = tagger.marginals(sequences).round(9)
        for text, (start, end) in zip(texts, pairwise(sequences.offsets), strict=True):
            doc_marginals = marginals[start:end]
            peaks = np.sort(np.append(doc_marginals, np.zeros(N_PEAKS)))[
                : -N_PEAKS - 1 : -1
            ].tolist()
            yield peaks, (
                _extract_toxic_spans(text, doc_marginals)
                if peaks[0] > SPAN_THRESHOLD
                else []
            )

    spans_type = "array<struct<start: bigint, end: bigint, probability: double>>"
    return map_texts(df, tag_batch, f"peaks array<double>, spans {spans_type}")


def _extract_toxic_spans(
    text: str, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    words = list(TOKEN_PATTERN.finditer(text))
    is_toxic = marginals > SPAN_THRESHOLD
    return [
        (
            words[start].start(),
            words[start + length - 1].end(),
            marginals[start : start + length].max(),
        )
        for start, length in zip(*find_equal_runs(is_toxic), strict=True)
        if is_toxic[start]
    ]
