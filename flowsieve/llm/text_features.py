"""Surface-level text features for training a quality model."""

import math
import operator
import re
import string

from flowsieve.llm.languages import PROFILES

FEATURE_NAMES = (
    "log_words",
    "shortness",
    "log_word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "common_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)

COMMON_WORDS = frozenset(
    word.encode() for profile in PROFILES for word in profile.word_shares
)
PROSE_PUNCTUATION = ".,;:!?'\"()-"
CHARACTER_SETS = tuple(
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        PROSE_PUNCTUATION,
        re.sub(f"[{re.escape(PROSE_PUNCTUATION)}]", "", string.punctuation),
        "\n",
    )
)


def extract_text_features(text: bytes) -> list[float]:
    """Return the features of a UTF-8 text in `FEATURE_NAMES` order. Values are always finite.

    Features from `capitals` onward are ratios, square-root transformed to amplify small values.
    """
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    ratios = [
        *(
            1 - len(text.translate(None, chars)) / n_bytes if text else 0
            for chars in CHARACTER_SETS
        ),
        sum(map(COMMON_WORDS.__contains__, words)) / n_words,
        _duplicate_ratio(words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        _duplicate_ratio(trigrams),
        _duplicate_ratio(lines),
    ]
    length_features = [math.log(n_words), n_words**-0.5, math.log(n_bytes / n_words)]
    return length_features + [math.sqrt(ratio) for ratio in ratios]


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0
