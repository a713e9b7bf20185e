"""Reference character and word distributions of ordinary prose, by language."""

from collections.abc import Mapping
from dataclasses import dataclass

CHARACTER_CLASSES = (
    "small letters",
    "capitals",
    "digits",
    "blanks",
    "punctuation",
    "others",
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's relative frequencies of the `CHARACTER_CLASSES` and its most common words."""

    language: str
    class_shares: tuple[float, ...]
    word_shares: Mapping[str, float]


# Rounded relative frequencies of the character classes and the top 20 words in running text.
ENGLISH = LanguageProfile(
    "en",
    (0.776, 0.025, 0.005, 0.165, 0.028, 0.001),
    {
        "the": 0.060,
        "of": 0.030,
        "and": 0.027,
        "to": 0.025,
        "a": 0.021,
        "in": 0.019,
        "is": 0.010,
        "that": 0.010,
        "it": 0.009,
        "for": 0.009,
        "was": 0.008,
        "on": 0.007,
        "with": 0.007,
        "as": 0.006,
        "be": 0.006,
        "by": 0.005,
        "at": 0.005,
        "are": 0.004,
        "this": 0.004,
        "from": 0.004,
    },
)
GERMAN = LanguageProfile(
    "de",
    (0.776, 0.050, 0.005, 0.142, 0.026, 0.001),
    {
        "der": 0.034,
        "die": 0.033,
        "und": 0.024,
        "in": 0.017,
        "den": 0.011,
        "das": 0.011,
        "von": 0.010,
        "zu": 0.010,
        "mit": 0.009,
        "sich": 0.008,
        "ist": 0.008,
        "auf": 0.007,
        "für": 0.007,
        "im": 0.007,
        "nicht": 0.007,
        "des": 0.007,
        "ein": 0.007,
        "dem": 0.006,
        "eine": 0.006,
        "als": 0.005,
    },
)
FRENCH = LanguageProfile(
    "fr",
    (0.777, 0.020, 0.005, 0.160, 0.037, 0.001),
    {
        "de": 0.050,
        "la": 0.027,
        "le": 0.022,
        "et": 0.020,
        "les": 0.018,
        "à": 0.017,
        "des": 0.015,
        "en": 0.013,
        "un": 0.011,
        "du": 0.010,
        "une": 0.009,
        "est": 0.009,
        "que": 0.009,
        "pour": 0.008,
        "qui": 0.007,
        "dans": 0.007,
        "par": 0.006,
        "pas": 0.006,
        "sur": 0.006,
        "au": 0.006,
    },
)
SPANISH = LanguageProfile(
    "es",
    (0.786, 0.022, 0.005, 0.163, 0.023, 0.001),
    {
        "de": 0.065,
        "la": 0.040,
        "que": 0.030,
        "el": 0.029,
        "en": 0.027,
        "y": 0.026,
        "a": 0.020,
        "los": 0.016,
        "se": 0.012,
        "del": 0.012,
        "las": 0.011,
        "un": 0.010,
        "por": 0.010,
        "con": 0.009,
        "no": 0.009,
        "una": 0.008,
        "su": 0.007,
        "para": 0.007,
        "es": 0.007,
        "al": 0.006,
    },
)

PROFILES = (ENGLISH, GERMAN, FRENCH, SPANISH)
