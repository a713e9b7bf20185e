"""Row-level column expressions for texts and word arrays. None of them requires a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    lit,
    regexp_extract_all,
    transform,
    when,
)

# In Java regular expressions, whitespace is exactly the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate an expression used inside a lambda for each array element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of all matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def find_indexes(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the elements that satisfy `predicate`."""
    return array_compact(
        transform(array, lambda item, index: when(predicate(item), index))
    )


def total(values: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
