"""Expressions for numeric columns and arrays."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    try_divide,
    when,
)


def finite_sql(*values: str) -> str:
    """Build a SQL predicate that is true if all values are finite, and false or null otherwise.

    Multiplying by zero gives zero for finite numbers and NaN for non-finite ones. Using one product
    instead of per-value checks keeps the generated code for wide rows within JVM compile limits.
    """
    return f"0D * {' * '.join(values)} = 0"


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return expr(finite_sql(*columns))


def all_finite(array_column: str) -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite elements."""
    # NaN sorts above infinity, and array_contains returns null if there is a null but no match.
    return (array_max(array_column) < math.inf) & ~array_contains(
        array_column, -math.inf
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * part, total)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of numbers, lists or dicts as one plan node, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bisect_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` in an ascending array using binary search."""
    strides = [2**power for power in reversed(range(max_size.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        next_count = count + stride
        return when(get(sorted_array, next_count - 1) <= value, next_count).otherwise(
            count
        )

    # Make the result non-nullable, or a join on it would repeat the search for its null check.
    return coalesce(aggregate(constant_array(strides, "int"), lit(0), advance), lit(0))
