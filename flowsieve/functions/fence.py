"""Optimizer barrier that stops Spark from recomputing an expensive column for each filter."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(column: Column) -> Column:
    """Return the same value, but block pushdown of filters on it through its `select`.

    Spark pushes a filter through a projection by inlining the expressions it references. This
    would parse each line once per predicate and triple the expression size at each tree level.
    Filters on generator output, such as this single-element explode, are never pushed down.
    """
    return explode(array(column))
