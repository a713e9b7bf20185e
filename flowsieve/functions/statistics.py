"""Statistical formulas as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, java_method, lit, try_divide, when

# Smaller p-values are below the test's numerical precision and are treated as 0.
P_VALUE_FLOOR = 1e-12

# Gamma functions bundled with every Spark distribution, also used by MLlib's chi-squared test.
_GAMMA = "org.apache.commons.math3.special.Gamma"


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Return the p-value of a chi-squared test of independence, or 1 if `dof` is 0."""
    p_value = java_method(
        lit(_GAMMA), lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    )
    p_value = p_value.cast("double")
    return when(dof == 0, 1.0).when(p_value < P_VALUE_FLOOR, 0.0).otherwise(p_value)


def weighted_gini_impurity(positives: Column, negatives: Column) -> Column:
    """Return the Gini impurity 2p(1-p) multiplied by the record count, or 0 for an empty set."""
    return coalesce(
        try_divide(2.0 * positives * negatives, positives + negatives), lit(0.0)
    )
