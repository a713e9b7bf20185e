"""Parse text lines into typed records and report a rejection reason for each invalid line.

Fields are comma-delimited, with no quoting. Numbers use ASCII digits with an optional sign,
decimal point and exponent, may be padded with spaces, and must be finite. The class name is
read verbatim.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    isnull,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flowsieve.functions.fence import prevent_filter_pushdown
from flowsieve.functions.labels import anomaly_label
from flowsieve.functions.numbers import all_finite, finite_sql, percent
from flowsieve.layout import N_FIELDS
from flowsieve.operators.points import feature_select_exprs

# Rejection reasons, in order of precedence.
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"
EMPTY_CLASS = "empty_class"

# Validation statuses: WRONG_WIDTH groups the first three reasons, and ACCEPTED marks valid lines.
WRONG_WIDTH = "wrong_width"
ACCEPTED = "accepted"

# Restricting the text to these characters makes Spark's cast accept exactly the decimal numbers,
# excluding 'NaN', '0x1p3' and '1f'. Java matches an explicit character list faster than a range.
_NUMERIC_TEXT_PATTERN = r"^[0123456789.,eE +-]*\z"


def positional_schema(n_fields: int = N_FIELDS) -> StructType:
    """Return the headerless record schema: `n_fields` - 1 doubles, then a string, all nullable."""
    if n_fields < 1:
        raise ValueError("a record has at least one field, its class")
    numeric_fields = [
        StructField(f"c{position}", DoubleType()) for position in range(n_fields - 1)
    ]
    return StructType([*numeric_fields, StructField("class_name", StringType())])


def parse_records(lines_df: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Parse each non-blank `line` with the positional schema, setting malformed fields to null.

    A malformed or missing field does not affect the others, and extra fields are ignored.
    """
    *numeric_columns, class_column = positional_schema(n_fields).names
    is_valid = col("reason").isNull()
    numbers = when(is_valid, col("features")).otherwise(
        _parse_numbers_or_null(n_fields)
    )
    return (
        validate_lines(lines_df.filter(trim("line") != ""), n_fields)
        .select(numbers.alias("numbers"), class_column)
        .selectExpr(
            *[f"get(numbers, {i}) AS {name}" for i, name in enumerate(numeric_columns)],
            f"nullif({class_column}, '') AS {class_column}",
        )
    )


def validate_lines(lines_df: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Parse and validate each `line`, keeping all rows and columns. Supports streaming input.

    Adds `features`, `class_name` and `reason`, which is null for a valid line.
    """
    is_numeric = substring_index("line", ",", n_fields - 1).rlike(_NUMERIC_TEXT_PATTERN)
    reason = (
        when(trim("line") == "", BLANK)
        .when(size("fields") < n_fields, TOO_FEW_FIELDS)
        .when(size("fields") > n_fields, TOO_MANY_FIELDS)
        .when(~(is_numeric & all_finite("features")).eqNullSafe(True), BAD_NUMBER)
        .when(col("class_name") == "", EMPTY_CLASS)
    )
    return (
        lines_df.withColumn("fields", split("line", ","))
        .selectExpr(
            "*",
            f"try_cast(slice(fields, 1, {n_fields - 1}) AS array<double>) AS features",
            f"get(fields, {n_fields - 1}) AS class_name",
        )
        .withColumn("reason", prevent_filter_pushdown(reason))
        .drop("fields")
    )


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as `line_id`, `features` and `class_name`."""
    return validated_df.filter(col("reason").isNull()).select(
        "line_id", "features", "class_name"
    )


def select_valid_points(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as `line_id`, `features` and `label`."""
    return valid_lines(validated_df).select(
        "line_id", "features", anomaly_label().alias("label")
    )


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as `line_id`, one column per feature and `label`."""
    return select_valid_points(validated_df).selectExpr(
        "line_id", *feature_select_exprs(), "label"
    )


def rejected_lines(validated_df: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Return the invalid lines with their source, raw text, `n_fields` and rejection `reason`.

    `bad_feature` is the index of the first malformed number when the reason is `bad_number`.
    """
    null_mask = transform(_parse_numbers_or_null(n_fields), isnull)
    first_invalid_index = array_position(null_mask, True).cast("int") - 1
    return validated_df.filter(col("reason").isNotNull()).select(
        "line_id",
        "file_name",
        "line",
        size(split("line", ",")).alias("n_fields"),
        "reason",
        when(col("reason") == BAD_NUMBER, first_invalid_index).alias("bad_feature"),
    )


def validation_status() -> Column:
    """Return a validated line's status: accepted, wrong_width, bad_number or empty_class."""
    reason = col("reason")
    return (
        when(reason.isNull(), ACCEPTED)
        .when(reason.isin(BLANK, TOO_FEW_FIELDS, TOO_MANY_FIELDS), WRONG_WIDTH)
        .otherwise(reason)
    )


def validation_report(validated_df: DataFrame) -> DataFrame:
    """Count each file's rejected lines by reason and accepted lines by label."""
    status, label = col("outcome"), col("label")
    rejections = (WRONG_WIDTH, BAD_NUMBER, EMPTY_CLASS)
    return (
        validated_df.select(
            "file_name",
            validation_status().alias("outcome"),
            anomaly_label().alias("label"),
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *[
                count_if(status == rejection).alias(rejection)
                for rejection in rejections
            ],
            count_if((status == ACCEPTED) & (label == 0)).alias("normal_lines"),
            count_if((status == ACCEPTED) & (label == 1)).alias("anomaly_lines"),
        )
        .withColumn(
            "rejected_pct", percent(expr(" + ".join(rejections)), col("n_lines"))
        )
    )


def _parse_numbers_or_null(n_fields: int) -> Column:
    """Parse the numbers in `line`, with null where malformed. Slow, so only for invalid lines."""
    cast_sql = "try_cast(field AS double)"
    return expr(
        f"transform(slice(split(line, ','), 1, {n_fields - 1}), field ->"
        f" if(field RLIKE r'{_NUMERIC_TEXT_PATTERN}' AND {finite_sql(cast_sql)}, {cast_sql}, NULL))"
    )
