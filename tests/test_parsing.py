"""Test line parsing and input file reading. The malformed lines are synthetic."""

import gzip
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.operators.parsing import (
    validate_lines,
    positional_schema,
    rejected_lines,
    parse_records,
)
from flowsieve.sources.delivery import open_delivery, read_typed_csv
from flowsieve.sources.tables import CONNECTION_LINES
from flowsieve.workspace import create_local_dataframe
from tests import samples
from tests.settings import spark_settings

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parse_number(field: str) -> float | None:
    return (
        float(field)
        if DECIMAL_PATTERN.fullmatch(field) and math.isfinite(float(field))
        else None
    )


def create_lines_df(spark, lines):
    return create_local_dataframe(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize("width", [1, 3, 42])
def test_positional_schema_has_double_columns_and_trailing_string(spark, width):
    schema = positional_schema(width)
    assert [field.dataType.typeName() for field in schema] == ["double"] * (
        width - 1
    ) + ["string"]
    assert all(field.nullable for field in schema)
    records = parse_records(
        create_lines_df(spark, [samples.line(range(width - 1), "x")]), width
    )
    assert records.schema == schema and tuple(records.first()) == (
        *range(width - 1),
        "x",
    )


def test_positional_schema_requires_at_least_one_field():
    with pytest.raises(ValueError, match="at least one field"):
        positional_schema(0)


def test_parses_only_finite_decimal_numbers(spark):
    fields = samples.VALID_NUMBERS + samples.INVALID_NUMBERS
    rows = parse_records(
        create_lines_df(spark, [f"{field},x" for field in fields]), 2
    ).collect()
    expected = [float(field) for field in samples.VALID_NUMBERS] + [None] * len(
        samples.INVALID_NUMBERS
    )
    assert [row.c0 for row in rows] == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(random=st.randoms(use_true_random=True))
def test_number_parsing_matches_reference_on_random_fields(spark, random):
    fields = [
        "".join(random.choices("0123399..+-eE  dfxp\t", k=random.randrange(7)))
        for _ in range(500)
    ]
    rows = parse_records(
        create_lines_df(spark, [f"{field},x" for field in fields]), 2
    ).collect()
    assert [row.c0 for row in rows] == [parse_number(field) for field in fields]


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('1,x,a\n\n  \n1\n,2, b \n1,2,\n1,2,"c,d"\n\t\n')
    assert [
        tuple(row) for row in read_typed_csv(spark, str(tmp_path), 3).collect()
    ] == [
        (1.0, None, "a"),
        (1.0, None, None),
        (None, 2.0, " b "),
        (1.0, 2.0, None),
        (1.0, 2.0, '"c'),
        (None, None, None),
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = {
        "  ": ("blank", None),
        "x,y": ("too_few_fields", None),
        "1,2,a,": ("too_many_fields", None),
        "x,y,": ("bad_number", 0),
        "1,1e999,a": ("bad_number", 1),
        "1,2,": ("empty_class", None),
        "1,2, ": (None, None),
    }
    lines = create_local_dataframe(
        spark, samples.make_line_rows(list(expected)), CONNECTION_LINES.columns
    )
    validated = validate_lines(lines, 3)
    bad_features = dict(
        rejected_lines(validated, 3).select("line", "bad_feature").collect()
    )
    actual = {
        row.line: (row.reason, bad_features.get(row.line))
        for row in validated.collect()
    }
    assert actual == expected


def test_line_ids_follow_input_order_regardless_of_partitioning(spark, tmp_path):
    lines = samples.make_valid_lines(200) + samples.make_edge_case_lines()[:8]
    (tmp_path / "b.csv").write_text("\r\n".join(lines[20:190]) + "\r\n")
    (tmp_path / "a.csv").write_text("\n".join(lines[:20]))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[190:]).encode()))
    (tmp_path / "empty.csv").write_text("")
    for split_bytes in ("128m", "3000"):
        with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            with open_delivery(spark, str(tmp_path)) as validated:
                actual = sorted(
                    map(tuple, validated.select("line_id", "line").collect())
                )
        assert actual == list(enumerate(lines))
