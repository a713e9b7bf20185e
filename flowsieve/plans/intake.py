"""Ingestion plans: parse raw lines into typed records and report invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import parsing
from flowsieve.plans.inputs import load_validated_lines, restore_delivery
from flowsieve.sources.delivery import read_typed_csv
from flowsieve.sources.sinks import write_table
from flowsieve.workspace import resolve_output_folder, get_table_folder


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines as headerless CSV (41 doubles and a class); malformed values become null."""
    return read_typed_csv(
        spark, restore_delivery(folder, get_table_folder(spark).unused("delivery"))
    )


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid line into 41 numeric features and a binary label."""
    return parsing.select_valid_records(load_validated_lines(spark, folder))


def quarantine_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write invalid lines and their reasons to a quarantine table so they do not fail the run."""
    rejected_df = parsing.rejected_lines(load_validated_lines(spark, folder))
    return write_table(
        rejected_df, resolve_output_folder(spark, output, "intake") / "quarantine"
    )


def file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each input file's valid lines by label and invalid lines by rejection reason."""
    return parsing.validation_report(load_validated_lines(spark, folder))
