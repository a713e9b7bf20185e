"""Input loaders shared by multiple plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.sampling import side
from flowsieve.operators.parsing import validate_lines
from flowsieve.operators.points import (
    filter_labelled,
    messages_to_points,
    records_to_points,
)
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.operators.runs import filter_valid_scores
from flowsieve.regression.model import LogisticModel, load_models
from flowsieve.sources import tables
from flowsieve.sources.delivery import fingerprint_files, write_delivery
from flowsieve.sources.storage import StoragePath
from flowsieve.trees.model import Tree, load_trees
from flowsieve.workspace import get_shared_folder


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records that have a class and 41 finite features, as labelled points."""
    return filter_labelled(records_to_points(tables.CONNECTIONS.read(spark, folder)))


def load_split_history(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the `load_history` records with their train/test `side` for the given seed."""
    return load_history(spark, folder).withColumn("side", side("record_id", seed))


def load_feed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed messages (newer traffic) that have 41 finite features, including duplicates."""
    return messages_to_points(tables.CONNECTION_FEED.read(spark, folder))


def load_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `load_feed_points` messages, deduplicated by `message_id`."""
    return deduplicate_messages(load_feed_points(spark, folder))


def logged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the score log rows that have a valid label and score."""
    return filter_valid_scores(tables.SCORE_LOG.read(spark, folder))


def load_stored_trees(spark: SparkSession, folder: str) -> dict[int, Tree]:
    """Load the stored decision trees, keyed by id."""
    return load_trees(tables.TREE_NODES.read(spark, folder))


def load_stored_models(spark: SparkSession, folder: str) -> dict[int, LogisticModel]:
    """Load the stored logistic regression models, keyed by id."""
    return load_models(
        tables.LOGISTIC_MODELS.read(spark, folder),
        tables.LOGISTIC_WEIGHTS.read(spark, folder),
    )


def load_validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load, parse and validate all archived lines."""
    return validate_lines(tables.CONNECTION_LINES.read(spark, folder))


def restore_delivery(folder: str, delivery_path: StoragePath) -> str:
    """Write the archived lines verbatim as text input files for jobs, and return their path."""
    with delivery_path.replacing() as staging_path:
        write_delivery(
            tables.CONNECTION_LINES.read(delivery_path.spark, folder), str(staging_path)
        )
    return str(delivery_path)


@contextmanager
def temporary_delivery(spark: SparkSession, folder: str) -> Iterator[str]:
    """Restore a delivery to a temporary folder, yield its path and delete it on exit."""
    with get_shared_folder(spark).scratch("delivery") as delivery_path:
        yield restore_delivery(folder, delivery_path)


def get_or_restore_delivery(folder: str, output: StoragePath) -> str:
    """Restore a delivery into `output` if absent, so a resumed job reads its original input."""
    fingerprint = fingerprint_files(
        output.spark, f"{folder}/{tables.CONNECTION_LINES.file_name}"
    )
    delivery_path = output / f"delivery-{fingerprint}"
    return (
        str(delivery_path)
        if delivery_path.exists()
        else restore_delivery(folder, delivery_path)
    )
