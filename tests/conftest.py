"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowsieve.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "flowsieve-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Hours and weeks must be computed in UTC, even in a time zone with a fractional-hour offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """Provided dataset with 2,000 records."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    """Provided dataset with 20,000 records, enough to measure model accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Edge-case dataset: a few hundred synthetic rows per table with nulls, ties, duplicates and extreme values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_label(tmp_path_factory) -> str:
    """Edge-case dataset containing only normal traffic."""
    return samples.write_tables(
        tmp_path_factory.mktemp("one-label"), **samples.make_single_label_tables()
    )


@pytest.fixture(scope="session")
def no_traffic(tmp_path_factory) -> str:
    """Dataset with stored models and all other tables empty."""
    return samples.write_tables(
        tmp_path_factory.mktemp("no-traffic"), **samples.make_model_tables()
    )


@pytest.fixture(scope="session")
def no_models(tmp_path_factory) -> str:
    """Dataset with edge-case traffic and no stored models."""
    traffic = {
        "connections": samples.make_records(),
        "connection_feed": samples.make_messages(),
    }
    return samples.write_tables(tmp_path_factory.mktemp("no-models"), **traffic)


@pytest.fixture
def folder(request) -> str:
    """Resolve the dataset fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)
