"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tillwise.runtime import build_session
from tillwise.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries a failed task once, to mimic task retries on a cluster."""
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Provide a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark config for one test. Original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, small_dir) -> str:
    """Provide a directory of small tables in which nearly every row is an edge case."""
    return awkward.write_tables(
        awkward.generate_tables(), tmp_path_factory.mktemp("awkward"), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, small_dir) -> str:
    """Provide a directory in which all tables are empty except the saved neural networks."""
    return awkward.write_tables({}, tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)
