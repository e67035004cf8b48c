"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.session import CONF_BY_DATASET, NO_BROADCAST, settings
from tests.support.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["broadcast", "routed"])
def either_join(request, spark):
    """Run a test once with the model broadcast and once with broadcasting disabled to simulate a large model."""
    with settings(spark, NO_BROADCAST if request.param == "routed" else {}):
        yield request.param


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=CONF_BY_DATASET)
def any_dir(request, spark):
    """Run a test against each dataset, with that dataset's Spark configuration."""
    with settings(spark, CONF_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
