"""Shared fixtures: the Spark session and the test data directories."""

import os

import pytest

from tests import awkward, example
from tests.support import write_tables
from wardstone.session import build_session

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wardstone tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone with daylight saving to verify results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def example_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **example.TABLES)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def example_with(spark, tmp_path_factory):
    """Return a factory that writes the example tables, with overrides, to a new directory."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), **example.TABLES | tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
