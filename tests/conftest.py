import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from returnlens.session import build_session
from tests import tables

# Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "returnlens tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large tables do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return a sample data directory with enough transactions to train a model."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"), **tables.SETTINGS)
