"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": f"{tmp_dir}/shared",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # These settings only reduce the fixed overhead of running thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    """Simulate large-table query plans by disabling auto broadcast joins and partition coalescing."""
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the regular, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
