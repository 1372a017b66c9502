"""Shared fixtures: Spark sessions and the three datasets that every named query runs against."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeline.limits import (
    BROADCAST_ROWS,
    EDGES_PER_TASK,
    POINTS_PER_CUBE,
    ROWS_PER_PART,
)
from hazeline.session import build_session
from tests import network
from tests.runs import Runs

# Test jobs are too short to benefit from the optimizing JIT compiler or a concurrent garbage collector.
SMALL_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        *SMALL_JOB_JVM_OPTIONS,
        f"-Dderby.stream.error.file={spark_dir}/derby.log",
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
    }
    session = build_session("hazeline tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session with very low hot-key and task-size thresholds and a broadcast row limit of zero."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    for limit, value in (
        (ROWS_PER_PART, 10),
        (BROADCAST_ROWS, 0),
        (EDGES_PER_TASK, 50),
        (POINTS_PER_CUBE, 3),
    ):
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request) -> SparkSession:
    """Parametrize a test over both sessions to cover the default and hot-key code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of an empty in-memory Derby database embedded in the Spark JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Iterator[Runs]:
    """Yield query runs over the realistic sample dataset."""
    with Runs(spark, data_root / "sf0.01") as runs:
        yield runs


@pytest.fixture(scope="session")
def awkward(strained, tmp_path_factory) -> Iterator[Runs]:
    """Yield query runs over the synthetic edge-case network, using the `strained` session."""
    with Runs(
        strained,
        network.write_tables(
            tmp_path_factory.mktemp("awkward"), network.generate_edge_case_tables()
        ),
    ) as runs:
        yield runs


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Iterator[Runs]:
    """Yield query runs over empty tables."""
    with Runs(
        spark, network.write_tables(tmp_path_factory.mktemp("empty"), {})
    ) as runs:
        yield runs
