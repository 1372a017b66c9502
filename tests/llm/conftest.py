"""Spark session fixture for exercising code paths that normally require large inputs."""

import pytest
from pyspark.sql import SparkSession

from hazeline.limits import BROADCAST_ROWS, EDGES_PER_TASK, ROWS_PER_PART


@pytest.fixture
def crowded(spark) -> SparkSession:
    """Return a session with a low hot-key threshold, small Arrow batches and a broadcast row limit of zero."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    for limit, value in (
        (ROWS_PER_PART, 40),
        (BROADCAST_ROWS, 0),
        (EDGES_PER_TASK, 100),
    ):
        session.conf.set(limit.setting, value)
    return session
