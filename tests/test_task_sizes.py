"""Tests that task sizes stay bounded as input grows, regardless of the session's shuffle partition count."""

import math

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.limits import ROWS_PER_PART, ROWS_PER_TASK
from hazeline.operators.quantiles import exact_percentile
from hazeline.operators.running import with_preceding_aggregates, total
from hazeline.operators.skew import find_hot_keys
from hazeline.plans.history.upkeep import (
    open_monthly_history,
    write_monthly_partitions,
    deduplicate_readings,
)
from hazeline.plans.sensors.faults import find_frozen_runs, find_outliers
from tests.comparing import sorted_column_values
from tests.rows import table

READINGS, PER_TASK = 24_000, 2_000


@pytest.fixture
def cramped(spark) -> SparkSession:
    """Return a session with a single shuffle partition and a low rows-per-task limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(ROWS_PER_TASK.setting, PER_TASK)
    session.conf.set(ROWS_PER_PART.setting, 400)
    return session


def generate_hourly_readings(
    spark: SparkSession, num_sensors: int, value_expr: str
) -> DataFrame:
    """Generate full days of hourly readings, computing each value from a SQL expression over `id`."""
    hours = READINGS // num_sensors
    df = spark.range(READINGS).crossJoin(table(spark, "readings", [{}]).drop("id"))
    sensor_id = F.floor(F.col("id") / hours).cast("string")
    ts = F.timestamp_seconds(F.col("id") % hours * 3600)
    return df.withColumns(
        {"sensor_id": sensor_id, "ts": ts, "value": F.expr(value_expr).cast("double")}
    )


def assert_tasks_balanced(result: DataFrame, readings_per_row: int) -> None:
    """Assert that the result accounts for all readings and each partition is under three times the target size."""
    partition_ids = sorted_column_values(
        result.select(F.spark_partition_id().alias("task")), "task"
    )
    assert len(partition_ids) * readings_per_row == READINGS
    assert (
        max(map(partition_ids.count, set(partition_ids))) * readings_per_row
        < 3 * PER_TASK
    )


@pytest.mark.parametrize("sensors", [1, 200])
def test_frozen_run_detection_has_bounded_task_size(cramped, sensors):
    assert_tasks_balanced(
        find_frozen_runs(
            generate_hourly_readings(cramped, sensors, "id div 8 % 2")
        ).filter("readings = 8"),
        8,
    )


@pytest.mark.parametrize("sensors", [1, 200])
def test_running_totals_have_bounded_task_size(cramped, sensors):
    df = generate_hourly_readings(cramped, sensors, "1")
    totals = with_preceding_aggregates(
        df,
        ["sensor_id"],
        ["ts"],
        {"before": total(F.lit(1))},
        find_hot_keys(df, ["sensor_id"]),
    )
    assert_tasks_balanced(
        totals.filter(f"coalesce(before, 0) = id % {READINGS // sensors}"), 1
    )


def test_deduplication_has_bounded_task_size_and_file_count(cramped, tmp_path):
    df = generate_hourly_readings(cramped, 1, "1")
    duplicated_df = df.union(df.withColumn("id", F.col("id") + READINGS))
    assert_tasks_balanced(deduplicate_readings(duplicated_df), 1)
    assert (
        max(
            sorted_column_values(
                write_monthly_partitions(duplicated_df, tmp_path), "max_id"
            )
        )
        == READINGS - 1
    )
    history = open_monthly_history(cramped, tmp_path)
    assert (
        len(history.read().inputFiles())
        <= len(history.folders) + 2 * READINGS // PER_TASK
    )


def test_deduplication_keeps_first_row_unchanged_for_rare_and_hot_keys(cramped):
    values = [-0.0, 0.0, math.nan, None]
    rows = [{"value": value} for value in values * 800] + [
        {"value": value, "ts": None} for value in values * 2
    ]
    result = sorted(
        (row.id, repr(row.value))
        for row in deduplicate_readings(table(cramped, "readings", rows)).collect()
    )
    assert result == [
        (1, "-0.0"),
        (3, "nan"),
        (4, "None"),
        (3201, "-0.0"),
        (3203, "nan"),
        (3204, "None"),
    ]


def test_outlier_detection_has_bounded_task_size(cramped):
    assert_tasks_balanced(
        find_outliers(
            generate_hourly_readings(cramped, 200, "if(id % 24 = 0, 900, id % 24)")
        ),
        24,
    )


def test_exact_percentile_has_bounded_task_size(cramped):
    df = generate_hourly_readings(cramped, 200, "id % 120")
    assert_tasks_balanced(
        exact_percentile(df, find_hot_keys(df, ["sensor_id"]), "value", 50).filter(
            "value = 59"
        ),
        120,
    )
