"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import MICROS_PER_DAY
from hazeline.limits import BROADCAST_ROWS
from hazeline.operators.running import (
    with_preceding_aggregates,
    total,
    with_rolling_aggregates,
)
from hazeline.operators.skew import find_hot_keys, lookup_join, salted_join
from hazeline.plans.history.trends import rebuild_trends
from hazeline.registry import named_queries
from hazeline.sources.catalog import load
from hazeline.sources.feeds import (
    deduplicate_responses,
    extract_valid_readings,
    parse_bodies,
)
from tests.rows import table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("daily_aqi", "sensor_id pollutant value ts", "LessThanOrEqual(value,1000.0)"),
        (
            "hotspot_grid",
            "source sensor_id value lat lon ts",
            "LessThanOrEqual(lat,90.0)",
        ),
    ],
)
def test_single_scan_uses_column_pruning_and_predicate_pushdown(
    sample, plan_of, name, columns, pushed
):
    plan = plan_of(named_queries()[name](sample.spark, sample.data_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed in plan and "Python" not in plan and "Join" not in plan


def test_exploded_records_exclude_full_response(sample, plan_of):
    plan = plan_of(
        extract_valid_readings(
            parse_bodies(load(sample.spark, sample.data_dir, "feed_responses"))
        )
    )
    (retained_columns,) = re.findall(r"posexplode\(records#\d+\), \[(.*?)\]", plan)
    assert "body" not in retained_columns and "records" not in retained_columns


def test_lookup_is_broadcast_only_within_row_limit(unaided, plan_of):
    unaided.conf.set(BROADCAST_ROWS.setting, 10)
    plans = [
        plan_of(lookup_join(unaided.range(100), unaided.range(size), ["id"], ["id"]))
        for size in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_hot_key_is_spread_across_partitions(unaided):
    df = unaided.range(1_200_000).withColumn(
        "key", F.when(F.col("id") % 4 == 0, F.col("id") % 1000).otherwise(-1)
    )
    hot_keys = find_hot_keys(df, ["key"])
    for result in (
        salted_join(
            df, unaided.range(-1, 1000).toDF("key"), ["key"], ["id"], hot=hot_keys
        ),
        with_preceding_aggregates(
            df, ["key"], ["id"], {"before": total(F.lit(1))}, hot_keys
        ).filter("before > 0"),
    ):
        counts = (
            result.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == -1))
            .collect()
        )
        assert max(count for _, count in counts) < 0.55 * sum(
            count for _, count in counts
        )


def test_burst_within_one_minute_is_spread_across_partitions(unaided):
    burst = unaided.range(400_000).select(
        "id", F.lit("a").alias("key"), (F.col("id") * 100).alias("at")
    )
    result = with_rolling_aggregates(
        burst, find_hot_keys(burst, ["key"]), MICROS_PER_DAY, {"rows": total(F.lit(1))}
    )
    counts = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("rows") == F.col("id") + 1))
        .collect()
    )
    assert (
        sum(count for _, count in counts) == 400_000
        and max(count for _, count in counts) < 100_000
    )


def test_only_duplicate_response_bodies_are_shuffled(unaided, capsys):
    deduplicate_responses(
        table(unaided, "feed_responses", [{}, {}, {"response_id": 2}])
    ).explain()
    unique_plan, duplicate_plan = capsys.readouterr().out.split("\n+- ")
    assert "LeftAnti" in unique_plan and "Exchange hashpartitioning" not in unique_plan
    assert duplicate_plan.index("Exchange hashpartitioning") < duplicate_plan.index(
        "LeftSemi"
    )


def test_trends_listing_reads_materialized_table_without_scanning_readings(
    sample, plan_of, tmp_path
):
    rebuild_trends(
        sample.spark,
        f"{sample.data_dir}/readings.parquet",
        str(tmp_path / "trends.parquet"),
    )
    listing = named_queries()["trends_listing"](sample.spark, str(tmp_path))
    assert (
        "readings" not in plan_of(listing)
        and listing.toArrow().to_pylist() == sample["trends_listing"].to_pylist()
    )
