"""Monthly trends per sensor: full rebuilds, incremental upserts and comparisons across months."""

import logging

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import (
    month_partition_value,
    month_index,
    utc_day,
    utc_month,
)
from hazeline.functions.screening import is_usable
from hazeline.schemas import TRENDS_SCHEMA
from hazeline.sources.catalog import (
    load,
    open_validated_table,
    open_table,
    replace_table,
    table_path,
)
from hazeline.sources.tables import SnapshotTable
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

TREND_KEY = ("sensor_id", "pollutant", "month")
MERGEABLE_TRENDS_SCHEMA = {
    **TRENDS_SCHEMA,
    "value_count": "bigint",
    "value_sum": "double",
}
NUM_INCREMENTS = 3


def _group_by_trend_key(readings: DataFrame) -> GroupedData:
    return readings.groupBy("sensor_id", "pollutant", utc_month("ts").alias("month"))


def trends(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean, maximum and any extra aggregates per sensor, pollutant and month, without quality filters."""
    return _group_by_trend_key(readings).agg(
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        *extra_aggs,
    )


def rebuild_trends(spark: SparkSession, source: str, destination: str) -> int:
    """Overwrite a trends table with the trends of a readings table, and return the number of rows written."""
    rows_written = replace_table(
        trends(open_validated_table(spark, source, "readings")), destination
    )
    log.info("wrote %d rows of trends", rows_written)
    return rows_written


def open_incremental_trends(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a month-partitioned trends table that also stores the sums and counts needed for incremental merges."""
    return SnapshotTable(
        spark, path, MERGEABLE_TRENDS_SCHEMA, month_partition_value("month")
    )


def merge_increment(table: SnapshotTable, readings: DataFrame) -> None:
    """Merge the readings whose id is above the table's high-water mark, rewriting only the affected months.

    The high-water mark is committed together with the rows, so a repeated or interrupted merge never double-counts.
    """
    if "merged_through" in table.notes:
        readings = readings.filter(F.col("id") > table.notes["merged_through"])
    increment = materialize(
        _group_by_trend_key(readings).agg(
            F.count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.max("value").alias("max_value"),
            F.max("id").alias("last_id"),
        )
    )
    months, last_id = increment.agg(
        F.collect_set(month_partition_value("month")), F.max("last_id")
    ).first()
    if not months:
        return
    merged = (
        increment.unionByName(table.read(months), allowMissingColumns=True)
        .groupBy(*TREND_KEY)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("avg_value", F.try_divide("value_sum", "value_count"))
    )
    table.replace_partitions(merged, merged_through=last_id)


def compute_seasonal_profile(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean per calendar month across all years, and its ratio to the average of those means."""
    day = utc_day("ts")
    monthly_stats = (
        readings.filter(is_usable())
        .groupBy("sensor_id", F.year(day), F.month(day).alias("month_of_year"))
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
    )
    profile = (
        monthly_stats.repartition("sensor_id")
        .groupBy("sensor_id", "month_of_year")
        .agg(
            F.count("*").cast("int").alias("years"),
            F.sum("count").alias("readings"),
            (F.sum("sum") / F.sum("count")).alias("avg_value"),
            F.max("max").alias("max_value"),
        )
    )
    sensor_avg = F.avg("avg_value").over(Window.partitionBy("sensor_id"))
    return profile.withColumn("seasonal_index", F.try_divide("avg_value", sensor_avg))


def monthly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean of each sensor's usable readings per month."""
    usable = readings.filter(is_usable())
    return usable.groupBy("sensor_id", utc_month("ts").alias("month")).agg(
        F.avg("value").alias("avg_value")
    )


def changes(readings: DataFrame) -> DataFrame:
    """Compare each monthly mean with those exactly one and twelve months earlier; missing months yield null."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("number")
    lags = {"month": 1, "year": 12}
    return (
        monthly_means(readings)
        .withColumn("number", month_index("month"))
        .withColumns(
            {
                f"prev_{name}_avg": F.max("avg_value").over(
                    sensor_window.rangeBetween(-n, -n)
                )
                for name, n in lags.items()
            }
        )
        .withColumns(
            {
                f"{name}_ratio": F.try_divide("avg_value", f"prev_{name}_avg")
                for name in lags
            }
        )
        .drop("number")
    )


def find_id_collisions(readings: DataFrame) -> DataFrame:
    """Return the per-source and combined means for each sensor id and month shared by multiple sources."""
    by_source = (
        readings.filter(is_usable() & F.isnotnull("source"))
        .groupBy("sensor_id", utc_month("ts").alias("month"), "source")
        .agg(F.count("*").alias("readings"), F.sum("value").alias("sum"))
    )
    sensor_month_window = Window.partitionBy("sensor_id", "month")
    return by_source.select(
        "sensor_id",
        "month",
        "source",
        F.count("*").over(sensor_month_window).cast("int").alias("sources"),
        "readings",
        (F.col("sum") / F.col("readings")).alias("avg_value"),
        (
            F.sum("sum").over(sensor_month_window)
            / F.sum("readings").over(sensor_month_window)
        ).alias("blended_avg"),
    ).filter(F.col("sources") > 1)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the trends table: mean and maximum per sensor, pollutant and month.

    No quality filters are applied, so sentinel values affect the means; ``history_quality_screen`` removes them.
    """
    destination = run_folder(spark, "trends")
    rebuild_trends(spark, table_path(data_dir, "readings"), destination)
    return open_table(spark, destination)


def trends_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends table by merging the history in three increments, in ascending id order.

    Each increment reads only its own rows and rewrites only their months, so a long history needs no full rebuild.
    """
    readings = load(spark, data_dir, "readings")
    destination = run_folder(spark, "trends")
    min_id, max_id = readings.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        for increment in range(1, NUM_INCREMENTS + 1):
            available = readings.filter(
                F.col("id") <= min_id + (max_id - min_id) * increment // NUM_INCREMENTS
            )
            merge_increment(open_incremental_trends(spark, destination), available)
    return (
        open_incremental_trends(spark, destination)
        .read()
        .select(*TREND_KEY, "value_count", "avg_value", "max_value")
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean per calendar month across all years, with an index relative to its own average.

    An index well above one indicates seasonal pollution, for example from winter heating or summer fires.
    """
    return compute_seasonal_profile(load(spark, data_dir, "readings"))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's monthly means with the means one month and one year earlier, and the ratios to them.

    Only the year-over-year ratio is unaffected by seasonality.
    """
    return changes(load(spark, data_dir, "readings"))


def sensor_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor-months with readings from multiple sources, with the per-source and combined means.

    Trends and suppression identify sensors by ``sensor_id`` alone; this shows where and how much that distorts results.
    """
    return find_id_collisions(load(spark, data_dir, "readings"))
