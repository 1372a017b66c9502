"""Station coverage of the stored readings: exact counts, and estimates from compact daily sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import utc_day
from hazeline.functions.screening import is_pm25
from hazeline.sources.catalog import load
from hazeline.sources.documents import write_json_document
from hazeline.sources.tables import SnapshotTable
from hazeline.workspace import materialize, run_folder

# HyperLogLog with 2^14 registers: at most 16 KB a day, for a standard error under one percent.
SKETCH_BITS = 14
DAILY_SUMMARIES_SCHEMA = {"day": "date", "readings": "bigint", "sketch": "binary"}


def coverage(readings_df: DataFrame) -> DataFrame:
    """Return one row with exact counts of PM2.5 readings, distinct sensor ids and distinct sources."""
    station_counts_df = (
        readings_df.filter(is_pm25()).groupBy("source", "sensor_id").count()
    )
    return station_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("readings"),
        F.count_distinct("sensor_id").alias("stations"),
        F.count_distinct("source").alias("sources"),
    )


def export_coverage(readings_df: DataFrame, path: str) -> DataFrame:
    """Write the coverage totals as one JSON document and return them as a single row."""
    coverage_df = materialize(coverage(readings_df))
    write_json_document(coverage_df, path)
    return coverage_df


def store_daily_summaries(readings_df: DataFrame, destination: str) -> DataFrame:
    """Upsert one summary per day and return all stored summaries. The input must contain complete days."""
    # Hash the ids because the sketch would skip the empty string, which is a valid id.
    sensor_hash = F.when(F.isnotnull("sensor_id"), F.xxhash64("sensor_id"))
    pm25_df = readings_df.filter(is_pm25() & F.isnotnull("ts"))
    sensor_days_df = pm25_df.groupBy(
        utc_day("ts").alias("day"), sensor_hash.alias("sensor")
    ).count()
    updates_df = materialize(
        sensor_days_df.groupBy("day").agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_agg("sensor", SKETCH_BITS).alias("sketch"),
        )
    )
    table = SnapshotTable(readings_df.sparkSession, destination, DAILY_SUMMARIES_SCHEMA)
    table.replace(
        updates_df.unionByName(table.read().join(updates_df, "day", "left_anti"))
    )
    return table.read()


def coverage_by_period(summaries_df: DataFrame) -> DataFrame:
    """Roll up daily summaries into reading counts and estimated station counts per day, per month and overall."""

    def build_period(grain: str, start: Column) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    periods = F.array(
        build_period("day", F.col("day")),
        build_period("month", F.trunc("day", "month")),
        build_period("all", F.lit(None)),
    )
    default_total_df = summaries_df.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS readings"
    )
    return (
        summaries_df.select(F.inline(periods), "readings", "sketch")
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"),
        )
    )


def coverage_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact totals of PM2.5 readings, sensor ids and sources as a JSON document, and return them.

    The map shows only a subset of stations; these totals give the size of the full dataset.
    """
    return export_coverage(
        load(spark, data_dir, "readings"),
        f"{run_folder(spark, 'documents')}/coverage.json",
    )


def coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact reading counts and approximate distinct sensor counts per day, per month and overall.

    Distinct counts aren't additive, but the stored daily sketches are mergeable, so adding a day never requires
    rescanning earlier readings.
    """
    return coverage_by_period(
        store_daily_summaries(
            load(spark, data_dir, "readings"), run_folder(spark, "coverage")
        )
    )
