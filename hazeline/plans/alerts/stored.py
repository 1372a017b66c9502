"""Volume metrics, latency metrics and maintenance for the alerts table."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_hour,
    utc_month,
)
from hazeline.functions.rounding import one_decimal
from hazeline.operators.skew import salted_join
from hazeline.schemas import ALERT_FIELDS, ALERTS_SCHEMA
from hazeline.sources.catalog import load, replace_table
from hazeline.workspace import materialize, run_folder

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def latency_micros() -> Column:
    """Return the detection latency in microseconds, from a reading's event time to its alert's ingestion time."""
    return micros_between("ts", "ingested_at")


def latency_aggregates() -> list[Column]:
    """Return mergeable aggregates: alert count, non-null latency count (``dated``), and latency sum and max in seconds."""
    latency_seconds = latency_micros() / MICROS_PER_SECOND
    return [
        F.count("*").alias("alerts"),
        F.count(latency_seconds).alias("dated"),
        F.sum(latency_seconds).alias("latency_sum"),
        F.max(latency_seconds).alias("latency_max"),
    ]


def count_by_level(alerts_df: DataFrame) -> DataFrame:
    """Count alerts per level."""
    return alerts_df.groupBy("level").agg(F.count("*").alias("alerts"))


def summarize_latency(alerts_df: DataFrame) -> DataFrame:
    """Return one row with the alert count and the mean and maximum latency in seconds, rounded to one decimal."""
    return alerts_df.agg(
        F.count("*").alias("alerts"),
        one_decimal(F.avg(latency_micros()) / MICROS_PER_SECOND).alias("avg_seconds"),
        one_decimal(F.max(latency_micros()) / MICROS_PER_SECOND).alias("max_seconds"),
    )


def hourly_volume(alerts_df: DataFrame) -> DataFrame:
    """Count alerts and distinct sensors per hour and level, with a running alert total per level."""
    hourly_df = (
        alerts_df.filter(F.isnotnull("ts"))
        .groupBy(utc_hour("ts").alias("hour"), "level")
        .agg(
            F.count("*").alias("alerts"), F.count_distinct("sensor_id").alias("sensors")
        )
    )
    return hourly_df.withColumn(
        "running_alerts",
        F.sum("alerts").over(Window.partitionBy("level").orderBy("hour")),
    )


def hourly_throughput(alerts_df: DataFrame) -> DataFrame:
    """Return the alert count, peak alerts per second, and mean and maximum latency in seconds per ingestion hour."""
    per_second_df = alerts_df.groupBy(
        F.timestamp_seconds(F.unix_seconds("ingested_at")).alias("second")
    ).agg(*latency_aggregates())
    return per_second_df.groupBy(utc_hour("second").alias("hour")).agg(
        F.sum("alerts").alias("alerts"),
        F.max("alerts").alias("peak_per_second"),
        F.try_divide(F.sum("latency_sum"), F.sum("dated")).alias("avg_latency"),
        F.max("latency_max").alias("max_latency"),
    )


def _group_by_month_and_source(alerts_df: DataFrame) -> GroupedData:
    return alerts_df.filter(F.isnotnull("ts")).groupBy(
        utc_month("ts").alias("month"), "source"
    )


def compare_delays(alerts_df: DataFrame) -> DataFrame:
    """Compare streaming latency with the wait for a batch run on the hour, in seconds, per month and source."""
    delays = {
        "stream": latency_micros(),
        "batch": F.pmod(-F.unix_micros("ts"), F.lit(MICROS_PER_HOUR)),
    }
    return _group_by_month_and_source(alerts_df).agg(
        F.count("*").alias("alerts"),
        *(
            (agg_fn(delay) / MICROS_PER_SECOND).alias(f"{mode}_{agg_name}")
            for mode, delay in delays.items()
            for agg_name, agg_fn in (("avg", F.avg), ("max", F.max))
        ),
        F.count_if(delays["stream"] < delays["batch"]).alias("stream_first"),
    )


def latency_percentiles(alerts_df: DataFrame) -> DataFrame:
    """Estimate median and tail latency per month and source using bounded-size sketches."""
    latency_seconds = latency_micros() / MICROS_PER_SECOND
    estimates = F.percentile_approx(
        latency_seconds, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return _group_by_month_and_source(alerts_df).agg(
        F.count("*").alias("alerts"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        F.max(latency_seconds).alias("max_seconds"),
    )


def deduplicate_alerts(alerts_df: DataFrame, destination: str) -> DataFrame:
    """Write the deduplicated alerts, keeping the earliest ingested row of each duplicate group.

    Return each removed id with the id of the retained row and the seconds between their ingestion times.
    """
    duplicate_groups_df = (
        alerts_df.groupBy(*ALERT_FIELDS)
        .agg(
            F.min(F.struct("ingested_at", "id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    removed_df = materialize(
        salted_join(
            alerts_df,
            duplicate_groups_df,
            list(ALERT_FIELDS),
            ["id"],
            where=F.col("id") != F.col("original.id"),
        ).select(
            "id",
            F.col("original.id").alias("kept_id"),
            seconds_between("original.ingested_at", "ingested_at").alias(
                "replay_seconds"
            ),
        )
    )
    replace_table(
        alerts_df.join(removed_df, "id", "left_anti").select(*ALERTS_SCHEMA),
        destination,
    )
    return removed_df


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts per level.

    Levels are not normalized, so misspelled and null levels appear as separate rows.
    """
    return count_by_level(load(spark, data_dir, "alerts"))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the alert count and the mean and maximum reading-to-alert latency in seconds.

    Live readings are timestamped when fetched, so this measures the pipeline's latency, not that of upstream feeds.
    """
    return summarize_latency(load(spark, data_dir, "alerts"))


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and distinct sensors per hour and level, with a running alert total per level.

    Alerts are grouped by event time, so a backlog processed late doesn't look like a pollution spike.
    """
    return hourly_volume(load(spark, data_dir, "alerts"))


def alert_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert throughput and latency for each hour in which alerts were ingested.

    Latency that rises with the peak rate means the streaming job is under-provisioned.
    """
    return hourly_throughput(load(spark, data_dir, "alerts"))


def batch_vs_stream_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual alert latency with the delay an hourly batch job would incur, per month and source.

    This shows the benefit of streaming over batch processing alone.
    """
    return compare_delays(load(spark, data_dir, "alerts"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per month and source.

    A single restart can dominate the mean or maximum; percentiles show typical and tail latency.
    """
    return latency_percentiles(load(spark, data_dir, "alerts"))


def alerts_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated alerts table, and return each removed id with the id of the retained row.

    A stream restarted without its checkpoint replays old alerts, which inflates all counts and latencies.
    """
    return deduplicate_alerts(
        load(spark, data_dir, "alerts"), run_folder(spark, "alerts")
    )
