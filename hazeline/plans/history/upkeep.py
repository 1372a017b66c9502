"""Maintenance of the stored history: quality screening, AQI grading and export to bulk storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import month_partition_value, utc_month
from hazeline.functions.screening import US_BBOX, Box, is_pm25, rejection_reason
from hazeline.operators.skew import find_hot_keys, null_safe_join
from hazeline.operators.spreading import repartition_by_range
from hazeline.schemas import READING_FIELDS, READINGS_SCHEMA
from hazeline.sources.catalog import load, load_scale, open_table, replace_table
from hazeline.sources.tables import SnapshotTable
from hazeline.workspace import run_folder


def grade_readings(readings: DataFrame, scale: AqiScale = EPA_SCALE) -> DataFrame:
    """Return the PM2.5 readings with their ``aqi``, ``category`` and map ``color``."""
    aqi_columns = {
        "aqi": scale.index(),
        "category": scale.category(),
        "color": scale.color(),
    }
    return readings.filter(is_pm25()).withColumns(aqi_columns)


def screen_history(
    readings: DataFrame, clean_path: str, quarantine_path: str, box: Box | None = None
) -> dict[str, int]:
    """Split the readings into a clean table and a quarantine table with a ``reason`` column, and return row counts."""
    screened = readings.withColumn("reason", rejection_reason(box))
    return {
        "clean": replace_table(
            screened.filter(F.isnull("reason")).drop("reason"), clean_path
        ),
        "rejected": replace_table(
            screened.filter(F.isnotnull("reason")), quarantine_path
        ),
    }


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the one with the lowest id.

    Rows are range-partitioned by time into partitions of bounded size, and the result keeps that partitioning. Hot keys
    are pre-aggregated before the range shuffle.
    """
    # Grouping normalizes -0.0 to 0.0, so double columns are taken from the retained row instead of the grouping key.
    aliases = {
        name: f"key_{name}"
        for name, dtype in READING_FIELDS.items()
        if dtype == "double"
    }
    keyed = readings.select(
        *READINGS_SCHEMA, *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    keys = ["ts", *(aliases.get(name, name) for name in READING_FIELDS if name != "ts")]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("id").alias("id"),
            *(F.min_by(name, "id").alias(name) for name in aliases),
        )

    hot_keys = find_hot_keys(keyed, keys)
    return deduplicate(
        repartition_by_range(
            hot_keys.treat(keyed, deduplicate), keys, hot_keys.all_rows
        )
    ).select(*READINGS_SCHEMA)


def open_monthly_history(
    spark: SparkSession, path: str, rebalance: bool = True
) -> SnapshotTable:
    """Open a history table with a partition per month and one for undated rows, each read or replaced independently."""
    return SnapshotTable(
        spark, path, READINGS_SCHEMA, month_partition_value("ts"), rebalance
    )


def write_monthly_partitions(readings: DataFrame, destination: str) -> DataFrame:
    """Deduplicate the readings, overwrite their monthly partitions, and return a manifest of those months.

    Passing the entire destination table as input compacts it: its appended batches move into their monthly partitions.
    """
    # The rows are range-partitioned by time, so each task writes to few months without another shuffle.
    table = open_monthly_history(readings.sparkSession, destination, rebalance=False)
    is_compaction = table.appended and any(map(table.root.holds, readings.inputFiles()))
    (table.replace if is_compaction else table.replace_partitions)(
        deduplicate_readings(readings)
    )
    month = utc_month("ts").alias("month")
    output_stats = (
        table.read()
        .groupBy(month)
        .agg(
            F.count("*").alias("rows_written"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return null_safe_join(
        readings.groupBy(month).agg(F.count("*").alias("rows_read")),
        output_stats,
        ["month"],
    )


def aqi_grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI, category and map colour of every PM2.5 reading.

    Null and negative values stay ungraded and grey. The same grading is also registered as SQL functions in the session.
    """
    scale = load_scale(spark, data_dir)
    scale.register(spark)
    return grade_readings(load(spark, data_dir, "readings"), scale).select(
        "id", "value", "aqi", "category", "color"
    )


def history_quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the quarantined rows with their rejection reason.

    Backfills skip the value and bounding-box checks applied to live readings, so the history is screened afterwards.
    """
    output_dir = run_folder(spark, "screen")
    screen_history(
        load(spark, data_dir, "readings"),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
        US_BBOX,
    )
    return open_table(spark, f"{output_dir}/quarantine").select(
        "id", "source", "sensor_id", "value", "reason"
    )


def history_to_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history partitioned by month, and return a manifest of the partitions.

    Downstream jobs can then read or overwrite a single month, and the manifest accounts for every row.
    """
    return write_monthly_partitions(
        load(spark, data_dir, "readings"), run_folder(spark, "history")
    )
