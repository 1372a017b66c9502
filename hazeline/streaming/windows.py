"""Streaming aggregations over event-time windows, with exact distinct sensor counts.

Structured Streaming does not support exact distinct counts, so the state holds one row per window and sensor, and each
sensor is counted in the first batch that contains it. The watermark evicts the state of closed windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import day_partition_value
from hazeline.functions.screening import is_breach, is_measured, has_valid_coordinates
from hazeline.functions.sphere import CELL_COLUMNS, CELLS_PER_DEGREE, to_grid_cell
from hazeline.sources.catalog import load_scale
from hazeline.sources.tables import SnapshotTable
from hazeline.streaming.arrivals import (
    SHIFTED_TIME,
    timely_messages,
    unshifted,
    with_safe_watermark,
)
from hazeline.streaming.replay import replay_topic
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    Trigger,
    is_new_group,
    checkpoint_path,
    start_foreach_batch,
    with_batch_time,
)

HOURLY_CATEGORY_SCHEMA = {
    "hour": "timestamp",
    "category": "string",
    "messages": "bigint",
    "sensors": "bigint",
    "avg_value": "double",
    "max_value": "double",
}
CELL_WINDOW_SCHEMA = {
    "window_start": "timestamp",
    "cell_x": "int",
    "cell_y": "int",
    "sensors": "bigint",
    "max_value": "double",
}
HOTSPOT_WINDOW = "1 hour"
HOTSPOT_SLIDE = "15 minutes"
MIN_HOTSPOT_SENSORS = 3


def category_counts(spark: SparkSession, destination: str) -> DataFrame:
    """Return message and sensor counts per hour and category: a few rows per hour, regardless of message volume."""
    return SnapshotTable(spark, destination, HOURLY_CATEGORY_SCHEMA).read()


def start_category_counts(
    messages: DataFrame,
    destination: str,
    scale: AqiScale = EPA_SCALE,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly counts per AQI category, including the hour in progress."""
    table = SnapshotTable(messages.sparkSession, destination, HOURLY_CATEGORY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            by_hour = batch.rows.unionByName(table.read()).groupBy("hour", "category")
            merged = by_hour.agg(
                F.max("messages").alias("messages"),
                F.sum("sensors").alias("sensors"),
                F.max_by("avg_value", "messages").alias("avg_value"),
                F.max("max_value").alias("max_value"),
            )
            table.replace(merged, batch=batch.name)

    # Count each message twice: under its sensor, and under a null sensor_id that totals its hour and category.
    exploded = with_batch_time(
        with_safe_watermark(timely_messages(messages))
    ).withColumn("sensor_id", F.explode(F.array("sensor_id", F.lit(None))))
    aggregated = exploded.groupBy(
        F.window(SHIFTED_TIME, "1 hour"),
        scale.category().alias("category"),
        "sensor_id",
    ).agg(
        F.count("*").alias("messages"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        is_new_group().alias("is_new"),
    )
    is_new_sensor = F.isnotnull("sensor_id") & F.col("is_new")
    updates = aggregated.withColumns(
        {"hour": unshifted("window.start"), "sensors": is_new_sensor.cast("bigint")}
    )
    checkpoint = checkpoint_path(destination, "category-counts")
    return start_foreach_batch(
        updates.select(*HOURLY_CATEGORY_SCHEMA),
        checkpoint,
        process_batch,
        trigger,
        "update",
    )


def _cell_windows_table(spark: SparkSession, destination: str) -> SnapshotTable:
    return SnapshotTable(
        spark, destination, CELL_WINDOW_SCHEMA, day_partition_value("window_start")
    )


def start_hotspot_watch(
    messages: DataFrame, destination: str, trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Count breaching sensors per grid cell and one-hour sliding window, rewriting only the affected day partitions."""
    table = _cell_windows_table(messages.sparkSession, destination)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            affected_days = batch.rows.agg(F.collect_set(table.partition)).first()[0]
            by_cell = batch.rows.unionByName(table.read(affected_days)).groupBy(
                "window_start", *CELL_COLUMNS
            )
            merged = by_cell.agg(
                F.sum("sensors").alias("sensors"), F.max("max_value").alias("max_value")
            )
            table.replace_partitions(merged, batch=batch.name)

    breaches = timely_messages(messages).filter(
        is_breach() & has_valid_coordinates() & is_measured()
    )
    aggregated = (
        with_batch_time(with_safe_watermark(breaches))
        .withColumns(to_grid_cell(CELLS_PER_DEGREE))
        .groupBy(
            F.window(SHIFTED_TIME, HOTSPOT_WINDOW, HOTSPOT_SLIDE),
            *CELL_COLUMNS,
            "sensor_id"
        )
        .agg(F.max("value").alias("max_value"), is_new_group().alias("is_new"))
    )
    updates = aggregated.withColumns(
        {
            "window_start": unshifted("window.start"),
            "sensors": F.col("is_new").cast("bigint"),
        }
    )
    checkpoint = checkpoint_path(destination, "hotspot-watch")
    return start_foreach_batch(
        updates.select(*CELL_WINDOW_SCHEMA),
        checkpoint,
        process_batch,
        trigger,
        "update",
    )


def live_hotspots(
    spark: SparkSession, destination: str, min_sensors: int = MIN_HOTSPOT_SENSORS
) -> DataFrame:
    """Return the grid cells and windows with at least ``min_sensors`` breaching sensors so far."""
    return (
        _cell_windows_table(spark, destination)
        .read()
        .filter(F.col("sensors") >= min_sensors)
    )


def stream_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming message counts, sensor counts, and mean and maximum values per hour and AQI category.

    The hour in progress is included, so charts show air quality changes as they happen.
    """
    destination = replay_topic(
        spark, data_dir, start_category_counts, scale=load_scale(spark, data_dir)
    )
    return category_counts(spark, destination)


def stream_sliding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells and one-hour sliding windows of the stream in which at least three sensors breached.

    Three sensors rarely malfunction together, so these hotspots warrant an area-wide warning.
    """
    return live_hotspots(spark, replay_topic(spark, data_dir, start_hotspot_watch))
