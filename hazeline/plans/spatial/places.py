"""Spatial queries for named places: nearest stations, and air quality within polygons and bounding boxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import utc_month
from hazeline.functions.parsing import number
from hazeline.functions.screening import (
    is_false_or_null,
    has_coordinates,
    has_valid_coordinates,
    is_usable,
)
from hazeline.operators.areas import BBOX_COLUMNS, join_boxes, join_polygons
from hazeline.operators.evaluation import with_pushdown_barrier
from hazeline.operators.proximity import find_k_nearest
from hazeline.operators.selection import last_per_key
from hazeline.sources.catalog import load

NUM_NEAREST_STATIONS = 5


def find_nearest_stations(
    places: DataFrame, readings: DataFrame, k: int = NUM_NEAREST_STATIONS
) -> DataFrame:
    """Find the ``k`` sensors nearest each place's centre, using their latest usable reading's position and value."""
    valid_readings = readings.filter(is_usable() & has_valid_coordinates()).select(
        "sensor_id", "lat", "lon", "value", "ts", "id"
    )
    nearest = find_k_nearest(
        places.filter(has_valid_coordinates()),
        "place_id",
        last_per_key(valid_readings, ["sensor_id"]),
        "sensor_id",
        k,
    )
    return nearest.select("place_id", "rank", "sensor_id", "distance_km", "value", "ts")


def monthly_stats_by_polygon(places: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute monthly reading and sensor counts, mean and maximum within each place's polygon."""
    sensor_months = (
        readings.filter(is_usable() & has_valid_coordinates())
        .groupBy("lat", "lon", "sensor_id", utc_month("ts").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
    )
    return (
        join_polygons(sensor_months, places, "place_id")
        .groupBy("place_id", "month")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            (F.sum("sum") / F.sum("readings")).alias("avg_value"),
            F.max("max").alias("max_value"),
        )
    )


def parse_boxes(places: DataFrame) -> DataFrame:
    """Parse each place's ``bbox`` into bounds; ``box_valid`` requires four finite numbers with the minima first."""
    parts = F.split("bbox", ",")
    bounds = {
        name: number(F.get(parts, index)) for index, name in enumerate(BBOX_COLUMNS)
    }
    min_lon, min_lat, max_lon, max_lat = map(F.col, BBOX_COLUMNS)
    is_finite = F.greatest(*map(F.abs, BBOX_COLUMNS)) < float("inf")
    is_valid = (
        (F.size(parts) == len(BBOX_COLUMNS))
        & is_finite
        & (min_lon <= max_lon)
        & (min_lat <= max_lat)
    )
    return with_pushdown_barrier(places, **bounds).select(
        "place_id", *BBOX_COLUMNS, (~is_false_or_null(is_valid)).alias("box_valid")
    )


def summarize_alerts_by_box(places: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute alert and sensor counts and the last alert time in each place's bounding box; null for invalid boxes."""
    boxes = parse_boxes(places)
    positions = (
        alerts.filter(has_coordinates())
        .groupBy("lat", "lon", "sensor_id")
        .agg(F.count("*").alias("alerts"), F.max("ts").alias("last_alert"))
    )
    box_stats = (
        join_boxes(positions, boxes.filter("box_valid"))
        .groupBy("place_id")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.max("last_alert").alias("last_alert"),
        )
    )
    counts = (
        F.when(F.col("box_valid"), F.coalesce(name, F.lit(0))).alias(name)
        for name in ("alerts", "sensors")
    )
    return boxes.join(box_stats, "place_id", "left").select(
        "place_id", "box_valid", *counts, "last_alert"
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest sensors for each place, with their distance and latest value.

    The search radius is unbounded, so remote places also get results.
    """
    return find_nearest_stations(
        load(spark, data_dir, "places"), load(spark, data_dir, "readings")
    )


def place_monthly_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reading and sensor counts, mean and maximum within each place's polygon.

    Users query by town or region rather than sensor ID. A reading counts towards every place that contains it.
    """
    return monthly_stats_by_polygon(
        load(spark, data_dir, "places"), load(spark, data_dir, "readings")
    )


def box_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each place's bounding box is valid and, if so, the alert and sensor counts within it.

    An invalid box yields nulls rather than zeros, so that a typo isn't mistaken for clean air.
    """
    return summarize_alerts_by_box(
        load(spark, data_dir, "places"), load(spark, data_dir, "alerts")
    )
