"""Validation of sensors against nearby sensors."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import MICROS_PER_MINUTE, floor_div
from hazeline.functions.screening import is_measured, has_valid_coordinates, is_usable
from hazeline.operators.neighbourhood import count_nearby
from hazeline.operators.proximity import join_within_distance
from hazeline.operators.skew import find_hot_keys, salted_join
from hazeline.plans.history.stations import get_latest_positions
from hazeline.plans.sensors.series import hourly_means
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load
from hazeline.workspace import materialize

COLOCATION_RADIUS_KM = 1.0
MIN_SHARED_HOURS = 24
MIN_VALUE_RANGE = 1e-9
SUPPORT_RADIUS_KM = 10.0
SUPPORT_TIME_TOLERANCE = 30 * MICROS_PER_MINUTE

# Locations with many stations have a high join fan-out, so they are salted at a lower threshold than ordinary keys.
PAIR_COST = 100


def value_range(column: Column | str) -> Column:
    """Return an aggregate expression for the column's range (maximum minus minimum)."""
    return F.max(column) - F.min(column)


def _station_days(readings: DataFrame, min_hours: int) -> DataFrame:
    """Return the position and hourly ``means`` map per epoch ``day`` for stations with ``min_hours`` or more in total."""
    by_day = hourly_means(readings, keys=STATION_KEY).groupBy(
        *STATION_KEY, floor_div(F.col("hour"), 24).alias("day")
    )
    return (
        by_day.agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "value"))).alias("means")
        )
        .withColumn(
            "hours", F.sum(F.size("means")).over(Window.partitionBy(*STATION_KEY))
        )
        .filter(F.col("hours") >= min_hours)
        .join(get_latest_positions(readings), STATION_KEY)
    )


def compute_station_agreement(
    readings: DataFrame,
    radius_km: float = COLOCATION_RADIUS_KM,
    min_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Compare the hourly means of each pair of nearby stations from different networks: bias, error and correlation.

    Distinct locations per network and day are matched before stations are joined in. Even at dense locations, two
    stations are therefore paired only if they belong to different networks, and only on days when both reported.
    """
    valid_readings = readings.filter(
        is_usable() & has_valid_coordinates() & is_measured() & F.isnotnull("source")
    )
    keys_a = ["day", "source", "lat", "lon"]
    keys_b = ["day", "other_source", "other_lat", "other_lon"]
    station_days = materialize(
        _station_days(valid_readings, min_hours).select(*keys_a, "sensor_id", "means")
    )
    locations = station_days.select(*keys_a).distinct()
    nearby_pairs = join_within_distance(
        locations,
        locations.toDF(*keys_b),
        radius_km,
        ["day"],
        where=F.col("source") < F.col("other_source"),
    )
    days_a = station_days.toDF(*keys_a, "sensor_a", "means_a")
    days_b = station_days.toDF(*keys_b, "sensor_b", "means_b")
    hot_keys = find_hot_keys(station_days, keys_a, PAIR_COST)
    pairs_with_a = salted_join(days_a, nearby_pairs, keys_a, ["sensor_a"], hot=hot_keys)
    shared_hours = (
        salted_join(
            days_b,
            pairs_with_a,
            keys_b,
            ["sensor_b"],
            hot=replace(hot_keys, keys=keys_b),
        )
        .select("*", F.explode("means_a").alias("hour", "value_a"))
        .withColumn("value_b", F.try_element_at("means_b", "hour"))
        .filter(F.isnotnull("value_b"))
    )

    has_variance = (
        F.least(value_range("value_a"), value_range("value_b")) >= MIN_VALUE_RANGE
    )
    correlation = F.try_divide(
        F.covar_pop("value_a", "value_b"),
        F.stddev_pop("value_a") * F.stddev_pop("value_b"),
    )
    return (
        shared_hours.withColumnsRenamed(
            {"source": "source_a", "other_source": "source_b"}
        )
        .groupBy("source_a", "sensor_a", "source_b", "sensor_b")
        .agg(
            F.count("*").alias("hours"),
            F.avg("value_a").alias("avg_a"),
            F.avg("value_b").alias("avg_b"),
            F.avg(F.abs(F.col("value_a") - F.col("value_b"))).alias("mean_abs_diff"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter(F.col("hours") >= min_hours)
    )


def count_alerting_neighbours(
    alerts: DataFrame,
    radius_km: float = SUPPORT_RADIUS_KM,
    tolerance_micros: int = SUPPORT_TIME_TOLERANCE,
) -> DataFrame:
    """For each geolocated alert, count the other sensors that alerted within ``radius_km`` and ``tolerance_micros``."""
    valid_alerts = alerts.filter(has_valid_coordinates() & is_measured()).dropna(
        subset=["sensor_id", "ts"]
    )
    events = valid_alerts.select(
        "id", "sensor_id", "lat", "lon", F.unix_micros("ts").alias("at")
    )
    with_counts = salted_join(
        events,
        count_nearby(events, "sensor_id", radius_km, tolerance_micros, "sensors"),
        ["lat", "lon", "at"],
        ["id"],
    )
    return with_counts.select(
        "id", "sensor_id", (F.col("sensors") - 1).alias("neighbours")
    )


def colocated_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement of hourly means for each pair of stations from different networks within 1 km.

    Colocated stations sample the same air, so differences can be attributed to the instruments.
    """
    return compute_station_agreement(load(spark, data_dir, "readings"))


def alert_neighbour_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocated alert with the number of other sensors that alerted within 10 km and 30 minutes.

    A real smoke event also affects nearby sensors; an isolated alert is more likely a local source or a sensor fault.
    """
    return count_alerting_neighbours(load(spark, data_dir, "alerts"))
