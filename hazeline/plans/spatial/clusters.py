"""Connectivity-based clustering of alert hotspots, physical sites and pollution events."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import epoch_hour, epoch_hour_to_timestamp, utc_month
from hazeline.functions.screening import (
    is_breach,
    is_measured,
    has_valid_coordinates,
    is_usable,
)
from hazeline.functions.sphere import CELL_COLUMNS, CELLS_PER_DEGREE, to_grid_cell
from hazeline.operators.clustering import dbscan_clusters, single_linkage_clusters
from hazeline.operators.components import connected_components
from hazeline.plans.history.stations import get_latest_positions
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load
from hazeline.workspace import materialize

HOTSPOT_KM = 25.0
HOTSPOT_MIN_POINTS = 4
SITE_KM = 0.5

# Base for encoding (hour, cell_x, cell_y) as a single node ID. It must exceed the grid width.
_CELL_HOUR_ID_BASE = 1024


def find_alert_hotspots(
    alerts: DataFrame,
    radius_km: float = HOTSPOT_KM,
    min_points: int = HOTSPOT_MIN_POINTS,
) -> DataFrame:
    """Cluster each month's alert locations with DBSCAN and return each location's role and cluster label."""
    valid_alerts = alerts.filter(
        has_valid_coordinates() & is_measured() & F.isnotnull("ts")
    )
    points = valid_alerts.groupBy(utc_month("ts").alias("month"), "lat", "lon").agg(
        F.count("*").alias("alerts")
    )
    label_cols = (
        F.col(f"cluster.{axis}").alias(f"cluster_{axis}") for axis in ("lat", "lon")
    )
    return dbscan_clusters(points, ["month"], radius_km, min_points).select(
        *points.columns, "role", *label_cols
    )


def cluster_stations_into_sites(
    readings: DataFrame, radius_km: float = SITE_KM
) -> DataFrame:
    """Return each station with its site's station count and label, which is the site's minimum station key."""
    stations = get_latest_positions(readings.filter(is_measured())).withColumn(
        "name", F.struct(*STATION_KEY)
    )
    label_cols = (F.col(f"cluster.{key}").alias(f"site_{key}") for key in STATION_KEY)
    return single_linkage_clusters(stations, [], radius_km).select(
        *STATION_KEY, *label_cols, F.col("cluster_points").alias("site_stations")
    )


def find_pollution_events(readings: DataFrame) -> DataFrame:
    """Group breaching cell-hours adjacent in space and time into events, each identified by its minimum cell-hour."""
    node_id = (
        F.col("hour") * _CELL_HOUR_ID_BASE + F.col("cell_x")
    ) * _CELL_HOUR_ID_BASE + F.col("cell_y")
    cell_hours = materialize(
        readings.filter(
            is_usable() & has_valid_coordinates() & is_measured() & is_breach()
        )
        .withColumns(to_grid_cell(CELLS_PER_DEGREE))
        .groupBy(epoch_hour("ts").alias("hour"), *CELL_COLUMNS)
        .agg(F.max("value").alias("peak"))
        .withColumn("node", node_id)
    )
    offsets = (
        (dt * _CELL_HOUR_ID_BASE + dx) * _CELL_HOUR_ID_BASE + dy
        for dt, dx, dy in product((-1, 0, 1), repeat=3)
    )
    forward_offsets = F.lit([offset for offset in offsets if offset > 0])
    candidates = cell_hours.select(
        F.col("node").alias("a"), F.explode(forward_offsets).alias("step")
    )
    edges = candidates.select("a", (F.col("a") + F.col("step")).alias("b")).join(
        cell_hours.select(F.col("node").alias("b")), "b", "left_semi"
    )
    return (
        cell_hours.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("first_hour"),
            *(F.min_by(name, "node").alias(name) for name in CELL_COLUMNS),
            epoch_hour_to_timestamp(F.max("hour")).alias("last_hour"),
            F.count("*").alias("spots"),
            F.count_distinct(*CELL_COLUMNS).alias("cells"),
            F.max("peak").alias("peak_value"),
        )
        .drop("event")
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's alert locations into dense clusters, labelling the rest as noise.

    Unlike grid cells, clusters follow the shape of a valley or a city and aren't split at cell boundaries.
    """
    return find_alert_hotspots(load(spark, data_dir, "alerts"))


def site_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a site using single-linkage clustering with a 500-metre threshold.

    Networks list the same instrument under different IDs, so station counts overstate the number of monitored sites.
    """
    return cluster_stations_into_sites(load(spark, data_dir, "readings"))


def smoke_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group threshold breaches in adjacent grid cells and hours into events, each with its extent and peak value.

    A drifting plume is reported as one event instead of thousands of alerts.
    """
    return find_pollution_events(load(spark, data_dir, "readings"))
