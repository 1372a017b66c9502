"""Aggregations on regular map grids.

The half-degree grid has at most 721 x 361 cells, so windows over its cells stay small at any data size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import utc_day, utc_month
from hazeline.functions.screening import (
    is_measured,
    has_valid_coordinates,
    is_in_web_mercator_bounds,
    is_usable,
)
from hazeline.functions.sphere import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    EARTH_RADIUS_KM,
    distance_km,
    to_grid_cell,
    to_web_mercator_tile,
)
from hazeline.operators.evaluation import with_pushdown_barrier
from hazeline.sources.catalog import load

MAX_ZOOM = 12
NODES_PER_DEGREE = 4
SURFACE_RADIUS_KM = 50.0
SURFACE_MIN_DISTANCE_KM = 1.0
MIN_SPREAD = 1e-9


def rank_cells(alerts: DataFrame) -> DataFrame:
    """Rank half-degree cells by alert count, including their sensor count, days with alerts and maximum AQI."""
    sensor_days = (
        alerts.filter(has_valid_coordinates() & is_measured())
        .withColumns(to_grid_cell(CELLS_PER_DEGREE))
        .groupBy(*CELL_COLUMNS, "sensor_id", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("alerts"),
            F.max(F.when(~F.isnan("value"), F.col("value"))).alias("max_aqi"),
        )
    )
    cells = sensor_days.groupBy(*CELL_COLUMNS).agg(
        F.sum("alerts").alias("alerts"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_distinct("day").alias("alert_days"),
        F.max("max_aqi").alias("max_aqi"),
    )
    return cells.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("alerts"), *CELL_COLUMNS))
    )


def cell_significance(readings: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score per cell and month, comparing its 3x3 neighbourhood with all cells."""
    cells = (
        readings.filter(is_usable() & has_valid_coordinates() & is_measured())
        .withColumns(to_grid_cell(CELLS_PER_DEGREE))
        .groupBy(utc_month("ts").alias("month"), *CELL_COLUMNS)
        .agg(F.avg("value").alias("mean"))
    )
    offsets = F.explode(F.lit([-1, 0, 1]))
    neighbourhoods = (
        cells.withColumn("east", offsets)
        .withColumn("north", offsets)
        .withColumns(
            {
                "cell_x": F.col("cell_x") + F.col("east"),
                "cell_y": F.col("cell_y") + F.col("north"),
            }
        )
        .groupBy("month", *CELL_COLUMNS)
        .agg(
            F.max(
                F.when((F.col("east") == 0) & (F.col("north") == 0), F.col("mean"))
            ).alias("avg_value"),
            F.count("*").cast("int").alias("block_cells"),
            F.sum("mean").alias("block_sum"),
        )
        .filter(F.isnotnull("avg_value"))
    )
    month_window = Window.partitionBy("month")
    n = F.count("*").over(month_window)
    k = F.col("block_cells")
    mean = F.avg("avg_value").over(month_window)
    stddev = F.stddev_pop("avg_value").over(month_window)
    z_score = (F.col("block_sum") - k * mean) / (
        stddev * F.sqrt((n * k - k * k) / (n - 1))
    )
    return neighbourhoods.withColumn(
        "z_score", F.when((k < n) & (stddev >= MIN_SPREAD), z_score)
    ).drop("block_sum")


def build_tile_pyramid(readings: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Compute reading and sensor counts, mean and maximum per map tile at every zoom, rolled up from ``max_zoom``."""
    tile_cols = ["tile_x", "tile_y"]
    max_zoom_stats = (
        readings.filter(is_usable() & is_in_web_mercator_bounds())
        .withColumns(to_web_mercator_tile(max_zoom))
        .groupBy(*tile_cols, "sensor_id")
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
    )
    ancestor_tile = {
        name: F.call_function("shiftright", F.col(name), max_zoom - F.col("zoom"))
        for name in tile_cols
    }
    return (
        max_zoom_stats.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .withColumns(ancestor_tile)
        .groupBy("zoom", *tile_cols)
        .agg(
            F.sum("count").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            (F.sum("sum") / F.sum("count")).alias("avg_value"),
            F.max("max").alias("max_value"),
        )
    )


def _nodes_between(low: Column, high: Column) -> Column:
    """Return the grid node indexes between two coordinates on one axis, or the next higher index if there are none."""
    first_index = F.ceil(low * NODES_PER_DEGREE - 0.5).cast("int")
    return F.sequence(
        first_index,
        F.greatest(first_index, F.floor(high * NODES_PER_DEGREE - 0.5).cast("int")),
    )


def interpolate_air_surface(
    readings: DataFrame, radius_km: float = SURFACE_RADIUS_KM
) -> DataFrame:
    """Interpolate daily means onto a quarter-degree grid using inverse distance weighting (IDW) with power 2.

    Each sensor-day is exploded to the nodes within ``radius_km``, which are computed directly to avoid a spatial join.
    """
    points = (
        readings.filter(is_usable() & has_valid_coordinates() & is_measured())
        .groupBy(utc_day("ts").alias("day"), "sensor_id", "lat", "lon")
        .agg(F.avg("value").alias("mean"))
    )
    lat, lon = F.col("lat"), F.col("lon")
    angular_radius = radius_km / EARTH_RADIUS_KM + MIN_SPREAD
    dlat = math.degrees(angular_radius)
    dlon = F.degrees(
        F.asin(F.least(math.sin(angular_radius) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    all_x_indexes = _nodes_between(F.lit(-180.0), F.lit(180.0))
    x_indexes = F.when(F.abs(lat) + dlat >= 90, all_x_indexes).otherwise(
        _nodes_between(lon - dlon, lon + dlon)
    )
    half_width = 180 * NODES_PER_DEGREE
    nodes = (
        points.withColumn("cell_x", F.explode(x_indexes))
        .withColumn(
            "cell_x",
            F.pmod(F.col("cell_x") + half_width, F.lit(2 * half_width)) - half_width,
        )
        .withColumn("cell_y", F.explode(_nodes_between(lat - dlat, lat + dlat)))
        .filter(F.col("cell_y").between(-half_width // 2, half_width // 2 - 1))
    )
    node_lat, node_lon = (
        (F.col(name) + 0.5) / NODES_PER_DEGREE for name in ("cell_y", "cell_x")
    )
    weight = 1 / F.pow(F.greatest("km", F.lit(SURFACE_MIN_DISTANCE_KM)), 2)
    return (
        with_pushdown_barrier(nodes, km=distance_km(lat, lon, node_lat, node_lon))
        .filter(F.col("km") <= radius_km)
        .groupBy("day", *CELL_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("estimate"),
        )
    )


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all half-degree cells with alerts, ranked by descending alert count.

    The sensor and day counts distinguish a polluted area from one noisy sensor or one bad day.
    """
    return rank_cells(load(spark, data_dir, "alerts"))


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a z-score per month and half-degree cell, comparing its neighbourhood with the whole network.

    A score above about 2 is statistically significant, which a map of plain means cannot show.
    """
    return cell_significance(load(spark, data_dir, "readings"))


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading and sensor counts, mean and maximum for every web map tile from zoom 0 to 12.

    Pre-aggregating lets a map render the full history from a few rows per view.
    """
    return build_tile_pyramid(load(spark, data_dir, "readings"))


def daily_air_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily estimate for each quarter-degree grid node within 50 km of a sensor.

    Most people don't live next to a sensor. ``points`` is the number of data points behind each estimate.
    """
    return interpolate_air_surface(load(spark, data_dir, "readings"))
