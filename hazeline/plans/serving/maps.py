"""Map layer exports: single documents, kept small by a point limit, and tiled output, which needs no limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.geojson import feature_collection, point_feature
from hazeline.functions.parsing import to_json_string
from hazeline.functions.rounding import nearest_tenth
from hazeline.functions.screening import (
    has_coordinates,
    has_valid_coordinates,
    is_in_web_mercator_bounds,
    is_pm25,
)
from hazeline.functions.sphere import CELL_COLUMNS, to_grid_cell, to_web_mercator_tile
from hazeline.operators.selection import (
    last_per_key,
    collect_sorted_list,
    top_k,
    top_k_per_key,
)
from hazeline.plans.serving.dashboard import newest_first_order
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load, load_scale
from hazeline.sources.documents import write_json_document
from hazeline.workspace import materialize, run_folder

MAX_ALERT_POINTS = 500
MAX_STATION_READINGS = 5000
SAMPLE_PER_CELL = 20
TILE_ZOOM = 4
STATION_DISPLAY_COLUMNS = (
    "sensor_id",
    "source",
    "value",
    "aqi",
    "category",
    "lon",
    "lat",
)


def _write_layer(points: DataFrame, feature: Column, path: str) -> None:
    features = points.agg(collect_sorted_list(feature, "feature_no").alias("features"))
    write_json_document(features, path, feature_collection(F.col("features")))


def _grade_and_filter(readings: DataFrame, scale: AqiScale) -> DataFrame:
    return readings.withColumns(
        {"aqi": scale.index(), "category": scale.category()}
    ).filter(F.isnotnull("aqi"))


def _station_feature() -> Column:
    return point_feature(
        "source", "sensor_id", nearest_tenth("value").alias("value"), "aqi", "category"
    )


def export_alert_layer(
    alerts: DataFrame, path: str, limit: int = MAX_ALERT_POINTS
) -> DataFrame:
    """Write the latest alerts with coordinates as one GeoJSON document and return them with a ``feature`` column."""
    columns = ["id", "sensor_id", "pollutant", "level", "value", "ts", "lon", "lat"]
    latest = materialize(
        top_k(
            alerts.filter(has_coordinates()).select(*columns),
            newest_first_order(),
            limit,
            "feature_no",
        )
    )
    feature = point_feature("level", "pollutant", "value", "sensor_id", "ts")
    _write_layer(latest, feature, path)
    return latest.select(
        "feature_no", *columns, to_json_string(feature).alias("feature")
    )


def export_station_layer(
    readings: DataFrame,
    path: str,
    scale: AqiScale = EPA_SCALE,
    max_readings: int = MAX_STATION_READINGS,
    sensor_keys: Sequence[str] = ("sensor_id",),
) -> DataFrame:
    """Write one GeoJSON point with AQI per sensor in the latest geolocated readings and return the points.

    A sensor whose latest value has no AQI is dropped, with no fallback to an older reading.
    """
    latest = (
        readings.filter(is_pm25() & has_coordinates())
        .orderBy(*newest_first_order())
        .limit(max_readings)
    )
    with_aqi = _grade_and_filter(
        top_k_per_key(latest, sensor_keys, newest_first_order(), 1, "rank"), scale
    )
    row_number = F.row_number().over(Window.orderBy(*newest_first_order()))
    points = materialize(
        with_aqi.select(row_number.alias("feature_no"), *STATION_DISPLAY_COLUMNS)
    )
    _write_layer(points, _station_feature(), path)
    return points


def export_station_tiles(
    readings: DataFrame,
    output_dir: str,
    scale: AqiScale = EPA_SCALE,
    zoom: int = TILE_ZOOM,
) -> DataFrame:
    """Write each station's latest timestamped reading within Web Mercator bounds as a GeoJSON line and return the rows.

    ``output_dir`` must not exist yet. Output is partitioned as ``tile_x=<x>/tile_y=<y>`` for each tile with stations.
    """
    in_bounds = readings.filter(
        is_pm25() & is_in_web_mercator_bounds() & F.isnotnull("ts")
    ).drop("pollutant", "unit")
    tile = to_web_mercator_tile(zoom)
    with_aqi = _grade_and_filter(last_per_key(in_bounds, STATION_KEY), scale)
    stations = materialize(
        with_aqi.withColumns(tile).select(*tile, *STATION_DISPLAY_COLUMNS)
    )
    stations.select(*tile, to_json_string(_station_feature())).hint(
        "rebalance", *tile
    ).write.partitionBy(*tile).text(output_dir)
    return stations


def sample_by_cell(
    alerts: DataFrame, max_per_cell: int = SAMPLE_PER_CELL, seed: int = 0
) -> DataFrame:
    """Sample alerts stratified by one-degree cell; ``weight`` is the number of alerts each row represents.

    Rows are selected by a hash of the ID, so the sample is deterministic regardless of row order or partitioning.
    """
    with_cells = (
        alerts.filter(has_valid_coordinates())
        .withColumns(to_grid_cell(1))
        .select(*CELL_COLUMNS, "id")
    )
    sampled = top_k_per_key(
        with_cells,
        CELL_COLUMNS,
        [F.xxhash64("id", F.lit(seed)), "id"],
        max_per_cell,
        "pick_no",
    )
    counts = with_cells.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("cell_alerts"))
    weight = F.col("cell_alerts") / F.least("cell_alerts", F.lit(max_per_cell))
    return sampled.join(counts, CELL_COLUMNS).select(
        *CELL_COLUMNS, "pick_no", "id", "cell_alerts", weight.alias("weight")
    )


def alerts_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest 500 alerts with coordinates as a GeoJSON document and return them.

    Any web map can render the file directly.
    """
    return export_alert_layer(
        load(spark, data_dir, "alerts"),
        f"{run_folder(spark, 'documents')}/alerts.geojson",
    )


def station_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoJSON point with AQI per sensor in the latest 5,000 geolocated readings and return the points.

    This is a quick single-file overview; use ``station_map_tiles`` for all stations.
    """
    path = f"{run_folder(spark, 'documents')}/stations.geojson"
    return export_station_layer(
        load(spark, data_dir, "readings"), path, load_scale(spark, data_dir)
    )


def station_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's latest reading and AQI as GeoJSON lines partitioned by map tile, and return the stations.

    Clients fetch only the tiles in view, so the number of stations does not need to be capped.
    """
    output_dir = run_folder(spark, "station-tiles")
    return export_station_tiles(
        load(spark, data_dir, "readings"), output_dir, load_scale(spark, data_dir)
    )


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 alerts per one-degree cell, each weighted by the number of alerts it represents.

    The latest alerts are skewed towards a few high-volume locations; this sample covers every area with alerts.
    """
    return sample_by_cell(load(spark, data_dir, "alerts"))
