"""Point-in-box and point-in-polygon spatial joins on planar longitude-latitude coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.skew import lookup_join

BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# Polygons are split into horizontal strips, one for every this many vertices.
VERTICES_PER_STRIP = 4


def _degree_cell_index(coordinate_col: str, limit: float) -> Column:
    """Return the one-degree grid cell index along an axis, clamping out-of-range values to the outermost cells."""
    return F.floor(
        F.greatest(F.least(F.col(coordinate_col), F.lit(limit)), F.lit(-limit))
    )


def join_boxes(points_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Join points (lat, lon) to their containing boxes (``BBOX_COLUMNS``, inclusive) using a one-degree grid."""
    box_cells_df = boxes_df.withColumn(
        "_column",
        F.explode(
            F.sequence(
                _degree_cell_index("min_lon", 180.0),
                _degree_cell_index("max_lon", 180.0),
            )
        ),
    ).withColumn(
        "_row",
        F.explode(
            F.sequence(
                _degree_cell_index("min_lat", 90.0), _degree_cell_index("max_lat", 90.0)
            )
        ),
    )
    point_cells_df = points_df.withColumns(
        {
            "_column": _degree_cell_index("lon", 180.0),
            "_row": _degree_cell_index("lat", 90.0),
        }
    )
    min_lon, min_lat, max_lon, max_lat = map(F.col, BBOX_COLUMNS)
    is_inside = F.col("lon").between(min_lon, max_lon) & F.col("lat").between(
        min_lat, max_lat
    )
    return lookup_join(
        point_cells_df,
        box_cells_df,
        ["_column", "_row"],
        points_df.columns,
        where=is_inside,
    ).drop("_column", "_row")


def join_polygons(points_df: DataFrame, polygons_df: DataFrame, key: str) -> DataFrame:
    """Join distinct rows with lat and lon to the ``key`` of every containing polygon, using the even-odd rule.

    ``outline`` is an array of (lon, lat) vertices; outlines with a null coordinate or fewer than three vertices are
    skipped. Polygons are prefiltered by bounding box, and each point is tested only against the edges in its strip.
    """
    has_all_coordinates = F.forall(
        "outline", lambda vertex: vertex["lon"].isNotNull() & vertex["lat"].isNotNull()
    )
    polygon_bounds_df = polygons_df.filter(
        (F.size("outline") >= 3) & has_all_coordinates
    ).select(
        key,
        "outline",
        F.array_min("outline.lon").alias("min_lon"),
        F.greatest(F.array_min("outline.lat"), F.lit(-90.0)).alias("min_lat"),
        F.array_max("outline.lon").alias("max_lon"),
        F.least(F.array_max("outline.lat"), F.lit(90.0)).alias("max_lat"),
        F.ceil(F.size("outline") / VERTICES_PER_STRIP).alias("strips"),
    )
    valid_polygons_df = polygon_bounds_df.filter(F.col("min_lat") < F.col("max_lat"))

    def strip_index(lat: Column) -> Column:
        lat_offset = F.least(F.greatest(lat, "min_lat"), "max_lat") - F.col("min_lat")
        return F.floor(
            lat_offset / (F.col("max_lat") - F.col("min_lat")) * F.col("strips")
        )

    next_vertices = F.concat(
        F.slice("outline", 2, F.size("outline")), F.slice("outline", 1, 1)
    )
    segments = F.zip_with(
        "outline", next_vertices, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    a, b, lat = F.col("a"), F.col("b"), F.col("lat")
    edges_df = valid_polygons_df.select(
        key, "min_lat", "max_lat", "strips", F.inline(segments)
    ).select(
        key,
        "a",
        "b",
        F.explode(F.sequence(strip_index(a["lat"]), strip_index(b["lat"]))).alias(
            "strip"
        ),
    )

    candidates_df = join_boxes(points_df, valid_polygons_df.drop("outline")).select(
        *points_df.columns, key, strip_index(lat).alias("strip")
    )
    crossing_lon = (
        F.try_divide((b["lon"] - a["lon"]) * (lat - a["lat"]), b["lat"] - a["lat"])
        + a["lon"]
    )
    ray_crosses_edge = ((a["lat"] > lat) != (b["lat"] > lat)) & (
        F.col("lon") < crossing_lon
    )
    crossings_df = lookup_join(
        candidates_df,
        edges_df,
        [key, "strip"],
        points_df.columns,
        where=ray_crosses_edge,
    )
    return (
        crossings_df.groupBy(*points_df.columns, key)
        .count()
        .filter(F.col("count") % 2 == 1)
        .drop("count")
    )
