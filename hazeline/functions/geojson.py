"""GeoJSON values as nested structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_DECIMALS = 9


def point_feature(*properties: Column | str) -> Column:
    """Build a Point Feature from the ``lon`` and ``lat`` columns, with the given columns as its properties."""
    coordinates = F.array(
        F.round("lon", COORDINATE_DECIMALS), F.round("lat", COORDINATE_DECIMALS)
    )
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), coordinates.alias("coordinates")).alias(
            "geometry"
        ),
        F.struct(*properties).alias("properties"),
    )


def feature_collection(features: Column) -> Column:
    """Build a FeatureCollection from an array of features."""
    return F.struct(
        F.lit("FeatureCollection").alias("type"), features.alias("features")
    )
