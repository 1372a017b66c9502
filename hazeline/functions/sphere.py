"""Spherical distance and spatial grid functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CARTESIAN_COLUMNS = ("x", "y", "z")

# Grid cell key columns, and the half-degree resolution used for hotspot reports.
CELL_COLUMNS = ["cell_x", "cell_y"]
CELLS_PER_DEGREE = 2


def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    phi_a, phi_b = F.radians(lat_a), F.radians(lat_b)
    sin_half_dlat = F.sin((phi_b - phi_a) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(phi_a) * F.cos(phi_b) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_cartesian(lat_col: str = "lat", lon_col: str = "lon") -> dict[str, Column]:
    """Return Earth-centred x, y and z columns in km, which avoid discontinuities at the antimeridian and poles."""
    phi, lam = F.radians(lat_col), F.radians(lon_col)
    parallel_radius = F.cos(phi) * EARTH_RADIUS_KM
    return {
        "x": parallel_radius * F.cos(lam),
        "y": parallel_radius * F.sin(lam),
        "z": F.sin(phi) * EARTH_RADIUS_KM,
    }


def cube(side_km: float, coordinates: Sequence[Column] | None = None) -> Column:
    """Return the index of the 3D grid cell containing a point. Coordinates default to the x, y and z columns."""
    coordinates = coordinates or [F.col(axis) for axis in CARTESIAN_COLUMNS]
    return F.struct(
        *(
            F.floor(coord / side_km).alias(axis)
            for axis, coord in zip(CARTESIAN_COLUMNS, coordinates)
        )
    )


def length(vector: Sequence[Column]) -> Column:
    """Compute the Euclidean norm of a 3D vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def to_grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the cell_x and cell_y columns for a position on a regular longitude-latitude grid."""
    return {
        "cell_x": F.floor(F.col("lon") * cells_per_degree).cast("int"),
        "cell_y": F.floor(F.col("lat") * cells_per_degree).cast("int"),
    }


def to_web_mercator_tile(zoom: int) -> dict[str, Column]:
    """Return the Web Mercator tile_x and tile_y columns for a position at the given zoom level."""
    tiles_per_axis = 2**zoom
    phi = F.radians("lat")
    return {
        "tile_x": F.least(
            F.floor(tiles_per_axis * (F.col("lon") + 180) / 360),
            F.lit(tiles_per_axis - 1),
        ).cast("int"),
        "tile_y": F.floor(
            tiles_per_axis * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2
        ).cast("int"),
    }


def solar_hour(utc_hour: Column, lon: Column) -> Column:
    """Convert a UTC hour index to the local solar hour (0 to 23) at the given longitude."""
    return F.pmod(utc_hour + F.floor(lon / 15 + 0.5), F.lit(24)).cast("int")
