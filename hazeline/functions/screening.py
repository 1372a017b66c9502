"""Data quality predicates for sensor readings. They expect the column names of the readings schema."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PM25 = "pm25"
UNIT = "ug/m3"
PLACEHOLDER_SOURCE = "synthetic"
TRUSTED_SOURCE = "airnow"
LOW_COST_SOURCE = "purpleair"

# Concentrations in ug/m3: the valid range for a working sensor, and the highest value that raises no alert.
MIN_VALUE, MAX_VALUE = 0.0, 1000.0
BREACH_THRESHOLD = 35.4


class Box(NamedTuple):
    """A longitude-latitude bounding box with inclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse a ``minlon,minlat,maxlon,maxlat`` string."""
        bounds = [float(part) for part in text.split(",")]
        if len(bounds) != 4 or not all(map(math.isfinite, bounds)):
            raise ValueError(
                f"a box is four finite numbers, minlon,minlat,maxlon,maxlat: {text!r}"
            )
        bbox = cls(*bounds)
        if bbox.min_lon > bbox.max_lon or bbox.min_lat > bbox.max_lat:
            raise ValueError(f"a minimum of the box lies above its maximum: {text!r}")
        return bbox


US_BBOX = Box(-125.0, 24.0, -66.0, 50.0)
WORLD_BBOX = Box(-180.0, -90.0, 180.0, 90.0)
WEB_MERCATOR_BBOX = Box(-180.0, -85.05, 180.0, 85.05)


def is_in_bbox(bbox: Box) -> Column:
    """Check whether the coordinates are inside the bounding box. Never true for a null or NaN coordinate."""
    return F.col("lon").between(bbox.min_lon, bbox.max_lon) & F.col("lat").between(
        bbox.min_lat, bbox.max_lat
    )


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return is_in_bbox(WORLD_BBOX)


def is_in_web_mercator_bounds() -> Column:
    """Check whether the coordinates are within the Web Mercator bounds, which exclude the poles."""
    return is_in_bbox(WEB_MERCATOR_BBOX)


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null, without validating their values."""
    return F.isnotnull("lat") & F.isnotnull("lon")


def is_pm25() -> Column:
    """Check whether the pollutant exactly matches the PM2.5 code."""
    return F.col("pollutant") == PM25


def is_valid_concentration() -> Column:
    """Check whether the value is in the valid range, which excludes sentinels such as -999, spikes and NaN."""
    return F.col("value").between(MIN_VALUE, MAX_VALUE)


def is_usable() -> Column:
    """Check for a valid PM2.5 value with a sensor ID and timestamp. This is the base filter for sensor analyses."""
    return (
        is_pm25()
        & is_valid_concentration()
        & F.isnotnull("sensor_id")
        & F.isnotnull("ts")
    )


def is_breach(value_col: str = "value") -> Column:
    """Check whether the concentration exceeds the default alert threshold."""
    return F.col(value_col) > BREACH_THRESHOLD


def is_measured() -> Column:
    """Check that the row is not a placeholder for an unavailable feed. A null source counts as measured."""
    return ~F.col("source").eqNullSafe(PLACEHOLDER_SOURCE)


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null. Never null."""
    return ~F.coalesce(condition, F.lit(False))


def has_bad_value() -> Column:
    """Check for a PM2.5 reading with a null or invalid value. Other pollutants aren't validated. Never null."""
    return F.col("pollutant").eqNullSafe(PM25) & is_false_or_null(
        is_valid_concentration()
    )


def rejection_reason(bbox: Box | None) -> Column:
    """Return the rejection reason, or null for a valid reading. Coordinates are checked only if ``bbox`` is given."""
    reason = F.when(has_bad_value(), "bad_value")
    if bbox is None:
        return reason
    return reason.when(~has_coordinates(), "no_position").when(
        is_false_or_null(is_in_bbox(bbox)), "outside_box"
    )
