"""The air quality index (AQI) of a PM2.5 concentration, compiled to native CASE expressions."""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALERT_AQI = 101
MAX_AQI = 500
TOP_CATEGORY = "Hazardous"
UNKNOWN_AQI_COLOR = "#6b7280"


class AqiBand(NamedTuple):
    """A linear mapping from concentrations ``c_lo`` to ``c_hi`` (ug/m3) onto AQI values ``aqi_lo`` to ``aqi_hi``."""

    c_lo: float
    c_hi: float
    aqi_lo: int
    aqi_hi: int
    category: str
    color: str


# The 2012 US EPA PM2.5 breakpoints, with the map color of each category.
EPA_BANDS = (
    AqiBand(0.0, 12.0, 0, 50, "Good", "#00e400"),
    AqiBand(12.1, 35.4, 51, 100, "Moderate", "#e6d800"),
    AqiBand(35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups", "#ff7e00"),
    AqiBand(55.5, 150.4, 151, 200, "Unhealthy", "#ff0000"),
    AqiBand(150.5, 250.4, 201, 300, "Very Unhealthy", "#8f3f97"),
    AqiBand(250.5, 350.4, 301, 400, "Hazardous", "#7e0023"),
    AqiBand(350.5, 500.4, 401, 500, "Hazardous", "#7e0023"),
)

# Expected AQI and category per concentration, covering both sides of the alert boundary and half-even rounding.
AQI_REFERENCE_CASES = (
    (None, None, None),
    (-1.0, None, None),
    (0.0, 0, "Good"),
    (0.12, 0, "Good"),
    (3.0, 12, "Good"),
    (6.0, 25, "Good"),
    (12.0, 50, "Good"),
    (12.05, 51, "Moderate"),
    (12.1, 51, "Moderate"),
    (35.4, ALERT_AQI - 1, "Moderate"),
    (35.401, ALERT_AQI, "Unhealthy for Sensitive Groups"),
    (35.5, ALERT_AQI, "Unhealthy for Sensitive Groups"),
    (55.5, 151, "Unhealthy"),
    (150.5, 201, "Very Unhealthy"),
    (250.5, 301, "Hazardous"),
    (600.0, 500, "Hazardous"),
    (math.nan, 500, "Hazardous"),
)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _interpolation_sql(band: AqiBand, value_col: str) -> str:
    slope = (band.aqi_hi - band.aqi_lo) / (band.c_hi - band.c_lo)
    return f"CAST(rint({slope!r}D * (`{value_col}` - {band.c_lo!r}D) + {band.aqi_lo}) AS INT)"


class AqiScale:
    """An AQI scale defined by breakpoint bands. Expression methods take the name of a concentration column.

    A value falls in the lowest band whose upper bound it doesn't exceed, so values between bands use the higher one.
    Values above all bands, including NaN, get the maximum AQI. Null and negative values get a null AQI and category.
    """

    def __init__(self, bands: Iterable[AqiBand]):
        self.bands = tuple(sorted(bands, key=lambda band: band.c_hi))
        if not self.bands:
            raise ValueError("an index scale needs at least one band")
        if not all(-math.inf < band.c_lo < band.c_hi < math.inf for band in self.bands):
            raise ValueError(
                "every band of an index scale needs a finite, positive width"
            )

    @classmethod
    def from_table(cls, breakpoints_df: DataFrame) -> "AqiScale":
        """Build the scale from a breakpoints table. It is safe to collect, as its size is fixed by the standard."""
        return cls(
            AqiBand(*row) for row in breakpoints_df.select(*AqiBand._fields).collect()
        )

    def index(self, value_col: str = "value") -> Column:
        """Return the AQI, rounded half to even."""
        return F.expr(self._index_sql(value_col))

    def category(self, value_col: str = "value") -> Column:
        """Return the AQI category name."""
        return F.expr(self._category_sql(value_col))

    def color(self, value_col: str = "value") -> Column:
        """Return the map color, or gray when the AQI is null."""
        return F.expr(self._color_sql(value_col))

    def highest_below(self, threshold: int) -> float:
        """Return a concentration up to which the AQI stays below ``threshold``, for use as a cheap pre-filter."""
        bound = -math.inf
        for band in self.bands:
            if band.aqi_hi >= threshold:
                break
            bound = band.c_hi
        return bound

    def register(self, spark: SparkSession) -> None:
        """Register the temporary SQL functions ``pm25_aqi(c)``, ``pm25_category(c)`` and ``pm25_color(c)``."""
        for name, return_type, body in (
            ("pm25_aqi", "INT", self._index_sql("c")),
            ("pm25_category", "STRING", self._category_sql("c")),
            ("pm25_color", "STRING", self._color_sql("c")),
        ):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(c DOUBLE) RETURNS {return_type} RETURN {body}"
            )

    def _by_band(
        self,
        value_col: str,
        band_sql: Callable[[AqiBand], str],
        above_max_sql: str,
        invalid_sql: str = "NULL",
    ) -> str:
        branches = " ".join(
            f"WHEN `{value_col}` <= {band.c_hi!r}D THEN {band_sql(band)}"
            for band in self.bands
        )
        return f"CASE WHEN `{value_col}` IS NULL OR `{value_col}` < 0 THEN {invalid_sql} {branches} ELSE {above_max_sql} END"

    def _index_sql(self, value_col: str) -> str:
        return self._by_band(
            value_col, lambda band: _interpolation_sql(band, value_col), str(MAX_AQI)
        )

    def _category_sql(self, value_col: str) -> str:
        return self._by_band(
            value_col, lambda band: _quoted(band.category), _quoted(TOP_CATEGORY)
        )

    def _color_sql(self, value_col: str) -> str:
        top_color = _quoted(self.bands[-1].color)
        return self._by_band(
            value_col,
            lambda band: _quoted(band.color),
            top_color,
            _quoted(UNKNOWN_AQI_COLOR),
        )


EPA_SCALE = AqiScale(EPA_BANDS)


def self_check(spark: SparkSession, scale: AqiScale = EPA_SCALE) -> list[str]:
    """Evaluate the reference cases on Spark and return one message per mismatch, or an empty list if all pass."""
    reference_df = spark.createDataFrame(
        AQI_REFERENCE_CASES, "value double, aqi int, category string"
    )
    results = reference_df.select("*", scale.index(), scale.category()).collect()
    return [
        f"{value} is graded {actual_aqi} ({actual_category}), not {expected_aqi} ({expected_category})"
        for value, expected_aqi, expected_category, actual_aqi, actual_category in results
        if (expected_aqi, expected_category) != (actual_aqi, actual_category)
    ]
