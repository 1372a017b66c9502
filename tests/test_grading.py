"""Tests for the AQI scale and the alert rule."""

import math

import pytest
from pyspark.sql import functions as F
from hazeline.functions.aqi import (
    EPA_BANDS,
    EPA_SCALE,
    UNKNOWN_AQI_COLOR,
    AqiScale,
    AqiBand,
    self_check,
)
from tests.comparing import collect_rows
from tests.rows import table


def reference_grade(value: float) -> tuple[int | None, str | None]:
    if value < 0:
        return None, None
    candidate_bands = [band for band in EPA_BANDS if value <= band.c_hi]
    if not candidate_bands:
        return 500, "Hazardous"
    c_lo, c_hi, aqi_lo, aqi_hi, category, _ = min(candidate_bands)
    return round((aqi_hi - aqi_lo) / (c_hi - c_lo) * (value - c_lo) + aqi_lo), category


@pytest.fixture
def grid(spark):
    """Return PM2.5 concentrations from -2 to 520 in steps of 0.01."""
    return spark.range(-200, 52_001).select(
        (F.col("id") / 100).alias("value"), F.lit("pm25").alias("pollutant")
    )


def test_aqi_matches_python_reference(grid):
    actual = collect_rows(
        grid.select(
            "value",
            EPA_SCALE.index().alias("aqi"),
            EPA_SCALE.category().alias("category"),
        )
    )
    assert [row for row in actual if row[1:] != reference_grade(row[0])] == []


def test_self_check_accepts_epa_scale_and_detects_shifted_breakpoint(spark):
    assert self_check(spark) == []
    shifted = AqiScale(
        band._replace(c_hi=35.45) if band.c_hi == 35.4 else band for band in EPA_BANDS
    )
    assert any("35.401" in problem for problem in self_check(spark, shifted))


def test_registered_sql_functions_return_aqi_category_and_color(spark):
    EPA_SCALE.register(spark)
    actual = spark.sql(
        "SELECT pm25_aqi(c), pm25_category(c), pm25_color(c) FROM VALUES 3.0, 600.0, -1.0 AS t(c)"
    )
    assert collect_rows(actual) == [
        (12, "Good", "#00e400"),
        (500, "Hazardous", "#7e0023"),
        (None, None, UNKNOWN_AQI_COLOR),
    ]


def test_category_names_preserve_special_characters(spark):
    name = "it's \\ fine"
    scale = AqiScale([AqiBand(0.0, 10.0, 0, 50, name, "green")])
    assert spark.sql("SELECT 1D AS value").select(scale.category()).first()[0] == name


def test_scale_supports_many_bands(spark):
    bands = [
        AqiBand(float(step), step + 1.0, step, step + 1, f"step {step}", "grey")
        for step in range(300)
    ]
    scale = AqiScale.from_table(spark.createDataFrame(bands))
    assert spark.sql("SELECT 299.9D AS value").select(
        scale.index(), scale.category()
    ).first() == (300, "step 299")


@pytest.mark.parametrize("bands", [[], [AqiBand(1.0, 1.0, 0, 1, "", "")]])
def test_rejects_invalid_scale(bands):
    with pytest.raises(ValueError, match="index scale"):
        AqiScale(bands)
