"""Detect faults that pass range validation: frozen values, spikes and dropouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import MICROS_PER_HOUR, micros_between, utc_day
from hazeline.functions.screening import is_usable
from hazeline.operators.quantiles import with_median, with_median_of_hot_keys
from hazeline.operators.runs import find_maximal_runs
from hazeline.operators.skew import find_hot_keys
from hazeline.operators.spreading import repartition_by_key
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load

FROZEN_MIN_DURATION = 6 * MICROS_PER_HOUR
FROZEN_MAX_GAP = 2 * MICROS_PER_HOUR

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
SCORE_FACTOR, SCORE_LIMIT = 0.6745, 3.5
MIN_DAILY_READINGS = 12


def find_frozen_runs(readings: DataFrame) -> DataFrame:
    """Find runs of at least six hours in which a station reported a constant value."""
    meets_min_duration = micros_between("started_at", "ended_at") >= FROZEN_MIN_DURATION
    valid_readings = readings.filter(is_usable() & F.isnotnull("source"))
    runs = find_maximal_runs(
        valid_readings, STATION_KEY, ["value"], FROZEN_MAX_GAP, keep=meets_min_duration
    )
    return runs.select(
        "first_id", *STATION_KEY, "value", "started_at", "ended_at", "readings"
    )


def find_outliers(readings: DataFrame) -> DataFrame:
    """Find outliers by modified z-score, using each sensor's daily median and median absolute deviation (MAD)."""
    valid_readings = readings.filter(is_usable()).select(
        "id", "sensor_id", "ts", "value", utc_day("ts").alias("day")
    )
    group_keys = ["sensor_id", "day"]
    hot_keys = find_hot_keys(valid_readings, group_keys)
    residual = F.col("value") - F.col("median")

    def with_mad_for_regular_keys(df: DataFrame) -> DataFrame:
        with_medians = with_median(
            repartition_by_key(df, group_keys, hot_keys.all_rows),
            group_keys,
            "value",
            "median",
        )
        return with_median(
            with_medians.withColumn("deviation", F.abs(residual)),
            group_keys,
            "deviation",
            "mad",
        )

    def with_mad_for_hot_keys(df: DataFrame) -> DataFrame:
        with_medians = with_median_of_hot_keys(df, hot_keys, "value", "median")
        return with_median_of_hot_keys(
            with_medians.withColumn("deviation", F.abs(residual)),
            hot_keys,
            "deviation",
            "mad",
        )

    return (
        hot_keys.divide(
            valid_readings, with_mad_for_regular_keys, with_mad_for_hot_keys
        )
        .withColumn("score", F.try_divide(SCORE_FACTOR * residual, "mad"))
        .filter((F.col("rows") >= MIN_DAILY_READINGS) & (F.abs("score") > SCORE_LIMIT))
        .select("id", "sensor_id", "ts", "value", "median", "mad", "score")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of at least six hours in which a station's value never changed.

    Real concentrations always fluctuate, so a constant value indicates a stuck sensor or feed.
    """
    return find_frozen_runs(load(spark, data_dir, "readings"))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings far from their sensor's daily median, along with the median, MAD and modified z-score.

    Medians are used because the outliers themselves would distort the mean and standard deviation.
    """
    return find_outliers(load(spark, data_dir, "readings"))
