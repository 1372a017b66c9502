"""Calibrate low-cost sensors, which tend to overestimate, against co-located reference monitors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import datetime_to_epoch_hour
from hazeline.functions.screening import (
    LOW_COST_SOURCE,
    TRUSTED_SOURCE,
    has_valid_coordinates,
    is_usable,
)
from hazeline.operators.proximity import find_k_nearest
from hazeline.plans.history.stations import get_latest_positions
from hazeline.plans.models.forecasting import TRAIN_CUTOFF
from hazeline.plans.sensors.series import hourly_means
from hazeline.plans.spatial.neighbours import (
    MIN_VALUE_RANGE,
    MIN_SHARED_HOURS,
    COLOCATION_RADIUS_KM,
    value_range,
)
from hazeline.sources.catalog import load, open_table, replace_table
from hazeline.workspace import materialize, run_folder


def find_nearest_monitors(
    stations: DataFrame, radius_km: float = COLOCATION_RADIUS_KM
) -> DataFrame:
    """Match each low-cost sensor to the nearest reference monitor within ``radius_km``, breaking ties by lowest ID."""
    sensors = stations.filter(F.col("source") == LOW_COST_SOURCE)
    monitors = stations.filter(F.col("source") == TRUSTED_SOURCE).withColumnRenamed(
        "sensor_id", "monitor_id"
    )
    return find_k_nearest(
        sensors, "sensor_id", monitors, "monitor_id", 1, radius_km
    ).select("sensor_id", "monitor_id")


def _join_hourly_means(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """Join the hourly means of each sensor (``raw``) and its monitor (``truth``) for hours when both reported."""

    def hourly_means_for(source: str) -> DataFrame:
        return hourly_means(readings.filter(F.col("source") == source))

    sensor_hours = pairs.join(
        hourly_means_for(LOW_COST_SOURCE).toDF("sensor_id", "hour", "raw"), "sensor_id"
    )
    return sensor_hours.join(
        hourly_means_for(TRUSTED_SOURCE).toDF("monitor_id", "hour", "truth"),
        ["monitor_id", "hour"],
    )


def calibrate(readings: DataFrame, train_before: datetime = TRAIN_CUTOFF) -> DataFrame:
    """Fit a linear calibration per low-cost sensor on hours before the cutoff, and compute MAE on the rest."""
    valid_readings = readings.filter(
        is_usable()
        & has_valid_coordinates()
        & F.col("source").isin(LOW_COST_SOURCE, TRUSTED_SOURCE)
    )
    raw, truth = F.col("raw"), F.col("truth")
    is_training = F.col("hour") < datetime_to_epoch_hour(train_before)
    training_raw = F.when(is_training, raw)
    # Window partitions are bounded: each pair has at most one row per calendar hour.
    pair_window = Window.partitionBy("sensor_id", "monitor_id")
    fitted = (
        _join_hourly_means(
            find_nearest_monitors(materialize(get_latest_positions(valid_readings))),
            valid_readings,
        )
        .withColumn("slope", F.regr_slope(truth, training_raw).over(pair_window))
        .withColumn(
            "intercept", F.regr_intercept(truth, training_raw).over(pair_window)
        )
    )

    def holdout_mae(estimate: Column) -> Column:
        return F.avg(F.when(~is_training, F.abs(estimate - truth)))

    return (
        fitted.groupBy("sensor_id", "monitor_id")
        .agg(
            F.count_if(is_training).alias("train_hours"),
            F.count_if(~is_training).alias("test_hours"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            holdout_mae(raw).alias("raw_mae"),
            holdout_mae(F.col("slope") * raw + F.col("intercept")).alias(
                "corrected_mae"
            ),
            value_range(training_raw).alias("range"),
        )
        .filter(
            (F.col("train_hours") >= MIN_SHARED_HOURS)
            & (F.col("range") > MIN_VALUE_RANGE)
        )
        .drop("range")
    )


def low_cost_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear calibration for each low-cost sensor co-located with a reference monitor.

    Raw and corrected errors are measured on held-out hours and indicate whether the calibration is worth applying.
    """
    output_path = run_folder(spark, "calibration")
    replace_table(calibrate(load(spark, data_dir, "readings")), output_path)
    return open_table(spark, output_path)
