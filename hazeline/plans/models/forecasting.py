"""Forecast the next hour's mean and the probability of a breach from a sensor's recent history.

To avoid data leakage, features use only the current and earlier hours, and an example is used for training only if
its label also falls before the cutoff. Each model is shared by all sensors, so new sensors need no training history.
"""

import logging
import math
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import datetime_to_epoch_hour, epoch_hour_to_timestamp
from hazeline.functions.screening import (
    MAX_VALUE,
    MIN_VALUE,
    is_breach,
    has_valid_coordinates,
)
from hazeline.functions.sphere import solar_hour
from hazeline.operators.selection import last_per_key
from hazeline.plans.models.linear import LinearModel, fit_least_squares, fit_logistic
from hazeline.plans.sensors.series import hourly_means, sensor_hour_window
from hazeline.sources.catalog import load
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

TRAIN_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
WARNING_HOURS = 3

# An hourly change by more than a factor of two is more often a transient glitch than a lasting change in weather.
GLITCH_LOG_THRESHOLD = math.log(2)

FEATURES = (
    "level",
    "to_previous",
    "to_median",
    "glitch",
    "to_six_hours",
    "to_day",
    "to_usual",
    "to_typical",
    "day_sin",
    "day_cos",
    "half_day_sin",
    "half_day_cos",
)


class EvaluationResult(NamedTuple):
    """Predictions and evaluation metrics for the test period, which starts at the cutoff."""

    rows: DataFrame
    quality: dict[str, float | None]


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values."""
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Compute the mean ``value``, ``peak`` and ``FEATURES`` per sensor and hour.

    ``level`` is the log-transformed mean. The ``to_*`` features are lagged or smoothed estimates minus ``level``,
    ``glitch`` is the part of ``to_previous`` beyond the glitch threshold, and the rest cyclically encode solar time.
    """
    hourly = hourly_means(
        readings,
        F.max("value").alias("peak"),
        F.avg(F.log1p("value")).alias("typical"),
        F.max(F.when(has_valid_coordinates(), F.col("lon"))).alias("lon"),
    ).withColumn("level", F.log1p("value"))
    level = F.col("level")

    def window_mean_delta(start: int, end: int) -> Column:
        return F.coalesce(
            F.avg(level).over(sensor_hour_window().rangeBetween(start, end)) - level,
            F.lit(0.0),
        )

    lag_delta = window_mean_delta(-1, -1)
    angle = solar_hour(F.col("hour"), F.col("lon")) * (2 * math.pi / 24)
    return hourly.withColumns(
        {
            "to_previous": lag_delta,
            "to_median": median_of_three(
                F.lit(0.0), lag_delta, window_mean_delta(-2, -2)
            ),
            "glitch": lag_delta
            - F.least(
                F.greatest(lag_delta, F.lit(-GLITCH_LOG_THRESHOLD)),
                F.lit(GLITCH_LOG_THRESHOLD),
            ),
            "to_six_hours": window_mean_delta(-5, 0),
            "to_day": window_mean_delta(-23, 0),
            "to_usual": F.avg(level).over(sensor_hour_window()) - level,
            "to_typical": F.col("typical") - level,
            "day_sin": F.sin(angle),
            "day_cos": F.cos(angle),
            "half_day_sin": F.sin(2 * angle),
            "half_day_cos": F.cos(2 * angle),
        }
    ).fillna(0.0, list(FEATURES))


def _forecast(model: LinearModel) -> Column:
    """Convert the predicted change in log level to the next hour's mean, clipped to the valid range."""
    unclipped = F.expm1(F.col("level") + model.score())
    return F.least(F.greatest(unclipped, F.lit(MIN_VALUE)), F.lit(MAX_VALUE)).alias(
        "forecast"
    )


def forecast_next_hour(
    readings: DataFrame, model_path: str, train_before: datetime = TRAIN_CUTOFF
) -> EvaluationResult:
    """Train and save a model of the hourly change in log level, and forecast test hours whose previous hour has data.

    The metrics are the mean squared log error of the forecast and of a persistence baseline (the previous hour's mean).
    """
    examples = materialize(
        build_hourly_features(readings)
        .select(
            "sensor_id",
            (F.col("hour") + 1).alias("target_hour"),
            F.col("value").alias("previous"),
            F.max("value")
            .over(sensor_hour_window().rangeBetween(1, 1))
            .alias("actual"),
            *FEATURES,
        )
        .filter(F.isnotnull("actual"))
    )
    is_training = F.col("target_hour") < datetime_to_epoch_hour(train_before)
    model = fit_least_squares(
        examples.filter(is_training).withColumn(
            "label", F.log1p("actual") - F.col("level")
        ),
        FEATURES,
    )

    predictions = examples.filter(~is_training).select(
        "sensor_id",
        epoch_hour_to_timestamp("target_hour").alias("hour"),
        "previous",
        "actual",
        _forecast(model),
    )
    log_errors = {
        name: F.log1p(name) - F.log1p("actual") for name in ("forecast", "previous")
    }
    metric_aggs = (
        F.avg(error * error).alias(f"{name}_error")
        for name, error in log_errors.items()
    )
    metrics = predictions.agg(*metric_aggs).first().asDict()
    replace(model, quality=metrics).save(readings.sparkSession, model_path)
    log.info("next-hour forecast: %s", metrics)
    return EvaluationResult(predictions, metrics)


def warn_of_breaches(
    readings: DataFrame, model_path: str, train_before: datetime = TRAIN_CUTOFF
) -> EvaluationResult:
    """Train, save and evaluate a classifier for whether a breach follows a non-breaching hour within three hours.

    The metrics are ROC AUC and the Brier scores of the model and of a baseline that always predicts the training
    set's positive rate.
    """
    will_breach = F.max(is_breach("peak")).over(
        sensor_hour_window().rangeBetween(1, WARNING_HOURS)
    )
    feature_cols = (*FEATURES, "value")
    examples = materialize(
        build_hourly_features(readings)
        .withColumn("label", will_breach.cast("int").cast("double"))
        .filter(~is_breach("peak") & F.isnotnull("label"))
        .select("sensor_id", "hour", "label", *feature_cols)
    )
    cutoff_hour = datetime_to_epoch_hour(train_before)
    is_training = F.col("hour") + WARNING_HOURS < cutoff_hour
    is_test = F.col("hour") >= cutoff_hour
    model = fit_logistic(examples.filter(is_training), feature_cols)

    scored = examples.filter(is_test).withColumn("probability", model.probability())
    base_rate = examples.filter(is_training).agg(F.avg("label")).scalar()
    estimates = {"probability_error": F.col("probability"), "rate_error": F.col("rate")}
    metric_aggs = (
        F.avg((estimate - F.col("label")) ** 2).alias(name)
        for name, estimate in estimates.items()
    )
    metrics = scored.withColumn("rate", base_rate).agg(*metric_aggs).first().asDict()
    metrics["roc_area"] = BinaryClassificationEvaluator(
        rawPredictionCol="probability"
    ).evaluate(scored)
    replace(model, quality=metrics).save(readings.sparkSession, model_path)
    log.info("breach warning: %s", metrics)
    breached = F.col("label") == 1
    predictions = scored.select(
        "sensor_id",
        epoch_hour_to_timestamp("hour").alias("hour"),
        breached.alias("breached"),
        "probability",
    )
    return EvaluationResult(predictions, metrics)


def forecast_from_latest_hour(
    readings: DataFrame, forecast_model: LinearModel, breach_model: LinearModel
) -> DataFrame:
    """Apply trained models to each sensor's latest hour. ``probability`` is null if that hour is already in breach."""
    latest_features = last_per_key(
        build_hourly_features(readings), ["sensor_id"], ["hour"]
    )
    probability = F.when(~is_breach("peak"), breach_model.probability()).alias(
        "probability"
    )
    return latest_features.select(
        "sensor_id",
        epoch_hour_to_timestamp("hour").alias("hour"),
        "value",
        _forecast(forecast_model),
        probability,
    )


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of the next hour's mean, and return its forecasts for the held-out hours.

    Each row includes the actual and previous means, so the model can be compared with a persistence baseline.
    """
    return forecast_next_hour(
        load(spark, data_dir, "readings"),
        f"{run_folder(spark, 'models')}/forecast.json",
    ).rows


def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of breaches in the next three hours, and score the held-out non-breaching hours.

    Alerts fire only once air quality is already poor; an early warning gives people time to act.
    """
    return warn_of_breaches(
        load(spark, data_dir, "readings"), f"{run_folder(spark, 'models')}/warning.json"
    ).rows
