"""Rank stations by how likely they are to be faulty, using unsupervised anomaly detection.

There are no fault labels, so the model fits a network-wide baseline: the median and interquartile range of each
signal, which are robust to a minority of faulty stations. A station's score measures how far its signals exceed
that baseline.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.screening import is_measured, has_valid_coordinates
from hazeline.functions.sphere import CELL_COLUMNS, CELLS_PER_DEGREE, to_grid_cell
from hazeline.operators.running import with_preceding_aggregates, total
from hazeline.operators.skew import salted_join
from hazeline.plans.models.forecasting import median_of_three
from hazeline.plans.sensors.series import hourly_means
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load
from hazeline.sources.files import Location
from hazeline.workspace import materialize, run_folder

MIN_HOURS = 24
MIN_PEERS = 3
FROZEN_HOURS = 4
SPIKE_LOG_THRESHOLD = math.log(4)

# Minimum spread per signal, so that tiny deviations in a healthy network aren't scored as faults.
SIGNALS = {
    "frozen_share": 0.02,
    "spike_share": 0.01,
    "disagreement": 0.05,
    "drift": 0.05,
}


def compute_fault_signals(readings: DataFrame) -> DataFrame:
    """Compute fault signals on log-transformed values for each station with at least 24 hours of data.

    ``frozen_share`` is the fraction of hours that end a four-hour window of constant values. ``spike_share`` is the
    fraction that lie above or below the adjacent hours by more than a factor of four. For the remaining hours, the
    standard deviation of the residuals from the grid cell median is split into ``drift``, explained by a linear
    trend, and ``disagreement``, the unexplained part. Both are null if the station has too few hours with enough peers.
    """
    geolocated_id = F.when(has_valid_coordinates(), F.col("id"))
    cell_aggs = (
        F.max_by(index, geolocated_id).alias(name)
        for name, index in to_grid_cell(CELLS_PER_DEGREE).items()
    )
    measured = readings.filter(is_measured() & F.isnotnull("source"))
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    trailing_window = station_window.rangeBetween(1 - FROZEN_HOURS, 0)
    level = F.log1p("value")

    def level_at(offset: int) -> Column:
        return F.coalesce(
            F.max(level).over(station_window.rangeBetween(offset, offset)), level
        )

    is_frozen = (F.count("*").over(trailing_window) == FROZEN_HOURS) & (
        F.min("low").over(trailing_window) == F.max("high").over(trailing_window)
    )
    is_spike = (
        F.abs(level - median_of_three(level_at(-1), level, level_at(1)))
        > SPIKE_LOG_THRESHOLD
    )
    hourly = materialize(
        hourly_means(
            measured,
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            *cell_aggs,
            keys=STATION_KEY,
        ).select(
            *STATION_KEY,
            *CELL_COLUMNS,
            "hour",
            level.alias("level"),
            is_frozen.alias("frozen"),
            is_spike.alias("spike"),
        )
    )
    cell_medians = (
        hourly.dropna(subset=CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS, "hour")
        .agg(
            F.percentile_approx("level", 0.5, 100).alias("consensus"),
            F.count("*").alias("peers"),
        )
        .filter(F.col("peers") >= MIN_PEERS)
    )
    residual = F.when(
        ~F.col("frozen") & ~F.col("spike"), F.col("level") - F.col("consensus")
    )
    residual_stddev = F.when(F.count(residual) >= MIN_HOURS, F.stddev_pop(residual))
    trend_r2 = F.least(F.regr_r2(residual, "hour"), F.lit(1.0))
    return (
        salted_join(hourly, cell_medians, [*CELL_COLUMNS, "hour"], STATION_KEY, "left")
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg(F.col("frozen").cast("int")).alias("frozen_share"),
            F.avg(F.col("spike").cast("int")).alias("spike_share"),
            (residual_stddev * F.sqrt(1 - trend_r2)).alias("disagreement"),
            (residual_stddev * F.sqrt(trend_r2)).alias("drift"),
        )
        .filter(F.col("hours") >= MIN_HOURS)
    )


def fit_baseline(signals: DataFrame) -> dict[str, dict[str, float]]:
    """Return each signal's median (``centre``) and interquartile range (``spread``, with a floor from ``SIGNALS``)."""
    quartiles = signals.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in SIGNALS)
    ).first()
    baseline = {}
    for (name, min_spread), signal_quartiles in zip(SIGNALS.items(), quartiles):
        lower, median, upper = signal_quartiles or (0.0, 0.0, 0.0)
        baseline[name] = {"centre": median, "spread": max(upper - lower, min_spread)}
    return baseline


def score_stations(readings: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the baseline, then rank stations by ``score``, with the top contributor as ``main_signal``."""
    signals = materialize(compute_fault_signals(readings))
    baseline = fit_baseline(signals)
    Location(readings.sparkSession, model_path).write_text(
        json.dumps(baseline, indent=1)
    )

    signal_scores = {
        name: F.greatest((F.col(name) - stats["centre"]) / stats["spread"], F.lit(0.0))
        for name, stats in baseline.items()
    }
    score_structs = (
        F.struct(excess.alias("excess"), F.lit(name).alias("name"))
        for name, excess in signal_scores.items()
    )
    score = F.sqrt(sum(excess * excess for excess in signal_scores.values()))
    main_signal = F.when(score > 0, F.greatest(*score_structs)["name"])
    scored = signals.withColumns(
        {"score": score, "main_signal": main_signal, "health": -score}
    )
    ranked = with_preceding_aggregates(
        scored, [], ["health", *STATION_KEY], {"rank": total(F.lit(1))}
    )
    return ranked.withColumn("rank", F.coalesce("rank", F.lit(0)) + 1).drop("health")


def faulty_sensor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations with at least 24 hours of data by descending fault score, reporting each one's strongest signal.

    The ranking helps prioritise maintenance when no fault labels are available.
    """
    return score_stations(
        load(spark, data_dir, "readings"), f"{run_folder(spark, 'models')}/faults.json"
    )
