"""Tests for model quality on held-out data and for the absence of look-ahead leakage."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.limits import EDGES_PER_TASK
from hazeline.plans.models.day_shapes import cluster_diurnal_profiles
from hazeline.plans.models.fault_scores import score_stations
from hazeline.plans.models.forecasting import forecast_next_hour, warn_of_breaches
from hazeline.plans.models.linear import LinearModel
from hazeline.plans.models.network_trend import adjusted_trend
from hazeline.sources.catalog import load, open_table
from tests.comparing import assert_same_rows, collect_rows
from tests.rows import at, table

LATER_HOURS_SQL = """
    WITH hours AS (
        SELECT sensor_id, date_trunc('hour', ts) AS hour, avg(value) AS mean, max(value) AS peak
        FROM usable_readings GROUP BY ALL
    ), later AS (FROM hours WHERE hour >= TIMESTAMPTZ '2025-07-01')
"""


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_forecasts_and_warnings_cover_all_eligible_holdout_hours(request, folder):
    runs = request.getfixturevalue(folder)
    runs.start(["next_hour_forecast", "breach_early_warning"])
    forecasts = runs["next_hour_forecast"]
    warnings = runs["breach_early_warning"]
    forecast_sql = """
        SELECT a.sensor_id, a.hour, b.mean AS previous, a.mean
        FROM later a JOIN hours b ON a.sensor_id = b.sensor_id AND b.hour = a.hour - INTERVAL 1 HOUR
    """
    warning_sql = """
        SELECT a.sensor_id, a.hour, max(b.peak) > 35.4
        FROM later a JOIN hours b USING (sensor_id)
        WHERE a.peak <= 35.4 AND b.hour > a.hour AND b.hour <= a.hour + INTERVAL 3 HOUR GROUP BY ALL
    """
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        runs.sql(LATER_HOURS_SQL + forecast_sql, "usable_readings"),
    )
    assert_same_rows(
        warnings.drop_columns("probability"),
        runs.sql(LATER_HOURS_SQL + warning_sql, "usable_readings"),
    )
    assert all(
        0 <= forecast < math.inf for forecast in forecasts["forecast"].to_pylist()
    )
    assert all(
        0 <= probability <= 1 for probability in warnings["probability"].to_pylist()
    )


def test_forecast_beats_persistence_baseline(sample):
    logs = np.log1p(
        sample["next_hour_forecast"]
        .select(["previous", "actual", "forecast"])
        .to_pandas()
    )
    assert ((logs.forecast - logs.actual) ** 2).mean() <= 0.97 * (
        (logs.previous - logs.actual) ** 2
    ).mean()


def test_warnings_meet_auc_threshold_and_beat_constant_baseline(sample):
    predictions = sample["breach_early_warning"].to_pandas()
    positives = predictions.breached.sum()
    negatives = (~predictions.breached).sum()
    roc_auc = (
        predictions.probability.rank()[predictions.breached].mean()
        - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.75
    assert (
        (predictions.probability - predictions.breached) ** 2
    ).mean() < predictions.breached.var(ddof=0)


@pytest.mark.parametrize(
    ("learn", "output"),
    [(forecast_next_hour, "forecast"), (warn_of_breaches, "probability")],
)
def test_future_readings_do_not_leak_into_earlier_predictions(
    spark, awkward, tmp_path, learn, output
):
    cutoff = datetime(2025, 7, 1, 14, tzinfo=UTC)
    readings = load(spark, awkward.data_dir, "readings")
    altered = readings.withColumn(
        "value",
        F.when(F.col("ts") < cutoff, F.col("value")).otherwise(F.col("value") / 3),
    )
    paths = [str(tmp_path / name) for name in ("original.json", "altered.json")]
    outputs = (
        learn(df, path).rows.where(F.col("hour") < cutoff)
        for df, path in zip((readings, altered), paths)
    )
    first, second = (
        df.select("sensor_id", "hour", F.round(output, 6)).toArrow() for df in outputs
    )
    assert first.num_rows > 10 and LinearModel.load(spark, paths[0]).weights
    assert_same_rows(first, second)


@pytest.mark.parametrize("edges_per_task", [8, 1000])
def test_adjusted_trend_matches_least_squares_per_connected_component(
    spark, edges_per_task
):
    spark = spark.newSession()
    spark.conf.set(EDGES_PER_TASK.setting, edges_per_task)
    rng, rows, expected = random.Random(8), [], []
    for months in ((1, 2, 3, 4), (6, 7), (9,)):
        sensor_months = [(0, month) for month in months] + [
            (1 + i // 2, rng.choice(months)) for i in range(8)
        ]
        means = {pair: rng.uniform(0, 80) for pair in sensor_months}
        design = [
            [*(month == m for m in months), *(sensor == s for s in range(5))]
            for sensor, month in means
        ]
        zero_sum = [0] * len(months) + [1] * 5
        fit = np.linalg.lstsq(
            np.array([*design, zero_sum], float), [*means.values(), 0]
        )[0]
        starts = {month: datetime(2025, month, 1, tzinfo=UTC) for month in months}
        expected += [(starts[month], float(level)) for month, level in zip(months, fit)]
        rows += [
            {"sensor_id": f"{months}/{s}", "ts": starts[m], "value": value}
            for (s, m), value in means.items()
        ]
    assert_same_rows(
        adjusted_trend(table(spark, "readings", rows)).select("month", "adjusted_mean"),
        expected,
    )


def test_adjusted_trend_handles_sensor_spanning_thousands_of_months(spark):
    months = [
        (datetime(1900 + i // 12, 1 + i % 12, 1, tzinfo=UTC), float(i % 7))
        for i in range(2401)
    ]
    readings = table(
        spark, "readings", [{"ts": month, "value": value} for month, value in months]
    )
    assert_same_rows(adjusted_trend(readings).select("month", "adjusted_mean"), months)


def test_sensors_cluster_by_solar_time_profile_regardless_of_level(spark, tmp_path):
    rng = random.Random(9)
    peaks = (2, 8, 13, 19)
    rows = []
    for sensor in range(40):
        level = rng.uniform(5, 80)
        utc_offset = rng.randint(-11, 11)
        for hour in range(24):
            value = (
                level
                * (3 if (hour + utc_offset) % 24 == peaks[sensor % 4] else 1)
                * rng.uniform(0.95, 1.05)
            )
            rows.append(
                {
                    "sensor_id": str(sensor),
                    "lon": 15.0 * utc_offset,
                    "ts": at(60 * hour),
                    "value": value,
                }
            )
    result = cluster_diurnal_profiles(
        table(spark, "readings", [*rows, {"sensor_id": "sparse"}]), str(tmp_path)
    ).collect()
    assert len(result) == 40 and max(row.distance for row in result) < 0.3
    assert sorted(
        cluster
        for _, cluster in {(int(row.sensor_id) % 4, row.cluster) for row in result}
    ) == [0, 1, 2, 3]
    assert sorted(
        np.argmax(centroid)
        for _, centroid in collect_rows(open_table(spark, str(tmp_path)))
    ) == list(peaks)


def test_diurnal_clusters_are_compact_and_converged(sample):
    sql = """
        SELECT sensor_id, ((hour(ts) + floor(lon / 15 + 0.5)::INT) % 24 + 24) % 24 AS solar, avg(ln(1 + value)) AS level
        FROM located_readings GROUP BY ALL
    """
    levels = (
        sample.sql(sql, "located_readings")
        .to_pandas()
        .pivot(index="sensor_id", columns="solar")
        .dropna()
    )
    profiles = levels.sub(levels.mean(axis=1), axis=0)
    result = (
        sample["daily_shape_clusters"].to_pandas().set_index("sensor_id").sort_index()
    )
    assert list(result.index) == list(profiles.index)
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(result)), result.cluster], result.distance
    )
    assert (
        len(centroids) == 4
        and (distances.argmin(axis=1) == result.cluster).mean() >= 0.98
    )
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_injected_faults_rank_first(spark, tmp_path):
    rng = random.Random(10)
    behaviours = {
        "frozen": lambda hour, ambient: 17.0 if hour > 40 else ambient,
        "spiking": lambda hour, ambient: ambient * (12 if hour % 9 == 0 else 1),
        "drifting": lambda hour, ambient: ambient * math.exp(hour / 50),
        "erratic": lambda _hour, ambient: ambient * rng.uniform(0.4, 2.5),
        **{f"sound {i}": lambda _hour, ambient: ambient for i in range(20)},
    }
    rows = []
    for sensor, measure in behaviours.items():
        for hour in range(100):
            ambient = (25 + 10 * math.sin(hour / 5)) * rng.uniform(0.95, 1.05)
            rows.append(
                {
                    "sensor_id": sensor,
                    "ts": at(60 * hour),
                    "value": measure(hour, ambient),
                }
            )
    ranked = (
        score_stations(table(spark, "readings", rows), str(tmp_path / "model.json"))
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 25))
    expected = {
        "frozen": "frozen_share",
        "spiking": "spike_share",
        "drifting": "drift",
        "erratic": "disagreement",
    }
    assert {row.sensor_id: row.main_signal for row in ranked[:4]} == expected
    assert (tmp_path / "model.json").exists()


def test_models_return_finite_values_on_edge_case_data(awkward):
    awkward.start(
        ["faulty_sensor_scores", "daily_shape_clusters", "network_adjusted_trend"]
    )
    for name, column in (
        ("faulty_sensor_scores", "score"),
        ("daily_shape_clusters", "distance"),
        ("network_adjusted_trend", "adjusted_mean"),
    ):
        assert awkward[name].num_rows > 0 and all(
            map(math.isfinite, awkward[name][column].to_pylist())
        )
