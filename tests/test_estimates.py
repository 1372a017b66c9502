"""Compare sketch estimates and samples with exact results."""

import math

import pytest

from hazeline.plans.history.coverage import coverage_by_period, store_daily_summaries
from hazeline.plans.serving.maps import sample_by_cell
from tests.comparing import assert_same_rows, collect_rows
from tests.rows import at, table


@pytest.fixture(params=["sample", "awkward"])
def runs(request):
    runner = request.getfixturevalue(request.param)
    runner.start(
        [
            "coverage_approx",
            "latency_percentiles_approx",
            "noisy_sensors_approx",
            "map_sample",
        ]
    )
    return runner


def test_approx_station_counts_are_within_five_percent(runs):
    sql = """
        WITH days AS (SELECT ts::DATE AS day, sensor_id FROM readings WHERE pollutant = 'pm25' AND ts IS NOT NULL)
        SELECT grain, CASE grain WHEN 'day' THEN day WHEN 'month' THEN date_trunc('month', day)::DATE END,
               count(*), count(DISTINCT sensor_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain FROM days) GROUP BY ALL
    """
    exact, approx = (
        {row[:3]: row[3] for row in collect_rows(t)}
        for t in (runs.sql(sql), runs["coverage_approx"])
    )
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[period] - stations) <= 0.05 * stations
        for period, stations in exact.items()
    )


def test_recomputing_daily_summary_overwrites_only_that_day(spark, tmp_path):
    store_daily_summaries(
        table(
            spark, "readings", [{"ts": at(-1), "sensor_id": ""}, {"sensor_id": "gone"}]
        ),
        tmp_path,
    )
    summaries = store_daily_summaries(
        table(spark, "readings", [{}, {}, {"sensor_id": None}]), tmp_path
    )
    assert collect_rows(coverage_by_period(summaries).filter("grain = 'all'")) == [
        ("all", None, 4, 2)
    ]


def test_latency_percentiles_are_within_rank_error_bound(runs):
    sql = """
        SELECT date_trunc('month', ts), source, list_sort(list((epoch_us(ingested_at) - epoch_us(ts)) / 1e6))
        FROM alerts WHERE ts IS NOT NULL GROUP BY ALL
    """
    groups = {
        (month, source): latencies
        for month, source, latencies in collect_rows(runs.sql(sql))
    }
    for month, source, count, *percentiles, max_latency in collect_rows(
        runs["latency_percentiles_approx"]
    ):
        latencies = groups.pop((month, source))
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= count / 500 + 1 for rank in ranks
            )
    assert not groups


def test_noisy_sensors_includes_all_heavy_hitters_and_no_low_volume_sensors(runs):
    sql = "SELECT sensor_id, count(*) FROM decoded_messages WHERE sensor_id IS NOT NULL GROUP BY ALL"
    exact = dict(collect_rows(runs.sql(sql, "decoded_messages")))
    total = sum(exact.values())
    approx = collect_rows(runs["noisy_sensors_approx"])
    assert {sensor for sensor, count in exact.items() if count > 0.002 * total} <= {
        row[0] for row in approx
    }
    for sensor, estimate, reported_total in approx:
        assert reported_total == total and exact[sensor] >= 0.001 * total >= abs(
            estimate - exact[sensor]
        )


def test_map_sample_is_unbiased_and_weights_sum_to_cell_row_count(runs):
    sql = """
        WITH cells AS (
            SELECT id, floor(lon) AS cell_x, floor(lat) AS cell_y, count(*) OVER cell AS size,
                   id < median(id) OVER cell AS is_low
            FROM alerts WHERE abs(lat) <= 90 AND abs(lon) <= 180 WINDOW cell AS (PARTITION BY floor(lon), floor(lat))
        )
        SELECT size, count(pick_no), count(DISTINCT pick_no), max(pick_no), sum(weight), count(pick_no) FILTER (is_low)
        FROM cells FULL JOIN result USING (id, cell_x, cell_y) GROUP BY cell_x, cell_y, size
    """
    cells = collect_rows(runs.sql(sql, result="map_sample"))
    assert all(
        set(counts) == {min(size, 20)} and math.isclose(weight, size)
        for size, *counts, weight, _ in cells
    )
    low_id_counts = [count for size, *_, count in cells if size > 20]
    assert abs(
        sum(low_id_counts) / (20 * len(low_id_counts)) - 0.5
    ) <= 0.03 + 2 / math.sqrt(20 * len(low_id_counts))


def test_map_sample_is_independent_of_row_order(spark):
    rows = [{"id": i} for i in range(100)]
    assert_same_rows(
        *(
            sample_by_cell(table(spark, "alerts", ordering))
            for ordering in (rows, rows[::-1])
        )
    )
