"""Query tests with expected results calculated by hand, independently of the SQL definitions."""

import math
from datetime import UTC, datetime

import pytest

from hazeline.registry import named_queries
from tests.comparing import assert_same_rows
from tests.network import write_tables
from tests.rows import START, at, openaq_page

FEBRUARY, APRIL, MAY = (datetime(2025, month, 1, tzinfo=UTC) for month in (2, 4, 5))


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, str(write_tables(tmp_path, tables))
    )


def readings(*minute_value_pairs: tuple[float, float], **fields) -> list[dict]:
    return [
        {"ts": at(minute), "value": value, **fields}
        for minute, value in minute_value_pairs
    ]


def test_nowcast_weights_hours_by_age_and_concentration_variability(query):
    varying_readings = readings(
        (0, 20.0), (30, 40.0), (60, 40.0), (180, 10.0), (12 * 60, 20.0)
    )
    assert_same_rows(
        query(
            "nowcast_hourly",
            readings=varying_readings + readings((0, 0.0), (60, 0.0), sensor_id="b"),
        ),
        [
            ("a", at(0), 30.0, 1, 1.0, None),
            ("a", at(60), 40.0, 2, 0.75, (40 + 30 * 0.75) / 1.75),
            ("a", at(180), 10.0, 3, 0.5, (10 + 40 / 4 + 30 / 8) / (1 + 1 / 4 + 1 / 8)),
            ("a", at(12 * 60), 20.0, 3, 0.5, None),
            ("b", at(0), 0.0, 1, 1.0, None),
            ("b", at(60), 0.0, 2, 1.0, 0.0),
        ],
    )


def test_reading_interval_ends_at_next_reading_or_one_hour_and_splits_by_month(query):
    rows = readings((-20, 5.0), (10, 600.0), (10, 20.0), (200, 5.0))
    assert_same_rows(
        query("time_in_category", readings=rows),
        [
            ("a", FEBRUARY, "Good", 1200.0, 1.0),
            ("a", START, "Good", 4200.0, 7 / 13),
            ("a", START, "Moderate", 3600.0, 6 / 13),
        ],
    )


def test_completeness_counts_distinct_hours_and_gaps_at_month_boundaries(query):
    hours = (0, 0.5, 700, 744 + 720 + 743)
    assert_same_rows(
        query(
            "sensor_completeness",
            readings=readings(*((60 * hour, 9.0) for hour in hours), (6000, -999.0)),
        ),
        [
            ("a", START, 2, 2 / 744, 699),
            ("a", APRIL, 0, 0.0, 720),
            ("a", MAY, 1, 1 / 744, 743),
        ],
    )


def test_hotspot_score_uses_neighborhood_without_wrapping_at_antimeridian(query):
    cells = [(0.2, 30.0), (0.7, 50.0), (179.9, 10.0), (-180.0, 10.0)]
    rows = [
        *({"lat": 0.1, "lon": lon, "value": value} for lon, value in cells),
        {"source": "synthetic", "value": 900.0},
    ]
    # The four cells have a mean of 25 and a variance of 275.
    adjacent_z_score = (80 - 50) / math.sqrt(275 * 4 / 3)
    isolated_z_score = (10 - 25) / math.sqrt(275)
    assert_same_rows(
        query(
            "hotspot_significance",
            readings=[*rows, {"lat": -0.1, "lon": -0.1, "ts": APRIL}],
        ),
        [
            (START, 0, 0, 30.0, 2, adjacent_z_score),
            (START, 1, 0, 50.0, 2, adjacent_z_score),
            (START, 359, 0, 10.0, 1, isolated_z_score),
            (START, -360, 0, 10.0, 1, isolated_z_score),
            (APRIL, -1, -1, 10.0, 1, None),
        ],
    )


def test_pagination_stops_at_short_missing_or_failed_page_or_at_limit(query):
    def make_page(poll_id: int, page_num: int, size: int, **fields) -> dict:
        return {
            "poll_id": poll_id,
            "page": page_num,
            "row_limit": 2,
            "body": openaq_page(*[(1, 5.0)] * size),
            **fields,
        }

    responses = [
        *(make_page(1, 1, 2), make_page(1, 2, 1), make_page(1, 3, 2)),
        *(make_page(2, 1, 3), make_page(2, 3, 2)),
        *(make_page(3, 1, 2), make_page(3, 1, 2, outcome="error"), make_page(3, 2, 1)),
        *(make_page(4, page_num, 2) for page_num in range(1, 8)),
        make_page(4, 1, 0, source="airnow", body="[{}, {}, {}]"),
    ]
    assert_same_rows(
        query("feed_paging_limits", feed_responses=responses),
        [
            (1, "openaq", 2, 3, 2, "short"),
            (2, "openaq", 1, 3, 2, "missing"),
            (3, "openaq", 0, 0, 1, "failed"),
            (4, "openaq", 6, 12, 2, "limit"),
            (4, "airnow", 1, 2, 1, "limit"),
        ],
    )
