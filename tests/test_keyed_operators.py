"""Compare keyed and time-based operators with brute-force results on both the default and hot-key code paths."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hazeline.functions.clock import MICROS_PER_MINUTE
from hazeline.operators.numbering import with_sequential_ids
from hazeline.operators.presence import count_present, build_presence
from hazeline.operators.quantiles import (
    exact_percentile,
    with_median,
    with_median_of_hot_keys,
)
from hazeline.operators.running import (
    peak,
    with_preceding_aggregates,
    total,
    with_rolling_aggregates,
)
from hazeline.operators.runs import find_maximal_runs
from hazeline.operators.skew import find_hot_keys, lookup_join, salted_join
from hazeline.operators.summaries import find_frequent_keys
from tests.comparing import assert_same_rows, collect_rows, sorted_column_values
from tests.rows import at

KEYS = (None, "busy", "quiet", "")

_rng = random.Random(3)

# (id, key, minute, value) tuples. The null key is the most frequent, and many events share a minute.
EVENTS = [
    (
        event_id,
        _rng.choices(KEYS, (60, 37, 2, 1))[0],
        _rng.randrange(600),
        float(_rng.randrange(3)),
    )
    for event_id in _rng.sample(range(-200, 200), 400)
]


def sorted_events(key: str | None) -> list[tuple]:
    """Return the key's events as sorted (minute, id, value) tuples."""
    return sorted(
        (minute, event_id, value)
        for event_id, event_key, minute, value in EVENTS
        if event_key == key
    )


@pytest.fixture
def events(either_session):
    rows = [
        (event_id, key, at(minute), (minute - 300) * MICROS_PER_MINUTE, value)
        for event_id, key, minute, value in EVENTS
    ]
    return either_session.createDataFrame(
        rows, "id bigint, key string, ts timestamp, at bigint, value double"
    ).cache()


@pytest.mark.parametrize("include_start", [False, True])
def test_rolling_aggregates(events, include_start):
    window_minutes, expected = 20, []
    for event_id, key, minute, _ in EVENTS:
        history = [
            (minute - earlier, value)
            for earlier, _, value in sorted_events(key)
            if earlier <= minute
        ]
        window_values = [
            value for age, value in history if age < window_minutes + include_start
        ]
        expected.append((event_id, sum(window_values), max(window_values)))
    aggregates = {"sum": total(F.col("value")), "max": peak(F.col("value"))}
    hot_keys = find_hot_keys(events, ["key"])
    actual = with_rolling_aggregates(
        events, hot_keys, window_minutes * MICROS_PER_MINUTE, aggregates, include_start
    )
    assert_same_rows(actual.select("id", "sum", "max"), expected)


def test_running_totals_per_key(events):
    expected = [
        (
            event_id,
            (
                sum(value for *_, value in sorted_events(key)[:position])
                if position
                else None
            ),
        )
        for key in KEYS
        for position, (_, event_id, _) in enumerate(sorted_events(key))
    ]
    actual = with_preceding_aggregates(
        events,
        ["key"],
        ["ts", "id"],
        {"before": total(F.col("value"))},
        find_hot_keys(events, ["key"]),
    )
    assert_same_rows(actual.select("id", "before"), expected)


def test_running_max_without_partition_key(events):
    actual = with_preceding_aggregates(
        events, [], ["id"], {"before": peak(F.col("id"))}
    ).select("id", "before")
    assert_same_rows(
        actual,
        [(-200, None), *((event_id, event_id - 1) for event_id in range(-199, 200))],
    )


def test_runs_split_on_value_change_or_time_gap(events):
    expected = []
    for key in KEYS:
        runs = []
        for event in sorted_events(key):
            if (
                not runs
                or event[2] != runs[-1][-1][2]
                or event[0] - runs[-1][-1][0] > 4
            ):
                runs.append([])
            runs[-1].append(event)
        for run, next_run in zip(runs, [*runs[1:], None]):
            expected.append(
                (run[0][1], at(run[-1][0]), len(run), next_run and at(next_run[0][0]))
            )
    actual = find_maximal_runs(events, ["key"], ["value"], 4 * MICROS_PER_MINUTE)
    assert_same_rows(
        actual.select("first_id", "ended_at", "readings", "next_at"), expected
    )


def test_single_run_can_span_all_chunks(events):
    actual = find_maximal_runs(
        events.withColumn("value", F.lit(1)),
        ["key"],
        ["value"],
        keep=F.col("readings") > 100,
    )
    expected = [
        (key, len(sorted_events(key)), timedelta(minutes=sorted_events(key)[-1][0]))
        for key in KEYS[:2]
    ]
    assert_same_rows(
        actual.select("key", "readings", F.col("ended_at") - F.lit(at(0))), expected
    )


def test_exact_quantiles(events):
    hot_keys = find_hot_keys(events, ["key"])
    times = {
        key: [(minute - 300) * MICROS_PER_MINUTE for minute, *_ in sorted_events(key)]
        for key in KEYS
    }
    percentiles = [
        (key, len(values), values[math.ceil(len(values) * 98 / 100) - 1])
        for key, values in times.items()
    ]
    assert_same_rows(exact_percentile(events, hot_keys, "at", 98), percentiles)
    medians = [
        (event_id, float(statistics.median(times[key]))) for event_id, key, *_ in EVENTS
    ]
    assert_same_rows(
        with_median(events, ["key"], "at", "median").select("id", "median"), medians
    )
    assert_same_rows(
        with_median_of_hot_keys(events, hot_keys, "at", "median").select(
            "id", "median"
        ),
        medians,
    )


def test_counts_distinct_members_within_time_tolerance(events):
    tolerance = 3
    expected = {
        (
            key,
            (minute - 300) * MICROS_PER_MINUTE,
            len(
                {
                    value
                    for seen_at, _, value in sorted_events(key)
                    if abs(seen_at - minute) <= tolerance
                }
            ),
        )
        for _, key, minute, _ in EVENTS
    }
    presence = build_presence(events, ["key", "value"], tolerance * MICROS_PER_MINUTE)
    event_times = events.select("key", "at").distinct()
    is_skewed = bool(find_hot_keys(events, ["key"]))
    assert_same_rows(
        count_present(
            event_times,
            presence,
            ["key"],
            tolerance * MICROS_PER_MINUTE,
            "members",
            is_skewed,
        ),
        list(expected),
    )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_joins_are_null_safe_and_keep_all_matches(either_session, events, join):
    right_rows = [(None, 1), (None, 2), ("quiet", 3), ("absent", 4)]
    right = either_session.createDataFrame(right_rows, "key string, partner int")
    expected = [
        (event_id, matched_value)
        for event_id, key, *_ in EVENTS
        for matched_value in [
            value for right_key, value in right_rows if right_key == key
        ]
        or [None]
    ]
    assert_same_rows(
        join(events, right, ["key"], ["id"], "left").select("id", "partner"), expected
    )


def test_hot_key_is_detected_and_split(spark):
    df = spark.range(1_500_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_rows(
        df.filter(hot_keys.may_be_hot()).select("key", hot_keys.parts()).distinct()
    ) == [(-1, 8)]


def test_all_keys_are_treated_as_hot_when_max_hot_keys_is_exceeded(
    strained, monkeypatch
):
    monkeypatch.setattr("hazeline.operators.skew.MAX_HOT_KEYS", 2)
    df = strained.range(100).withColumn("key", F.col("id") % 3)
    assert df.filter(find_hot_keys(df, ["key"]).may_be_hot()).count() == 100
    assert df.filter(find_hot_keys(df, ["key"]).parts() == 4).count() == 100


def test_merged_frequency_summaries_stay_within_error_bound(spark):
    rng, num_counters = random.Random(4), 20
    stream = [str(int(rng.paretovariate(0.6))) for _ in range(3000)]
    summary = []
    for batch in (
        stream[:1000],
        sorted(stream[1000:])[:1000],
        sorted(stream[1000:])[1000:],
    ):
        weighted = spark.createDataFrame(
            [*summary, *((key, 1) for key in batch)], "key string, count bigint"
        )
        summary = collect_rows(find_frequent_keys(weighted, "key", num_counters))
        assert len(summary) <= num_counters
    for key, count in Counter(stream).items():
        assert (
            0 <= count - dict(summary).get(key, 0) <= len(stream) / (num_counters + 1)
        )


def test_sequential_ids_have_no_gaps_across_empty_partitions(spark):
    numbered = with_sequential_ids(
        spark.range(0, 80, 1, 8).filter("id < 5 OR id > 54"), "serial", after=100
    )
    assert numbered.count == 30
    assert sorted_column_values(numbered.rows, "serial") == list(range(101, 131))
