"""Tests for streaming jobs across micro-batches: intermediate results, state eviction and starting offsets."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hazeline.schemas import ALERTS_SCHEMA
from hazeline.sources.catalog import open_table, replace_table
from hazeline.sources.tables import SnapshotTable, empty_table
from hazeline.sources.topics import (
    from_kafka_records,
    kafka_address,
    publish,
    read_topic,
    read_topic_batch,
)
from hazeline.streaming import confirmation, incidents
from hazeline.streaming.alerts import (
    alert_stream_watermarked,
    start_drain,
    start_live,
    start_watermark_catch_up,
    start_watermarked,
    read_alerts,
)
from hazeline.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    BatchStateStore,
    start_foreach_batch,
)
from hazeline.streaming.traffic import MessageLossError, audit_drain
from hazeline.streaming.windows import (
    category_counts,
    live_hotspots,
    start_category_counts,
    start_hotspot_watch,
)
from tests.comparing import assert_same_rows, collect_rows, sorted_column_values
from tests.network import write_tables
from tests.rows import START, at, message, table, write_table
from tests.topics import StreamJobHarness, delete_last_commit

BAD_AIR, WORSE_AIR, CLEAN_AIR = 60.0, 160.0, 5.0


def alert_ids(job: StreamJobHarness) -> list[int]:
    return sorted_column_values(read_alerts(job.spark, job.destination), "id")


def test_drain_writes_each_alert_to_database_exactly_once(spark, tmp_path, database):
    replace_table(empty_table(spark, ALERTS_SCHEMA), f"{database}#alerts")
    job = StreamJobHarness(spark, tmp_path, start_drain, database=f"{database}#alerts")
    job.deliver(
        [
            message(0, BAD_AIR),
            message(999, BAD_AIR),
            message(1, CLEAN_AIR),
            message(2, WORSE_AIR, ts=None),
        ]
    )
    delete_last_commit(job.destination)
    job.run()
    assert alert_ids(job) == [1, 4]
    db_alerts = open_table(spark, f"{database}#alerts")
    assert_same_rows(
        db_alerts.drop("id"), read_alerts(spark, job.destination).drop("id")
    )
    assert sorted_column_values(db_alerts, "id") == [1, 2]
    assert min(
        sorted_column_values(read_alerts(spark, job.destination), "ingested_at")
    ) > at(999)


def test_live_stream_recovers_from_crash_between_writes_and_evicts_old_alerts(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_args, **_kwargs):
        raise OSError("the storage is away")

    job = StreamJobHarness(spark, tmp_path, start_live)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the storage is away"
    ):
        patch.setattr(SnapshotTable, "commit", fail_commit)
        job.deliver([message(0, BAD_AIR), message(0, WORSE_AIR), message(59, BAD_AIR)])
    late_message = message(200, BAD_AIR, arrived=261)
    job.deliver(
        [
            message(59.5, BAD_AIR),
            message(60, BAD_AIR),
            late_message,
            message(300, BAD_AIR),
        ]
    )
    assert alert_ids(job) == [1, 2, 5, 7]
    assert sorted_column_values(
        BatchStateStore(spark, job.destination, "live", ALERTS_SCHEMA).open.read(), "id"
    ) == [7]


def test_watermarked_stream_deduplicates_expires_state_and_drops_late_breaches(
    spark, tmp_path
):
    job = StreamJobHarness(spark, tmp_path, start_watermarked)
    first_query = job.deliver([message(0, BAD_AIR), message(0, WORSE_AIR, ts=None)])
    job.deliver([message(59, BAD_AIR), message(180, BAD_AIR, sensor_id="b")])
    job.deliver(
        [
            message(150, BAD_AIR, arrived=181),
            message(100, BAD_AIR, arrived=182, sensor_id="late"),
        ]
    )
    assert alert_ids(job) == [1, 4, 5]
    assert first_query.recentProgress[0].observedMetrics["breaches"].asDict() == {
        "all": 2,
        "undated": 1,
    }


def test_running_stream_alerts_on_newly_published_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")
    destination = str(tmp_path / "alerts")
    query = start_live(read_topic(spark, topic), destination)
    try:
        for offset, value, expected in (
            (1, 35.5, [101]),
            (2, 35.5, [101]),
            (3, 35.4, [101]),
            (4, 55.5, [101, 151]),
        ):
            df = table(
                spark,
                "reading_messages",
                [{"msg_offset": offset, **message(0, value, ts=time.time())}],
            )
            publish(df, topic, str(offset))
            query.processAllAvailable()
            assert (
                query.isActive
                and sorted_column_values(read_alerts(spark, destination), "value")
                == expected
            )
    finally:
        query.stop()


def test_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, start_watermarked)
    progress = job.deliver([message(0, BAD_AIR)] * 1000).recentProgress[0]
    (state,) = progress.stateOperators
    assert (
        progress.numInputRows,
        state.numRowsTotal,
        state.customMetrics["numDroppedDuplicateRows"],
    ) == (1000, 1, 0)
    assert len(alert_ids(job)) == 1


def test_sustained_breach_alerts_again_after_watermark_passes_last_alert(
    spark, tmp_path
):
    two_days = range(0, 48 * 60, 10)
    data_dir = write_tables(
        tmp_path,
        {"reading_messages": [message(minute, BAD_AIR) for minute in two_days]},
    )
    assert sorted_column_values(
        alert_stream_watermarked(spark, str(data_dir)), "ts"
    ) == [at(minute) for minute in two_days[::13]]


def test_catch_up_matches_watermarked_stream_with_one_message_per_batch(
    spark, tmp_path
):
    events = [
        ("a", 0),
        ("b", 119),
        ("a", 119),
        ("c", 59),
        ("d", 120),
        ("a", 61),
        ("c", 60),
        ("e", 181),
        ("a", 122),
    ]
    messages = [
        message(minute, BAD_AIR, 200 + i, sensor_id=sensor)
        for i, (sensor, minute) in enumerate(events)
    ]
    streaming_job = StreamJobHarness(spark, tmp_path / "running", start_watermarked)
    catch_up_job = StreamJobHarness(
        spark, tmp_path / "catching-up", start_watermark_catch_up
    )
    for msg in messages:
        streaming_job.deliver([msg])
    catch_up_job.deliver(messages)
    assert alert_ids(catch_up_job) == alert_ids(streaming_job) == [1, 2, 5, 6, 8, 9]


def test_catch_up_propagates_watermark_across_days_within_batch(
    either_session, tmp_path
):
    three_days = range(0, 72 * 60, 10)
    late_after_midnight = [
        message(0, BAD_AIR, day * 24 * 60, sensor_id="late") for day in (1, 2, 5)
    ]
    job = StreamJobHarness(either_session, tmp_path, start_watermark_catch_up)
    job.deliver(
        [*(message(minute, BAD_AIR) for minute in three_days), *late_after_midnight]
    )
    assert sorted_column_values(read_alerts(job.spark, job.destination), "ts") == [
        at(minute) for minute in three_days[::13]
    ]


def test_clock_rollback_does_not_duplicate_alerts(spark, tmp_path, monkeypatch):
    job = StreamJobHarness(spark, tmp_path, start_drain)
    job.deliver([message(0, BAD_AIR)])
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(START))
    job.deliver([message(1, BAD_AIR), message(1, WORSE_AIR)])
    assert alert_ids(job) == [1, 3]


@pytest.mark.parametrize(
    ("start", "read", "column"),
    [
        (start_category_counts, category_counts, "hour"),
        (start_hotspot_watch, live_hotspots, "window_start"),
        (incidents.start_sessions, incidents.sessions, "started_at"),
    ],
)
def test_pre_epoch_messages_are_processed(spark, tmp_path, start, read, column):
    job = StreamJobHarness(spark, tmp_path, start)
    pre_epoch_minute = -60 * 365 * 24 * 60
    job.deliver(
        [message(pre_epoch_minute, BAD_AIR, sensor_id=sensor) for sensor in "abc"]
    )
    assert max(sorted_column_values(read(spark, job.destination), column)) == at(
        pre_epoch_minute
    )


def test_backlog_is_processed_in_order_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hazeline.sources.tables.BATCH_BYTES_PER_CORE", 1)
    topic, batches = str(tmp_path / "topic"), []
    for name, start in (("z", 0), ("a", 8)):
        publish(
            spark.range(start, start + 8, 1, 4).selectExpr(
                "id AS msg_offset", "'' AS payload"
            ),
            topic,
            name,
        )

    def record_offsets(batch: MicroBatch) -> None:
        batches.append(sorted_column_values(batch.rows, "msg_offset"))

    start_foreach_batch(
        read_topic(spark, topic),
        str(tmp_path / "progress"),
        record_offsets,
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert batches == [[start, start + 1] for start in range(0, 16, 2)]


def test_late_breach_merges_sessions_and_closed_sessions_are_evicted(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, incidents.start_sessions)
    job.deliver([message(0, BAD_AIR), message(100, BAD_AIR)])
    assert incidents.sessions(spark, job.destination).count() == 2
    job.deliver(
        [
            message(50, WORSE_AIR, arrived=101),
            message(100, BAD_AIR, arrived=102),
            message(400, BAD_AIR),
        ]
    )
    state = incidents.session_state(spark, job.destination)
    assert collect_rows(state.settled.read()) == [("a", at(0), at(100), 3, WORSE_AIR)]
    assert sorted_column_values(state.open.read(), "started_at") == [at(400)]


def test_outage_is_detected_before_sensor_resumes(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, incidents.start_silence_watch)
    job.deliver([message(0, None), {"arrived_at": at(61), "payload": None}])
    assert collect_rows(incidents.silences(spark, job.destination)) == [
        ("a", at(0), None)
    ]
    job.deliver([message(90, CLEAN_AIR)])
    assert collect_rows(incidents.silences(spark, job.destination)) == [
        ("a", at(0), at(90))
    ]


def test_late_reference_reading_updates_verdict_and_is_then_evicted(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, confirmation.start_confirmation)
    job.deliver([message(0, BAD_AIR, source="purpleair")])
    assert sorted_column_values(
        confirmation.verdicts(spark, job.destination), "verdict"
    ) == ["unchecked"]
    job.deliver(
        [
            message(30, WORSE_AIR, arrived=90, source="airnow"),
            message(500, CLEAN_AIR, source="airnow"),
        ]
    )
    state = confirmation.confirmation_state(spark, job.destination)
    assert collect_rows(state.settled.read()) == [
        (1, "a", BAD_AIR, 1, WORSE_AIR, "confirmed")
    ]
    assert sorted_column_values(state.open.read(), "msg_offset") == [3]


@pytest.mark.parametrize("start", [start_category_counts, start_hotspot_watch])
def test_closed_windows_are_evicted_from_state(spark, tmp_path, start):
    job = StreamJobHarness(spark, tmp_path, start)
    before = job.deliver(
        [message(0, BAD_AIR), message(600, BAD_AIR)]
    ).lastProgress.stateOperators[0]
    after = job.deliver([message(601, BAD_AIR)]).lastProgress.stateOperators[0]
    assert after.numRowsTotal == before.numRowsTotal / 2


def test_starting_at_latest_skips_backlog_only_once(spark, tmp_path):
    topic = str(tmp_path / "topic")
    destination = str(tmp_path / "alerts")
    for offset, value in ((1, BAD_AIR), (2, WORSE_AIR)):
        for _attempt in range(2):
            publish(
                table(
                    spark,
                    "reading_messages",
                    [{"msg_offset": offset, **message(0, value)}],
                ),
                topic,
                str(offset),
            )
        start_drain(
            read_topic(spark, topic, "latest", str(tmp_path / "start")), destination
        ).awaitTermination()
    assert read_topic_batch(spark, topic).count() == 2
    assert sorted_column_values(read_alerts(spark, destination), "id") == [2]


def test_starting_at_latest_uses_arrival_order_not_offset(spark, tmp_path):
    topic = tmp_path / "topic.parquet"
    destination = str(tmp_path / "alerts")
    for offset, minute, value in ((9, 0, BAD_AIR), (2, 1, WORSE_AIR)):
        write_table(
            topic / f"{offset}.parquet",
            "reading_messages",
            [{"msg_offset": offset, **message(minute, value)}],
        )
        start_drain(
            read_topic(spark, str(topic), "latest", str(tmp_path / "start")),
            destination,
        ).awaitTermination()
    assert sorted_column_values(read_alerts(spark, destination), "id") == [2]


def test_audit_raises_on_message_loss(spark, tmp_path):
    topic = write_table(
        tmp_path / "topic.parquet",
        "reading_messages",
        [message(0, BAD_AIR), {"payload": None}],
    )
    with pytest.raises(
        MessageLossError, match="holds 3 messages, but the drain accounts for 2"
    ):
        audit_drain(read_topic(spark, topic), 3, str(tmp_path / "tallies"))


def test_starting_stream_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    stream = read_topic(session, str(tmp_path / "topic"))
    start_drain(
        stream, str(tmp_path / "alerts"), trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert session.conf.getAll == original_conf


def test_kafka_records_convert_to_messages_with_distinct_offsets(spark):
    payload = json.dumps({"sensor_id": "é"}, ensure_ascii=False)
    records = [(partition, 7, START, payload.encode()) for partition in (0, 1)]
    df = spark.createDataFrame(
        records, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    first, second = collect_rows(from_kafka_records(df))
    assert first[0] != second[0] and first[1:] == second[1:] == (START, payload)
    assert kafka_address("kafka://one:9092,two:9092/readings") == (
        "one:9092,two:9092",
        "readings",
    )
    with pytest.raises(ValueError, match="name a Kafka topic"):
        kafka_address("kafka://one:9092")


def test_watermarked_alerts_are_breaches_at_least_an_hour_apart(sample):
    sql = """
        SELECT count(*) > 100, count_if(b.aqi IS DISTINCT FROM a.value OR a.value < 101),
               count_if(a.ts < previous + INTERVAL 1 HOUR)
        FROM (SELECT *, lag(ts) OVER (PARTITION BY sensor_id, value ORDER BY ts) AS previous FROM result) a
        LEFT JOIN graded_messages b USING (msg_offset)
    """
    assert collect_rows(
        sample.sql(sql, "graded_messages", result="alert_stream_watermarked")
    ) == [(True, 0, 0)]
