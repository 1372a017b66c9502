"""Tests for feed parsing, ingestion and publishing in both pipelines. Malformed response bodies are synthetic."""

import json
from pathlib import Path

import pytest

from hazeline.functions.screening import US_BBOX
from hazeline.plans.ingest import lanes
from hazeline.plans.ingest.feeds import (
    IngestReport,
    ingest_responses,
    find_unusable_responses,
)
from hazeline.plans.ingest.loading import append_readings, open_readings_table
from hazeline.schemas import FEED_RESPONSES_SCHEMA
from hazeline.sources import synthetic
from hazeline.sources.catalog import open_table
from hazeline.sources.feeds import extract_valid_readings, parse_bodies
from hazeline.sources.landing import read_responses, stream_responses
from hazeline.sources.messages import decode_messages
from hazeline.sources.topics import read_topic_batch
from hazeline.streaming.publishing import start_publishing
from hazeline.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.comparing import assert_same_rows, collect_rows, sorted_column_values
from tests.rows import START, openaq_page, table
from tests.topics import delete_last_commit


def write_landing_file(
    landing_dir: Path, source: str, poll_id: int, body: str, page: int = 1
) -> None:
    path = landing_dir / f"source={source}" / f"poll={poll_id}" / f"page-{page}.json"
    path.parent.mkdir(parents=True)
    path.write_text(body, encoding="utf-8")


@pytest.mark.parametrize(
    ("source", "body", "expected"),
    [
        (
            "openaq",
            {
                "results": [
                    {
                        "sensorsId": 11,
                        "value": 41.2,
                        "coordinates": {"latitude": 40.1, "longitude": -74.2},
                    },
                    {"sensorsId": 12, "value": "n/a"},
                    {"sensorsId": None, "value": None, "coordinates": None},
                    {"value": "7.5"},
                ]
            },
            [
                (1, "11", 41.2, "ug/m3", 40.1, -74.2),
                (3, "None", 0.0, "ug/m3", None, None),
                (4, "unknown", 7.5, "ug/m3", None, None),
            ],
        ),
        (
            "airnow",
            [
                {
                    "FullAQSCode": "840",
                    "SiteName": "X",
                    "Value": 10.5,
                    "Unit": "UG/M3",
                    "Latitude": 39.9,
                },
                {"FullAQSCode": "841", "Value": -999},
                {"FullAQSCode": "", "SiteName": " Elm St ", "Value": "", "Unit": None},
            ],
            [
                (1, "840", 10.5, "UG/M3", 39.9, None),
                (3, " Elm St ", 0.0, None, None, None),
            ],
        ),
        (
            "purpleair",
            {
                "fields": ["pm2.5", "longitude", "sensor_index"],
                "data": [[1000, -74.0, 101], [1000.1, 0, 102], [2]],
            },
            [
                (1, "101", 1000.0, "ug/m3", None, -74.0),
                (3, "unknown", 2.0, "ug/m3", None, None),
            ],
        ),
    ],
)
def test_each_feed_maps_to_readings(spark, source, body, expected):
    responses = table(
        spark, "feed_responses", [{"source": source, "body": json.dumps(body)}]
    )
    readings = extract_valid_readings(parse_bodies(responses))
    assert_same_rows(
        readings.select("record_no", "sensor_id", "value", "unit", "lat", "lon"),
        expected,
    )


def test_ingest_reports_skipped_responses_and_is_idempotent(spark, tmp_path):
    page = openaq_page((1, 5.0, 40.0, -74.0), (2, 6.0, 51.0, -74.0))
    rows = [
        {"body": page},
        {"body": page, "response_id": 1},
        {"body": page, "source": "OPENAQ"},
        {"body": page, "outcome": "error"},
        {"body": page[:-2]},
        {"body": "[]", "source": "airnow"},
    ]
    report = ingest_responses(
        table(spark, "feed_responses", rows), tmp_path, ["openaq", "nonsense"], US_BBOX
    )
    assert report == IngestReport(
        responses=4, unknown_source=1, failed=1, unreadable=1, rows_written=1
    )
    all_responses = table(spark, "feed_responses", [*rows, {"body": page}])
    assert ingest_responses(all_responses, tmp_path) == IngestReport(
        responses=2, rows_written=2
    )
    assert ingest_responses(all_responses, tmp_path) == IngestReport()
    ids, response_ids = zip(
        *sorted(
            collect_rows(
                open_readings_table(spark, tmp_path).read().select("id", "response_id")
            )
        )
    )
    assert len(set(ids)) == 3 and response_ids == (1, 7, 7)


def test_ingest_does_not_duplicate_rows_after_failure_before_ledger_write(
    spark, tmp_path
):
    responses = table(
        spark,
        "feed_responses",
        [{"body": openaq_page((sensor, 5.0))} for sensor in "ab"],
    )
    append_readings(
        open_readings_table(spark, tmp_path),
        extract_valid_readings(parse_bodies(responses.filter("response_id = 2"))),
    )
    assert ingest_responses(responses, tmp_path) == IngestReport(
        responses=1, rows_written=1
    )
    assert sorted_column_values(open_table(spark, str(tmp_path)), "sensor_id") == [
        "a",
        "b",
    ]


def test_batch_pipeline_resumes_after_failure_between_tasks(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_args):
        raise OSError("stopped")

    history = table(spark, "readings", [{"id": 40, "value": 10.0}])
    responses = table(
        spark,
        "feed_responses",
        [{"body": openaq_page(("a", 20.0))}, {"body": openaq_page(("a", 60.0))}],
    )
    appended_path = str(tmp_path / "appended")
    trends_path = str(tmp_path / "trends")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lanes, "replace_table", simulate_failure)
        lanes.run_batch_lane(
            responses.filter("response_id = 1"), history, appended_path, trends_path
        )
    assert lanes.run_batch_lane(responses, history, appended_path, trends_path) == 1
    assert collect_rows(open_table(spark, trends_path)) == [
        ("a", "pm25", START, 30.0, 60.0, 2)
    ]
    first_id, second_id = sorted_column_values(open_table(spark, appended_path), "id")
    assert 40 < first_id < second_id


def test_map_refresh_overwrites_previous_data(spark, tmp_path):
    for records in (
        [("old", 60.0, 40, -74), ("kept", 60.0, 40, -74)],
        [("kept", 5.0, 40, -74)],
    ):
        stations = lanes.rebuild_map(
            table(spark, "feed_responses", [{"body": openaq_page(*records)}]),
            str(tmp_path),
        )
    assert collect_rows(stations.select("sensor_id", "category", "alerts")) == [
        ("kept", "Good", 0)
    ]
    assert sorted_column_values(
        open_table(spark, str(tmp_path / "readings")), "value"
    ) == [5.0]


def test_reads_landing_files_as_responses(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "openaq",
        1767225600000,
        json.dumps({"results": [{"sensorsId": "é", "value": 1}]}, indent=2),
    )
    write_landing_file(
        tmp_path, "airnow", 1767225600000, '[{"SiteName": "b", "Value": 2}]'
    )
    (tmp_path / "notes.txt").write_text("no response")
    responses = read_responses(spark, str(tmp_path))
    assert (
        dict(responses.dtypes) == FEED_RESPONSES_SCHEMA
        and len(set(sorted_column_values(responses, "response_id"))) == 3
    )
    assert_same_rows(
        extract_valid_readings(parse_bodies(responses)).select("sensor_id", "value"),
        [("é", 1.0), ("b", 2.0)],
    )
    (unusable,) = find_unusable_responses(responses).collect()
    assert (
        unusable.source.endswith("notes.txt") and unusable.problem == "unknown_source"
    )


def test_landing_files_with_large_poll_or_page_numbers_are_not_silently_dropped(
    spark, tmp_path
):
    for poll_id, page in (
        (1767225600000000, 1),
        (2**63 - 1, 1),
        (1, 123456),
        (10**30, 1),
    ):
        write_landing_file(
            tmp_path / "landing", "openaq", poll_id, openaq_page(("a", 1.0)), page
        )
    report = ingest_responses(
        read_responses(spark, str(tmp_path / "landing")), tmp_path / "readings"
    )
    assert report == IngestReport(responses=4, unknown_source=1, rows_written=3)


def test_string_elements_are_not_parsed_as_records(spark):
    record = '{"sensorsId": "{7}", "SiteName": "{7}", "value": 5, "Value": 5}'
    bodies = {
        "openaq": f'{{"results": ["{{oops", {json.dumps(record)}, "\\u007b}}", {record}]}}',
        "airnow": f'["{{oops", {json.dumps(record)}, null, {record}]',
        "purpleair": '{"fields": ["sensor_index", "pm2.5"], "data": ["[", "[1, 2]", 3, ["{7}", 5]]}',
    }
    responses = table(
        spark,
        "feed_responses",
        [{"source": source, "body": body} for source, body in bodies.items()],
    )
    readings = extract_valid_readings(parse_bodies(responses)).select(
        "source", "record_no", "sensor_id", "value"
    )
    assert_same_rows(readings, [(source, 4, "{7}", 5.0) for source in bodies])


def test_publishes_new_responses_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    outbox = str(tmp_path / "outbox")
    topic = str(tmp_path / "topic")
    for poll_id in (1, 2):
        write_landing_file(
            landing_dir,
            "openaq",
            poll_id,
            openaq_page((f"inside {poll_id}", 9.0, 40, -74), ("outside", 9.0, 0, 0)),
        )
        responses = stream_responses(spark, str(landing_dir))
        start_publishing(
            responses, outbox, topic, box=US_BBOX, trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        delete_last_commit(outbox)
    published = decode_messages(read_topic_batch(spark, topic))
    offsets, sensors = zip(
        *sorted(collect_rows(published.select("msg_offset", "sensor_id")))
    )
    assert len(set(offsets)) == 2 and sensors == ("inside 1", "inside 2")


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_published_payloads_match_ingested_readings(request, folder):
    runner = request.getfixturevalue(folder)
    sql = """
        SELECT * REPLACE (epoch_us(ts) AS ts) FROM live_ingest WHERE lon BETWEEN -125 AND -66 AND lat BETWEEN 24 AND 50
    """
    decoded = []
    for row in runner["feed_to_topic"].to_pylist():
        *fields, seconds = json.loads(row["payload"]).values()
        decoded.append(
            (row["response_id"], row["record_no"], *fields, round(seconds * 1e6))
        )
    assert_same_rows(decoded, runner.sql(sql, "live_ingest"))


def test_synthetic_readings_are_labeled_and_within_range(spark):
    rows = synthetic.synthetic_readings(spark, 500).collect()
    assert len(rows) == 500 and {row.source for row in rows} == {"synthetic"}
    assert {row.sensor_id for row in rows} == {
        f"s{i + 1}" for i in range(synthetic.NUM_SENSORS)
    }
    assert all(
        5 <= row.value <= 300 and 40 <= row.lat <= 41 and -75 <= row.lon <= -74
        for row in rows
    )
