"""Tests for the CLI commands and their exported documents."""

import csv
import json
from datetime import datetime

import pytest

from hazeline.cli import main
from hazeline.plans.models.linear import LinearModel
from hazeline.plans.serving.maps import export_station_tiles
from hazeline.sources.catalog import open_table
from hazeline.streaming.lane import read_pipeline_alerts
from tests.comparing import sorted_column_values
from tests.network import write_tables
from tests.rows import START, at, message, openaq_page, table, write_table
from tests.topics import delete_last_commit

DOCUMENTS = ("stats.json", "alerts.geojson", "stations.geojson", "coverage.json")


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, checks its exit code and parses stdout as JSON lines."""

    def run_command(*args, code: int = 0) -> list[dict]:
        assert main([str(arg) for arg in args], spark) == code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def export(run, folder, **tables) -> list[dict]:
    write_tables(folder, tables)
    run(
        "export",
        folder / "alerts.parquet",
        folder / "readings.parquet",
        folder / "served",
    )
    return [
        json.loads((folder / "served" / name).read_text(encoding="utf-8"))
        for name in DOCUMENTS
    ]


def test_streaming_and_batch_pipelines_end_to_end(spark, run, tmp_path, monkeypatch):
    page = openaq_page(
        ("mild", 40.0, 40, -74), ("bad", 200.0, 40, -74), ("abroad", 200.0, 48, 2)
    )
    responses = write_table(
        tmp_path / "responses.parquet", "feed_responses", [{"body": page}]
    )
    topic, alerts, readings = (
        tmp_path / name for name in ("topic", "alerts", "readings")
    )
    monkeypatch.setenv("ALERT_AQI", "151")
    run(
        "publish",
        responses,
        topic,
        tmp_path / "outbox",
        "--box=-125,24,-66,50",
        "--trigger",
        "once",
    )
    run("drain", topic, alerts)
    run("drain", topic, alerts)
    assert sorted_column_values(open_table(spark, str(alerts)), "sensor_id") == ["bad"]
    assert run("audit-topic", topic, tmp_path / "tallies")[0]["messages"] == 2
    assert (
        run("ingest", responses, readings, "--sources", "openaq")[0]["rows_written"]
        == 3
    )
    assert run("trends", readings, tmp_path / "trends") == [{"rows_written": 3}]
    last_id = max(sorted_column_values(open_table(spark, str(readings)), "id"))
    assert run("update-trends", readings, tmp_path / "current") == [
        {"merged_through": last_id}
    ]


def test_cli_arguments_configure_alert_rule(spark, run, tmp_path):
    messages = [message(0, 20.0), message(9, 20.0), message(10, 20.0), message(11, 2.0)]
    topic = write_table(tmp_path / "topic.parquet", "reading_messages", messages)
    rule_args = ("--threshold", 51, "--window", "10 minutes")
    run(
        "alerts",
        topic,
        tmp_path / "alerts",
        *rule_args,
        "--start",
        "earliest",
        "--trigger",
        "once",
    )
    assert sorted_column_values(open_table(spark, str(tmp_path / "alerts")), "id") == [
        1,
        3,
    ]
    run("watch", "changes", topic, tmp_path / "changes", "--trigger", "once")
    assert [
        row["to_category"] for row in run("show", "changes", tmp_path / "changes")
    ] == ["Good"]


def test_replay_processes_retained_topic_in_ordered_batches(spark, run, tmp_path):
    messages = [message(minute, 60.0) for minute in (130, 0, 61, 59)]
    topic = write_table(tmp_path / "topic.parquet", "reading_messages", messages)
    alerts = tmp_path / "alerts"
    run("replay-alerts", topic, alerts, "--span", "1 hour")
    run("replay-alerts", topic, alerts, code=1)
    assert sorted_column_values(open_table(spark, str(alerts)), "ts") == [
        at(0),
        at(61),
        at(130),
    ]
    assert len(list(alerts.glob("batch=*"))) == 3


@pytest.mark.parametrize(
    ("failed_at", "code", "status"), [(-1, 0, "PASS"), (1, 1, "FAIL")]
)
def test_health_check_uses_only_latest_poll(run, tmp_path, failed_at, code, status):
    polls = [
        {"body": openaq_page((1, 5.0, 40, -74))},
        {"poll_id": 2, "outcome": "error", "fetched_at": at(failed_at)},
    ]
    feeds = run(
        "check-sources",
        write_table(tmp_path / "responses.parquet", "feed_responses", polls),
        code=code,
    )
    assert [feed["status"] for feed in feeds] == ["SKIP", status, "SKIP"]


def test_export_preserves_order_nulls_and_text(run, tmp_path):
    sensor_id = 'Zoë "north" 😀'
    ts = START.replace(microsecond=5)
    alerts = [
        {"sensor_id": sensor_id, "ts": ts, "lon": -74.1234567894},
        {"ts": None, "level": None},
        {"lat": None},
    ]
    readings = [
        {"value": 0.35},
        {"sensor_id": "b"},
        {"sensor_id": "b", "value": -999.0},
    ]
    stats, alert_layer, stations, coverage = export(
        run, tmp_path, alerts=alerts, readings=readings
    )

    assert stats["by_level"] == [
        {"level": "Unhealthy", "count": 2},
        {"level": None, "count": 1},
    ]
    assert stats["recent"][0] == {
        "sensor_id": "a",
        "level": None,
        "value": 151.0,
        "ts": None,
    }
    without_ts, with_ts = alert_layer["features"]
    assert (
        without_ts["properties"]["ts"] is None
        and with_ts["properties"]["sensor_id"] == sensor_id
    )
    assert datetime.fromisoformat(with_ts["properties"]["ts"]) == ts
    assert with_ts["geometry"] == {
        "type": "Point",
        "coordinates": [-74.123456789, 40.0],
    }
    assert [feature["properties"] for feature in stations["features"]] == [
        {
            "source": "openaq",
            "sensor_id": "a",
            "value": 0.3,
            "aqi": 1,
            "category": "Good",
        }
    ]
    assert coverage == {"readings": 3, "stations": 2, "sources": 1}
    report = (tmp_path / "served" / "report.txt").read_text(encoding="utf-8")
    assert sensor_id in report and report.count("\n===") == 4


def test_live_stats_match_full_export(run, tmp_path):
    alerts = [
        {"id": n, "ts": at(-n % 7), "level": (None, "Unhealthy", "Hazardous")[n % 3]}
        for n in range(40)
    ]
    for batch_id, batch in enumerate((alerts[:25], alerts[25:])):
        write_table(tmp_path / "stored" / f"{batch_id}.parquet", "alerts", batch)
        run(
            "live-stats",
            tmp_path / "stored",
            tmp_path / "digest",
            tmp_path / "stats.json",
            "--trigger",
            "once",
        )
        delete_last_commit(tmp_path / "digest")
    assert (
        json.loads((tmp_path / "stats.json").read_text())
        == export(run, tmp_path, alerts=alerts)[0]
    )


def test_station_tiles_contain_one_feature_per_line(spark, tmp_path):
    readings = table(
        spark,
        "readings",
        [{}, {"source": "airnow"}, {"sensor_id": "east", "lon": 180.0, "lat": -1.0}],
    )
    export_station_tiles(readings, str(tmp_path / "tiles"), zoom=1)
    actual = [
        (
            str(path.parent.relative_to(tmp_path / "tiles")),
            json.loads(line)["geometry"]["coordinates"],
        )
        for path in tmp_path.glob("tiles/*/*/part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(actual) == [("tile_x=0/tile_y=0", [-74, 40])] * 2 + [
        ("tile_x=1/tile_y=1", [180, -1])
    ]


def test_export_writes_documents_for_empty_input(run, tmp_path):
    stats, alert_layer, stations, coverage = export(run, tmp_path)
    assert stats == {
        "total": 0,
        "avg_latency": 0,
        "max_latency": 0,
        "by_level": [],
        "recent": [],
    }
    assert alert_layer == stations == {"type": "FeatureCollection", "features": []}
    assert coverage == {"readings": 0, "stations": 0, "sources": 0}


def test_named_queries_and_sql_run_against_data_folder(run, tmp_path):
    write_tables(tmp_path, {"readings": [{"value": 35.5}]})
    assert run("query", "aqi_grade_history", tmp_path)[0]["aqi"] == 101
    assert run("query", "monthly_trends", tmp_path, "--output", tmp_path / "out") == [
        {"rows_written": 1}
    ]
    assert run("sql", "SELECT pm25_aqi(value) AS aqi FROM readings", tmp_path) == [
        {"aqi": 101}
    ]
    assert run("self-check")[0]["problems"] == []


def test_trained_model_is_saved_with_metrics_and_loaded_for_inference(
    spark, run, tmp_path
):
    rows = [
        {"ts": at(60 * hour), "value": (10.0, 14.0)[hour % 2]} for hour in range(72)
    ]
    readings = write_table(tmp_path / "readings.parquet", "readings", rows)
    model_path = tmp_path / "model.json"
    metrics, *forecasts = run(
        "train",
        "next-hour",
        readings,
        model_path,
        "--train-before",
        "2025-03-03",
        "--rows",
        99,
    )
    assert (
        len(forecasts) == 24
        and metrics["forecast_error"] < metrics["previous_error"] / 100
    )
    assert json.loads(model_path.read_text())["quality"] == metrics

    LinearModel(intercept=0.0).save(spark, tmp_path / "even-odds.json")
    (sensor,) = run("outlook", readings, model_path, tmp_path / "even-odds.json")
    assert (sensor["value"], sensor["forecast"], sensor["probability"]) == (
        14.0,
        pytest.approx(10.0, abs=0.3),
        0.5,
    )


@pytest.fixture(scope="module")
def paths(tmp_path_factory) -> dict[str, str]:
    """Write minimal input tables and return their paths, keyed by table name."""
    archive_file = {
        "file_path": "locationid=7/year=2025/month=03/location-7-20250301.csv.gz",
        "csv_text": "datetime,lat,lon,parameter,value\n2025-03-01T00:00:00Z,40,-74,pm25,9",
    }
    tables = {
        "readings": [{}, {}, {"value": -999.0}],
        "alerts": [{}, {}],
        "reading_messages": [message(1, 60.0)],
        "feed_responses": [{"body": openaq_page(("b", 60.0, 40, -74))}],
        "archive_files": [archive_file],
    }
    folder = write_tables(tmp_path_factory.mktemp("commands"), tables)
    return {name: str(folder / f"{name}.parquet") for name in tables}


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        (
            "backfill {archive_files} {out} --locations 7,8 --start 2025-03-01 --end 2025-03-02",
            1,
        ),
        ("merge-archive {archive_files} {out} --initial {readings}", 4),
        ("batch-lane {feed_responses} {readings} {out}-appended {out}", 2),
        ("screen {readings} {out} {out}-quarantine", 2),
        ("store-months {readings} {out}", 2),
        ("append alerts {alerts} {out} --name first", 2),
        ("clean-alerts {alerts} {out}", 1),
        ("feed-history {reading_messages} {out} {out}-quarantine --trigger once", 1),
        ("station-status {reading_messages} {readings} {out} --trigger once", 1),
        (
            "anomalies {reading_messages} {readings} {out}-baselines {out} --trigger once",
            0,
        ),
        ("fit-corrections {readings} {out}", 0),
        ("group-sensors {readings} {out}", 0),
        ("find-faults {readings} {out}.json --output {out}", 0),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(spark, run, paths, tmp_path, line, rows):
    run(*(arg.format(out=tmp_path / "out", **paths) for arg in line.split()))
    assert open_table(spark, str(tmp_path / "out")).count() == rows


def test_preview_and_map_refresh_load_same_reading(run, paths, tmp_path):
    assert [row["sensor_id"] for row in run("preview", paths["feed_responses"])] == [
        "b"
    ]
    assert run("refresh-map", paths["feed_responses"], tmp_path) == [{"stations": 1}]


def test_invalid_input_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    run(
        "trends",
        write_table(tmp_path / "alerts.parquet", "alerts", []),
        tmp_path / "trends",
        code=1,
    )
    assert "column unit (string) is missing" in caplog.text
    run("trends", tmp_path / "nowhere", tmp_path / "trends", code=1)
    assert "PATH_NOT_FOUND" in caplog.text
    with pytest.raises(SystemExit):
        run("ingest", "responses", "readings", "--box=1,2,3")


def read_sensor_ids(spark, path) -> list[str]:
    return sorted_column_values(open_table(spark, str(path)), "sensor_id")


@pytest.mark.parametrize(
    ("first", "again"),
    [
        ("store-months {readings} {out}", "store-months {out} {out}"),
        (
            "screen {readings} {out} {out}-quarantine",
            "screen {out} {out} {out}-quarantine",
        ),
        (
            "merge-archive {archive_files} {out} --initial {readings}",
            "merge-archive {archive_files} {out}",
        ),
    ],
    ids=lambda command: command.split()[0],
)
def test_ingest_into_replaced_history_is_visible_and_survives_rewrite(
    spark, run, paths, tmp_path, first, again
):
    out = tmp_path / "history"
    run(*first.format(out=out, **paths).split())
    initial_ids = read_sensor_ids(spark, out)
    run("ingest", paths["feed_responses"], out)
    run("trends", out, tmp_path / "trends")
    assert read_sensor_ids(spark, out) == [
        *initial_ids,
        "b",
    ] and "b" in read_sensor_ids(spark, tmp_path / "trends")
    run(*again.format(out=out, **paths).split())
    run("ingest", paths["feed_responses"], out)
    assert read_sensor_ids(spark, out) == [*initial_ids, "b"]
    assert (
        len(set(sorted_column_values(open_table(spark, str(out)), "id")))
        == len(initial_ids) + 1
    )
    assert len(run("list-retired", out)[0]["retired"]) == 1


def test_trends_include_streamed_rows_with_decreasing_offsets(spark, run, tmp_path):
    topic, history, trends = (
        tmp_path / name for name in ("topic.parquet", "history", "trends")
    )
    for offset, minute, value in ((9, 0, 10.0), (2, 1, 90.0)):
        write_table(
            topic / f"{offset}.parquet",
            "reading_messages",
            [{"msg_offset": offset, **message(minute, value)}],
        )
        run(
            "feed-history", topic, history, tmp_path / "quarantine", "--trigger", "once"
        )
        run("update-trends", history, trends)
    assert open_table(spark, str(trends)).select(
        "value_count", "avg_value"
    ).first() == (2, 50.0)


def test_exports_trends_from_stored_table(run, tmp_path):
    edge_cases = [
        {"sensor_id": "s2", "value": 12.35 - 5e-10},
        {"sensor_id": ' "s10"', "value": -0.25},
        {"ts": None},
    ]
    readings = [*edge_cases, *({"sensor_id": f"t{i}"} for i in range(20))]
    export_dir = tmp_path / "served"
    for rows in ([], readings):
        run(
            "trends",
            write_table(tmp_path / f"{len(rows)}.parquet", "readings", rows),
            tmp_path / "trends",
        )
        assert run("export-trends", tmp_path / "trends", export_dir) == [
            {"rows_written": len(rows)}
        ]
        json_rows = json.loads((export_dir / "trends.json").read_text())
        assert len(json_rows) == min(15, len(rows))
    files = json.loads((export_dir / "chart.json").read_text())["files"]
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader((export_dir / file).read_text().splitlines())
    ]
    assert [int(row["line_no"]) for row in csv_rows] == list(range(1, 24))
    first_rows = [(row["sensor_id"], row["avg_value"]) for row in csv_rows[:3]]
    assert first_rows == [("a", "10.0"), (' "s10"', "-0.3"), ("s2", "12.4")]
    assert (
        json_rows[0]["month"] is None
        and datetime.fromisoformat(json_rows[1]["month"]) == START
    )


def test_realtime_pipeline_resumes_or_starts_fresh(spark, run, tmp_path):
    def run_pipeline(
        landing_dir: str, response_id: int, sensor: str, *options: str
    ) -> list[str]:
        response = {
            "response_id": response_id,
            "body": openaq_page((sensor, 60.0, 40, -74), ("clean", 5.0, 40, -74)),
        }
        write_table(
            tmp_path / landing_dir / f"{response_id}.parquet",
            "feed_responses",
            [response] * 2,
        )
        run(
            "realtime-lane",
            tmp_path / landing_dir,
            tmp_path / "lane",
            "--once",
            *options,
        )
        stats, alert_layer = (
            json.loads((tmp_path / "lane" / name).read_text()) for name in DOCUMENTS[:2]
        )
        assert (
            stats["total"]
            == len(alert_layer["features"])
            == read_pipeline_alerts(spark, tmp_path / "lane").count()
        )
        return sorted(
            feature["properties"]["sensor_id"] for feature in alert_layer["features"]
        )

    assert run_pipeline("landed.parquet", 1, "a") == ["a"]
    assert run_pipeline("landed.parquet", 2, "b") == ["a", "b"]
    assert run_pipeline("other.parquet", 1, "b", "--fresh") == ["b"]
