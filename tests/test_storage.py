"""Tests for the state of tables, documents and the working directory after writes, retries and failures."""

import json
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hazeline.plans.alerts.stored import deduplicate_alerts
from hazeline.plans.history.trends import (
    open_incremental_trends,
    merge_increment,
    rebuild_trends,
    trends,
)
from hazeline.plans.history.upkeep import (
    open_monthly_history,
    screen_history,
    write_monthly_partitions,
)
from hazeline.plans.ingest.loading import (
    append_readings,
    copy_to_database,
    open_readings_table,
)
from hazeline.schemas import READINGS_SCHEMA, TRENDS_SCHEMA, SchemaError
from hazeline.sources import tables
from hazeline.sources.catalog import (
    append_load,
    open_validated_table,
    open_table,
    replace_table,
)
from hazeline.sources.documents import write_json_document
from hazeline.sources.files import Location
from hazeline.sources.jdbc import JdbcTable
from hazeline.sources.tables import AppendTable, DailyTable, SnapshotTable
from hazeline.workspace import CHECKPOINT_SETTING, run_folder, shared_folder
from tests.comparing import assert_same_rows, collect_rows, sorted_column_values
from tests.rows import at, table

ID_SCHEMA = {"id": "bigint"}
NEXT_MONTH = 31 * 24 * 60


def failing_rows(spark):
    return spark.range(0, 4, 1, 2).filter(
        F.isnull(F.assert_true(F.col("id") < 3, "a task fails"))
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    target = AppendTable(spark, tmp_path / "table", ID_SCHEMA)
    assert target.read().isEmpty()
    target.append(spark.range(2), "first")
    target.append(spark.range(2), "first")
    with pytest.raises(Exception, match="a task fails"):
        target.append(failing_rows(spark), "second")
    assert (
        sorted_column_values(target.read(), "id")
        == sorted_column_values(spark.read.parquet(target.root.path), "id")
        == [0, 1]
    )


def test_daily_batch_retry_writes_missing_partitions(spark, tmp_path):
    readings = table(spark, "readings", [{"ts": at(-1)}, {"ts": at(0)}, {"ts": None}])
    target = DailyTable(spark, tmp_path, READINGS_SCHEMA)
    target.append(readings.filter("id = 1"), "only")
    target.append(readings, "only")
    assert_same_rows(target.read(), readings)
    assert sorted_column_values(target.read(["2025-03-01", "2025-03-02"]), "id") == [2]
    assert sorted(path.name for path in tmp_path.glob("day=*")) == [
        "day=2025-02-28",
        "day=2025-03-01",
        "day=undated",
    ]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    assert replace_table(spark.range(2), str(tmp_path)) == 2
    with pytest.raises(Exception, match="a task fails"):
        replace_table(failing_rows(spark), str(tmp_path))
    assert sorted_column_values(open_table(spark, str(tmp_path)), "id") == [0, 1]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    (tmp_path / "notes.txt").write_text("not the table's")
    SnapshotTable(spark, tmp_path, ID_SCHEMA).replace(spark.range(1))
    writer = SnapshotTable(spark, tmp_path, ID_SCHEMA)
    for size in (2, 3, 4):
        writer.replace(spark.range(size))
    assert sorted(path.name[:7] for path in tmp_path.glob("v*")) == [
        "v000001",
        "v000003",
        "v000004",
    ]
    assert (tmp_path / "notes.txt").exists() and writer.read().count() == 4


def test_json_document_overwrites_previous_version(spark, tmp_path):
    path = tmp_path / "served" / "document.json"
    for sql in (
        "SELECT 'a longer first text' AS text",
        "SELECT 'é' AS text, NULL AS nothing",
    ):
        write_json_document(spark.sql(sql), str(path))
    assert json.loads(path.read_text(encoding="utf-8")) == {
        "text": "é",
        "nothing": None,
    }
    assert list(path.parent.iterdir()) == [path]


def test_schema_error_reports_type_mismatch_and_missing_column(spark, tmp_path):
    invalid_df = (
        table(spark, "readings", [{}]).drop("unit").withColumn("value", F.lit("high"))
    )
    replace_table(invalid_df, str(tmp_path))
    with pytest.raises(
        SchemaError,
        match=r"value is string, not double; column unit \(string\) is missing",
    ):
        open_validated_table(spark, str(tmp_path), "readings")


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal cluster session stub for resolving the working directory."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: settings.get(CHECKPOINT_SETTING)
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_working_directory():
    assert run_folder(
        fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(fake_cluster_session({}))


def test_rebuilds_trends_with_jdbc_source_and_destination(spark, database):
    readings = table(
        spark,
        "readings",
        [{"value": 1.0}, {"value": 4.0}, {"sensor_id": None, "ts": at(NEXT_MONTH)}],
    )
    source, destination = f"{database}#readings", f"{database}#trends"
    replace_table(readings.filter("id = 1"), source)
    assert rebuild_trends(spark, source, destination) == 1
    assert [
        append_load(readings.filter("id > 1"), source, "the rest")
        for _attempt in range(2)
    ] == [2, 0]
    assert_same_rows(open_table(spark, source), readings)
    assert open_table(spark, source).rdd.getNumPartitions() > 1
    assert rebuild_trends(spark, source, destination) == 2
    assert dict(open_table(spark, destination).dtypes) == TRENDS_SCHEMA
    assert_same_rows(open_table(spark, destination), trends(readings))


def test_copies_tables_with_overlapping_ids_to_nonempty_database_table(
    spark, tmp_path, database
):
    replace_table(
        table(spark, "readings", [{"sensor_id": "old"}]), f"{database}#readings"
    )
    for name in ("live", "archive"):
        append_readings(
            open_readings_table(spark, tmp_path / name),
            table(spark, "readings", [{"sensor_id": name}]),
        )
        for _attempt in range(2):
            copy_to_database(spark, tmp_path / name, f"{database}#readings")
    assert_same_rows(
        open_table(spark, f"{database}#readings").select("id", "sensor_id"),
        [(1, "old"), (2, "live"), (3, "archive")],
    )


def test_jdbc_load_with_identity_column_is_atomic_and_idempotent(spark, database):
    target = JdbcTable(spark, f"{database}#levels", connections=2)
    connection = spark._jvm.java.sql.DriverManager.getConnection(database)
    columns = "id BIGINT GENERATED ALWAYS AS IDENTITY (START WITH 50), aqi BIGINT CHECK (aqi < 3)"
    connection.createStatement().executeUpdate(f"CREATE TABLE levels ({columns})")
    connection.close()
    with pytest.raises(Exception, match="check constraint"):
        target.load(spark.range(4).toDF("aqi"), "first")
    assert [
        target.load(spark.range(3).toDF("aqi"), name)
        for name in ("first", "first", "second")
    ] == [3, 0, 3]
    assert (
        sorted_column_values(target.read(), "aqi") == [0, 0, 1, 1, 2, 2]
        and min(sorted_column_values(target.read(), "id")) >= 50
    )


def test_concurrent_loads_get_unique_ids_and_commit_once(spark, tmp_path, monkeypatch):
    table(spark, "readings", [{"id": 7, "sensor_id": "old"}]).write.parquet(
        destination := str(tmp_path / "history")
    )
    barrier = threading.Barrier(3, timeout=60)
    original_claim = Location.claim
    seen_threads = set()

    def claim_after_barrier(staged: Location, target: Location) -> bool:
        if threading.get_ident() not in seen_threads:
            seen_threads.add(threading.get_ident())
            barrier.wait()
        return original_claim(staged, target)

    def run_load(name: str) -> int:
        return append_load(
            table(spark, "readings", [{"sensor_id": name}] * 2), destination, name
        )

    monkeypatch.setattr(Location, "claim", claim_after_barrier)
    with ThreadPoolExecutor(3) as pool:
        assert sorted(pool.map(run_load, "aba")) == [0, 2, 2]
    history = open_table(spark, destination)
    assert (
        sorted_column_values(history, "sensor_id") == ["a", "a", "b", "b", "old"]
        and len(set(sorted_column_values(history, "id"))) == 5
    )
    assert not list(tmp_path.glob("history/_drafts/*"))


def test_failed_load_commits_once_on_retry(spark, tmp_path):
    target = AppendTable(spark, tmp_path, ID_SCHEMA)
    with pytest.raises(Exception, match="a task fails"):
        target.load(failing_rows(spark), "only")
    assert [target.load(spark.range(4), "only") for _attempt in range(2)] == [
        4,
        0,
    ] and target.read().count() == 4


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_shared_history_contains_existing_live_and_backfilled_rows(request, folder):
    runs = request.getfixturevalue(folder)
    sql = """
        FROM readings UNION ALL SELECT NULL, * EXCLUDE (response_id, record_no) FROM live_ingest
        UNION ALL SELECT NULL, * EXCLUDE request_id FROM archive_backfill
    """
    history = runs["shared_history_append"]
    assert_same_rows(
        history.drop("id"), runs.sql(sql, "live_ingest", "archive_backfill")
    )
    assert len(history["id"].drop_null().unique()) == history.num_rows


def test_incremental_merge_is_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    initial_rows = [
        {"value": 1.0},
        {"ts": at(NEXT_MONTH)},
        {"sensor_id": None, "ts": None, "value": None},
    ]
    new_rows = [{"value": 4.0}, {"sensor_id": None, "ts": None, "value": math.nan}]
    readings = table(spark, "readings", initial_rows + new_rows)
    versions = []
    for predicate in ("id <= 3", "id > 3", "id > 3", "true"):
        merge_increment(
            open_incremental_trends(spark, tmp_path), readings.filter(predicate)
        )
        versions.append(open_incremental_trends(spark, tmp_path).folders)
    target = open_incremental_trends(spark, tmp_path)
    assert [
        month for month in versions[0] if versions[0][month] == versions[1][month]
    ] == ["2025-04"]
    assert versions[1] == versions[3] and target.notes == {"merged_through": 5}
    assert_same_rows(target.read().select(*TRENDS_SCHEMA), trends(readings))


def test_monthly_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    rows = [
        {"value": math.nan},
        {"value": math.nan},
        {"ts": None},
        {"ts": None},
        {"ts": at(NEXT_MONTH)},
    ]
    write_monthly_partitions(table(spark, "readings", rows), tmp_path)
    before = open_monthly_history(spark, tmp_path).folders
    manifest = write_monthly_partitions(
        table(spark, "readings", [{"id": 9, "ts": at(NEXT_MONTH + 1)}]), tmp_path
    )
    target = open_monthly_history(spark, tmp_path)
    assert collect_rows(manifest.select("month", "rows_written")) == [
        (at(NEXT_MONTH), 1)
    ]
    assert sorted_column_values(target.read(), "id") == [1, 3, 9]
    assert [month for month in before if before[month] != target.folders[month]] == [
        "2025-04"
    ]
    assert (
        dict(spark.read.parquet(str(Path(tmp_path, target.folders["undated"]))).dtypes)
        == READINGS_SCHEMA
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, tmp_path):
    readings = table(spark, "readings", [{}, {}, {"value": -999.0}, {"lat": None}])
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    assert screen_history(readings, clean_path, quarantine_path) == {
        "clean": 3,
        "rejected": 1,
    }
    assert_same_rows(
        open_table(spark, clean_path).union(
            open_table(spark, quarantine_path).drop("reason")
        ),
        readings,
    )


def test_alert_deduplication_is_idempotent(spark, tmp_path):
    alerts = table(
        spark,
        "alerts",
        [
            {"ingested_at": at(2)},
            {"ingested_at": at(1)},
            {"level": None},
            {"level": None},
        ],
    )
    assert_same_rows(
        deduplicate_alerts(alerts, str(tmp_path)), [(1, 2, 60.0), (4, 3, 0.0)]
    )
    assert deduplicate_alerts(open_table(spark, str(tmp_path)), str(tmp_path)).isEmpty()
    assert_same_rows(open_table(spark, str(tmp_path)), alerts.filter("id IN (2, 3)"))
