"""Test backfills and merges from a directory of gzip files. The corrupt file and malformed lines are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from hazeline.plans.ingest.archive_merge import (
    OTHER_PART,
    merge_archive,
    open_working_history,
)
from hazeline.plans.ingest.backfill import BackfillReport, run_backfill, build_request
from hazeline.sources.archive import open_archive
from hazeline.sources.catalog import open_table
from tests.comparing import assert_same_rows
from tests.rows import at, table

FIRST_DAY_CSV = """location_id,datetime,lat,lon,parameter,value
7,2025-02-28T19:00:00-05:00,40.0,-74.0,pm25,12.5
7,2025-03-01T01:00:00,40.0,-74.0,pm25,-999
7,bad,40.0,-74.0,pm25,12.5
7,2025-03-01T02:00:00Z,,-74.0,pm25,12.5
7,2025-03-01T02:00:00Z,40.0,-74.0,o3,12.5
"""


def archive_file_path(location: str, day: int) -> str:
    return f"locationid={location}/year=2025/month=03/location-{location}-202503{day:02}.csv.gz"


@pytest.fixture
def archive(tmp_path) -> str:
    contents = {
        archive_file_path("7", 1): gzip.compress(FIRST_DAY_CSV.encode()),
        archive_file_path("7", 2): gzip.compress(FIRST_DAY_CSV.encode())[:-20],
        archive_file_path("8", 9): gzip.compress(
            b'"value","parameter",lon,lat,datetime\r\n"3",pm25,1,2,2025-03-09T00:00Z'
        ),
    }
    for name, content in contents.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "archive")


def backfill(spark, archive: str, output_dir: Path, locations: str) -> BackfillReport:
    date_range = date(2025, 3, 1), date(2025, 3, 3)
    files = open_archive(spark, archive, locations, date_range)
    return run_backfill(
        build_request(spark, locations, *date_range),
        files,
        output_dir / "readings",
        output_dir / "skipped",
    )


def test_backfill_skips_and_reports_missing_and_corrupt_files(spark, archive, tmp_path):
    assert backfill(spark, archive, tmp_path, " 7,") == BackfillReport(
        rows_written=2, files_skipped=2
    )
    readings = open_table(spark, str(tmp_path / "readings"))
    assert_same_rows(
        readings.select("sensor_id", "ts", "value"),
        [("7", at(0), 12.5), ("7", at(60), -999.0)],
    )
    skipped_df = open_table(spark, str(tmp_path / "skipped")).select(
        "file_path", "problem"
    )
    assert_same_rows(
        skipped_df,
        [
            (archive_file_path("7", 2), "unreadable"),
            (archive_file_path("7", 3), "missing"),
        ],
    )


def test_empty_backfill_writes_no_readings_table(spark, archive, tmp_path):
    assert backfill(spark, archive, tmp_path, "07") == BackfillReport(
        rows_written=0, files_skipped=3
    )
    assert not (tmp_path / "readings").exists()


def test_merge_is_idempotent(spark, archive, tmp_path):
    archive_row = {"source": "openaq_archive", "sensor_id": "7"}
    initial_df = table(
        spark,
        "readings",
        [
            {**archive_row, "value": 99.0},
            {**archive_row, "ts": at(-60)},
            {"sensor_id": "7"},
        ],
    )
    history = open_working_history(spark, tmp_path / "history")
    first_merge = merge_archive(open_archive(spark, archive), history, initial_df)
    assert first_merge.counts == {"updated": 1, "kept": 1, "inserted": 2}
    snapshot = history.read().toArrow()
    other_partition_dir = history.folders[OTHER_PART]
    assert sorted(snapshot["id"].to_pylist()) == [1, 2, 3, 4, 5]
    assert_same_rows(
        history.read().filter("id <= 3").select("id", "value"),
        [(1, 12.5), (2, 10.0), (3, 10.0)],
    )

    assert merge_archive(open_archive(spark, archive), history, initial_df).counts == {
        "kept": 1,
        "unchanged": 3,
    }
    assert_same_rows(history.read(), snapshot)
    assert history.folders[OTHER_PART] == other_partition_dir


def test_merge_preserves_existing_duplicates_and_updates_only_the_latest(
    spark, archive, tmp_path
):
    archive_row = {"source": "openaq_archive", "sensor_id": "7", "value": 99.0}
    initial_df = table(
        spark,
        "readings",
        [archive_row, archive_row, *[{**archive_row, "ts": at(-60)}] * 2],
    )
    history = open_working_history(spark, tmp_path / "history")
    for _attempt in range(2):
        merge_archive(open_archive(spark, archive), history, initial_df)
        assert_same_rows(
            history.read().filter("id <= 4").select("id", "value"),
            [(1, 99.0), (2, 12.5), (3, 99.0), (4, 99.0)],
        )
