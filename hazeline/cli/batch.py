"""CLI commands for the batch pipeline."""

from datetime import date

from pyspark.sql import SparkSession

from hazeline.cli.commands import (
    BBOX_OPTION,
    DATABASE_OPTION,
    DESTINATION_OPTION,
    READINGS_OPTION,
    RESPONSES_OPTION,
    SOURCES_OPTION,
    command,
    names,
    option,
    print_metrics,
)
from hazeline.functions.screening import US_BBOX, Box
from hazeline.plans.alerts.stored import deduplicate_alerts
from hazeline.plans.history.trends import (
    open_incremental_trends,
    merge_increment,
    rebuild_trends,
)
from hazeline.plans.history.upkeep import screen_history, write_monthly_partitions
from hazeline.plans.ingest import archive_merge
from hazeline.plans.ingest.backfill import run_backfill, build_request
from hazeline.plans.ingest.feeds import ingest_responses
from hazeline.plans.ingest.lanes import MAP_SOURCES, rebuild_map, run_batch_lane
from hazeline.plans.ingest.loading import copy_to_database
from hazeline.sources.archive import open_archive
from hazeline.sources.catalog import append_load, open_validated_table, open_table
from hazeline.sources.landing import read_responses
from hazeline.sources.tables import SnapshotTable

ARCHIVE_OPTION = option(
    "archive", "a folder of daily gzip CSV files, or a table of them ending in .parquet"
)


@command(
    RESPONSES_OPTION, DESTINATION_OPTION, SOURCES_OPTION, BBOX_OPTION, DATABASE_OPTION
)
def ingest(
    spark: SparkSession,
    responses: str,
    destination: str,
    sources: list[str],
    box: Box | None,
    database: str | None,
) -> None:
    """Append valid readings from feed responses that have not been ingested yet."""
    print_metrics(
        ingest_responses(read_responses(spark, responses), destination, sources, box)
    )
    if database:
        copy_to_database(spark, destination, database)


@command(
    ARCHIVE_OPTION,
    DESTINATION_OPTION,
    option("--locations", "a comma list of location ids", required=True),
    option("--start", "the first day, YYYY-MM-DD", date.fromisoformat, required=True),
    option("--end", "the last day, YYYY-MM-DD", date.fromisoformat, required=True),
    option(
        "--skipped",
        "the table that lists missing and unreadable files (default: <destination>-skipped)",
    ),
    DATABASE_OPTION,
)
def backfill(
    spark: SparkSession,
    archive: str,
    destination: str,
    locations: str,
    start: date,
    end: date,
    skipped: str | None,
    database: str | None,
) -> None:
    """Backfill readings from the archive for the given locations and date range."""
    request = build_request(spark, locations, start, end)
    files = open_archive(spark, archive, locations, (start, end))
    print_metrics(
        run_backfill(
            request, files, destination, skipped or f"{destination.rstrip('/')}-skipped"
        )
    )
    if database:
        copy_to_database(spark, destination, database)


@command(
    option("kind", "what the rows are", choices=("readings", "alerts")),
    option("rows", "the table to take them from; any ids in it are ignored"),
    DESTINATION_OPTION,
    option(
        "--name", "names this load, so that repeating it adds nothing", required=True
    ),
)
def append(
    spark: SparkSession, kind: str, rows: str, destination: str, name: str
) -> None:
    """Append rows with newly assigned IDs to a table that may have existing rows and concurrent writers."""
    print_metrics(
        {"rows_written": append_load(open_table(spark, rows), destination, name, kind)}
    )


@command(option("table", "a table that jobs replace, such as the trends"))
def list_retired(spark: SparkSession, table: str) -> None:
    """List a table's obsolete snapshot directories for a cleanup job to delete."""
    print_metrics({"retired": SnapshotTable(spark, table).retired()})


@command(
    ARCHIVE_OPTION,
    DESTINATION_OPTION,
    option("--initial", "the readings that a new destination starts with"),
)
def merge_archive(
    spark: SparkSession, archive: str, destination: str, initial: str | None
) -> None:
    """Upsert the full archive into a working history table."""
    initial_df = open_validated_table(spark, initial, "readings") if initial else None
    history_table = archive_merge.open_working_history(spark, destination)
    print_metrics(
        archive_merge.merge_archive(
            open_archive(spark, archive), history_table, initial_df
        ).counts
    )


@command(READINGS_OPTION, DESTINATION_OPTION)
def trends(spark: SparkSession, readings: str, destination: str) -> None:
    """Rebuild the monthly trends from the full history."""
    print_metrics({"rows_written": rebuild_trends(spark, readings, destination)})


@command(READINGS_OPTION, DESTINATION_OPTION)
def update_trends(spark: SparkSession, readings: str, destination: str) -> None:
    """Incrementally merge readings added since the last run into the monthly trends."""
    table = open_incremental_trends(spark, destination)
    merge_increment(table, open_validated_table(spark, readings, "readings"))
    print_metrics(table.notes)


@command(
    RESPONSES_OPTION,
    READINGS_OPTION,
    option("appended", "the table that takes the new readings"),
    DESTINATION_OPTION,
    SOURCES_OPTION,
)
def batch_lane(
    spark: SparkSession,
    responses: str,
    readings: str,
    appended: str,
    destination: str,
    sources: list[str],
) -> None:
    """Ingest new feed responses, then rebuild the trends. Intended to run hourly."""
    responses_df = read_responses(spark, responses)
    readings_df = open_validated_table(spark, readings, "readings")
    print_metrics(
        {
            "rows_written": run_batch_lane(
                responses_df, readings_df, appended, destination, sources
            )
        }
    )


@command(
    RESPONSES_OPTION,
    option("folder", "where the readings, the topic, the alerts and the stations go"),
    option(
        "--sources",
        f"a comma list of feeds (default: {','.join(MAP_SOURCES)})",
        names,
        default=MAP_SOURCES,
    ),
    BBOX_OPTION,
)
def refresh_map(
    spark: SparkSession,
    responses: str,
    folder: str,
    sources: list[str],
    box: Box | None,
) -> None:
    """Run a full refresh of the stations and their AQI within a bounding box (default: the contiguous US)."""
    stations_df = rebuild_map(
        read_responses(spark, responses), folder, sources, box or US_BBOX
    )
    print_metrics({"stations": stations_df.count()})


@command(
    READINGS_OPTION,
    DESTINATION_OPTION,
    option("quarantine", "the table for rejected rows"),
    BBOX_OPTION,
)
def screen(
    spark: SparkSession,
    readings: str,
    destination: str,
    quarantine: str,
    box: Box | None,
) -> None:
    """Split historical readings into valid and quarantined rows."""
    print_metrics(
        screen_history(
            open_validated_table(spark, readings, "readings"),
            destination,
            quarantine,
            box,
        )
    )


@command(READINGS_OPTION, DESTINATION_OPTION)
def store_months(spark: SparkSession, readings: str, destination: str) -> None:
    """Deduplicate historical readings and write them to compacted monthly partitions."""
    manifest_df = write_monthly_partitions(
        open_validated_table(spark, readings, "readings"), destination
    )
    rows_read, rows_written = (
        manifest_df.groupBy().sum("rows_read", "rows_written").first()
    )
    print_metrics({"rows_read": rows_read or 0, "rows_written": rows_written or 0})


@command(option("alerts", "the alerts table"), DESTINATION_OPTION)
def clean_alerts(spark: SparkSession, alerts: str, destination: str) -> None:
    """Copy an alerts table, removing duplicates caused by repeated topic drains."""
    print_metrics(
        {
            "rows_removed": deduplicate_alerts(
                open_validated_table(spark, alerts, "alerts"), destination
            ).count()
        }
    )
