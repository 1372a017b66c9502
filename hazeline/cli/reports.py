"""CLI commands for queries, exports and health checks."""

from pyspark.sql import SparkSession

from hazeline.cli.commands import (
    BBOX_OPTION,
    OUTPUT_OPTION,
    READINGS_OPTION,
    RESPONSES_OPTION,
    ROWS_OPTION,
    SOURCES_OPTION,
    command,
    deliver,
    option,
    print_metrics,
)
from hazeline.functions import aqi
from hazeline.functions.screening import Box
from hazeline.plans.history.coverage import export_coverage
from hazeline.plans.history.trends import trends
from hazeline.plans.ingest.feed_audits import get_latest_poll, check_source_health
from hazeline.plans.serving import trend_exports
from hazeline.plans.serving.dashboard import (
    export_report,
    export_statistics,
    read_trends,
)
from hazeline.plans.serving.maps import export_alert_layer, export_station_layer
from hazeline.registry import named_queries
from hazeline.sources.catalog import open_validated_table, register_sql_objects
from hazeline.sources.feeds import (
    deduplicate_responses,
    extract_valid_readings,
    parse_bodies,
)
from hazeline.sources.landing import read_responses

DATA_DIR_OPTION = option("data_dir", "a folder with a <table>.parquet for each table")
FOLDER_OPTION = option("folder", "where the documents go")


@command()
def queries(_spark: SparkSession) -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command(
    option(
        "name", "see the command 'queries'", choices=named_queries(), metavar="name"
    ),
    DATA_DIR_OPTION,
    ROWS_OPTION,
    OUTPUT_OPTION,
)
def query(
    spark: SparkSession, name: str, data_dir: str, rows: int, output: str | None
) -> None:
    """Run a named query against a data directory."""
    deliver(named_queries()[name](spark, data_dir), rows, output)


@command(option("statement", "Spark SQL"), DATA_DIR_OPTION, ROWS_OPTION, OUTPUT_OPTION)
def sql(
    spark: SparkSession, statement: str, data_dir: str, rows: int, output: str | None
) -> None:
    """Run SQL against a data directory, with the pm25_aqi, pm25_category and pm25_color functions registered."""
    register_sql_objects(spark, data_dir)
    deliver(spark.sql(statement), rows, output)


@command(
    option("trends_table", "a table that 'trends' or 'update-trends' wrote"),
    FOLDER_OPTION,
)
def export_trends(spark: SparkSession, trends_table: str, folder: str) -> None:
    """Export the dashboard's trend list and chart from the trends table without scanning historical readings."""
    print_metrics(
        {
            "rows_written": trend_exports.export_trends(
                spark, trends_table, folder
            ).count()
        }
    )


@command(
    option("alerts", "the alerts table"),
    READINGS_OPTION,
    FOLDER_OPTION,
    option(
        "--trends-table",
        "take the report's trends from this table instead of computing them",
    ),
)
def export(
    spark: SparkSession,
    alerts: str,
    readings: str,
    folder: str,
    trends_table: str | None,
) -> None:
    """Export the dashboard data, map layers and results report."""
    alerts_df = open_validated_table(spark, alerts, "alerts")
    history_df = open_validated_table(spark, readings, "readings")
    export_statistics(alerts_df, f"{folder}/stats.json")
    export_alert_layer(alerts_df, f"{folder}/alerts.geojson")
    export_station_layer(history_df, f"{folder}/stations.geojson")
    export_coverage(history_df, f"{folder}/coverage.json")
    trends_df = read_trends(spark, trends_table) if trends_table else trends(history_df)
    export_report(alerts_df, trends_df, f"{folder}/report.txt")


@command(RESPONSES_OPTION, SOURCES_OPTION, BBOX_OPTION, ROWS_OPTION)
def preview(
    spark: SparkSession, responses: str, sources: list[str], box: Box | None, rows: int
) -> None:
    """Dry-run an ingest: print the first valid readings as JSON lines without writing any data."""
    responses_df = deduplicate_responses(read_responses(spark, responses), sources)
    deliver(extract_valid_readings(parse_bodies(responses_df), box), rows)


@command(RESPONSES_OPTION)
def check_sources(spark: SparkSession, responses: str) -> int:
    """Check the health of each feed in the latest poll, and exit with code 1 if any failed."""
    feeds = (
        check_source_health(get_latest_poll(read_responses(spark, responses)))
        .orderBy("source")
        .collect()
    )
    for feed in feeds:
        print_metrics(feed.asDict())
    return int(any(feed.status == "FAIL" for feed in feeds))


@command()
def self_check(spark: SparkSession) -> int:
    """Check the AQI calculation against reference values and the alert boundary, and exit with code 1 on a mismatch."""
    mismatches = aqi.self_check(spark)
    print_metrics({"checked": len(aqi.AQI_REFERENCE_CASES), "problems": mismatches})
    return int(bool(mismatches))
