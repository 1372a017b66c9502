"""Dashboard statistics and the results report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import to_iso_string
from hazeline.functions.rounding import one_decimal
from hazeline.operators.selection import collect_sorted_list, top_k
from hazeline.plans.alerts.stored import (
    summarize_latency,
    latency_aggregates,
    count_by_level,
)
from hazeline.plans.history.trends import trends
from hazeline.schemas import ALERTS_SCHEMA, TRENDS_SCHEMA, enforce_schema
from hazeline.sources.catalog import load, open_table, table_path
from hazeline.sources.documents import write_json_document
from hazeline.sources.files import Location
from hazeline.workspace import materialize, run_folder

DASHBOARD_LINES = 15
REPORT_LINES = 10

_ALERT_DISPLAY_FIELDS = {
    name: ALERTS_SCHEMA[name] for name in ("id", "sensor_id", "level", "value", "ts")
}
DIGEST_SCHEMA = {
    **_ALERT_DISPLAY_FIELDS,
    "alerts": "bigint",
    "dated": "bigint",
    "latency_sum": "double",
    "latency_max": "double",
}

REPORT_COLUMNS = (
    "sensor_id",
    "pollutant",
    "level",
    "ts",
    "value",
    "alerts",
    "avg_value",
    "max_value",
)
REPORT_SECTIONS = {
    "levels": ("Alerts by severity", ("level", "alerts")),
    "latency": ("Seconds from reading to stored alert", ("avg_value", "max_value")),
    "recent": ("Newest alerts", ("sensor_id", "pollutant", "value", "level", "ts")),
    "trends": (
        "Newest monthly trends",
        ("sensor_id", "pollutant", "ts", "avg_value", "max_value"),
    ),
}


def newest_first_order() -> list[Column]:
    """Return the sort order for served lists: timestamp descending with nulls first, then ID descending."""
    return [F.desc_nulls_first("ts"), F.desc("id")]


def get_latest_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` alerts, numbered in ``line_no``."""
    latest_alerts = top_k(alerts, newest_first_order(), limit, "line_no")
    return latest_alerts.select(
        "line_no", "sensor_id", "pollutant", "value", "level", "ts"
    )


def trend_order() -> list[Column]:
    """Return the sort order for trends: month descending with nulls first, then sensor and pollutant."""
    return [
        F.desc_nulls_first("month"),
        F.asc_nulls_last("sensor_id"),
        F.asc_nulls_last("pollutant"),
    ]


def round_trends(trends_df: DataFrame) -> DataFrame:
    """Round ``avg_value`` and ``max_value`` to one decimal."""
    return trends_df.withColumns(
        {name: one_decimal(name) for name in ("avg_value", "max_value")}
    )


def get_latest_trends(trends_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ``trend_order``, numbered in ``line_no`` and rounded to one decimal."""
    return round_trends(
        top_k(trends_df, trend_order(), limit, "line_no").select(
            "line_no", *trends_df.columns
        )
    )


def read_trends(spark: SparkSession, location: str) -> DataFrame:
    """Read a trends table written by an earlier run and enforce its schema."""
    return enforce_schema(open_table(spark, location), TRENDS_SCHEMA, "trends")


def _read_or_compute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trends table in ``data_dir`` if it exists; otherwise compute trends from the readings."""
    location = table_path(data_dir, "trends")
    if Location(spark, location).exists():
        return read_trends(spark, location)
    return trends(load(spark, data_dir, "readings"))


def digest(alerts: DataFrame) -> DataFrame:
    """Build a mergeable summary for ``statistics``: one aggregate row per level, plus the latest alerts."""
    return _union_latest_alerts(
        alerts.groupBy("level").agg(*latency_aggregates()), alerts
    )


def merge_digests(digests: DataFrame) -> DataFrame:
    """Merge the rows of several digests into a single digest."""
    sums = (F.sum(name).alias(name) for name in ("alerts", "dated", "latency_sum"))
    level_totals = (
        digests.filter(F.isnull("id"))
        .groupBy("level")
        .agg(*sums, F.max("latency_max").alias("latency_max"))
    )
    return _union_latest_alerts(level_totals, digests.filter(F.isnotnull("id")))


def _union_latest_alerts(level_totals: DataFrame, alerts: DataFrame) -> DataFrame:
    latest_alerts = (
        alerts.select(*_ALERT_DISPLAY_FIELDS)
        .orderBy(*newest_first_order())
        .limit(DASHBOARD_LINES)
    )
    return level_totals.unionByName(latest_alerts, allowMissingColumns=True).select(
        *DIGEST_SCHEMA
    )


def statistics(digest_df: DataFrame) -> DataFrame:
    """Aggregate a digest, even an empty one, into one row: alert total, latency, counts by level and latest alerts."""
    level_count = F.when(
        F.isnull("id"), F.struct("level", F.col("alerts").alias("count"))
    )
    alert = F.when(F.isnotnull("id"), F.struct("sensor_id", "level", "value", "ts"))
    return digest_df.agg(
        F.zeroifnull(F.sum("alerts")).alias("total"),
        F.zeroifnull(
            one_decimal(F.try_divide(F.sum("latency_sum"), F.sum("dated")))
        ).alias("avg_latency"),
        F.zeroifnull(one_decimal(F.max("latency_max"))).alias("max_latency"),
        collect_sorted_list(
            level_count, -F.col("alerts"), F.isnull("level"), "level"
        ).alias("by_level"),
        collect_sorted_list(alert, -F.unix_micros("ts"), F.bitwise_not("id")).alias(
            "recent"
        ),
    )


def build_report_lines(alerts: DataFrame, trends_df: DataFrame) -> DataFrame:
    """Union the four report sections into one DataFrame, with nulls in the columns a section doesn't use."""
    window = Window.orderBy(F.asc_nulls_last("level"))
    lines = count_by_level(alerts).withColumns(
        {"section": F.lit("levels"), "line_no": F.row_number().over(window)}
    )
    other_sections = {
        "latency": summarize_latency(alerts)
        .select(F.lit(1), "avg_seconds", "max_seconds")
        .toDF("line_no", "avg_value", "max_value"),
        "recent": get_latest_alerts(alerts, REPORT_LINES),
        "trends": get_latest_trends(trends_df, REPORT_LINES).withColumnRenamed(
            "month", "ts"
        ),
    }
    for section, section_df in other_sections.items():
        lines = lines.unionByName(
            section_df.withColumn("section", F.lit(section)), allowMissingColumns=True
        )
    return lines.select("section", "line_no", *REPORT_COLUMNS)


def format_report(lines: DataFrame) -> str:
    """Format the report rows as one titled text table per section."""
    rows = sorted(
        lines.withColumn("ts", to_iso_string("ts")).collect(),
        key=lambda row: row.line_no,
    )
    blocks = []
    for section, (title, columns) in REPORT_SECTIONS.items():
        cells = [
            [row[name] for name in columns] for row in rows if row.section == section
        ]
        blocks.append(
            f"{title}\n{'=' * len(title)}\n{_format_table([columns, *cells])}\n"
        )
    return "\n".join(blocks)


def _format_table(table: Sequence[Sequence[object]]) -> str:
    text_rows = [["-" if cell is None else str(cell) for cell in row] for row in table]
    widths = [max(map(len, column)) for column in zip(*text_rows)]
    return "\n".join(
        "  ".join(map(str.ljust, row, widths)).rstrip() for row in text_rows
    )


def export_statistics(alerts: DataFrame, path: str) -> DataFrame:
    """Write the statistics as one JSON document and return them as a single-row DataFrame."""
    stats_df = materialize(statistics(digest(alerts)))
    write_json_document(stats_df, path)
    return stats_df


def export_report(alerts: DataFrame, trends_df: DataFrame, path: str) -> DataFrame:
    """Write the results report as a text file and return its rows."""
    lines = materialize(build_report_lines(alerts, trends_df))
    Location(alerts.sparkSession, path).write_text(format_report(lines))
    return lines


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's alert totals, latency, level counts and latest alerts as JSON and return them as one row.

    A static file can be served to any number of browsers without running a query per request.
    """
    return export_statistics(
        load(spark, data_dir, "alerts"), f"{run_folder(spark, 'documents')}/stats.json"
    )


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of alerts by level, latency, latest alerts and latest trends, and return its rows.

    The report confirms on one page that both the alert and trend pipelines have run.
    """
    trends_df = _read_or_compute_trends(spark, data_dir)
    return export_report(
        load(spark, data_dir, "alerts"),
        trends_df,
        f"{run_folder(spark, 'documents')}/report.txt",
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 alerts for the dashboard list.

    Alerts with a null timestamp sort first so that they get noticed.
    """
    return get_latest_alerts(load(spark, data_dir, "alerts"), DASHBOARD_LINES)


def trends_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 trend rows for the dashboard table, latest month first and rounded to one decimal.

    Reads the ``trends`` table in ``data_dir``, falling back to the readings only if that table does not exist.
    """
    return get_latest_trends(_read_or_compute_trends(spark, data_dir), DASHBOARD_LINES)
