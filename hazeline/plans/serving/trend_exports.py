"""Exports for the dashboard's trend list and chart, built from the stored trends table."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import ISO_FORMAT
from hazeline.operators.numbering import with_sequential_ids
from hazeline.operators.selection import collect_sorted_list
from hazeline.plans.history.trends import rebuild_trends
from hazeline.plans.serving.dashboard import (
    DASHBOARD_LINES,
    round_trends,
    read_trends,
    trend_order,
)
from hazeline.schemas import TRENDS_SCHEMA
from hazeline.sources.catalog import table_path
from hazeline.sources.documents import write_json_document
from hazeline.sources.files import Location
from hazeline.workspace import run_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": ISO_FORMAT,
}


def export_trends(
    spark: SparkSession, trends_table: str, destination: str
) -> DataFrame:
    """Export a stored trends table, replacing any previous export, and return its rows numbered in ``line_no``.

    ``trends.json`` holds the top rows for the dashboard list. All rows are written in parallel as sorted CSV files to
    a new directory before the ``chart.json`` manifest is updated, so readers never mix files from two exports.
    """
    trends_df = read_trends(spark, trends_table)
    numbered_df = round_trends(
        with_sequential_ids(trends_df.orderBy(*trend_order()), "line_no").rows
    )

    output_dir = Location(spark, destination)
    chart_dir = f"chart-{uuid.uuid4().hex}"
    numbered_df.write.options(**_CSV_OPTIONS).csv((output_dir / chart_dir).path)
    part_files = (
        name for name in (output_dir / chart_dir).names() if name.startswith("part-")
    )
    files = [
        f"{chart_dir}/{name}"
        for name in sorted(part_files, key=lambda name: int(name.split("-")[1]))
    ]
    (output_dir / "chart.json").write_text(json.dumps({"files": files}) + "\n")

    top_rows = numbered_df.filter(F.col("line_no") <= DASHBOARD_LINES)
    listing_df = top_rows.agg(
        collect_sorted_list(F.struct(*TRENDS_SCHEMA), "line_no").alias("rows")
    )
    write_json_document(listing_df, (output_dir / "trends.json").path, F.col("rows"))
    return numbered_df


def stored_trends_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trends table, export the dashboard list and chart from it, and return all exported rows.

    Serving cost depends only on the size of the trends table, not on the length of the reading history.
    """
    run_dir = run_folder(spark, "trends-export")
    rebuild_trends(spark, table_path(data_dir, "readings"), f"{run_dir}/trends")
    return export_trends(spark, f"{run_dir}/trends", f"{run_dir}/served")
