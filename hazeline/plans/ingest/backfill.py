"""Backfill of the history from the daily archive, and audits of the data that a backfill would miss."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.screening import is_valid_concentration
from hazeline.operators.evaluation import spread
from hazeline.operators.skew import lookup_join, salted_join
from hazeline.plans.ingest.loading import append_readings, open_readings_table
from hazeline.schemas import BACKFILL_REQUESTS_SCHEMA, READING_FIELDS, to_ddl
from hazeline.sources.archive import (
    archive_constant_columns,
    parse_archive_lines,
    expand_requests_to_files,
)
from hazeline.sources.catalog import load
from hazeline.sources.tables import AppendTable
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

SKIPPED_FILES_SCHEMA = {"file_path": "string", "problem": "string"}
VERDICTS = ("other_parameter", "bad_time", "bad_number", "kept")


@dataclass(frozen=True)
class BackfillReport:
    """The number of rows that a backfill wrote, and of requested files that were missing or unreadable."""

    rows_written: int
    files_skipped: int


def build_request(
    spark: SparkSession, locations: str, start_day: date, end_day: date
) -> DataFrame:
    """Build a backfill request for comma-separated locations and an inclusive date range."""
    return spark.createDataFrame(
        [(1, locations, start_day, end_day)], to_ddl(BACKFILL_REQUESTS_SCHEMA)
    )


class ParsedRequests:
    """The requested archive files and their parsed lines. Requests are expanded once, and each file is read once."""

    def __init__(self, requests: DataFrame, files: DataFrame):
        self._wanted = materialize(expand_requests_to_files(requests).drop("day"))
        paths = self._wanted.select("file_path").distinct()
        requested_files = lookup_join(
            files, paths, ["file_path"], ["file_path"], "left_semi"
        )
        lines = parse_archive_lines(
            requested_files.withColumn("readable", F.isnotnull("csv_text"))
        )
        self._lines = materialize(
            lines.filter((F.col("verdict") == "kept") | _is_first_row_of_file())
        )
        self._kept = self._lines.filter(F.col("verdict") == "kept")

    def has_readings(self) -> bool:
        """Return whether any requested file contains a valid line."""
        return not self._kept.isEmpty()

    def readings(self) -> DataFrame:
        """Return the readings for every request."""
        sensor_id = F.when(F.col("names_location"), F.col("location_id")).otherwise(
            F.col("location")
        )
        return (
            salted_join(self._wanted, self._kept, ["file_path"], ["request_id"])
            .withColumns({**archive_constant_columns(), "sensor_id": sensor_id})
            .select("request_id", *READING_FIELDS)
        )

    def skipped_files(self) -> DataFrame:
        """Return the requested files that were skipped, with ``problem`` set to 'missing' or 'unreadable'."""
        problem = F.when(F.isnull("readable"), "missing").when(
            ~F.col("readable"), "unreadable"
        )
        existing_files = self._lines.filter(_is_first_row_of_file()).select(
            "file_path", "readable"
        )
        combined = self._wanted.select("file_path").unionByName(
            existing_files, allowMissingColumns=True
        )
        availability = combined.groupBy("file_path").agg(
            F.max("readable").alias("readable")
        )
        return availability.select("file_path", problem.alias("problem")).filter(
            F.isnotnull("problem")
        )


def _is_first_row_of_file() -> Column:
    return F.coalesce("line_no", F.lit(0)) == 0


def _file_availability(files: DataFrame) -> DataFrame:
    return files.select("file_path", F.isnotnull("csv_text").alias("readable"))


def run_backfill(
    requests: DataFrame, files: DataFrame, destination: str, skipped_destination: str
) -> BackfillReport:
    """Append the requested readings to one table and record the skipped files in another."""
    spark = files.sparkSession
    parsed = ParsedRequests(requests, files)
    skipped = materialize(parsed.skipped_files())
    if files_skipped := skipped.count():
        AppendTable(spark, skipped_destination, SKIPPED_FILES_SCHEMA).append(skipped)
    rows_written = (
        append_readings(open_readings_table(spark, destination), parsed.readings())
        if parsed.has_readings()
        else 0
    )
    report = BackfillReport(rows_written, files_skipped)
    log.info(
        "backfilled %s: %s; skipped files are listed in %s",
        destination,
        report,
        skipped_destination,
    )
    return report


def find_day_gaps(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Find the ranges of consecutive requested days without a readable file, per request and location."""
    requested_files = expand_requests_to_files(requests, repeats=False)
    availability = salted_join(
        requested_files,
        _file_availability(files),
        ["file_path"],
        ["request_id"],
        "left",
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    gap_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("request_id", "location").orderBy("day")
    )
    return (
        availability.filter(~F.col("readable").eqNullSafe(True))
        .withColumn("stretch", gap_id)
        .groupBy("request_id", "location", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.count("readable").cast("int").alias("unreadable_days"),
        )
        .drop("stretch")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Count each file's data lines by verdict, as well as the accepted lines with an out-of-range value."""
    lines = parse_archive_lines(files.withColumn("readable", F.isnotnull("csv_text")))
    return lines.groupBy("file_path", "readable").agg(
        F.count("verdict").alias("data_lines"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ),
        F.count_if((F.col("verdict") == "kept") & ~is_valid_concentration()).alias(
            "out_of_range"
        ),
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the PM2.5 lines of all requested archive files into a new readings table, and return them.

    Missing and unreadable files are recorded in a separate table, so one bad file doesn't fail a long backfill.
    """
    output_dir = run_folder(spark, "backfill")
    files = spread(load(spark, data_dir, "archive_files"))
    run_backfill(
        load(spark, data_dir, "backfill_requests"),
        files,
        f"{output_dir}/readings",
        f"{output_dir}/skipped",
    )
    return (
        open_readings_table(spark, f"{output_dir}/readings")
        .read()
        .select("request_id", *READING_FIELDS)
    )


def archive_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested date ranges that have no readable file, per request and location.

    These are the gaps that a backfill leaves, in a form that can be requested again.
    """
    return find_day_gaps(
        load(spark, data_dir, "backfill_requests"),
        load(spark, data_dir, "archive_files"),
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive file's accepted data lines, and its rejected lines by reason.

    A backfill silently drops malformed lines, so this audit is where schema drift in the archive shows up.
    """
    return audit_files(spread(load(spark, data_dir, "archive_files")))
