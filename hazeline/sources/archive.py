"""Read and parse the archive: one gzip CSV file per location and local day, each with its own header."""

import gzip
import zlib
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.parsing import (
    comma_list,
    split_csv_fields,
    split_csv_lines,
    csv_unquote,
    iso_time,
    number,
)
from hazeline.functions.screening import PM25, UNIT, is_false_or_null
from hazeline.operators.evaluation import with_pushdown_barrier, spread
from hazeline.schemas import ARCHIVE_FILES_SCHEMA, to_ddl
from hazeline.sources.catalog import is_table, open_validated_table
from hazeline.sources.files import Location
from hazeline.sources.tables import empty_table

ARCHIVE_SOURCE = "openaq_archive"
FILE_SUFFIX = ".csv.gz"

# Path template for a daily file. Arguments: location, year, month, day.
PATH_FORMAT = (
    "locationid=%1$s/year=%2$04d/month=%3$02d/location-%1$s-%2$04d%3$02d%4$02d"
    + FILE_SUFFIX
)

_USED_COLUMNS = ("location_id", "datetime", "lat", "lon", "parameter", "value")


def expand_requests_to_files(requests_df: DataFrame, repeats: bool = True) -> DataFrame:
    """Return one row per request, listed location and day, with that day's ``file_path``."""
    locations = comma_list("locations")
    return (
        requests_df.filter(F.col("start_day") <= F.col("end_day"))
        .withColumn(
            "location", F.explode(locations if repeats else F.array_distinct(locations))
        )
        .repartition(
            requests_df.sparkSession.sparkContext.defaultParallelism,
            "request_id",
            "location",
        )
        .withColumn(
            "day_number",
            F.explode(F.sequence(F.unix_date("start_day"), F.unix_date("end_day"))),
        )
        .select(
            "request_id", "location", F.date_from_unix_date("day_number").alias("day")
        )
        .withColumn(
            "file_path",
            F.format_string(
                PATH_FORMAT, "location", F.year("day"), F.month("day"), F.day("day")
            ),
        )
    )


def parse_archive_lines(files_df: DataFrame) -> DataFrame:
    """Parse each CSV data line into a typed row, with its backfill validation status in ``verdict``.

    The status is 'kept' for valid lines, or the first of 'other_parameter', 'bad_time' and 'bad_number' that applies.
    A file without data lines yields one row with a null status. ``names_location`` indicates whether the header has a
    location_id column. Input columns other than ``csv_text`` pass through.
    """
    passthrough_cols = [name for name in files_df.columns if name != "csv_text"]
    split_df = with_pushdown_barrier(files_df, lines=split_csv_lines("csv_text"))
    with_header_df = with_pushdown_barrier(
        split_df, header=F.transform(split_csv_fields(F.get("lines", 0)), csv_unquote)
    )
    indexes = {
        f"{name}_at": F.array_position("header", name).cast("int") - 1
        for name in _USED_COLUMNS
    }
    data_lines = F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))
    lines_df = with_header_df.withColumns(indexes).select(
        *passthrough_cols,
        *indexes,
        F.posexplode_outer(data_lines).alias("line_no", "line"),
    )

    # Most lines are for other pollutants, so use a substring check to avoid splitting them into fields.
    raw_fields_df = with_pushdown_barrier(
        with_pushdown_barrier(
            lines_df,
            fields=F.when(F.col("line").contains(PM25), split_csv_fields("line")),
        ),
        **{
            f"{name}_text": csv_unquote(F.get("fields", f"{name}_at"))
            for name in _USED_COLUMNS
        },
    )
    is_pm25 = F.col("parameter_text") == PM25
    typed_df = with_pushdown_barrier(
        raw_fields_df,
        ts=F.when(is_pm25, iso_time(F.col("datetime_text"))),
        **{
            name: F.when(is_pm25, number(F.col(f"{name}_text")))
            for name in ("value", "lat", "lon")
        },
    )
    validation_status = (
        F.when(F.isnull("line_no"), None)
        .when(is_false_or_null(is_pm25), "other_parameter")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("value") | F.isnull("lat") | F.isnull("lon"), "bad_number")
        .otherwise("kept")
    )
    return typed_df.select(
        *passthrough_cols,
        "line_no",
        (F.col("location_id_at") >= 0).alias("names_location"),
        F.col("location_id_text").alias("location_id"),
        "ts",
        "value",
        "lat",
        "lon",
        validation_status.alias("verdict"),
    )


def parse_valid_lines(files_df: DataFrame) -> DataFrame:
    """Return the well-formed PM2.5 lines from the files. Values are not range-checked."""
    return (
        parse_archive_lines(files_df).filter(F.col("verdict") == "kept").drop("verdict")
    )


def archive_constant_columns() -> dict[str, Column]:
    """Return the literal columns shared by all archive readings."""
    return {
        "source": F.lit(ARCHIVE_SOURCE),
        "pollutant": F.lit(PM25),
        "unit": F.lit(UNIT),
    }


def _decompress_text(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        csv_texts = pa.array(
            [_decompress_text(content) for content in batch["content"].to_pylist()],
            pa.string(),
        )
        yield pa.RecordBatch.from_arrays(
            [batch["file_path"], csv_texts], names=list(ARCHIVE_FILES_SCHEMA)
        )


def open_archive(
    spark: SparkSession,
    archive_path: str,
    locations: str | None = None,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Read archive files from a table whose path ends in ``.parquet``, or from a directory of gzip files.

    For a directory, comma-separated ``locations`` and an inclusive ``date_range`` prune files before they are opened.
    Corrupt files get a null ``csv_text``, whereas Spark's text reader could only fail or silently skip them.
    """
    if is_table(archive_path):
        return spread(open_validated_table(spark, archive_path, "archive_files"))
    root = Location(spark, archive_path)
    if not root.exists():
        raise FileNotFoundError(f"no archive at {archive_path}")
    directories = [root]
    if locations is not None:
        directories = [
            root / f"locationid={location_id}"
            for location_id in {entry.strip() for entry in locations.split(",")}
        ]
    paths = [directory.path for directory in directories if directory.exists()]
    if not paths:
        return empty_table(spark, ARCHIVE_FILES_SCHEMA)

    options = {
        "pathGlobFilter": f"*{FILE_SUFFIX}",
        "recursiveFileLookup": "true",
        "ignoreMissingFiles": "true",
    }
    files_df = spark.read.format("binaryFile").options(**options).load(paths)
    if date_range is not None:
        file_date = F.regexp_extract("_metadata.file_name", r"(\d{8})\D*$", 1)
        files_df = files_df.filter(
            file_date.between(*(day.isoformat().replace("-", "") for day in date_range))
        )
    relative_path = F.substring_index("path", "/", -len(PATH_FORMAT.split("/")))
    return files_df.select(relative_path.alias("file_path"), "content").mapInArrow(
        _decompress_files, to_ddl(ARCHIVE_FILES_SCHEMA)
    )
