"""Concurrent appends to one history table from live ingestion and the archive backfill."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.evaluation import spread
from hazeline.plans.ingest.backfill import ParsedRequests
from hazeline.schemas import READING_FIELDS, READINGS_SCHEMA
from hazeline.sources.catalog import append_load, load, open_validated_table
from hazeline.sources.feeds import (
    ALL_SOURCES,
    deduplicate_responses,
    extract_valid_readings,
    parse_bodies,
)
from hazeline.sources.tables import AppendTable
from hazeline.workspace import run_folder

LOADS_PER_WRITER = 2


def append_in_batches(
    readings: DataFrame,
    lineage_col: str,
    destination: str,
    num_batches: int = LOADS_PER_WRITER,
) -> int:
    """Append readings in batches split by a hash of ``lineage_col``, and return the number of new rows.

    Each batch's idempotency key is derived from that column's name. A retry or accidental rerun skips the batches
    that are already committed without computing them.
    """
    batches = (
        readings.filter(F.pmod(F.xxhash64(lineage_col), F.lit(num_batches)) == i)
        for i in range(num_batches)
    )
    return sum(
        append_load(batch, destination, f"{lineage_col} {i} of {num_batches}")
        for i, batch in enumerate(batches, 1)
    )


def shared_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live and backfilled readings concurrently to a copy of the history, and return the result.

    The writers are independent and don't assign ids. Each runs twice to simulate a scheduler retrying a job with an
    unknown outcome. No rows are lost or duplicated. ``old_id`` holds the id of pre-existing rows.
    """
    destination = run_folder(spark, "history")
    stored = load(spark, data_dir, "readings")
    AppendTable(spark, destination, READINGS_SCHEMA).append(stored)

    def read_live() -> tuple[DataFrame, str]:
        responses = deduplicate_responses(
            load(spark, data_dir, "feed_responses"), ALL_SOURCES
        )
        return extract_valid_readings(parse_bodies(responses)), "response_id"

    def read_archive() -> tuple[DataFrame, str]:
        files = spread(load(spark, data_dir, "archive_files"))
        return (
            ParsedRequests(
                load(spark, data_dir, "backfill_requests"), files
            ).readings(),
            "request_id",
        )

    def append_twice(read_source) -> list[int]:
        readings, lineage_col = read_source()
        return [
            append_in_batches(readings, lineage_col, destination)
            for _attempt in range(2)
        ]

    with ThreadPoolExecutor() as pool:
        list(pool.map(append_twice, (read_live, read_archive)))
    is_preexisting = F.col("id") <= F.lit(stored.agg(F.max("id")).first()[0])
    history = open_validated_table(spark, destination, "readings")
    return history.select(
        "id", F.when(is_preexisting, F.col("id")).alias("old_id"), *READING_FIELDS
    )
