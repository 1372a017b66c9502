"""Ingestion of landed live-feed responses into a readings table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.screening import Box
from hazeline.operators.skew import lookup_join
from hazeline.plans.ingest.loading import append_readings, open_readings_table
from hazeline.schemas import READING_FIELDS
from hazeline.sources.catalog import load
from hazeline.sources.feeds import (
    ALL_SOURCES,
    deduplicate_responses,
    extract_valid_readings,
    filter_known_sources,
    parse_bodies,
    deduplicate_with_counts,
)
from hazeline.sources.tables import AppendTable
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

SKIP_REASONS = ("unknown_source", "failed", "unreadable")


@dataclass(frozen=True)
class IngestReport:
    """Counts for one load: responses processed, responses skipped by reason, and rows written."""

    responses: int = 0
    unknown_source: int = 0
    failed: int = 0
    unreadable: int = 0
    rows_written: int = 0


def _is_known_source() -> Column:
    return F.col("source").isin(*ALL_SOURCES)


def _skip_reason() -> Column:
    """Return the reason to skip a parsed response, or null if it is usable."""
    return (
        F.when(~_is_known_source(), "unknown_source")
        .when(F.col("outcome") != "ok", "failed")
        .when(F.isnull("records"), "unreadable")
    )


def find_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return responses with an unknown source, a failed fetch or no record list, with the reason in ``problem``."""
    classified = parse_bodies(deduplicate_responses(responses)).withColumn(
        "problem", _skip_reason()
    )
    return classified.dropna(subset="problem").select(
        "response_id", "poll_id", "source", "page", "fetched_at", "problem"
    )


def ingest_responses(
    responses: DataFrame,
    destination: str,
    sources: Iterable[str] = ALL_SOURCES,
    box: Box | None = None,
    ids_after: int = 0,
) -> IngestReport:
    """Append the valid readings from responses that no earlier load into the destination has processed.

    A ledger of processed ids lets the scan skip old response bodies. The ledger is written last, and rows keep their
    ``response_id``, so retrying a load that stopped between the two writes adds no duplicates.
    """
    table = open_readings_table(responses.sparkSession, destination)
    ledger = AppendTable(
        responses.sparkSession, f"{destination}/_handled", {"response_id": "bigint"}
    )
    selected = responses.filter(
        F.col("source").isin(filter_known_sources(sources)) | ~_is_known_source()
    )
    new_ids = materialize(
        selected.groupBy("response_id")
        .count()
        .join(ledger.read(), "response_id", "left_anti")
    )
    min_id, max_id = new_ids.agg(F.min("response_id"), F.max("response_id")).first()
    if min_id is None:
        return IngestReport()

    in_range = F.col("response_id").between(min_id, max_id)
    loaded_ids = (
        table.read()
        .select("response_id")
        .unionByName(ledger.read())
        .filter(in_range)
        .distinct()
    )
    pending = deduplicate_with_counts(selected.filter(in_range), new_ids)
    if table.root.exists():
        pending = lookup_join(
            pending,
            materialize(loaded_ids),
            ["response_id"],
            ["response_id"],
            "left_anti",
        )
    metrics = Observation()
    skip_counts = (
        F.count_if(_skip_reason() == reason).alias(reason) for reason in SKIP_REASONS
    )
    parsed = parse_bodies(pending).observe(
        metrics, F.count("*").alias("responses"), *skip_counts
    )
    rows_written = append_readings(
        table, extract_valid_readings(parsed, box), ids_after
    )
    ledger.append(new_ids)
    report = IngestReport(**metrics.get, rows_written=rows_written)
    log.info("loaded feed responses into %s: %s", destination, report)
    return report


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses into a new readings table, and return its rows.

    The three feed formats are normalized to one schema, and sentinel and out-of-range values are dropped before they
    reach maps or aggregates.
    """
    destination = run_folder(spark, "readings")
    ingest_responses(load(spark, data_dir, "feed_responses"), destination)
    return (
        open_readings_table(spark, destination)
        .read()
        .select("response_id", "record_no", *READING_FIELDS)
    )


def skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that a load skips, each with its reason.

    A load only reports counts. This identifies the feed, poll and page to inspect or refetch.
    """
    return find_unusable_responses(load(spark, data_dir, "feed_responses"))
