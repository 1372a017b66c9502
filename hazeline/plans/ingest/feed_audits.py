"""Audits of feed health, pagination and freshness, based on the landed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import seconds_between, utc_hour
from hazeline.functions.parsing import is_json, iso_time
from hazeline.functions.screening import has_coordinates
from hazeline.operators.evaluation import with_pushdown_barrier
from hazeline.operators.selection import last_per_key
from hazeline.sources.catalog import load
from hazeline.sources.feeds import (
    ALL_SOURCES,
    deduplicate_responses,
    extract_feed_records,
    parse_bodies,
)
from hazeline.sources.landing import MISNAMED

PAGED_SOURCE = "openaq"
MAX_PAGES = 6
DATED_SOURCES = ("openaq", "airnow")
STALE_SECONDS = 7200


def check_source_health(responses: DataFrame) -> DataFrame:
    """Assign a health status to every feed in every poll.

    SKIP: the feed wasn't requested or has no API key. FAIL: it returned no records or a non-numeric value. WARN: some
    records lack coordinates or have a zero value, which may indicate schema drift. PASS: all checks passed.
    """
    keys = ["poll_id", "source"]
    expected = (
        responses.select("poll_id")
        .distinct()
        .withColumn("source", F.explode(F.lit(list(ALL_SOURCES))))
    )
    requested = (
        responses.filter(F.col("outcome") != "no_key")
        .select(*keys, F.lit(True).alias("asked"))
        .distinct()
    )
    counts = {
        "live_rows": F.count("*"),
        "no_coordinates": F.count_if(~has_coordinates()),
        "zero_values": F.count_if(F.col("value") == 0),
    }
    record_stats = (
        extract_feed_records(
            parse_bodies(deduplicate_responses(responses, ALL_SOURCES))
        )
        .groupBy(*keys)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.bool_or(F.isnull("value")).alias("garbled"),
            F.min_by("sensor_id", F.struct("page", "response_id", "record_no")).alias(
                "sample_sensor_id"
            ),
        )
    )
    status = (
        F.when(F.isnull("asked"), "SKIP")
        .when((F.col("live_rows") == 0) | F.col("garbled"), "FAIL")
        .when(F.col("no_coordinates") + F.col("zero_values") > 0, "WARN")
        .otherwise("PASS")
    )
    joined = (
        expected.join(requested, keys, "left")
        .join(record_stats, keys, "left")
        .fillna(0, list(counts))
    )
    return joined.select(*keys, status.alias("status"), *counts, "sample_sensor_id")


def get_latest_poll(responses: DataFrame) -> DataFrame:
    """Return the responses of the poll with the most recent fetch."""
    poll_responses = responses.filter(F.col("outcome") != MISNAMED)
    latest_poll_id = poll_responses.agg(
        F.max_by("poll_id", F.struct("fetched_at", "poll_id"))
    ).first()[0]
    return responses.filter(F.col("poll_id") == latest_poll_id)


def audit_pagination(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Replay each poll's pagination using the latest fetch of every page, and count consumed and remaining records.

    The paginated feed is read in whole pages until one is short, missing or failed, or ``max_pages`` is reached. For
    the other feeds, only the first ``row_limit`` records of the first page are read.
    """
    is_paginated = F.col("source") == PAGED_SOURCE
    succeeded = (F.col("outcome") == "ok") & (F.isnotnull("records") | is_json("body"))
    fetches = parse_bodies(deduplicate_responses(responses, ALL_SOURCES)).select(
        "poll_id",
        "source",
        "page",
        "response_id",
        "row_limit",
        F.when(succeeded, F.coalesce(F.array_size("records"), F.lit(0))).alias("size"),
    )
    size = F.col("size")
    last_page = F.when(is_paginated, max_pages).otherwise(1)
    page_result = F.struct(
        F.when(size.isNull(), "failed")
        .when(size < F.col("row_limit"), "short")
        .otherwise("limit")
        .alias("state"),
        F.when(is_paginated, size)
        .otherwise(F.least(size, F.greatest("row_limit", F.lit(0))))
        .alias("taken"),
    )
    in_range_entry = F.when(
        F.col("page").between(1, last_page), F.struct("page", page_result)
    )
    polls = (
        last_per_key(fetches, ["poll_id", "source", "page"], ["response_id"])
        .groupBy("poll_id", "source")
        .agg(
            F.map_from_entries(F.collect_list(in_range_entry)).alias("pages"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("offered"),
        )
    )

    def get_state(page):
        return F.coalesce(F.try_element_at("pages", page)["state"], F.lit("missing"))

    stop_pages = F.filter(
        F.sequence(F.lit(1), last_page),
        lambda page: (get_state(page) != "limit") | (page == last_page),
    )
    used_pages = F.map_filter("pages", lambda page, _: page <= F.col("pages_used"))
    records_taken = F.aggregate(
        F.map_values(used_pages),
        F.lit(0).cast("bigint"),
        lambda acc, page: acc + page["taken"],
    )
    return (
        polls.withColumn("stop", F.get(stop_pages, 0))
        .withColumn("stop_reason", get_state(F.col("stop")))
        .withColumn(
            "pages_used",
            F.col("stop") - F.col("stop_reason").isin("missing", "failed").cast("int"),
        )
        .withColumn("records_taken", records_taken)
        .withColumn("records_left", F.col("offered") - F.col("records_taken"))
        .select(
            "poll_id",
            "source",
            "pages_used",
            "records_taken",
            "records_left",
            "stop_reason",
        )
    )


def summarize_observation_age(responses: DataFrame) -> DataFrame:
    """Summarize the age of observations at fetch time, in seconds, per feed and fetch hour."""
    records = extract_feed_records(
        parse_bodies(deduplicate_responses(responses, DATED_SOURCES))
    )
    records_with_age = with_pushdown_barrier(
        records, age=seconds_between(iso_time(F.col("observed")), "ts")
    )
    return records_with_age.groupBy("source", utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("age")).alias("undated"),
        F.count_if(F.col("age") > STALE_SECONDS).alias("stale"),
        F.avg("age").alias("avg_age"),
        F.max("age").alias("max_age"),
    )


def source_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PASS, WARN, FAIL or SKIP status for each feed in each poll, with the underlying counts.

    Ingestion continues when a feed is broken, so failures have to be detected separately.
    """
    return check_source_health(load(spark, data_dir, "feed_responses"))


def feed_paging_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and records consumed within the fetch limits, and the records remaining, per poll and feed.

    Polls that stop at 'limit' with records remaining need a higher row limit or more pages.
    """
    return audit_pagination(load(spark, data_dir, "feed_responses"))


def feed_observation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of observations at fetch time, per feed and hour.

    Readings are timestamped with their fetch time, so no other latency metric includes this delay.
    """
    return summarize_observation_age(load(spark, data_dir, "feed_responses"))
