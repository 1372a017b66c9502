"""Idempotent upsert of the archive into the history: reloads add no duplicates and revisions replace old values."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.screening import UNIT, is_pm25
from hazeline.operators.evaluation import spread
from hazeline.operators.numbering import get_max_id, with_increasing_ids
from hazeline.operators.selection import last_per_key
from hazeline.operators.skew import lookup_join
from hazeline.schemas import READINGS_SCHEMA
from hazeline.sources.archive import (
    ARCHIVE_SOURCE,
    FILE_SUFFIX,
    archive_constant_columns,
    parse_valid_lines,
)
from hazeline.sources.catalog import load
from hazeline.sources.tables import SnapshotTable
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

MERGE_KEY = ["sensor_id", "ts"]
MEASUREMENT_COLUMNS = ("value", "lat", "lon")
ARCHIVE_PART, OTHER_PART = "archive", "other"


class MergeResult(NamedTuple):
    """The merge action for each archive sensor-hour, and the row count per action."""

    actions: DataFrame
    counts: dict[str, int]


def _is_archive_row() -> Column:
    return (
        (F.col("source") == ARCHIVE_SOURCE)
        & is_pm25()
        & F.isnotnull("sensor_id")
        & F.isnotnull("ts")
    )


def open_working_history(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a history table that stores archive rows in their own partition, so that a merge rewrites only those."""
    partition = F.when(_is_archive_row(), ARCHIVE_PART).otherwise(OTHER_PART)
    return SnapshotTable(spark, path, READINGS_SCHEMA, partition, rebalance=False)


def plan_merge_actions(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the merged values, stored id and unit, and ``action`` for each sensor-hour on either side of the merge.

    Stored duplicates resolve to the highest id, and incoming duplicates to the last line of the path that sorts last.
    """
    location_from_path = F.nullif(
        F.regexp_extract("file_path", "locationid=([^/]*)", 1), F.lit("")
    )
    incoming = (
        parse_valid_lines(files.filter(F.col("file_path").endswith(FILE_SUFFIX)))
        .withColumn("sensor_id", F.coalesce("location_id", location_from_path))
        .filter(F.isnotnull("sensor_id"))
        .select(
            *MERGE_KEY,
            "file_path",
            "line_no",
            F.struct(*MEASUREMENT_COLUMNS).alias("incoming")
        )
    )
    stored = readings.filter(_is_archive_row()).select(
        *MERGE_KEY, "id", "unit", F.struct(*MEASUREMENT_COLUMNS).alias("stored")
    )
    joined = last_per_key(stored, MERGE_KEY, ["id"]).join(
        last_per_key(incoming, MERGE_KEY, ["file_path", "line_no"]), MERGE_KEY, "full"
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("incoming"), "kept")
        .when(F.col("stored") == F.col("incoming"), "unchanged")
        .otherwise("updated")
    )
    merged = F.coalesce("incoming", "stored")
    return joined.select(
        "id",
        "unit",
        *MERGE_KEY,
        *(merged[name].alias(name) for name in MEASUREMENT_COLUMNS),
        action.alias("action")
    )


def merge_archive(
    files: DataFrame, history: SnapshotTable, seed_rows: DataFrame | None = None
) -> MergeResult:
    """Upsert the archive into a working history in one commit, initializing a missing table from ``seed_rows``.

    No rows are deleted: if a sensor-hour has stored duplicates, only the one with the highest id is updated. Only the
    archive partition is rewritten, unless seed or appended rows have to be distributed across both partitions.
    """
    is_initial_load = seed_rows is not None and not history.exists
    existing = (
        history.read().unionByName(seed_rows) if is_initial_load else history.read()
    )
    is_full_rewrite = is_initial_load or bool(history.appended)
    target = existing if is_full_rewrite else history.read([ARCHIVE_PART])
    actions = materialize(plan_merge_actions(target, files))

    updates = actions.filter(F.col("action") == "updated")
    inserts = actions.filter(F.isnull("id")).withColumn("unit", F.lit(UNIT))
    changed = updates.unionByName(
        with_increasing_ids(inserts, "id", get_max_id(existing, "id"))
    )
    upserts = changed.withColumns(
        {**archive_constant_columns(), "unit": F.col("unit")}
    ).select(*READINGS_SCHEMA)
    merged = lookup_join(
        target, updates.select("id"), ["id"], ["id"], "left_anti"
    ).unionByName(upserts)
    (history.replace if is_full_rewrite else history.replace_partitions)(merged)

    counts = dict(actions.groupBy("action").count().collect())
    log.info("merged the archive into %s: %s", history.root.path, counts)
    return MergeResult(actions.drop("id", "unit"), counts)


def archive_merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all archive files into a working copy of the history, and return the merge action for each sensor-hour.

    Unlike a backfill, a merge is idempotent: rerunning it adds no duplicates and picks up the archive's corrections.
    """
    history = open_working_history(spark, run_folder(spark, "history"))
    files = spread(load(spark, data_dir, "archive_files"))
    return merge_archive(files, history, load(spark, data_dir, "readings")).actions
