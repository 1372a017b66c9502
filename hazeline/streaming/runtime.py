"""Shared streaming utilities: triggers, exactly-once micro-batches and table-backed state."""

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.functions.clock import to_interval_string
from hazeline.limits import ROWS_PER_PART
from hazeline.operators.skew import HotKeys, find_hot_keys
from hazeline.schemas import Schema
from hazeline.sources.files import Location
from hazeline.sources.tables import (
    PARTITION_COLUMN,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)

# Small batches are coalesced to this many rows per task to avoid writing one small file per core.
ROWS_PER_TASK = 10_000

# In update mode a no-data batch would only evict state, which the next batch with data does anyway.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

# Renames are already atomic on a local file system, where Spark's default manager spawns several processes per rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_start_lock = threading.Lock()

Trigger = Mapping[str, Any]


def every(interval: timedelta) -> Trigger:
    """Return a processing-time trigger with the given interval."""
    return {"processingTime": to_interval_string(interval)}


ZERO_INTERVAL_TRIGGER: Trigger = every(timedelta())
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def checkpoint_path(destination: str, job_name: str) -> str:
    """Return a job's checkpoint path, hidden inside its destination so that neither is lost without the other."""
    return f"{destination}/_progress/{job_name}"


@dataclass(frozen=True)
class MicroBatch:
    """The cached rows of one micro-batch. Reusing them does not repeat parsing or state updates.

    ``name`` is stable across retries and unique across all batches and queries. ``last_arrival`` is the batch's
    maximum ``arrived_at`` in epoch microseconds, if the rows have that column.
    """

    rows: DataFrame
    name: str
    size: int
    last_arrival: int | None

    @property
    def tasks(self) -> int:
        """The maximum useful number of tasks for a batch of this size."""
        return math.ceil(self.size / ROWS_PER_TASK)

    def is_in(self, table: SnapshotTable) -> bool:
        """Return whether this is the last ``batch`` in the table's metadata. Earlier batches are never retried."""
        return table.notes.get("batch") == self.name

    def hot_keys(self, keys: Sequence[str]) -> HotKeys:
        """Return the batch's hot keys, skipping detection if the batch is too small to have any."""
        return (
            find_hot_keys(self.rows, keys)
            if self.size > ROWS_PER_PART.of(self.rows)
            else HotKeys(keys)
        )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each non-empty batch. The callback may safely skip a batch."""
    max_arrival = (
        F.unix_micros(F.max("arrived_at"))
        if "arrived_at" in stream.columns
        else F.lit(None)
    )
    summary_aggs = (F.count("*"), max_arrival)

    def cache_and_process(batch_df: DataFrame, batch_name: str) -> None:
        batch_df.persist()
        try:
            row_count, last_arrival = batch_df.agg(*summary_aggs).first()
            if row_count:
                process_batch(
                    MicroBatch(
                        batch_df.coalesce(math.ceil(row_count / ROWS_PER_TASK)),
                        batch_name,
                        row_count,
                        last_arrival,
                    )
                )
        finally:
            batch_df.unpersist()

    return start_single_pass(
        stream, checkpoint, cache_and_process, trigger, output_mode
    )


def start_single_pass(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger: Trigger,
    output_mode: str,
) -> StreamingQuery:
    """Start a query that passes each batch and its name to ``process_batch``, which must evaluate it exactly once."""

    def process_with_name(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id:010d}")

    spark, conf_defaults = stream.sparkSession, {}
    if output_mode == "update":
        conf_defaults |= _DISABLE_NO_DATA_BATCHES_CONF
    if Location(spark, checkpoint).is_local:
        conf_defaults |= _CHECKPOINT_MANAGER_CONF
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return _start(
        spark, writer.trigger(**trigger).foreachBatch(process_with_name), conf_defaults
    )


def _start(
    spark: SparkSession, writer: DataStreamWriter, conf_defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a query with defaults for unset config keys. The query copies them, so they are reverted immediately."""
    with _start_lock:
        missing_keys = [
            key for key in conf_defaults if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, conf_defaults[key])
            return writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``, which identifies the row's micro-batch and is stable across retries."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate for update output mode that is true if all of a group's rows are from the current batch.

    Batch times are only compared for equality, so this still works if the system clock moves back between batches.
    """
    return F.min("batch_time") == F.max("batch_time")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the first batch with that key. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate to its key's task and keep an arbitrary one. An aggregate combines
    duplicates before the shuffle and keeps the first. A watermark on one of the keys allows old state to be evicted.
    """
    first_row = F.min(
        F.struct(
            *order_by,
            *(name for name in stream.columns if name not in (*keys, *order_by)),
        )
    )
    groups = (
        with_batch_time(stream)
        .groupBy(*keys)
        .agg(first_row.alias("_row"), is_new_group().alias("_is_new"))
    )
    return groups.filter("_is_new").select(
        *(name if name in keys else f"_row.{name}" for name in stream.columns)
    )


class BatchStateStore:
    """Table-backed job state: finalized (``settled``) rows are appended, and ``open`` rows carry to the next batch.

    Used by jobs that process each key's rows in order. Spark's arbitrary stateful operators would send all of a hot
    sensor's messages through one task, whereas a state table can be combined with a micro-batch using the batch
    operators. If open rows are unique by ``keys``, a batch only updates the rows for its own keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        job_name: str,
        output_schema: Schema,
        extra_state_schema: Schema | None = None,
        keys: Sequence[str] = (),
    ):
        self.checkpoint = checkpoint_path(destination, job_name)
        self.settled = AppendTable(spark, destination, output_schema)
        self.open = KeyedTable(
            spark,
            f"{self.checkpoint}/open",
            {**output_schema, **(extra_state_schema or {})},
            keys,
        )

    def open_rows(self, batch: MicroBatch) -> DataFrame:
        """Return the open rows that this batch must update or carry forward."""
        return self.open.rows_to_update(batch.rows, batch.size)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch is fully committed. Only the last batch can be retried."""
        return self.open.notes.get("batch") == batch_name

    def store(
        self, rows: DataFrame, is_open: Column, batch: MicroBatch, **notes: Any
    ) -> None:
        """Write finalized and open rows in one pass. Open rows commit last, so a retry starts from the same state."""
        staging_dir = self.settled.draft()
        partition = F.when(is_open, "open").otherwise("settled").alias(PARTITION_COLUMN)
        rows.select(*self.open.columns, partition).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(staging_dir.path)
        settled_dir = staging_dir / f"{PARTITION_COLUMN}=settled"
        open_dir = staging_dir / f"{PARTITION_COLUMN}=open"
        if settled_dir.exists() and not self.settled.has_batch(batch.name):
            self.settled.commit(settled_dir, batch.name)
        open_dir.make_folder()
        self.open.commit_update(open_dir, batch.size, batch=batch.name, **notes)
        staging_dir.remove()
