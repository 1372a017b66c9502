"""Replay historical tables through streaming jobs, to backfill their output or test a change on past traffic."""

import math
from collections.abc import Callable
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import floor_div, to_micros
from hazeline.limits import SHUFFLE_PARTITIONS
from hazeline.operators.evaluation import spread
from hazeline.schemas import TABLE_SCHEMAS
from hazeline.sources.catalog import load, table_path
from hazeline.sources.files import Location
from hazeline.sources.tables import batch_size_option, stream_parquet
from hazeline.workspace import run_folder

REPLAY_SPAN = timedelta(days=1)

_SPAN_PREFIX = "span="
_BYTES_PER_PARTITION = 2**18
_PARALLEL_DISCOVERY_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


class Running(Protocol):
    """A running streaming query, or a pipeline of chained queries."""

    processAllAvailable: Callable[[], None]
    stop: Callable[[], None]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table directly from ``data_dir``, for jobs that don't depend on batch order."""
    stream = stream_parquet(
        spark,
        table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        **batch_size_option(spark)
    )
    return spread(stream, load(spark, data_dir, table_name))


def replay(
    df: DataFrame,
    time_column: str,
    start_job: Callable[[DataFrame], Running],
    span: timedelta = REPLAY_SPAN,
) -> None:
    """Replay historical rows through ``start_job(stream)`` in ``time_column`` order.

    Each batch covers one ``span`` of time, aligned to the Unix epoch, so batch boundaries depend only on timestamps,
    not on row count or the cluster. Halfway through, the job is stopped and restarted from its checkpoint.
    """
    run_dir = Location(df.sparkSession, run_folder(df.sparkSession, "replay"))
    staging_dir = run_dir / "waiting"
    input_dir = run_dir / "delivered"
    with_span = spread(df, by=time_column).withColumn(
        "span", floor_div(F.unix_micros(time_column), to_micros(span))
    )
    with_span.write.partitionBy("span").parquet(staging_dir.path)
    partition_names = (
        name for name in staging_dir.names() if name.startswith(_SPAN_PREFIX)
    )
    partitions = sorted(
        partition_names, key=lambda name: int(name.removeprefix(_SPAN_PREFIX))
    )

    session = _create_replay_session(
        df.sparkSession,
        max(((staging_dir / name).size() for name in partitions), default=1),
        len(partitions),
    )
    input_dir.make_folder()
    midpoint = len(partitions) // 2
    for run_partitions in (
        (partitions[:midpoint], partitions[midpoint:]) if midpoint else (partitions,)
    ):
        job = start_job(stream_parquet(session, input_dir.path, dict(df.dtypes)))
        try:
            for name in run_partitions:
                (staging_dir / name).move_to(input_dir / name)
                job.processAllAvailable()
        finally:
            job.stop()


def _create_replay_session(
    spark: SparkSession, largest_batch_bytes: int, num_dirs: int
) -> SparkSession:
    """Clone the session and cap its shuffle partitions by batch size, since every batch commits every partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    max_partitions = math.ceil(largest_batch_bytes / _BYTES_PER_PARTITION)
    session.conf.set(
        SHUFFLE_PARTITIONS.setting,
        min(SHUFFLE_PARTITIONS.in_session(spark), max_partitions),
    )
    session.conf.set(
        _PARALLEL_DISCOVERY_SETTING,
        max(int(spark.conf.get(_PARALLEL_DISCOVERY_SETTING)), num_dirs),
    )
    return session


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    **job_kwargs
) -> str:
    """Replay the topic in ``data_dir`` through a job into a new destination, and return the destination path."""
    destination = run_folder(spark, start_job.__name__.removeprefix("start_"))
    messages = load(spark, data_dir, "reading_messages")
    replay(
        messages,
        "arrived_at",
        lambda stream: start_job(stream, destination, **job_kwargs),
    )
    return destination
