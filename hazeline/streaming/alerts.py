"""Alert streams that share the same breach rule but deduplicate repeated breaches differently.

* The drain never expires its state: one alert per sensor and AQI.
* The watermarked stream expires state by Spark's watermark, so repeats are suppressed for at least the window, and
  possibly longer depending on batch boundaries. It has the lowest latency. Its catch-up job processes a backlog as if
  the stream had been running with one-second batches.
* The live stream is exact: a repeat alerts once the window has passed, regardless of batch boundaries and restarts.

An alert's id is the offset of its message. Each job can also copy its alerts to a database table, which assigns its
own ids.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.alerting import AlertRule
from hazeline.functions.clock import (
    floor_div,
    to_interval_string,
    to_micros,
    micros_between,
)
from hazeline.operators.skew import lookup_join
from hazeline.operators.suppression import suppress_repeats, walk_short_lists
from hazeline.schemas import ALERT_FIELDS, ALERTS_SCHEMA
from hazeline.sources.catalog import load_scale
from hazeline.sources.jdbc import JdbcTable
from hazeline.sources.messages import decode_messages
from hazeline.sources.tables import AppendTable
from hazeline.streaming.arrivals import ARRIVAL_ORDER, MAX_DELAY, advancing, horizon
from hazeline.streaming.replay import replay_topic, stream_table
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    BatchStateStore,
    Trigger,
    deduplicate_stream,
    checkpoint_path,
    start_foreach_batch,
    start_single_pass,
)
from hazeline.workspace import run_folder

_MIN_EPOCH_MICROS = -(2**62)
_SECONDS_PER_DAY = 86_400


def read_alerts(spark: SparkSession, destination: str) -> DataFrame:
    """Read the alerts that any of the streams has written to a destination."""
    return AppendTable(spark, destination, ALERTS_SCHEMA).read()


def _extract_breaches(messages: DataFrame, rule: AlertRule) -> DataFrame:
    return rule.breaches(decode_messages(messages)).select(
        *ARRIVAL_ORDER, *ALERT_FIELDS
    )


def _with_ingestion_metadata(breaches: DataFrame) -> DataFrame:
    return breaches.withColumns(
        {"id": F.col("msg_offset"), "ingested_at": F.current_timestamp()}
    )


def _copy_to_database(
    table: AppendTable, batch_name: str, database: str | None
) -> None:
    if database and table.has_batch(batch_name):
        JdbcTable(table.spark, database).load(table.read_batch(batch_name), batch_name)


def start_drain(
    messages: DataFrame,
    destination: str,
    rule: AlertRule = AlertRule(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    database: str | None = None,
) -> StreamingQuery:
    """Write the first breach per sensor and AQI, however late, and stop once the topic is drained."""
    table = AppendTable(messages.sparkSession, destination, ALERTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        table.append(_with_ingestion_metadata(batch.rows), batch.name)
        _copy_to_database(table, batch.name, database)

    alerts = deduplicate_stream(
        _extract_breaches(messages, rule), rule.repeat_key, ARRIVAL_ORDER
    )
    return start_foreach_batch(
        alerts, checkpoint_path(destination, "drain"), process_batch, trigger, "update"
    )


def start_watermarked(
    messages: DataFrame,
    destination: str,
    rule: AlertRule = AlertRule(),
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    database: str | None = None,
) -> StreamingQuery:
    """Write alerts, dropping late and repeated breaches by a watermark one rule window behind the latest breach.

    A breach without a timestamp cannot be compared with the watermark; the metric ``breaches.undated`` counts those.

    Spark's deduplication would shuffle all repeats of a hot sensor to one task, so each task prefilters its own rows.
    """
    table = AppendTable(messages.sparkSession, destination, ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append_any(_with_ingestion_metadata(batch_df), batch_name)
        _copy_to_database(table, batch_name, database)

    observed = _extract_breaches(messages, rule).observe(
        "breaches",
        F.count("*").alias("all"),
        F.count_if(F.isnull("ts")).alias("undated"),
    )
    prefiltered = _prefilter_breaches(
        observed.filter(F.isnotnull("ts")), rule.repeat_key
    )
    alerts = prefiltered.withWatermark(
        "ts", to_interval_string(rule.window)
    ).dropDuplicatesWithinWatermark(rule.repeat_key)
    return start_single_pass(
        alerts,
        checkpoint_path(destination, "watermarked"),
        process_batch,
        trigger,
        "append",
    )


def _prefilter_breaches(breaches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each key's first row per Arrow batch, plus its latest by event time in case the first is late. Stateless."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            newest_first = indexed.sort_by([("ts", "descending")])
            row_indices = newest_first.group_by(keys, use_threads=False).aggregate(
                [("place", "min"), ("place", "first")]
            )
            yield batch.take(
                np.union1d(row_indices["place_min"], row_indices["place_first"])
            )

    return breaches.mapInArrow(prefilter_batches, breaches.schema)


def start_watermark_catch_up(
    messages: DataFrame,
    destination: str,
    rule: AlertRule = AlertRule(),
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    database: str | None = None,
) -> StreamingQuery:
    """Write the alerts ``start_watermarked`` would emit with one batch per arrival second, at any actual batch size.

    Spark advances the watermark only between batches, so within a day's backlog it would neither expire state nor drop
    late breaches. Here each breach is compared with the watermark of its arrival second: the maximum event time of
    earlier seconds, minus the window. A breach is late unless it is after that watermark, and a repeat unless the
    watermark has passed the last alert by the window.
    """
    state = BatchStateStore(
        messages.sparkSession,
        destination,
        "catch-up",
        ALERTS_SCHEMA,
        keys=rule.repeat_key,
    )
    window_micros = to_micros(rule.window)
    ts = F.unix_micros("ts")

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            write_alerts(batch)
        _copy_to_database(state.settled, batch.name, database)

    def write_alerts(batch: MicroBatch) -> None:
        watermarked, max_ts = _with_watermark_at(
            batch, state.open.notes.get("newest", _MIN_EPOCH_MICROS), window_micros
        )
        alert = F.struct(*batch.rows.columns)
        # Keep at most one row per sensor, AQI and arrival second, regardless of message volume.
        first_breaches = (
            watermarked.filter(ts > F.col("at"))
            .groupBy(*rule.repeat_key, "at")
            .agg(F.min(alert).alias("tag"))
        )
        prior_alerts = _read_prior_alerts(state, batch).select(
            *rule.repeat_key, alert.alias("tag")
        )
        candidates = first_breaches.unionByName(prior_alerts, allowMissingColumns=True)
        alerts = walk_short_lists(
            candidates,
            rule.repeat_key,
            lambda last_alert: F.unix_micros(last_alert["ts"]) + window_micros,
        )
        _store_alerts(
            state,
            batch,
            _with_is_last(alerts, "tag", rule),
            ts + window_micros > max_ts - window_micros,
            newest=max_ts,
        )

    return start_foreach_batch(
        _extract_breaches(messages, rule).filter(F.isnotnull("ts")),
        state.checkpoint,
        process_batch,
        trigger,
    )


def _with_watermark_at(
    batch: MicroBatch, prior_max_ts: int, window_micros: int
) -> tuple[DataFrame, int]:
    """Return the breaches with ``at``, the watermark of their arrival second, and the maximum event time so far.

    Times are epoch microseconds. The running maximum is computed first over the batch's few arrival days, then over
    the seconds within each day, so window partitions don't grow with message volume.
    """
    breaches = batch.rows.withColumn("second", F.unix_seconds("arrived_at"))
    day = floor_div(F.col("second"), _SECONDS_PER_DAY)
    max_ts = F.max(F.unix_micros("ts")).alias("newest")
    days, daily_max_ts = zip(*sorted(breaches.groupBy(day).agg(max_ts).collect()))
    *day_start_max_ts, new_max_ts = accumulate(daily_max_ts, max, initial=prior_max_ts)

    preceding_window = (
        Window.partitionBy(day)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest(
        F.max("newest").over(preceding_window),
        F.map_from_arrays(F.lit(list(days)), F.lit(day_start_max_ts))[day],
    )
    watermarks = (
        breaches.groupBy("second")
        .agg(max_ts)
        .select("second", (running_max - window_micros).alias("at"))
    )
    max_lookup_rows = min(batch.size, len(days) * _SECONDS_PER_DAY)
    return (
        lookup_join(
            breaches, watermarks, ["second"], ["msg_offset"], counted=max_lookup_rows
        ),
        new_max_ts,
    )


def _read_prior_alerts(state: BatchStateStore, batch: MicroBatch) -> DataFrame:
    """Read the alerts that may suppress this batch's breaches, in the batch's schema with a null ``arrived_at``."""
    null_arrived_at = F.lit(None).cast("timestamp").alias("arrived_at")
    return state.open_rows(batch).select(
        null_arrived_at, F.col("id").alias("msg_offset"), *ALERT_FIELDS
    )


def _with_is_last(alerts: DataFrame, alert_col: str, rule: AlertRule) -> DataFrame:
    is_last = F.col(f"{alert_col}.ts") == F.max(f"{alert_col}.ts").over(
        Window.partitionBy(*rule.repeat_key)
    )
    return alerts.select(f"{alert_col}.*", is_last.alias("is_last"))


def _store_alerts(
    state: BatchStateStore,
    batch: MicroBatch,
    alerts: DataFrame,
    should_retain: Column,
    **notes: int,
) -> None:
    """Append the batch's new alerts, and keep each key's last alert in state where ``should_retain`` is true."""
    should_write = F.when(
        F.col("is_state"), F.col("is_last") & should_retain
    ).otherwise(F.isnotnull("arrived_at"))
    output_df = alerts.withColumn("is_state", F.explode(F.lit([True, False]))).filter(
        should_write
    )
    state.store(_with_ingestion_metadata(output_df), F.col("is_state"), batch, **notes)


def start_live(
    messages: DataFrame,
    destination: str,
    rule: AlertRule = AlertRule(),
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    database: str | None = None,
    ignores_late: bool = True,
) -> StreamingQuery:
    """Write each on-time breach that is at least a full window after the last alert for its sensor and AQI.

    The state holds the last alert per sensor and AQI. With ``ignores_late``, an entry is retained only while it could
    still suppress a future message.
    """
    state = BatchStateStore(
        messages.sparkSession, destination, "live", ALERTS_SCHEMA, keys=rule.repeat_key
    )
    window_micros = to_micros(rule.window)

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            should_retain = (
                F.unix_micros("ts") + window_micros > horizon(batch)
                if ignores_late
                else F.lit(True)
            )
            _store_alerts(
                state,
                batch,
                _compute_live_alerts(batch, _read_prior_alerts(state, batch), rule),
                should_retain,
            )
        _copy_to_database(state.settled, batch.name, database)

    is_eligible = (
        micros_between("ts", "arrived_at") <= to_micros(MAX_DELAY)
        if ignores_late
        else F.isnotnull("ts")
    )
    return start_foreach_batch(
        _extract_breaches(messages, rule).filter(is_eligible),
        state.checkpoint,
        process_batch,
        trigger,
    )


def _compute_live_alerts(
    batch: MicroBatch, prior_alerts: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return the prior alerts and the batch's new alerts, with ``is_last`` flagging the last one per key.

    A breach that is no newer than one that arrived before it can never alert. The rest arrive in event-time order,
    which is the order in which the batch pipeline suppresses repeats.
    """
    hot_keys = batch.hot_keys(rule.repeat_key)
    candidates = advancing(batch.rows.unionByName(prior_alerts), hot_keys)
    packed = candidates.withColumn("alert", F.struct(*batch.rows.columns))
    return _with_is_last(
        suppress_repeats(
            packed, rule.repeat_key, [to_micros(rule.window)], "alert", hot_keys
        ),
        "alert",
        rule,
    )


def alert_stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic to its end and return the stored alerts: the first per sensor and AQI.

    This catches up on a backlog and then stops. No breach is dropped as late, and a rerun adds nothing.
    """
    destination = run_folder(spark, "drain")
    rule = AlertRule(scale=load_scale(spark, data_dir))
    start_drain(
        stream_table(spark, data_dir, "reading_messages"), destination, rule
    ).awaitTermination()
    return read_alerts(spark, destination).select(*ALERT_FIELDS)


def _replay_alerts(spark: SparkSession, data_dir: str, start_job) -> DataFrame:
    rule = AlertRule(scale=load_scale(spark, data_dir))
    destination = replay_topic(spark, data_dir, start_job, rule=rule)
    return read_alerts(spark, destination).select(
        F.col("id").alias("msg_offset"), *ALERT_FIELDS
    )


def alert_stream_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the exact alert stream, a day at a time and with a restart, and return its alerts.

    A sensor's unchanged AQI alerts once an hour, and breaches that arrive over an hour late are dropped.
    """
    return _replay_alerts(spark, data_dir, start_live)


def alert_stream_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with watermark semantics and return the alerts that a stream of one-second batches would emit.

    The watermark is an hour behind the latest breach. Breaches behind it are dropped, and an alert's state expires once
    the watermark has passed it by another hour, so a sustained breach alerts again about every two hours.
    """
    return _replay_alerts(spark, data_dir, start_watermark_catch_up)
