"""Topic health monitoring: message outcomes, message loss, lateness and noisy sensors."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.alerting import AlertRule
from hazeline.functions.clock import MICROS_PER_SECOND, micros_between, utc_hour
from hazeline.functions.screening import is_false_or_null, is_breach, is_pm25
from hazeline.operators.evaluation import spread
from hazeline.operators.running import peak, with_preceding_aggregates
from hazeline.operators.summaries import find_frequent_keys
from hazeline.schemas import READING_FIELDS, READING_MESSAGES_SCHEMA
from hazeline.sources.catalog import load, load_scale, replace_table
from hazeline.sources.messages import decode_messages, message_status
from hazeline.sources.tables import AppendTable, SnapshotTable
from hazeline.streaming.arrivals import ARRIVAL_ORDER
from hazeline.streaming.replay import stream_table
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    checkpoint_path,
    start_foreach_batch,
)
from hazeline.workspace import materialize, run_folder

log = logging.getLogger(__name__)

MESSAGE_OUTCOMES = (
    "unreadable",
    "other_pollutant",
    "invalid_value",
    "below_threshold",
    "breaches",
)
OUTCOME_COUNT_SCHEMA = {
    "hour": "timestamp",
    "fate": "string",
    "sensor_id": "string",
    "aqi": "int",
    "count": "bigint",
}
ALLOWED_LATENESS_SECONDS = (0, 60, 600, 3600, 21600, 86400)

# A sensor is noisy if it sends at least this share of all messages. With 2 / NOISY_SHARE counters, an estimate
# undercounts by less than half that share.
NOISY_SHARE = 0.001
NOISY_COUNTERS = 2000
COUNTER_SCHEMA = {"sensor_id": "string", "count": "bigint"}


class MessageLossError(RuntimeError):
    """Raised when the message count after a drain differs from the number of messages in the topic."""


@dataclass(frozen=True)
class DrainReport:
    """Message count, duration and throughput of a topic drain."""

    messages: int
    seconds: float
    messages_per_second: float


def decode_with_quarantine(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each message's status and decoded fields, and copy unreadable messages intact to a quarantine table."""
    decoded = decode_messages(messages).withColumns(
        {
            "status": message_status(),
            "payload": F.when(~F.col("readable"), F.col("payload")),
        }
    )
    materialized = materialize(decoded)
    replace_table(
        materialized.filter(~F.col("readable")).select(*READING_MESSAGES_SCHEMA),
        quarantine_path,
    )
    return materialized.select("msg_offset", "status", *READING_FIELDS)


def lateness_profile(
    messages: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count messages and breaches that lag the latest prior event time by more than each threshold, in seconds."""
    timestamped = decode_messages(messages).filter(F.isnotnull("ts"))
    events = materialize(
        timestamped.select(
            *ARRIVAL_ORDER, "ts", (is_pm25() & is_breach()).alias("breached")
        )
    )
    lag = micros_between("ts", "newest")
    threshold_aggs = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.count("*").alias("messages"),
            F.count_if(lag > seconds * MICROS_PER_SECOND).alias("late_messages"),
            F.count_if((lag > seconds * MICROS_PER_SECOND) & F.col("breached")).alias(
                "late_breaches"
            ),
        )
        for seconds in thresholds
    ]
    with_max_ts = with_preceding_aggregates(
        events, [], ARRIVAL_ORDER, {"newest": peak(F.col("ts"))}
    )
    return with_max_ts.agg(F.array(*threshold_aggs).alias("lines")).select(
        F.inline("lines")
    )


def start_tallying(
    messages: DataFrame,
    destination: str,
    rule: AlertRule = AlertRule(),
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append each batch's message counts by arrival hour and outcome, with breaches also grouped by sensor and AQI."""
    table = AppendTable(messages.sparkSession, destination, OUTCOME_COUNT_SCHEMA)
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(is_false_or_null(is_pm25()), "other_pollutant")
        .when(F.isnull("aqi"), "invalid_value")
        .when(F.col("aqi") < rule.threshold, "below_threshold")
        .otherwise("breaches")
    )
    classified = (
        decode_messages(messages)
        .withColumn("aqi", rule.scale.index())
        .withColumn("fate", outcome)
    )
    breach_columns = (
        F.when(F.col("fate") == "breaches", F.col(name)).alias(name)
        for name in ("sensor_id", "aqi")
    )
    outcomes = classified.select(
        utc_hour("arrived_at").alias("hour"), "fate", *breach_columns
    )

    def process_batch(batch: MicroBatch) -> None:
        table.append(batch.rows.groupBy(*outcomes.columns).count(), batch.name)

    return start_foreach_batch(
        outcomes, checkpoint_path(destination, "tallying"), process_batch, trigger
    )


def audit_drain(
    messages: DataFrame,
    expected_count: int,
    destination: str,
    rule: AlertRule = AlertRule(),
) -> DrainReport:
    """Drain a stream into the outcome counts, and raise ``MessageLossError`` unless they sum to ``expected_count``."""
    table = AppendTable(messages.sparkSession, destination, OUTCOME_COUNT_SCHEMA)

    def read_total_count() -> int:
        return table.read().agg(F.sum("count")).first()[0] or 0

    count_before = read_total_count()
    start_time = time.monotonic()
    start_tallying(
        messages, destination, rule, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    elapsed_seconds = time.monotonic() - start_time
    if (count_after := read_total_count()) != expected_count:
        raise MessageLossError(
            f"the topic holds {expected_count} messages, but the drain accounts for {count_after}"
        )
    report = DrainReport(
        count_after - count_before,
        elapsed_seconds,
        (count_after - count_before) / elapsed_seconds,
    )
    log.info("audited the drain: %s", report)
    return report


def hourly_account(spark: SparkSession, destination: str) -> DataFrame:
    """Return hourly message counts by outcome, plus the number of breaches that were first for their sensor and AQI."""
    outcome_counts = AppendTable(spark, destination, OUTCOME_COUNT_SCHEMA).read()
    first_breaches = (
        outcome_counts.filter(F.col("fate") == "breaches")
        .groupBy("sensor_id", "aqi")
        .agg(F.min("hour").alias("hour"))
    )
    hourly_counts = (
        outcome_counts.unionByName(first_breaches, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.sum("count").alias("messages"),
            *(
                F.sum(
                    F.when(F.col("fate") == outcome, F.col("count")).otherwise(0)
                ).alias(outcome)
                for outcome in MESSAGE_OUTCOMES
            ),
            F.count_if(F.isnull("fate")).alias("first_alerts"),
        )
    )
    return hourly_counts.withColumn(
        "breach_share", F.col("breaches") / F.col("messages")
    )


def start_noise_watch(
    messages: DataFrame, destination: str, trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Track the busiest sensors in a heavy-hitters sketch whose size is independent of the number of sensors."""
    table = SnapshotTable(messages.sparkSession, destination, COUNTER_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            weighted = batch.rows.withColumn("count", F.lit(1)).unionByName(
                table.read()
            )
            total_messages = table.notes.get("messages", 0) + batch.size
            table.replace(
                find_frequent_keys(weighted, "sensor_id", NOISY_COUNTERS),
                batch=batch.name,
                messages=total_messages,
            )

    sensor_ids = decode_messages(messages).select("sensor_id").dropna()
    return start_foreach_batch(
        sensor_ids, checkpoint_path(destination, "noise-watch"), process_batch, trigger
    )


def noisy_sensors(spark: SparkSession, destination: str) -> DataFrame:
    """Return the sensors guaranteed to have sent at least ``NOISY_SHARE`` of all messages, with estimated counts."""
    table = SnapshotTable(spark, destination, COUNTER_SCHEMA)
    total_messages = table.notes.get("messages", 0)
    noisy = table.read().filter(F.col("count") >= NOISY_SHARE * total_messages)
    return noisy.withColumnRenamed("count", "messages").withColumn(
        "total_messages", F.lit(total_messages).cast("bigint")
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into its fields and a status, copying unreadable messages to a quarantine table.

    The streaming jobs skip unusable messages; this shows which ones they are.
    """
    return decode_with_quarantine(
        spread(load(spark, data_dir, "reading_messages")),
        run_folder(spark, "quarantine"),
    )


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and breaches that would be dropped as late under six watermark delays from zero to one day.

    A longer delay drops less data but retains more state; use these counts to choose one.
    """
    return lateness_profile(spread(load(spark, data_dir, "reading_messages")))


def drain_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return message counts by arrival hour and outcome.

    Raises ``MessageLossError`` unless the counts sum to the topic's size, and logs the drain's throughput.
    """
    destination = run_folder(spark, "tallies")
    expected_count = load(spark, data_dir, "reading_messages").count()
    rule = AlertRule(scale=load_scale(spark, data_dir))
    audit_drain(
        stream_table(spark, data_dir, "reading_messages"),
        expected_count,
        destination,
        rule,
    )
    return hourly_account(spark, destination)


def noisy_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors that sent more than about 0.1% of all messages, with their estimated counts.

    This detects a runaway sensor with 2,000 counters, regardless of the number of sensors.
    """
    destination = run_folder(spark, "noise")
    start_noise_watch(
        stream_table(spark, data_dir, "reading_messages"),
        destination,
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return noisy_sensors(spark, destination)
