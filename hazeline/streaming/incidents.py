"""Per-sensor streaming jobs: breach sessions, AQI category changes and silent sensor detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import MICROS_PER_HOUR, floor_div, micros_between
from hazeline.functions.screening import is_breach
from hazeline.sources.catalog import load_scale
from hazeline.sources.messages import decode_messages
from hazeline.streaming.arrivals import (
    SHIFTED_TIME,
    advancing,
    horizon,
    newest_per_sensor,
    timely_messages,
    usable_messages,
    with_safe_watermark,
)
from hazeline.streaming.replay import replay_topic
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    BatchStateStore,
    Trigger,
    deduplicate_stream,
    start_foreach_batch,
)

SESSION_GAP = MICROS_PER_HOUR
SILENCE_THRESHOLD = MICROS_PER_HOUR

SESSION_SCHEMA = {
    "sensor_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "breaches": "bigint",
    "peak_value": "double",
}
CATEGORY_CHANGE_SCHEMA = {
    "msg_offset": "bigint",
    "sensor_id": "string",
    "ts": "timestamp",
    "value": "double",
    "from_category": "string",
    "to_category": "string",
    "worse": "boolean",
}
SILENCE_SCHEMA = {
    "sensor_id": "string",
    "last_seen": "timestamp",
    "back_at": "timestamp",
}


def session_state(spark: SparkSession, destination: str) -> BatchStateStore:
    """Return the state store for closed sessions and for open sessions that a later message could extend."""
    return BatchStateStore(spark, destination, "sessions", SESSION_SCHEMA)


def start_sessions(
    messages: DataFrame, destination: str, trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Sessionize each sensor's deduplicated breaches, closing a session after a gap of more than an hour.

    Spark's session window would process a sensor's whole batch in one task and emit sessions only once they close.
    """
    state = session_state(messages.sparkSession, destination)

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            # Pre-aggregate by time bucket: breaches in the same gap-sized bucket always share a session.
            partial_sessions = batch.rows.groupBy(
                "sensor_id", floor_div(F.unix_micros("ts"), SESSION_GAP)
            ).agg(
                F.min("ts").alias("started_at"),
                F.max("ts").alias("ended_at"),
                F.count("*").alias("breaches"),
                F.max("value").alias("peak_value"),
            )
            merged = _merge_sessions(
                partial_sessions.select(*SESSION_SCHEMA).unionByName(state.open.read())
            )
            state.store(
                merged, F.unix_micros("ended_at") + SESSION_GAP >= horizon(batch), batch
            )

    dedup_keys = ["sensor_id", SHIFTED_TIME, "value"]
    breaches = with_safe_watermark(timely_messages(messages).filter(is_breach()))
    deduplicated = deduplicate_stream(
        breaches.select(*dedup_keys, "ts", "arrived_at"), dedup_keys, ["arrived_at"]
    )
    return start_foreach_batch(
        deduplicated, state.checkpoint, process_batch, trigger, "update"
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", micros_between(max_previous_end, "started_at") > SESSION_GAP
        )
        .withColumn("session", F.count_if("opens").over(sensor_window))
        .groupBy("sensor_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("breaches").alias("breaches"),
            F.max("peak_value").alias("peak_value"),
        )
    )


def sessions(spark: SparkSession, destination: str) -> DataFrame:
    """Return all sessions so far, including open ones."""
    state = session_state(spark, destination)
    return state.settled.read().unionByName(state.open.read())


def change_state(spark: SparkSession, destination: str) -> BatchStateStore:
    """Return the state store for category changes and each sensor's last accepted message."""
    return BatchStateStore(
        spark,
        destination,
        "category-changes",
        CATEGORY_CHANGE_SCHEMA,
        keys=["sensor_id"],
    )


def start_change_watch(
    messages: DataFrame,
    destination: str,
    scale: AqiScale = EPA_SCALE,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append a row whenever a sensor's latest message has a different AQI category from its previous one."""
    state = change_state(messages.sparkSession, destination)
    reading_columns = ["msg_offset", "sensor_id", "ts", "value"]

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            readings = batch.rows.unionByName(
                state.open_rows(batch).select(*reading_columns),
                allowMissingColumns=True,
            )
            changes = (
                advancing(readings, batch.hot_keys(["sensor_id"]))
                .select(*reading_columns, F.col("previous.value").alias("before"))
                .withColumns(
                    {
                        "from_category": scale.category("before"),
                        "to_category": scale.category(),
                    }
                )
                .filter(F.col("from_category") != F.col("to_category"))
                .withColumn("worse", F.col("value") > F.col("before"))
            )
            latest = newest_per_sensor(readings)
            state.store(
                changes.unionByName(latest, allowMissingColumns=True),
                F.isnull("worse"),
                batch,
            )

    return start_foreach_batch(
        usable_messages(messages).select(*reading_columns, "arrived_at"),
        state.checkpoint,
        process_batch,
        trigger,
    )


def category_changes(spark: SparkSession, destination: str) -> DataFrame:
    """Return all category changes so far."""
    return change_state(spark, destination).settled.read()


def silence_state(spark: SparkSession, destination: str) -> BatchStateStore:
    """Return the state store for ended silences, each sensor's last-seen time and the topic's latest arrival time."""
    return BatchStateStore(
        spark, destination, "silences", SILENCE_SCHEMA, keys=["sensor_id"]
    )


def start_silence_watch(
    messages: DataFrame, destination: str, trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Record when a sensor sends nothing for over an hour, measured in topic arrival time, and when it resumes."""
    state = silence_state(messages.sparkSession, destination)

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            # A silence cannot fit inside a threshold-sized time bucket, so only its first and last arrivals matter.
            buckets = (
                batch.rows.dropna()
                .unionByName(
                    state.open_rows(batch).select(
                        "sensor_id", F.col("last_seen").alias("arrived_at")
                    )
                )
                .groupBy(
                    "sensor_id",
                    floor_div(F.unix_micros("arrived_at"), SILENCE_THRESHOLD),
                )
                .agg(
                    F.min("arrived_at").alias("first_seen"),
                    F.max("arrived_at").alias("last_seen"),
                )
                .withColumn(
                    "back_at",
                    F.lead("first_seen").over(
                        Window.partitionBy("sensor_id").orderBy("first_seen")
                    ),
                )
            )
            is_last_bucket = F.isnull("back_at")
            is_ended_silence = (
                micros_between("last_seen", "back_at") > SILENCE_THRESHOLD
            )
            state.store(
                buckets.filter(is_last_bucket | is_ended_silence),
                is_last_bucket,
                batch,
                clock=batch.last_arrival,
            )

    return start_foreach_batch(
        decode_messages(messages).select("sensor_id", "arrived_at"),
        state.checkpoint,
        process_batch,
        trigger,
    )


def silences(spark: SparkSession, destination: str) -> DataFrame:
    """Return all silences detected so far; ``back_at`` is null while the sensor is still silent."""
    state = silence_state(spark, destination)
    is_overdue = (
        F.unix_micros("last_seen")
        < state.open.notes.get("clock", 0) - SILENCE_THRESHOLD
    )
    return state.settled.read().unionByName(state.open.read().filter(is_overdue))


def stream_breach_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's streamed breaches into sessions that close after an hour without a breach.

    A long pollution episode becomes a single row instead of one alert per AQI change.
    """
    return sessions(spark, replay_topic(spark, data_dir, start_sessions))


def stream_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each message that changes its sensor's AQI category.

    Unlike alerts, which only report breaches, these rows also show when air quality improves.
    """
    return category_changes(
        spark,
        replay_topic(
            spark, data_dir, start_change_watch, scale=load_scale(spark, data_dir)
        ),
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of over an hour in which a sensor sent nothing, with the time it resumed, if any.

    An offline sensor raises no alerts, so it is otherwise indistinguishable from one reporting clean air.
    """
    return silences(spark, replay_topic(spark, data_dir, start_silence_watch))
