"""CLI commands for the streaming pipeline. All except replay resume from the checkpoint in their destination."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.cli.commands import (
    BBOX_OPTION,
    DATABASE_OPTION,
    DESTINATION_OPTION,
    OUTPUT_OPTION,
    READINGS_OPTION,
    RESPONSES_OPTION,
    ROWS_OPTION,
    SOURCES_OPTION,
    THRESHOLD_OPTION,
    TOPIC_OPTION,
    WINDOW_OPTION,
    command,
    deliver,
    option,
    print_metrics,
)
from hazeline.functions.alerting import AlertRule, parse_span
from hazeline.functions.screening import Box
from hazeline.schemas import ALERTS_SCHEMA
from hazeline.sources.catalog import open_validated_table, replace_table
from hazeline.sources.files import Location
from hazeline.sources.landing import stream_responses
from hazeline.sources.tables import batch_size_option, stream_parquet
from hazeline.sources.topics import STARTS, read_topic, read_topic_batch
from hazeline.streaming import confirmation, incidents, traffic, windows
from hazeline.streaming.alerts import (
    start_drain,
    start_live,
    start_watermark_catch_up,
    start_watermarked,
)
from hazeline.streaming.dashboard import start_statistics
from hazeline.streaming.history import (
    sensor_baselines,
    start_anomaly_watch,
    start_history_feed,
    start_status_upsert,
)
from hazeline.streaming.lane import start_pipeline
from hazeline.streaming.publishing import start_publishing, start_synthetic_feed
from hazeline.streaming.replay import REPLAY_SPAN, replay
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    every,
    checkpoint_path,
)


class StreamingView(NamedTuple):
    """A pair of functions that start a streaming query and read the result it maintains."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]


SUPPRESSION_STRATEGIES = {
    "watermark": start_watermarked,
    "watermark-catch-up": start_watermark_catch_up,
    "exact": start_live,
}
STREAMING_VIEWS = {
    "categories": StreamingView(windows.start_category_counts, windows.category_counts),
    "changes": StreamingView(incidents.start_change_watch, incidents.category_changes),
    "confirmations": StreamingView(
        confirmation.start_confirmation, confirmation.verdicts
    ),
    "hotspots": StreamingView(windows.start_hotspot_watch, windows.live_hotspots),
    "noise": StreamingView(traffic.start_noise_watch, traffic.noisy_sensors),
    "sessions": StreamingView(incidents.start_sessions, incidents.sessions),
    "silences": StreamingView(incidents.start_silence_watch, incidents.silences),
    "traffic": StreamingView(traffic.start_tallying, traffic.hourly_account),
}
SUPPRESSION_OPTION = option(
    "--suppression",
    "how repeats are held back (default: exact)",
    choices=SUPPRESSION_STRATEGIES,
    default="exact",
)
SUBJECT_OPTION = option("subject", "which result", choices=STREAMING_VIEWS)


def _parse_trigger(text: str) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if text == "once" else every(parse_span(text))


RATE_OPTION = option("--rate", "readings per second (default: 50)", int, default=50)
TRIGGER_OPTION = option(
    "--trigger",
    "'once' to stop when the input is drained, or the time between batches (default: no pause)",
    _parse_trigger,
    default=ZERO_INTERVAL_TRIGGER,
)


@command(
    RESPONSES_OPTION,
    TOPIC_OPTION,
    option("outbox", "the table that records what was published"),
    SOURCES_OPTION,
    BBOX_OPTION,
    TRIGGER_OPTION,
)
def publish(
    spark: SparkSession,
    responses: str,
    topic: str,
    outbox: str,
    sources: list[str],
    box: Box | None,
    trigger: Trigger,
) -> None:
    """Stream incoming feed responses and publish one message per valid reading."""
    start_publishing(
        stream_responses(spark, responses), outbox, topic, sources, box, trigger
    ).awaitTermination()


@command(
    RESPONSES_OPTION,
    option("folder", "where the topic, the alerts and the dashboard's documents go"),
    SOURCES_OPTION,
    BBOX_OPTION,
    THRESHOLD_OPTION,
    WINDOW_OPTION,
    option(
        "--fresh",
        "begin with an empty topic and no alerts instead of resuming",
        action="store_true",
    ),
    option(
        "--once",
        "stop when all landed responses have passed through",
        action="store_true",
    ),
)
def realtime_lane(
    spark: SparkSession,
    responses: str,
    folder: str,
    sources: list[str],
    box: Box | None,
    threshold: int | None,
    window: timedelta | None,
    fresh: bool,
    once: bool,
) -> None:
    """Publish readings, raise alerts and update the dashboard statistics and alert map in a single job."""
    rule = AlertRule.from_environment(threshold=threshold, window=window)
    pipeline = start_pipeline(
        stream_responses(spark, responses), folder, rule, sources, box, fresh
    )
    try:
        (pipeline.processAllAvailable if once else pipeline.awaitTermination)()
    finally:
        pipeline.stop()


@command(TOPIC_OPTION, DESTINATION_OPTION, THRESHOLD_OPTION, DATABASE_OPTION)
def drain(
    spark: SparkSession,
    topic: str,
    destination: str,
    threshold: int | None,
    database: str | None,
) -> None:
    """Consume all available messages and write one alert per sensor and AQI value at or above the threshold."""
    rule = AlertRule.from_environment(threshold=threshold)
    start_drain(
        read_topic(spark, topic), destination, rule, database=database
    ).awaitTermination()


@command(
    TOPIC_OPTION,
    DESTINATION_OPTION,
    THRESHOLD_OPTION,
    WINDOW_OPTION,
    SUPPRESSION_OPTION,
    option(
        "--start",
        "where a first run begins (default: latest)",
        choices=STARTS,
        default="latest",
    ),
    TRIGGER_OPTION,
    DATABASE_OPTION,
)
def alerts(
    spark: SparkSession,
    topic: str,
    destination: str,
    threshold: int | None,
    window: timedelta | None,
    suppression: str,
    start: str,
    trigger: Trigger,
    database: str | None,
) -> None:
    """Stream alerts to a table, emitting at most one per sensor and unchanged AQI in each suppression window."""
    rule = AlertRule.from_environment(threshold=threshold, window=window)
    messages_df = read_topic(spark, topic, start, checkpoint_path(destination, "start"))
    SUPPRESSION_STRATEGIES[suppression](
        messages_df, destination, rule, trigger, database
    ).awaitTermination()


@command(
    TOPIC_OPTION,
    option("destination", "the alerts table to write, which must not exist yet"),
    THRESHOLD_OPTION,
    WINDOW_OPTION,
    SUPPRESSION_OPTION,
    option(
        "--span",
        "the arrivals that make one batch (default: '1 day')",
        parse_span,
        default=REPLAY_SPAN,
    ),
)
def replay_alerts(
    spark: SparkSession,
    topic: str,
    destination: str,
    threshold: int | None,
    window: timedelta | None,
    suppression: str,
    span: timedelta,
) -> None:
    """Generate alerts by replaying a topic's retained messages in arrival order, one batch per time span."""
    if Location(spark, destination).exists():
        raise FileExistsError(f"a replay starts from nothing, but {destination} exists")
    rule = AlertRule.from_environment(threshold=threshold, window=window)
    start_query = partial(
        SUPPRESSION_STRATEGIES[suppression], destination=destination, rule=rule
    )
    replay(read_topic_batch(spark, topic), "arrived_at", start_query, span)


@command(SUBJECT_OPTION, TOPIC_OPTION, DESTINATION_OPTION, TRIGGER_OPTION)
def watch(
    spark: SparkSession, subject: str, topic: str, destination: str, trigger: Trigger
) -> None:
    """Maintain a streaming view, such as hourly categories, hotspots, sessions or silences."""
    STREAMING_VIEWS[subject].start(
        read_topic(spark, topic), destination, trigger=trigger
    ).awaitTermination()


@command(
    SUBJECT_OPTION,
    option("destination", "the destination of the command 'watch'"),
    ROWS_OPTION,
    OUTPUT_OPTION,
)
def show(
    spark: SparkSession, subject: str, destination: str, rows: int, output: str | None
) -> None:
    """Show the current results of the 'watch' command, including rows that are not yet finalized."""
    deliver(STREAMING_VIEWS[subject].read(spark, destination), rows, output)


@command(
    TOPIC_OPTION,
    DESTINATION_OPTION,
    option("quarantine", "the table for unusable messages"),
    TRIGGER_OPTION,
)
def feed_history(
    spark: SparkSession, topic: str, destination: str, quarantine: str, trigger: Trigger
) -> None:
    """Stream valid, deduplicated readings from a topic to the history table."""
    start_history_feed(
        read_topic(spark, topic), destination, quarantine, trigger
    ).awaitTermination()


@command(TOPIC_OPTION, READINGS_OPTION, DESTINATION_OPTION, TRIGGER_OPTION)
def station_status(
    spark: SparkSession, topic: str, readings: str, destination: str, trigger: Trigger
) -> None:
    """Upsert each sensor's latest reading into a table seeded from historical readings."""
    history_df = open_validated_table(spark, readings, "readings")
    start_status_upsert(
        read_topic(spark, topic), destination, history_df, trigger
    ).awaitTermination()


@command(
    TOPIC_OPTION,
    READINGS_OPTION,
    option("baselines", "the table for the baselines"),
    DESTINATION_OPTION,
    TRIGGER_OPTION,
)
def anomalies(
    spark: SparkSession,
    topic: str,
    readings: str,
    baselines: str,
    destination: str,
    trigger: Trigger,
) -> None:
    """Compute each sensor's baseline from historical readings, then write the messages that exceed it."""
    replace_table(
        sensor_baselines(open_validated_table(spark, readings, "readings")), baselines
    )
    start_anomaly_watch(
        read_topic(spark, topic), destination, baselines, trigger
    ).awaitTermination()


@command(
    option("alerts", "the folder of an alerts table"),
    option("digest", "the table for the running totals"),
    option("document", "the JSON file to keep current"),
    TRIGGER_OPTION,
)
def live_stats(
    spark: SparkSession, alerts: str, digest: str, document: str, trigger: Trigger
) -> None:
    """Update the dashboard's JSON statistics file as alerts are written."""
    alerts_df = stream_parquet(spark, alerts, ALERTS_SCHEMA, **batch_size_option(spark))
    start_statistics(alerts_df, digest, document, trigger).awaitTermination()


@command(TOPIC_OPTION, DESTINATION_OPTION, THRESHOLD_OPTION)
def audit_topic(
    spark: SparkSession, topic: str, destination: str, threshold: int | None
) -> None:
    """Aggregate an idle topic into hourly counts, and fail unless they reconcile with its message count."""
    rule = AlertRule.from_environment(threshold=threshold)
    expected_count = read_topic_batch(spark, topic).count()
    print_metrics(
        traffic.audit_drain(read_topic(spark, topic), expected_count, destination, rule)
    )


@command(
    TOPIC_OPTION,
    option("checkpoint", "the folder for the feed's progress"),
    RATE_OPTION,
)
def synthetic_feed(spark: SparkSession, topic: str, checkpoint: str, rate: int) -> None:
    """Continuously publish synthetic readings to exercise the pipeline without a real feed."""
    start_synthetic_feed(spark, topic, checkpoint, rate).awaitTermination()
