"""Validate live breaches from low-cost sensors against the trusted monitors in the same grid cell.

A stream-stream join would pair every breach with every monitor message in its cell. Instead, both are unioned into one
timeline per cell, so a hot cell costs no more per message than any other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.clock import MICROS_PER_MINUTE
from hazeline.functions.screening import (
    LOW_COST_SOURCE,
    TRUSTED_SOURCE,
    is_breach,
    has_valid_coordinates,
)
from hazeline.functions.sphere import CELL_COLUMNS, CELLS_PER_DEGREE, to_grid_cell
from hazeline.operators.presence import count_present, build_presence
from hazeline.operators.running import peak, with_rolling_aggregates
from hazeline.operators.skew import HotKeys, find_hot_keys, salted_join
from hazeline.streaming.arrivals import horizon, timely_messages
from hazeline.streaming.replay import replay_topic
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    BatchStateStore,
    Trigger,
    start_foreach_batch,
)

MATCH_WINDOW = 30 * MICROS_PER_MINUTE
VERDICT_SCHEMA = {
    "msg_offset": "bigint",
    "sensor_id": "string",
    "value": "double",
    "monitors": "bigint",
    "monitor_max": "double",
    "verdict": "string",
}
MATCH_FIELDS_SCHEMA = {
    "cell_x": "int",
    "cell_y": "int",
    "at": "bigint",
    "trusted": "boolean",
}
_REPORT_COLUMNS = ["msg_offset", "sensor_id", "value", *MATCH_FIELDS_SCHEMA]


def confirmation_state(spark: SparkSession, destination: str) -> BatchStateStore:
    """Return the store of final verdicts and open state: provisional verdicts and the monitor messages they may need."""
    return BatchStateStore(
        spark, destination, "confirmation", VERDICT_SCHEMA, MATCH_FIELDS_SCHEMA
    )


def classify_breaches(
    breaches: DataFrame, monitor_readings: DataFrame, hot_cells: HotKeys
) -> DataFrame:
    """Add to each breach the count and maximum value of its cell's monitors within ``MATCH_WINDOW``, and a verdict."""
    join_keys = [*CELL_COLUMNS, "at"]
    presence = build_presence(
        monitor_readings, [*CELL_COLUMNS, "sensor_id"], MATCH_WINDOW
    )
    monitor_counts = count_present(
        breaches.select(*join_keys).distinct(),
        presence,
        CELL_COLUMNS,
        MATCH_WINDOW,
        "monitors",
        bool(hot_cells),
    )
    # Shifting monitor readings back by MATCH_WINDOW turns the window centered on a breach into a trailing window.
    timeline = (
        monitor_readings.select(
            *CELL_COLUMNS, (F.col("at") - MATCH_WINDOW).alias("at"), "value"
        )
        .unionByName(breaches.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("value").alias("monitor_max"))
    )
    rolling_max = with_rolling_aggregates(
        timeline,
        hot_cells,
        2 * MATCH_WINDOW,
        {"monitor_max": peak(F.col("monitor_max"))},
        include_start=True,
    )
    hot_keys = find_hot_keys(breaches, join_keys) if hot_cells else HotKeys(join_keys)
    enriched = salted_join(
        breaches,
        monitor_counts.join(rolling_max, join_keys),
        join_keys,
        ["msg_offset"],
        hot=hot_keys,
    )
    monitor_verdict = F.when(is_breach("monitor_max"), "confirmed").otherwise(
        "disputed"
    )
    return enriched.withColumn(
        "verdict",
        F.when(F.isnull("monitor_max"), "unchecked").otherwise(monitor_verdict),
    )


def start_confirmation(
    messages: DataFrame, destination: str, trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Classify each breach on arrival, and again in every batch until no more matching monitor readings can arrive."""
    state = confirmation_state(messages.sparkSession, destination)
    is_trusted = F.col("trusted")

    def process_batch(batch: MicroBatch) -> None:
        if not state.has_batch(batch.name):
            provisional_cutoff = horizon(batch) - MATCH_WINDOW
            readings = batch.rows.select(*_REPORT_COLUMNS).unionByName(
                state.open.read().select(*_REPORT_COLUMNS)
            )
            classified = classify_breaches(
                readings.filter(~is_trusted),
                readings.filter(is_trusted),
                find_hot_keys(readings, CELL_COLUMNS),
            )
            retained_readings = readings.filter(
                is_trusted & (F.col("at") >= provisional_cutoff - MATCH_WINDOW)
            )
            output_df = classified.unionByName(
                retained_readings, allowMissingColumns=True
            )
            state.store(
                output_df, is_trusted | (F.col("at") >= provisional_cutoff), batch
            )

    source = F.col("source")
    match_columns = {
        **to_grid_cell(CELLS_PER_DEGREE),
        "at": F.unix_micros("ts"),
        "trusted": source == TRUSTED_SOURCE,
    }
    geolocated = (
        timely_messages(messages)
        .filter(has_valid_coordinates())
        .withColumns(match_columns)
    )
    candidates = geolocated.filter(
        is_trusted | ((source == LOW_COST_SOURCE) & is_breach())
    )
    return start_foreach_batch(
        candidates.select(*_REPORT_COLUMNS, "arrived_at"),
        state.checkpoint,
        process_batch,
        trigger,
    )


def verdicts(spark: SparkSession, destination: str) -> DataFrame:
    """Return the verdict for every breach so far, including provisional ones."""
    state = confirmation_state(spark, destination)
    return state.settled.read().unionByName(
        state.open.read().filter(~F.col("trusted")).select(*VERDICT_SCHEMA)
    )


def stream_cross_source_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each live low-cost sensor breach as confirmed, disputed or unchecked by the monitors in its grid cell.

    Low-cost sensors read high, so their breaches need independent confirmation.
    """
    return verdicts(spark, replay_topic(spark, data_dir, start_confirmation))
