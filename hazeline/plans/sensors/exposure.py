"""Duration and severity of pollution exposure at each sensor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_start,
    floor_div,
    micros_between,
    utc_day,
    utc_month,
)
from hazeline.functions.screening import is_breach, is_usable
from hazeline.operators.running import (
    peak,
    with_preceding_aggregates,
    total,
    with_rolling_aggregates,
)
from hazeline.operators.runs import find_maximal_runs
from hazeline.operators.selection import top_k_per_key
from hazeline.operators.skew import find_hot_keys
from hazeline.plans.sensors.series import hour_bitmask
from hazeline.sources.catalog import load, load_scale

EPISODE_MAX_GAP = 2 * MICROS_PER_HOUR
LEAD_UP_WINDOW = 6 * MICROS_PER_HOUR
WORST_SENSORS_LIMIT = 10

# Decimal running sums can be subtracted without the rounding error that doubles accumulate over a long history.
VALUE_DECIMAL_TYPE = "decimal(18,14)"


def with_rolling_day_stats(readings: DataFrame) -> DataFrame:
    """Return each usable reading with its sensor's count, mean and maximum over the trailing 24 hours."""
    timeline = _reading_timeline(readings)
    aggregates = {
        "count": total(F.lit(1)),
        "sum": total(F.col("value")),
        "max": peak(F.col("value")),
    }
    return with_rolling_aggregates(
        timeline, find_hot_keys(timeline, ["sensor_id"]), MICROS_PER_DAY, aggregates
    ).select(
        "id",
        "sensor_id",
        F.timestamp_micros("at").alias("ts"),
        F.col("count").alias("readings_24h"),
        (F.col("sum") / F.col("count")).alias("avg_24h"),
        F.col("max").alias("max_24h"),
    )


def _reading_timeline(readings: DataFrame) -> DataFrame:
    """Select the usable readings, with their timestamps in epoch microseconds as ``at``."""
    return readings.filter(is_usable()).select(
        "sensor_id", F.unix_micros("ts").alias("at"), "id", "value"
    )


def with_lead_up_stats(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each alert with its sensor's latest prior reading (of any age) and preceding six-hour count and mean.

    To avoid a range join, each alert adds two marker rows to its sensor's timeline: one at the alert time and one six
    hours earlier. Subtracting the running totals at the markers gives the aggregates for that window.
    """
    markers = alerts.withColumn("is_end", F.explode(F.lit([False, True]))).select(
        "sensor_id",
        (
            F.unix_micros("ts") - F.when(F.col("is_end"), 0).otherwise(LEAD_UP_WINDOW)
        ).alias("at"),
        F.col("id").alias("alert_id"),
        "is_end",
    )
    timeline = _reading_timeline(readings).unionByName(
        markers, allowMissingColumns=True
    )
    aggregates = {
        "count": total(F.isnotnull("id").cast("int")),
        "sum": total(F.col("value").cast(VALUE_DECIMAL_TYPE)),
        "last": peak(F.when(F.isnotnull("id"), F.struct("at", "id", "value"))),
    }
    # Nulls sort first, so a marker precedes readings with the same timestamp, or all readings if its timestamp is null.
    cumulative = with_preceding_aggregates(
        timeline,
        ["sensor_id"],
        ["at", "id", "alert_id"],
        aggregates,
        find_hot_keys(timeline, ["sensor_id"]),
    )

    def window_total(name: str) -> Column:
        return F.sum(F.when(F.col("is_end"), F.col(name)).otherwise(-F.col(name)))

    last_reading = F.max("last")
    return (
        cumulative.filter(F.isnotnull("alert_id"))
        .groupBy("alert_id")
        .agg(
            last_reading["id"].alias("last_id"),
            F.timestamp_micros(last_reading["at"]).alias("last_ts"),
            last_reading["value"].alias("last_value"),
            F.coalesce(window_total("count"), F.lit(0)).alias("readings_6h"),
            F.try_divide(
                window_total("sum").cast("double"), window_total("count")
            ).alias("avg_6h"),
        )
    )


def find_breach_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive breaches per sensor. ``ending`` is 'cleared', 'gap' (missing data) or 'open'."""
    flagged = readings.filter(is_usable()).withColumn("breached", is_breach())
    earliest_peak = F.struct("value", (-F.unix_micros("ts")).alias("earliness"))
    runs = find_maximal_runs(
        flagged,
        ["sensor_id"],
        ["breached"],
        EPISODE_MAX_GAP,
        earliest_peak,
        keep=F.col("breached"),
    )
    gap = micros_between("ended_at", "next_at")
    return runs.select(
        "first_id",
        "sensor_id",
        "started_at",
        "ended_at",
        "readings",
        F.col("highest.value").alias("peak_value"),
        F.timestamp_micros(-F.col("highest.earliness")).alias("peak_at"),
        F.when(gap.isNull(), "open")
        .when(gap <= EPISODE_MAX_GAP, "cleared")
        .otherwise("gap")
        .alias("ending"),
    )


def compute_category_durations(
    readings: DataFrame, scale: AqiScale = EPA_SCALE
) -> DataFrame:
    """Compute the seconds per sensor, month and AQI category, forward-filling each reading for up to an hour."""
    event_time = F.col("at")
    timeline = _reading_timeline(readings).withColumns(
        {"backwards": -event_time, "id": F.bitwise_not("id")}
    )
    # In reverse chronological order, the preceding row is the next reading, so this acts like lead().
    aggregates = {"met": peak(F.col("backwards"))}
    with_next_time = with_preceding_aggregates(
        timeline,
        ["sensor_id"],
        ["backwards", "id"],
        aggregates,
        find_hot_keys(timeline, ["sensor_id"]),
    )
    intervals = with_next_time.withColumn(
        "until", F.least(-F.col("met"), event_time + MICROS_PER_HOUR)
    )

    def make_segment(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), (end - start).alias("length"))

    # Month boundaries fall at midnight, so intervals only need to be split there.
    split_at = F.least(
        "until", (floor_div(event_time, MICROS_PER_DAY) + 1) * MICROS_PER_DAY
    )
    segments = F.array(
        make_segment(event_time, split_at), make_segment(split_at, F.col("until"))
    )
    return (
        intervals.select(
            "sensor_id", scale.category().alias("category"), F.inline(segments)
        )
        .filter(F.col("length") > 0)
        .groupBy(
            "sensor_id",
            utc_month(F.timestamp_micros("start")).alias("month"),
            "category",
        )
        .agg((F.sum("length") / MICROS_PER_SECOND).alias("seconds"))
        .withColumn(
            "share",
            F.col("seconds")
            / F.sum("seconds").over(Window.partitionBy("sensor_id", "month")),
        )
    )


def rank_worst_sensors(
    readings: DataFrame, limit: int = WORST_SENSORS_LIMIT
) -> DataFrame:
    """Return the sensors with the most breach hours per month and source, breaking ties by highest peak value."""
    daily = (
        readings.filter(is_usable() & F.isnotnull("source"))
        .groupBy(utc_day("ts").alias("day"), "source", "sensor_id")
        .agg(
            F.bit_or(hour_bitmask()).alias("hours"),
            F.bit_or(F.when(is_breach(), hour_bitmask())).alias("breach_hours"),
            F.max("value").alias("peak"),
        )
    )
    monthly = daily.groupBy(
        day_start(F.trunc("day", "month")).alias("month"), "source", "sensor_id"
    ).agg(
        *(
            F.sum(F.bit_count(name)).cast("int").alias(name)
            for name in ("hours", "breach_hours")
        ),
        F.max("peak").alias("max_value"),
    )
    order_by = [F.desc("breach_hours"), F.desc("max_value"), "sensor_id"]
    ranked = top_k_per_key(
        monthly.filter(F.col("breach_hours") > 0),
        ["month", "source"],
        order_by,
        limit,
        "rank",
    )
    return ranked.select(
        "month", "source", "rank", "sensor_id", "hours", "breach_hours", "max_value"
    )


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable reading with its sensor's rolling 24-hour count, mean and maximum.

    A high reading indicates a spike if the mean is low, and sustained pollution if the mean is also high.
    """
    return with_rolling_day_stats(load(spark, data_dir, "readings"))


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its sensor's latest prior reading and the mean of the preceding six hours.

    This shows the alert's recipient whether air quality worsened gradually or the value spiked suddenly.
    """
    return with_lead_up_stats(
        load(spark, data_dir, "alerts"), load(spark, data_dir, "readings")
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's continuous episodes above the alert threshold, with their time range, peak and end reason.

    Unlike a cleared episode, one that ends in a data gap may have continued unobserved.
    """
    return find_breach_episodes(load(spark, data_dir, "readings"))


def time_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds and fraction of observed time spent in each AQI category, per sensor and month.

    Results are time-weighted because counting readings would overweight periods of frequent polling.
    """
    return compute_category_durations(
        load(spark, data_dir, "readings"), load_scale(spark, data_dir)
    )


def worst_sensors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most breach hours for each source and month.

    Counting hours rather than readings keeps sensors comparable regardless of reporting frequency.
    """
    return rank_worst_sensors(load(spark, data_dir, "readings"))
