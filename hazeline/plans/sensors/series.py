"""Hourly, daily and annual time series per sensor.

All series are built from hourly aggregates, so polling frequency does not bias the results. This also bounds the size
of every window partition: a sensor has at most 8,784 rows per year, regardless of its reading count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import (
    day_start,
    epoch_hour,
    epoch_hour_to_timestamp,
    utc_day,
)
from hazeline.functions.screening import BREACH_THRESHOLD, is_usable
from hazeline.sources.catalog import load, load_scale

MIN_HOURS_PER_DAY = 18
NOWCAST_HOURS = 12
NOWCAST_MIN_WEIGHT = 0.5
MAX_INTERPOLATED_HOURS = 6
ANNUAL_PERCENTILE = 98

# Prevents floating-point error from pushing a mean across a truncation boundary or threshold.
TOLERANCE = 1e-7


def hourly_means(
    readings: DataFrame, *extra_aggs: Column, keys: Sequence[str] = ("sensor_id",)
) -> DataFrame:
    """Compute the mean ``value`` of usable readings by ``keys`` and epoch ``hour``, plus any extra aggregates."""
    by_hour = readings.filter(is_usable()).groupBy(
        *keys, epoch_hour("ts").alias("hour")
    )
    return by_hour.agg(F.avg("value").alias("value"), *extra_aggs)


def hour_bitmask() -> Column:
    """Encode a reading's hour of day in a 24-bit mask, with hour 0 as the most significant bit."""
    return F.call_function(
        "shiftleft", F.lit(1), 23 - F.pmod(epoch_hour("ts"), F.lit(24)).cast("int")
    )


def sensor_hour_window() -> WindowSpec:
    """Return a window partitioned by sensor and ordered by hour."""
    return Window.partitionBy("sensor_id").orderBy("hour")


def daily_means(readings: DataFrame) -> DataFrame:
    """Count the ``hours`` with readings and average the hourly means per sensor and day."""
    by_day = hourly_means(readings).groupBy(
        "sensor_id", utc_day(epoch_hour_to_timestamp("hour")).alias("day")
    )
    return by_day.agg(
        F.count("*").cast("int").alias("hours"), F.avg("value").alias("mean_value")
    )


def grade_daily_means(readings: DataFrame, scale: AqiScale = EPA_SCALE) -> DataFrame:
    """Derive AQI and category from daily means truncated to one decimal. Both are null for days with too few hours."""
    truncated_mean = F.floor(10 * F.col("mean_value") + 10 * TOLERANCE) / 10
    return (
        daily_means(readings)
        .withColumn(
            "value", F.when(F.col("hours") >= MIN_HOURS_PER_DAY, truncated_mean)
        )
        .withColumns({"aqi": scale.index(), "category": scale.category()})
        .drop("value")
    )


def annual_statistics(readings: DataFrame) -> DataFrame:
    """Compute the mean, 98th percentile and exceedance count per sensor and year, over days with enough hours."""
    valid_days = daily_means(readings).filter(F.col("hours") >= MIN_HOURS_PER_DAY)
    percentile_rank = F.ceil(F.count("*") * ANNUAL_PERCENTILE / 100).cast("int")
    return valid_days.groupBy("sensor_id", F.year("day").alias("year")).agg(
        F.count("*").cast("int").alias("days"),
        F.avg("mean_value").alias("annual_mean"),
        F.element_at(F.sort_array(F.collect_list("mean_value")), percentile_rank).alias(
            "p98"
        ),
        F.count_if(F.col("mean_value") - BREACH_THRESHOLD > TOLERANCE)
        .cast("int")
        .alias("days_over"),
    )


def nowcast(readings: DataFrame) -> DataFrame:
    """Compute each sensor's NowCast: a 12-hour weighted mean whose weights decay faster when values vary more.

    The NowCast is null unless at least one of the two preceding hours also has readings.
    """
    # Use one lag per offset, because a collected array would be rebuilt and reduced for every row.
    ages = {
        f"age_{n}": F.col("hour") - F.lag("hour", n).over(sensor_hour_window())
        for n in range(NOWCAST_HOURS)
    }
    means = {
        f"mean_{n}": F.when(
            age < NOWCAST_HOURS, F.lag("value", n).over(sensor_hour_window())
        )
        for n, age in enumerate(ages.values())
    }
    weights = {
        f"fade_{n}": F.when(F.isnotnull(f"mean_{n}"), F.pow("weight", f"age_{n}"))
        for n in range(NOWCAST_HOURS)
    }
    min_max_ratio = F.coalesce(
        F.try_divide(F.least(*means), F.greatest(*means)), F.lit(1.0)
    )
    weighted_terms = (
        F.col(weight) * F.col(mean) for weight, mean in zip(weights, means)
    )
    weighted_mean = sum(map(F.zeroifnull, weighted_terms)) / sum(
        map(F.zeroifnull, weights)
    )
    return (
        hourly_means(readings)
        .withColumns({**ages, **means})
        .withColumn("weight", F.greatest(min_max_ratio, F.lit(NOWCAST_MIN_WEIGHT)))
        .withColumns(weights)
        .select(
            "sensor_id",
            epoch_hour_to_timestamp("hour").alias("hour"),
            F.col("value").alias("hourly_value"),
            sum(F.isnotnull(mean).cast("int") for mean in means).alias("hours_used"),
            "weight",
            F.when(F.col("age_1") <= 2, weighted_mean).alias("nowcast"),
        )
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Return hourly means, linearly interpolating gaps of up to ``max_gap_hours``."""
    hourly = hourly_means(readings, F.count("*").alias("readings")).withColumns(
        {
            "stride": F.lead("hour").over(sensor_hour_window()) - F.col("hour"),
            "rise": F.lead("value").over(sensor_hour_window()) - F.col("value"),
        }
    )
    gap_hours = F.col("stride") - 1
    offset = F.col("step")
    is_filled = F.col("step") > 0
    offsets = F.sequence(
        F.lit(0), F.when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
    )
    return hourly.withColumn("step", F.explode(offsets)).select(
        "sensor_id",
        epoch_hour_to_timestamp(F.col("hour") + offset).alias("hour"),
        (
            F.col("value")
            + F.when(is_filled, F.col("rise") * offset / F.col("stride")).otherwise(0.0)
        ).alias("value"),
        F.when(is_filled, 0).otherwise(F.col("readings")).alias("readings"),
        is_filled.alias("filled"),
    )


def completeness(readings: DataFrame) -> DataFrame:
    """Compute the fraction of hours reported and the longest gap for each month from a sensor's first to its last."""
    by_day = readings.filter(is_usable()).groupBy(
        "sensor_id", utc_day("ts").alias("date")
    )
    hours_in_month = F.day(F.last_day("day")) * 24
    # Encode each day of the month as a bit string: 1 for a reported hour, 0 for a missing one.
    daily_bit_strings = F.transform(
        F.sequence(F.lit(1), F.day(F.last_day("day"))),
        lambda day: F.lpad(
            F.bin(F.coalesce(F.try_element_at("by_date", day), F.lit(0))), 24, "0"
        ),
    )
    monthly = (
        by_day.agg(F.bit_or(hour_bitmask()).alias("hours"))
        .repartition("sensor_id")
        .groupBy("sensor_id", F.trunc("date", "month").alias("day"))
        .agg(
            F.sum(F.bit_count("hours")).alias("reported"),
            F.map_from_entries(F.collect_list(F.struct(F.day("date"), "hours"))).alias(
                "by_date"
            ),
        )
        .withColumn(
            "longest",
            F.length(F.array_max(F.split(F.array_join(daily_bit_strings, ""), "1+"))),
        )
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("sensor_id").orderBy("day")),
        )
    )
    empty_months = F.coalesce(
        F.months_between("next_day", "day").cast("int") - 1, F.lit(0)
    )
    is_empty = F.col("step") > 0
    hours_reported = F.when(is_empty, 0).otherwise(F.col("reported"))
    return (
        monthly.withColumn("step", F.explode(F.sequence(F.lit(0), empty_months)))
        .withColumn("day", F.add_months("day", "step"))
        .select(
            "sensor_id",
            day_start("day").alias("month"),
            hours_reported.cast("int").alias("hours_reported"),
            (hours_reported / hours_in_month).alias("completeness"),
            F.when(is_empty, hours_in_month)
            .otherwise(F.col("longest"))
            .cast("int")
            .alias("longest_gap_hours"),
        )
    )


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily mean, with AQI and category for days with at least 18 reported hours.

    The official AQI is defined on daily means; alerts apply it to individual readings only to reduce latency.
    """
    return grade_daily_means(
        load(spark, data_dir, "readings"), load_scale(spark, data_dir)
    )


def annual_sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and 98th percentile of daily means, and days above the alert threshold, per sensor and year.

    Air quality standards are defined in terms of these metrics.
    """
    return annual_statistics(load(spark, data_dir, "readings"))


def nowcast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly mean and NowCast, a weighted mean of the last 12 hours.

    NowCast is less noisy than the hourly mean and more responsive than the daily mean, which suits a public display.
    """
    return nowcast(load(spark, data_dir, "readings"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly series per sensor, with gaps of up to six hours interpolated and flagged as ``filled``.

    Charts and models need regular intervals, but longer gaps are left unfilled to avoid fabricating data.
    """
    return interpolate_gaps(load(spark, data_dir, "readings"))


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of hours reported and the longest gap for each month of a sensor's lifetime.

    This identifies monthly means based on only a few hours, which the trends alone do not reveal.
    """
    return completeness(load(spark, data_dir, "readings"))
