"""UTC date and time helpers that use epoch arithmetic, so results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
UNDATED_PARTITION = "undated"

# Epoch seconds of 0001-01-01 and 10000-01-01.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


MICROS_PER_SECOND = to_micros(timedelta(seconds=1))
MICROS_PER_MINUTE = to_micros(timedelta(minutes=1))
MICROS_PER_HOUR = to_micros(timedelta(hours=1))
MICROS_PER_DAY = to_micros(timedelta(days=1))


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down for negative dividends too."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return F.floor(F.unix_seconds(ts) / 3600)


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Convert a timezone-aware datetime to whole hours since the epoch."""
    return int(dt.timestamp() // 3600)


def epoch_hour_to_timestamp(hour: Column | str) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds((F.col(hour) if isinstance(hour, str) else hour) * 3600)


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return epoch_hour_to_timestamp(epoch_hour(ts))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def utc_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return day_start(F.trunc(utc_day(ts), "month"))


def month_index(ts: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day)


def day_partition_value(ts: Column | str) -> Column:
    """Return a timestamp's daily partition value, such as 2025-03-09."""
    return F.coalesce(utc_day(ts).cast("string"), F.lit(UNDATED_PARTITION))


def month_partition_value(ts: Column | str) -> Column:
    """Return a timestamp's monthly partition value, such as 2025-03."""
    day = utc_day(ts).cast("string")
    return F.coalesce(F.left(day, F.length(day) - 3), F.lit(UNDATED_PARTITION))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_epoch_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to epoch seconds as an exact decimal, which avoids scientific notation when printed."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / MICROS_PER_SECOND).cast(
        "decimal(20,6)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond; null outside the years 1 to 9999."""
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + F.floor(
        (seconds - whole_seconds) * MICROS_PER_SECOND + 0.5
    )
    return F.when(
        (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND), F.timestamp_micros(micros)
    )


def to_iso_string(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with microseconds. ``date_format`` would use the session time zone."""
    json_array = F.to_json(
        F.array(ts), {"timeZone": "UTC", "timestampFormat": ISO_FORMAT}
    )
    return F.get(F.from_json(json_array, "array<string>"), 0)
