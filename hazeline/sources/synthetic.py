"""Synthetic readings for load tests and for keeping the pipelines running during a feed outage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import MICROS_PER_SECOND
from hazeline.functions.screening import PLACEHOLDER_SOURCE, PM25, UNIT, Box

# The synthetic network: sensors s1 to s20, their value range in ug/m3 and their bounding box.
NUM_SENSORS = 20
LOWEST, HIGHEST = 5.0, 300.0
BOUNDING_BOX = Box(-75.0, 40.0, -74.0, 41.0)

_HASH_BUCKETS = 2**53


def generate_reading_fields(row_key: Column, ts: Column) -> dict[str, Column]:
    """Generate uniformly distributed reading fields by hashing ``row_key``, so task retries are deterministic."""

    def sample_uniform(field: str, low: float, high: float) -> Column:
        return low + (high - low) * (
            F.pmod(F.xxhash64(row_key, F.lit(field)), F.lit(_HASH_BUCKETS))
            / _HASH_BUCKETS
        )

    return {
        "source": F.lit(PLACEHOLDER_SOURCE),
        "sensor_id": F.concat(
            F.lit("s"),
            F.floor(sample_uniform("sensor_id", 1, NUM_SENSORS + 1)).cast("string"),
        ),
        "pollutant": F.lit(PM25),
        "value": F.round(sample_uniform("value", LOWEST, HIGHEST), 1),
        "unit": F.lit(UNIT),
        "lat": sample_uniform("lat", BOUNDING_BOX.min_lat, BOUNDING_BOX.max_lat),
        "lon": sample_uniform("lon", BOUNDING_BOX.min_lon, BOUNDING_BOX.max_lon),
        "ts": ts,
    }


def synthetic_readings(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate ``num_rows`` synthetic readings with the current timestamp."""
    return spark.range(num_rows).withColumns(
        generate_reading_fields(F.struct("id", F.lit(seed)), F.current_timestamp())
    )


def synthetic_stream(
    spark: SparkSession, rows_per_second: int, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of synthetic readings: one poll per second, timestamped at its scheduled time."""
    rate_df = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .load()
        .toDF("tick", "id")
    )
    # The rate source emits a poll's rows together but spreads their timestamps over the preceding second.
    micros_until_poll = F.floor(
        (rows_per_second - F.col("id") % rows_per_second)
        * MICROS_PER_SECOND
        / rows_per_second
    )
    polled_at = F.timestamp_micros(F.unix_micros("tick") + micros_until_poll)
    return rate_df.withColumns(
        generate_reading_fields(F.struct("id", F.lit(seed)), polled_at)
    ).drop("tick")
