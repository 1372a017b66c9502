"""Location history and latest status of stations, each identified by source and sensor id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.clock import MICROS_PER_HOUR, micros_between
from hazeline.functions.screening import has_valid_coordinates, is_pm25
from hazeline.operators.running import with_preceding_aggregates, total
from hazeline.operators.runs import find_maximal_runs
from hazeline.operators.selection import last_per_key
from hazeline.operators.skew import find_hot_keys
from hazeline.schemas import STATION_KEY
from hazeline.sources.catalog import load, load_scale, open_table, replace_table
from hazeline.workspace import materialize, run_folder

STALE_AFTER = MICROS_PER_HOUR


def filter_identified_readings(readings_df: DataFrame) -> DataFrame:
    """Return the readings with a non-null station key and timestamp."""
    return readings_df.dropna(subset=[*STATION_KEY, "ts"])


def get_latest_positions(readings_df: DataFrame) -> DataFrame:
    """Return each station's latest valid coordinates."""
    positions_df = (
        filter_identified_readings(readings_df)
        .filter(has_valid_coordinates())
        .select(*STATION_KEY, "lat", "lon", "ts", "id")
    )
    return last_per_key(positions_df, STATION_KEY).drop("ts", "id")


def get_latest_status(readings_df: DataFrame, scale: AqiScale = EPA_SCALE) -> DataFrame:
    """Return each station's latest PM2.5 reading, valid or not.

    A reading is flagged ``stale`` if it is more than an hour older than the latest one across all stations.
    """
    pm25_df = (
        filter_identified_readings(readings_df)
        .filter(is_pm25())
        .select(*STATION_KEY, "id", "ts", "value", "lat", "lon")
    )
    latest_df = materialize(last_per_key(pm25_df, STATION_KEY))
    max_ts = latest_df.agg(F.max("ts")).scalar()
    return latest_df.withColumns(
        {
            "category": scale.category(),
            "stale": micros_between("ts", max_ts) > STALE_AFTER,
        }
    )


def build_location_history(readings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station locations.

    Each run of consecutive readings at one position becomes a version, valid until the next one begins.
    """
    location_runs_df = materialize(
        find_maximal_runs(
            filter_identified_readings(readings_df).filter(has_valid_coordinates()),
            STATION_KEY,
            ["lat", "lon"],
        )
    )
    hot_keys = find_hot_keys(location_runs_df, STATION_KEY)
    numbered_df = with_preceding_aggregates(
        location_runs_df,
        STATION_KEY,
        ["started_at", "first_id"],
        {"earlier": total(F.lit(1))},
        hot_keys,
    )
    return numbered_df.select(
        *STATION_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "lat",
        "lon",
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        "readings",
    )


def station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest PM2.5 reading with its AQI category and a staleness flag.

    An invalid latest value is returned without a category rather than replaced by an older one, so that faulty
    stations stand out.
    """
    return get_latest_status(
        load(spark, data_dir, "readings"), load_scale(spark, data_dir)
    )


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each station's locations with their validity intervals.

    Sensors can be relocated, and each reading must be attributed to its sensor's location at the time.
    """
    destination = run_folder(spark, "register")
    replace_table(
        build_location_history(load(spark, data_dir, "readings")), destination
    )
    return open_table(spark, destination)
