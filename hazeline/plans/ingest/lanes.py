"""End-to-end pipelines from the landed responses to the serving tables."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.alerting import AlertRule
from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.functions.screening import US_BBOX, Box
from hazeline.operators.numbering import get_max_id, with_increasing_ids
from hazeline.operators.selection import last_per_key
from hazeline.plans.history.trends import trends
from hazeline.plans.ingest.feeds import ingest_responses
from hazeline.plans.ingest.loading import open_readings_table
from hazeline.sources.catalog import load, load_scale, open_table, replace_table
from hazeline.sources.feeds import (
    ALL_SOURCES,
    deduplicate_responses,
    extract_valid_readings,
    parse_bodies,
)
from hazeline.sources.messages import encode_messages
from hazeline.sources.tables import SnapshotTable
from hazeline.sources.topics import publish, read_topic
from hazeline.streaming.alerts import start_drain, read_alerts
from hazeline.workspace import run_folder

MAP_SOURCES = ("openaq", "airnow")


def run_batch_lane(
    responses: DataFrame,
    stored: DataFrame,
    readings_destination: str,
    trends_destination: str,
    sources: Iterable[str] = ALL_SOURCES,
) -> int:
    """Ingest new responses, rebuild the trends, and return the number of trend rows.

    The working history is the union of ``stored``, which is not modified, and the table at ``readings_destination``,
    which receives the new rows with ids unique across both. A failed load raises before the trends are modified.
    """
    ingest_responses(
        responses, readings_destination, sources, ids_after=get_max_id(stored, "id")
    )
    ingested = (
        open_readings_table(responses.sparkSession, readings_destination)
        .read()
        .withColumn("is_new", F.lit(True))
    )
    history = stored.unionByName(ingested, allowMissingColumns=True)
    return replace_table(
        trends(history, F.count("is_new").alias("new_readings")), trends_destination
    )


def rebuild_map(
    responses: DataFrame,
    output_dir: str,
    sources: Iterable[str] = MAP_SOURCES,
    box: Box = US_BBOX,
    scale: AqiScale = EPA_SCALE,
) -> DataFrame:
    """Rebuild the ``readings`` and ``stations`` tables under ``output_dir`` from scratch, and return the stations.

    The readings are also streamed through a new topic into a new alerts table; both paths are recorded in the ``notes``
    metadata of ``stations``. Each station gets the AQI and category of its latest reading, and its alert count.
    """
    spark = responses.sparkSession
    valid_readings = extract_valid_readings(
        parse_bodies(deduplicate_responses(responses, sources)), box
    )
    readings_table = SnapshotTable(spark, f"{output_dir}/readings")
    readings_table.replace(
        with_increasing_ids(valid_readings, "id").select("id", *valid_readings.columns)
    )
    readings = readings_table.read()

    run_id = uuid.uuid4().hex
    topic = f"{output_dir}/topic-{run_id}"
    alerts_path = f"{output_dir}/alerts-{run_id}"
    publish(encode_messages(readings), topic, run_id)
    start_drain(
        read_topic(spark, topic), alerts_path, AlertRule(scale=scale)
    ).awaitTermination()

    output_columns = ["sensor_id", "source", "value", "lat", "lon", "ts"]
    tiebreakers = ["response_id", "record_no"]
    latest = last_per_key(
        readings.select(*output_columns, *tiebreakers),
        ["sensor_id"],
        ["ts", *tiebreakers],
    )
    alert_counts = (
        read_alerts(spark, alerts_path)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("alerts"))
    )
    graded = latest.select(
        *output_columns, scale.index().alias("aqi"), scale.category().alias("category")
    )
    stations_table = SnapshotTable(spark, f"{output_dir}/stations")
    stations_table.replace(
        graded.join(alert_counts, "sensor_id", "left").fillna(0, ["alerts"]),
        topic=topic,
        alerts=alerts_path,
    )
    return stations_table.read()


def hourly_batch_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed readings to a working history, then rebuild and return its trends.

    This is the job to schedule. It can be rerun after a failure or a pause without loading duplicates.
    """
    output_dir = run_folder(spark, "batch-lane")
    responses = load(spark, data_dir, "feed_responses")
    stored = load(spark, data_dir, "readings")
    run_batch_lane(responses, stored, f"{output_dir}/appended", f"{output_dir}/trends")
    return open_table(spark, f"{output_dir}/trends")


def us_map_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload contiguous US readings from two feeds, run alerting, and return each station's AQI and alert count.

    Each run starts from empty tables and an empty topic, so it also checks the batch and streaming paths end to end.
    """
    responses = load(spark, data_dir, "feed_responses")
    return rebuild_map(
        responses, run_folder(spark, "map"), scale=load_scale(spark, data_dir)
    )
