"""First stage of the streaming pipeline: publish landed feed responses or synthetic readings to the topic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.screening import US_BBOX, Box
from hazeline.operators.evaluation import with_pushdown_barrier
from hazeline.operators.numbering import (
    IDS_PER_PARTITION,
    get_max_id,
    with_increasing_ids,
)
from hazeline.operators.skew import lookup_join
from hazeline.sources.catalog import table_path
from hazeline.sources.feeds import (
    ALL_SOURCES,
    extract_valid_readings,
    filter_known_sources,
    parse_bodies,
)
from hazeline.sources.files import Location
from hazeline.sources.landing import stream_responses
from hazeline.sources.messages import encode_messages, encode_reading
from hazeline.sources.synthetic import synthetic_stream
from hazeline.sources.tables import AppendTable
from hazeline.sources.topics import publish, read_topic_batch
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    checkpoint_path,
    start_foreach_batch,
)
from hazeline.workspace import run_folder

LANDING_ORDER = ["fetched_at", "response_id"]

# Lineage columns stored with each message in a file-based topic.
ORIGIN_SCHEMA = {"response_id": "bigint", "record_no": "int"}

_MIN_RESPONSES_PER_TASK = 50


def outbox_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of published response IDs, each with an upper bound on its batch's message offsets."""
    return AppendTable(spark, path, {"response_id": "bigint", "msg_offset": "bigint"})


def start_publishing(
    responses: DataFrame,
    outbox_path: str,
    topic: str,
    sources: Iterable[str] = ALL_SOURCES,
    box: Box | None = None,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Publish one message per valid reading in a stream of responses, assigning offsets in fetch order.

    Responses are deduplicated before parsing, and their messages are written directly to the topic. Their IDs are then
    recorded in the outbox, so redelivered responses are detected without unbounded state in executor memory.
    """
    table = outbox_table(responses.sparkSession, outbox_path)
    last_offset = get_max_id(table.read(), "msg_offset")
    parallelism = responses.sparkSession.sparkContext.defaultParallelism

    def process_batch(batch: MicroBatch) -> None:
        nonlocal last_offset
        if table.has_batch(batch.name):
            return
        unpublished = batch.rows
        if last_offset:
            min_id, max_id = unpublished.agg(
                F.min("response_id"), F.max("response_id")
            ).first()
            published_ids = (
                table.read()
                .filter(F.col("response_id").between(min_id, max_id))
                .select("response_id")
            )
            unpublished = lookup_join(
                unpublished,
                published_ids,
                ["response_id"],
                ["response_id"],
                "left_anti",
            )
        num_partitions = min(parallelism, 1 + batch.size // _MIN_RESPONSES_PER_TASK)
        deduplicated = unpublished.repartitionByRange(
            num_partitions, *LANDING_ORDER
        ).dropDuplicates(LANDING_ORDER)
        readings = extract_valid_readings(
            parse_bodies(deduplicated.sortWithinPartitions(*LANDING_ORDER)), box
        )
        messages = readings.select(encode_reading().alias("payload"), *ORIGIN_SCHEMA)
        publish(
            with_increasing_ids(messages, "msg_offset", last_offset), topic, batch.name
        )
        last_offset += num_partitions * IDS_PER_PARTITION
        table.append(
            batch.rows.select("response_id", F.lit(last_offset).alias("msg_offset")),
            batch.name,
        )

    ok_responses = responses.filter(
        F.col("source").isin(filter_known_sources(sources)) & (F.col("outcome") == "ok")
    )
    return start_foreach_batch(
        ok_responses, checkpoint_path(outbox_path, "publishing"), process_batch, trigger
    )


def start_synthetic_feed(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    rows_per_second: int,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Publish synthetic readings at a fixed rate, to exercise the pipeline without a real feed."""
    messages = encode_messages(synthetic_stream(spark, rows_per_second))
    return start_foreach_batch(
        messages,
        checkpoint,
        lambda batch: publish(batch.rows, topic, batch.name),
        trigger,
    )


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid reading in the contiguous US as its response lands, and return the messages.

    This is the first stage of the streaming pipeline. Restarts and redelivered responses produce no duplicate messages.
    """
    run_dir = run_folder(spark, "publishing")
    outbox_path = f"{run_dir}/outbox"
    topic = f"{run_dir}/topic"
    Location(spark, topic).make_folder()
    responses = stream_responses(spark, table_path(data_dir, "feed_responses"))
    start_publishing(
        responses, outbox_path, topic, box=US_BBOX, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    reading = F.from_json(
        "payload", "source string, sensor_id string, value double, ts decimal(20,6)"
    )
    published = with_pushdown_barrier(
        read_topic_batch(spark, topic, ORIGIN_SCHEMA), reading=reading
    ).select(*ORIGIN_SCHEMA, "reading.*", "payload")
    return published.withColumn("ts", F.timestamp_seconds("ts"))
