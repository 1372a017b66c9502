"""Topics of sensor reading messages, each read as rows of ``msg_offset``, ``arrived_at`` and ``payload``.

* ``kafka://<servers>/<topic>`` is a Kafka topic. It needs Spark's Kafka connector on the classpath.
* A path that ends in ``.parquet`` is a retained topic: a read-only table with those three columns.
* Any other path is a folder of JSON Lines files with those three fields.

A backlog in Kafka or in a folder is processed oldest first, in batches sized to the cluster. A retained topic's files
are unordered, so a stream reads it in one batch; ``streaming.replay`` delivers it in arrival order.
"""

import json

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hazeline.functions.clock import ISO_FORMAT
from hazeline.schemas import READING_MESSAGES_SCHEMA, Schema, to_ddl
from hazeline.sources.catalog import is_table
from hazeline.sources.files import Location
from hazeline.sources.tables import AppendTable, batch_size_option

KAFKA_SCHEME = "kafka://"
STARTS = ("earliest", "latest")

# Kafka offsets are per partition. Interleaving this many partitions makes them unique across the topic.
MAX_KAFKA_PARTITIONS = 2**16

KAFKA_MESSAGES_PER_CORE = 1_000_000


def is_kafka(topic: str) -> bool:
    """Return whether the topic is a Kafka URI."""
    return str(topic).startswith(KAFKA_SCHEME)


def kafka_address(topic: str) -> tuple[str, str]:
    """Parse a Kafka URI into its bootstrap servers and topic name."""
    servers, _, name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(
            f"name a Kafka topic as {KAFKA_SCHEME}<servers>/<topic>: {topic!r}"
        )
    return servers, name


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    start: str = "earliest",
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream a topic from its earliest message, or only the messages that arrive after the job first starts.

    Starting a folder at 'latest' requires the job's ``checkpoint``, where the start position is saved for restarts.
    """
    if start not in STARTS:
        raise ValueError(f"start is one of {', '.join(STARTS)}: {start!r}")
    if is_kafka(topic):
        max_offsets = KAFKA_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return _read_kafka(
            spark.readStream.option("maxOffsetsPerTrigger", max_offsets), topic, start
        )
    reader = spark.readStream
    if not is_table(topic):
        Location(spark, topic).make_folder()
        reader = reader.options(**batch_size_option(spark))
    messages = _read_files(reader, topic, READING_MESSAGES_SCHEMA)
    if start == "earliest":
        return messages
    if checkpoint is None:
        raise ValueError("starting a topic folder at 'latest' needs a checkpoint")
    start_position = _resolve_start_position(spark, topic, checkpoint)
    return (
        messages.filter(_position() > F.lit(start_position).cast("array<bigint>"))
        if start_position
        else messages
    )


def read_topic_batch(
    spark: SparkSession, topic: str, extra_columns: Schema | None = None
) -> DataFrame:
    """Read a topic's current messages as a batch. For a folder, also read any published ``extra_columns``."""
    if is_kafka(topic):
        return _read_kafka(spark.read, topic, "earliest")
    return _read_files(
        spark.read, topic, {**READING_MESSAGES_SCHEMA, **(extra_columns or {})}
    )


def _read_files(
    reader: DataFrameReader | DataStreamReader, topic: str, columns: Schema
) -> DataFrame:
    file_reader = reader.format("parquet" if is_table(topic) else "json").schema(
        to_ddl(columns)
    )
    return file_reader.option("recursiveFileLookup", "true").load(str(topic))


def _read_kafka(
    reader: DataFrameReader | DataStreamReader, topic: str, start: str
) -> DataFrame:
    servers, name = kafka_address(topic)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": name,
        "startingOffsets": start,
    }
    return from_kafka_records(reader.format("kafka").options(**options).load())


def _position() -> Column:
    """Return the sort key for arrival order, which the offset alone doesn't determine."""
    return F.array(F.unix_micros("arrived_at"), "msg_offset")


def _resolve_start_position(
    spark: SparkSession, folder: str, checkpoint: str
) -> list[int] | None:
    """Return the position of the last message that had arrived when the job first started."""
    position_file = Location(spark, checkpoint) / "starts-after.json"
    if not position_file.exists():
        position_file.write_text(
            json.dumps(
                read_topic_batch(spark, folder).agg(F.max(_position())).first()[0]
            )
        )
    return json.loads(position_file.read_text())


def publish(messages: DataFrame, topic: str, batch_name: str) -> None:
    """Publish rows of ``msg_offset`` and ``payload`` to a topic, which sets their arrival timestamp.

    Writes to a folder are idempotent per batch name and preserve extra columns and row order.
    Kafka assigns its own offsets and does not deduplicate a republished batch.
    """
    if is_kafka(topic):
        servers, name = kafka_address(topic)
        options = {"kafka.bootstrap.servers": servers, "topic": name}
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()
        return
    if is_table(topic):
        raise ValueError(f"a retained topic takes no new messages: {topic}")
    table = AppendTable(messages.sparkSession, topic, READING_MESSAGES_SCHEMA)
    if not table.has_batch(batch_name):
        staging_path = table.draft()
        timestamped = messages.withColumn("arrived_at", F.current_timestamp())
        timestamped.write.options(timeZone="UTC", timestampFormat=ISO_FORMAT).json(
            staging_path.path
        )
        staging_path.date_in_order()
        table.commit(staging_path, batch_name)
