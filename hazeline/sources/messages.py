"""Serialize and deserialize the streaming pipeline's JSON messages, each containing one reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import from_epoch_seconds, to_epoch_seconds
from hazeline.functions.parsing import (
    extract_json_number,
    to_json_string,
    parse_single_json_value,
)
from hazeline.operators.evaluation import with_pushdown_barrier
from hazeline.schemas import READING_FIELDS

_SCHEMA_TEMPLATE = "struct<source:string,sensor_id:string,pollutant:string,value:{0},unit:string,lat:{0},lon:{0},ts:{0}>"
MESSAGE_SCHEMA = _SCHEMA_TEMPLATE.format("double")

# On a schema mismatch, re-parse numeric fields as variants so that a type error nulls only the affected field.
_LENIENT_SCHEMA = _SCHEMA_TEMPLATE.format("variant")


def encode_reading() -> Column:
    """Serialize a reading as a JSON payload, with explicit nulls and ``ts`` in epoch seconds."""
    fields = [
        to_epoch_seconds(name).alias(name) if name == "ts" else name
        for name in READING_FIELDS
    ]
    return to_json_string(F.struct(*fields))


def encode_messages(readings_df: DataFrame) -> DataFrame:
    """Encode readings as messages for publishing, using their ids as offsets."""
    return readings_df.select(
        F.col("id").alias("msg_offset"), encode_reading().alias("payload")
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages, adding the reading fields and a ``readable`` flag.

    A payload is readable if it is exactly one JSON object. Fields that are missing or have the wrong type are null.
    """
    strict_result = parse_single_json_value("payload", MESSAGE_SCHEMA, well_typed=True)
    lenient_result = F.transform(
        parse_single_json_value("payload", _LENIENT_SCHEMA), _cast_numeric_fields
    )
    return (
        with_pushdown_barrier(
            messages_df, message=F.get(F.coalesce(strict_result, lenient_result), 0)
        )
        .select(
            *messages_df.columns, F.isnotnull("message").alias("readable"), "message.*"
        )
        .withColumn("ts", from_epoch_seconds(F.col("ts")))
    )


def _cast_numeric_fields(lenient: Column) -> Column:
    def cast_field(name: str) -> Column:
        return (
            lenient[name]
            if READING_FIELDS[name] == "string"
            else extract_json_number(lenient[name])
        )

    return F.struct(*(cast_field(name).alias(name) for name in READING_FIELDS))


def message_status() -> Column:
    """Classify a decoded message as 'unreadable', 'incomplete' (missing a required field) or 'ok'."""
    missing_required = (
        F.isnull("sensor_id")
        | F.isnull("pollutant")
        | F.isnull("value")
        | F.isnull("ts")
    )
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(missing_required, "incomplete")
        .otherwise("ok")
    )
