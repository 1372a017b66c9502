"""Parse raw responses from the three live feeds and map their records to readings."""

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.parsing import (
    parse_json_document,
    parse_strict_json,
    number,
    mark_json_strings,
)
from hazeline.functions.screening import PM25, UNIT, Box, rejection_reason
from hazeline.operators.evaluation import with_pushdown_barrier, spread
from hazeline.operators.skew import lookup_join
from hazeline.schemas import READING_FIELDS
from hazeline.workspace import materialize

log = logging.getLogger(__name__)

# Sentinel values for a missing sensor id and an explicitly null one.
MISSING_ID, NULL_ID = "unknown", "None"

OPENAQ_BODY_SCHEMA = "struct<results:array<string>>"
OPENAQ_RECORD_SCHEMA = (
    "struct<sensorsId:variant,value:string,"
    "coordinates:struct<latitude:string,longitude:string>,datetime:struct<utc:string>>"
)
AIRNOW_BODY_SCHEMA = "array<string>"
AIRNOW_RECORD_SCHEMA = "struct<FullAQSCode:string,SiteName:variant,Value:string,Unit:variant,Latitude:string,Longitude:string,UTC:string>"
PURPLEAIR_BODY_SCHEMA = "struct<fields:array<string>,data:array<string>>"
PURPLEAIR_RECORD_SCHEMA = "array<string>"


class RawReading(NamedTuple):
    """The fields common to all feed records, as unparsed string columns."""

    sensor_id: Column
    value: Column
    unit: Column
    lat: Column
    lon: Column
    observed: Column


class FeedSpec(NamedTuple):
    """A feed's body and record schemas, and the functions that extract its records and their fields.

    ``texts`` takes a record and, for feeds with positional records, the field names.
    """

    body_schema: str
    record_schema: str
    records: Callable[[Column], Column]
    texts: Callable[[Column, Column], RawReading]


def _sensor_id(is_present: Column, raw_id: Column) -> Column:
    return F.when(is_present, F.coalesce(raw_id, F.lit(NULL_ID))).otherwise(MISSING_ID)


def _sensor_id_from_variant(variant: Column) -> Column:
    """Extract a sensor id from a variant. A missing field is SQL NULL; a JSON null only becomes NULL when cast."""
    return _sensor_id(variant.isNotNull(), variant.cast("string"))


def _extract_openaq_reading(record: Column, _fields: Column) -> RawReading:
    coordinates = record["coordinates"]
    return RawReading(
        sensor_id=_sensor_id_from_variant(record["sensorsId"]),
        value=record["value"],
        unit=F.lit(UNIT),
        lat=coordinates["latitude"],
        lon=coordinates["longitude"],
        observed=record["datetime"]["utc"],
    )


def _extract_airnow_reading(record: Column, _fields: Column) -> RawReading:
    return RawReading(
        sensor_id=F.coalesce(
            F.nullif(record["FullAQSCode"], F.lit("")),
            _sensor_id_from_variant(record["SiteName"]),
        ),
        value=record["Value"],
        unit=F.when(record["Unit"].isNull(), UNIT).otherwise(
            record["Unit"].cast("string")
        ),
        lat=record["Latitude"],
        lon=record["Longitude"],
        observed=record["UTC"],
    )


def _extract_purpleair_reading(record: Column, fields: Column) -> RawReading:
    def get_field_index(name: str) -> Column:
        return F.array_position(fields, name).cast("int") - 1

    id_index = get_field_index("sensor_index")
    return RawReading(
        sensor_id=_sensor_id(
            (id_index >= 0) & (id_index < F.size(record)), F.get(record, id_index)
        ),
        value=F.get(record, get_field_index("pm2.5")),
        unit=F.lit(UNIT),
        lat=F.get(record, get_field_index("latitude")),
        lon=F.get(record, get_field_index("longitude")),
        observed=F.lit(None).cast("string"),
    )


FEEDS = {
    "openaq": FeedSpec(
        OPENAQ_BODY_SCHEMA,
        OPENAQ_RECORD_SCHEMA,
        lambda body: body["results"],
        _extract_openaq_reading,
    ),
    "airnow": FeedSpec(
        AIRNOW_BODY_SCHEMA,
        AIRNOW_RECORD_SCHEMA,
        lambda body: body,
        _extract_airnow_reading,
    ),
    "purpleair": FeedSpec(
        PURPLEAIR_BODY_SCHEMA,
        PURPLEAIR_RECORD_SCHEMA,
        lambda body: body["data"],
        _extract_purpleair_reading,
    ),
}
ALL_SOURCES = tuple(FEEDS)


def filter_known_sources(sources: Iterable[str]) -> list[str]:
    """Return the source names that match a known feed, logging a warning for each unknown one."""
    names = list(sources)
    for name in names:
        if name not in FEEDS:
            log.warning("skipping %r: the feeds are %s", name, ", ".join(FEEDS))
    return [name for name in names if name in FEEDS]


def deduplicate_responses(
    responses_df: DataFrame, sources: Iterable[str] | None = None
) -> DataFrame:
    """Deduplicate responses by ``response_id``, optionally filtering to the given sources.

    Duplicates are detected from the id column alone, so only the bodies of duplicated responses are shuffled.
    """
    if sources is not None:
        responses_df = responses_df.filter(
            F.col("source").isin(filter_known_sources(sources))
        )
    return deduplicate_with_counts(
        responses_df,
        materialize(
            responses_df.groupBy("response_id").count().filter(F.col("count") > 1)
        ),
    )


def deduplicate_with_counts(responses_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Deduplicate responses using a materialized ``count`` that covers at least every duplicated ``response_id``."""
    key_cols = ["response_id"]
    duplicate_ids_df = counts_df.filter(F.col("count") > 1).select(*key_cols)
    if not (id_count := duplicate_ids_df.count()):
        return spread(responses_df)
    unique_df, duplicates_df = (
        lookup_join(
            responses_df, duplicate_ids_df, key_cols, key_cols, how, counted=id_count
        )
        for how in ("anti", "semi")
    )
    return spread(unique_df.union(duplicates_df.dropDuplicates(key_cols)), responses_df)


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Add ``records`` (each record as a JSON string) and ``fields`` (the field names for positional records).

    ``records`` is null if the response failed or has no record array. Elements that were JSON string literals never
    start with a bracket, which distinguishes them from objects and arrays.
    """

    def parse_body(name: str, body: Column) -> Column:
        is_ok_feed_response = (F.col("source") == name) & (F.col("outcome") == "ok")
        return F.when(
            is_ok_feed_response, parse_json_document(body, FEEDS[name].body_schema)
        )

    body = F.col("body")
    marked_records = F.coalesce(
        *(
            feed.records(parse_body(name, mark_json_strings(body)))
            for name, feed in FEEDS.items()
        )
    )
    parsed_df = with_pushdown_barrier(
        responses_df,
        marked=marked_records,
        **{f"{name}_body": parse_body(name, body) for name in FEEDS},
    )
    records = F.coalesce(
        *(feed.records(F.col(f"{name}_body")) for name, feed in FEEDS.items())
    )
    disambiguated = F.zip_with(
        records,
        "marked",
        lambda raw, marked: F.when(marked.startswith(" "), marked).otherwise(raw),
    )
    return parsed_df.select(
        *responses_df.columns,
        F.coalesce(disambiguated, records).alias("records"),
        "purpleair_body.fields",
    )


def _extract_text_fields(feed: FeedSpec) -> Column:
    """Extract a ``RawReading`` struct from ``record``. Transforming a one-element array parses it only once."""

    def to_struct(record: Column) -> Column:
        return F.struct(
            *(
                column.alias(name)
                for name, column in feed.texts(record, F.col("fields"))
                ._asdict()
                .items()
            )
        )

    return F.get(
        F.transform(
            F.array(parse_strict_json("record", feed.record_schema)), to_struct
        ),
        0,
    )


def extract_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Return one unvalidated reading per record, with lineage columns and the ``observed`` time as a string.

    ``ts`` is set to the fetch time. A missing, null or empty value defaults to 0; the resulting value is null only
    if the input is non-numeric.
    """
    exploded_df = parsed_df.select(
        "*", F.posexplode("records").alias("position", "record")
    ).drop("records", "body")
    opening_bracket = F.when(F.col("source") == "purpleair", "[").otherwise("{")
    feed_exprs = (
        F.when(F.col("source") == name, _extract_text_fields(feed))
        for name, feed in FEEDS.items()
    )
    raw_df = with_pushdown_barrier(
        exploded_df.filter(F.col("record").startswith(opening_bracket)),
        texts=F.coalesce(*feed_exprs),
    )
    readings_df = with_pushdown_barrier(
        raw_df.select("*", "texts.*"),
        value=F.when(F.col("value") != "", number(F.col("value"))).otherwise(0.0),
        lat=number(F.col("lat")),
        lon=number(F.col("lon")),
    )
    return readings_df.withColumns(
        {
            "record_no": F.col("position") + 1,
            "pollutant": F.lit(PM25),
            "ts": F.col("fetched_at"),
        }
    ).select("poll_id", "page", "response_id", "record_no", *READING_FIELDS, "observed")


def extract_valid_readings(parsed_df: DataFrame, bbox: Box | None = None) -> DataFrame:
    """Extract readings with valid values from parsed responses, optionally filtered to a bounding box."""
    valid_df = extract_feed_records(parsed_df).filter(rejection_reason(bbox).isNull())
    return valid_df.select("response_id", "record_no", *READING_FIELDS)
