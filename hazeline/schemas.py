"""Table schema definitions and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

READING_FIELDS = {
    "source": "string",
    "sensor_id": "string",
    "pollutant": "string",
    "value": "double",
    "unit": "string",
    "lat": "double",
    "lon": "double",
    "ts": "timestamp",
}
READINGS_SCHEMA = {"id": "bigint", **READING_FIELDS}

# Sensor ids are only unique within a network, so identifying a station requires a composite key.
STATION_KEY = ["source", "sensor_id"]

# An alert's value is the AQI, not the concentration, and its level is the AQI category.
ALERT_FIELDS = {
    "source": "string",
    "sensor_id": "string",
    "pollutant": "string",
    "value": "double",
    "level": "string",
    "lat": "double",
    "lon": "double",
    "ts": "timestamp",
}
ALERTS_SCHEMA = {"id": "bigint", **ALERT_FIELDS, "ingested_at": "timestamp"}

TRENDS_SCHEMA = {
    "sensor_id": "string",
    "pollutant": "string",
    "month": "timestamp",
    "avg_value": "double",
    "max_value": "double",
}
READING_MESSAGES_SCHEMA = {
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
    "payload": "string",
}
FEED_RESPONSES_SCHEMA = {
    "response_id": "bigint",
    "poll_id": "bigint",
    "source": "string",
    "page": "int",
    "row_limit": "int",
    "fetched_at": "timestamp",
    "outcome": "string",
    "body": "string",
}
ARCHIVE_FILES_SCHEMA = {"file_path": "string", "csv_text": "string"}
BACKFILL_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "locations": "string",
    "start_day": "date",
    "end_day": "date",
}
AQI_BREAKPOINTS_SCHEMA = {
    "c_lo": "double",
    "c_hi": "double",
    "aqi_lo": "int",
    "aqi_hi": "int",
    "category": "string",
    "color": "string",
}
PLACES_SCHEMA = {
    "place_id": "bigint",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "bbox": "string",
    "outline": "array<struct<lon:double,lat:double>>",
}

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "alerts": ALERTS_SCHEMA,
    "reading_messages": READING_MESSAGES_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "archive_files": ARCHIVE_FILES_SCHEMA,
    "backfill_requests": BACKFILL_REQUESTS_SCHEMA,
    "aqi_breakpoints": AQI_BREAKPOINTS_SCHEMA,
    "places": PLACES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the schema's columns in order, or raise a ``SchemaError`` that lists every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        (
            f"column {name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column {name} ({dtype}) is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"table {table_name} does not match its schema: {'; '.join(mismatches)}"
        )
    return df.select(*schema)
