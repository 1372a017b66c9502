"""Helpers for building test rows, with default values for unspecified columns."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["places"]["outline"]: pa.list_(
        pa.struct({"lon": pa.float64(), "lat": pa.float64()})
    ),
}
_READING = {
    "source": "openaq",
    "sensor_id": "a",
    "pollutant": "pm25",
    "value": 10.0,
    "unit": "ug/m3",
    "lat": 40.0,
    "lon": -74.0,
}
_DEFAULTS = {
    "readings": {**_READING, "ts": START},
    "alerts": {
        **_READING,
        "value": 151.0,
        "level": "Unhealthy",
        "ts": START,
        "ingested_at": START,
    },
    "reading_messages": {"arrived_at": START},
    "feed_responses": {
        "poll_id": 1,
        "source": "openaq",
        "page": 1,
        "row_limit": 100,
        "fetched_at": START,
        "outcome": "ok",
    },
}


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def filled(table_name: str, rows: Iterable[dict]) -> list[dict]:
    """Fill missing columns with the table's defaults or null. The first column falls back to a 1-based row number."""
    columns = list(TABLE_SCHEMAS[table_name])
    merged = (
        {columns[0]: row_number, **_DEFAULTS.get(table_name, {}), **row}
        for row_number, row in enumerate(rows, 1)
    )
    return [{column: row.get(column) for column in columns} for row in merged]


def _arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(filled(table_name, rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows of the named table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table_name, rows), path)
    return str(path)


def message(
    minutes: float, value: float | None, arrived: float | None = None, **fields
) -> dict:
    """Build a reading message with event time ``minutes`` after ``START``. Arrival time defaults to event time."""
    payload = json.dumps(
        {**_READING, "value": value, "ts": at(minutes).timestamp(), **fields}
    )
    return {
        "arrived_at": at(minutes if arrived is None else arrived),
        "payload": payload,
    }


def openaq_page(*records: tuple) -> str:
    """Build the JSON body of an OpenAQ response page from ``(sensor_id, value[, latitude, longitude])`` tuples."""
    results = [
        {
            "sensorsId": sensor_id,
            "value": value,
            "coordinates": dict(zip(("latitude", "longitude"), coordinates)),
        }
        for sensor_id, value, *coordinates in records
    ]
    return json.dumps({"results": results})
