"""Generate test data for a small sensor network with a high proportion of edge cases.

All data is synthetic, including the corrupted payloads and files. Timestamps fall on half-hour boundaries, or one
microsecond to either side, to produce many ties and gaps of exactly one hour, two hours or one day.
"""

import json
import math
import random
from collections.abc import Iterator, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from hazeline.functions.aqi import EPA_BANDS
from hazeline.schemas import TABLE_SCHEMAS
from tests.rows import filled, write_table

FIRST_TIME = datetime(2025, 6, 28, 12, tzinfo=UTC)
HALF_HOUR = timedelta(minutes=30)

# (source, sensor_id, lat, lon)
STATIONS = (
    ("purpleair", "hot", 40.101, -74.101),
    ("airnow", "monitor", 40.102, -74.102),
    ("airnow", "twin", 40.102, -74.102),
    ("purpleair", "", 40.105, -74.104),
    ("openaq", "hot", 40.108, -74.107),
    ("openaq", 'Zoë, "north" 😀', 40.17, -74.13),
    ("openaq", "None", 40.33, -74.21),
    ("purpleair", "outskirts", 40.52, -74.26),
    ("purpleair", "east", -16.8, 179.999),
    ("airnow", "west", -16.8, -180.0),
    ("openaq", "pole", 89.999, 15.0),
    ("airnow", "beyond", 89.999, -165.0),
    ("synthetic", "s1", 40.11, -74.11),
    (None, "orphan", 0.0, 0.0),
    ("openaq", None, 40.12, -74.12),
)
EDGE_VALUES = (
    0.0,
    0.12,
    12.0,
    12.05,
    35.4,
    35.401,
    55.5,
    55.5,
    150.5,
    500.4,
    600.0,
    1000.0,
)
BAD_VALUES = (None, math.nan, -999.0, 1000.1)
BAD_POSITIONS = (
    (None, None),
    (40.1, None),
    (math.nan, -74.1),
    (-122.0, 37.0),
    (90.0, 180.0),
    (41.3, -75.2),
)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write all tables to ``data_dir``. Omitted tables are empty, except AQI breakpoints, which use the EPA bands."""
    tables = {"aqi_breakpoints": [band._asdict() for band in EPA_BANDS], **tables}
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all sensor network tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _readings(rng),
        "alerts": _alerts(rng),
        "reading_messages": _messages(rng),
        "feed_responses": _responses(rng),
        "archive_files": _archive(rng),
        "backfill_requests": _requests(),
        "places": _places(),
    }


def _polls(rng: random.Random, start: datetime, steps: int) -> Iterator[dict]:
    """Yield readings for every station, with runs of repeated values, missed polls and a few corrupted rows."""
    for source, sensor_id, lat, lon in STATIONS:
        value, step = 20.0, 0
        while step < steps:
            if rng.random() < (0.08 if sensor_id == "twin" else 0.5):
                value = (
                    rng.choice(EDGE_VALUES)
                    if rng.random() < 0.4
                    else round(rng.uniform(5, 70), 1)
                )
            for _ in range(4 if sensor_id == "hot" else 1):
                ts = (
                    start
                    + step * HALF_HOUR
                    + timedelta(microseconds=rng.choice((-1, 0, 0, 0, 1)))
                )
                row = {
                    "source": source,
                    "sensor_id": sensor_id,
                    "pollutant": "pm25",
                    "value": value,
                    "unit": "ug/m3",
                }
                yield _maybe_corrupt(rng, {**row, "lat": lat, "lon": lon, "ts": ts})
            step += rng.choices((1, 2, 4, 5, 14, 16), (84, 8, 3, 3, 1, 1))[0]


def _maybe_corrupt(rng: random.Random, row: dict) -> dict:
    faults = (
        {"value": rng.choice(BAD_VALUES)},
        {"value": rng.choice(EDGE_VALUES)},
        {"pollutant": rng.choice((None, "PM25", "o3"))},
        {"ts": None},
        dict(zip(("lat", "lon"), rng.choice(BAD_POSITIONS))),
    )
    return {**row, **rng.choice(faults)} if rng.random() < 0.1 else row


def _with_duplicates(
    rng: random.Random, rows: list[dict], repeated_row: dict
) -> list[dict]:
    """Duplicate 5% of the rows, add 60 copies of ``repeated_row`` and return the result in random order."""
    rows = rows + rng.sample(rows, len(rows) // 20) + [repeated_row] * 60
    return rng.sample(rows, len(rows))


def _readings(rng: random.Random) -> list[dict]:
    historical_starts = (
        datetime(1969, 12, 31, 22, tzinfo=UTC),
        datetime(2024, 6, 30, 22, tzinfo=UTC),
    )
    rows = [
        *_polls(rng, FIRST_TIME, 170),
        *(row for start in historical_starts for row in _polls(rng, start, 8)),
    ]
    archive_row = {
        "source": "openaq_archive",
        "sensor_id": "7",
        "lat": 40.1,
        "lon": -74.2,
    }
    for hour, value in enumerate((12.5, 99.0, math.nan, None) * 3):
        rows.append(
            {
                **archive_row,
                "value": value,
                "ts": datetime(2025, 2, 27, hour % 10, tzinfo=UTC),
            }
        )
    # This sensor flatlines for just under, exactly and well over six hours. Messages can exceed its low baseline.
    flatline_values = [
        value
        for value, num_polls in ((0.0, 12), (7.5, 13), (0.0, 90), (9.0, 2))
        for _ in range(num_polls)
    ]
    rows += [
        {"sensor_id": "calm", "value": value, "ts": FIRST_TIME + n * HALF_HOUR}
        for n, value in enumerate(flatline_values)
    ]
    repeated_row = {
        "source": "purpleair",
        "sensor_id": "hot",
        "value": 55.5,
        "ts": FIRST_TIME + 9 * HALF_HOUR,
    }
    return _with_duplicates(rng, rows, repeated_row)


def _alerts(rng: random.Random) -> list[dict]:
    valid_levels = (
        (101.0, "Unhealthy for Sensitive Groups"),
        (151.0, "Unhealthy"),
        (500.0, "Hazardous"),
    )
    invalid_levels = (
        (None, None),
        (math.nan, "unhealthy "),
        (47.3, "Unhealthy"),
        (501.0, ""),
    )
    rows = [
        {
            **row,
            **dict(
                zip(("value", "level"), rng.choice(valid_levels * 4 + invalid_levels))
            ),
        }
        for row in _polls(rng, datetime(2025, 6, 30, 16, tzinfo=UTC), 30)
    ]
    rows = _with_duplicates(
        rng,
        rows,
        {"sensor_id": "hot", "lat": 40.101, "lon": -74.101, "ts": rows[0]["ts"]},
    )
    delays = (-3.5, 0, 0.25, 1.5, 1800, 7200)
    return [
        {
            **row,
            "ingested_at": (row["ts"] or FIRST_TIME)
            + timedelta(seconds=rng.choice(delays)),
        }
        for row in rows
    ]


def _messages(rng: random.Random) -> list[dict]:
    rows = []
    for reading in _polls(rng, FIRST_TIME, 60):
        ts = reading["ts"]
        fields = {**reading, "ts": ts and ts.timestamp()}
        payload = json.dumps(
            {name: None if value != value else value for name, value in fields.items()}
        )
        if rng.random() < 0.05:
            payload = rng.choice(
                (
                    None,
                    "",
                    "[]",
                    "42",
                    payload[:-9],
                    payload.replace('"value": ', '"other": '),
                )
            )
        delay = (
            rng.choices((0, 1, 2, 3, 20, -2, -3), (60, 12, 12, 4, 4, 6, 2))[0]
            * HALF_HOUR
        )
        rows.append({"arrived_at": (ts or FIRST_TIME) + delay, "payload": payload})
    for value in (7.6, 9.0, 9.1):
        low_reading = {
            "sensor_id": "calm",
            "pollutant": "pm25",
            "value": value,
            "ts": FIRST_TIME.timestamp(),
        }
        rows.append({"arrived_at": FIRST_TIME, "payload": json.dumps(low_reading)})
    repeated_row = next(
        row for row in rows if '"value": 55.5' in (row["payload"] or "")
    )
    return _with_duplicates(rng, rows, repeated_row)


def _body(rng: random.Random, source: str, num_records: int) -> str:
    def generate_reading() -> tuple:
        _, sensor_id, lat, lon = rng.choice(STATIONS)
        value = (
            rng.choice((*EDGE_VALUES, None, "", "41.5", -999))
            if rng.random() < 0.97
            else "n/a"
        )
        observed_at = rng.choice(
            (
                "2025-06-28T11:00",
                "2025-06-28T10:00:00Z",
                "2025-06-28T04:30:00-05:00",
                "soon",
                None,
            )
        )
        return sensor_id, value, rng.choice((lat, lat, lat, None)), lon, observed_at

    def drop_random_fields(record: dict) -> dict:
        return {key: value for key, value in record.items() if rng.random() < 0.95}

    readings = [generate_reading() for _ in range(num_records)]
    if source == "purpleair":
        data = [
            [lon, sensor_id, value, lat][: rng.choice((4, 4, 4, 1))]
            for sensor_id, value, lat, lon, _ in readings
        ]
        return json.dumps(
            {"fields": ["longitude", "sensor_index", "pm2.5", "latitude"], "data": data}
        )
    if source == "airnow":
        keys = (
            "FullAQSCode",
            "Value",
            "Latitude",
            "Longitude",
            "UTC",
            "SiteName",
            "Unit",
        )
        return json.dumps(
            [
                drop_random_fields(dict(zip(keys, (*reading, "Elm St", "UG/M3"))))
                for reading in readings
            ]
        )
    results = [
        {
            "sensorsId": sensor_id,
            "value": value,
            "coordinates": {"latitude": lat, "longitude": lon},
            "datetime": {"utc": observed_at},
        }
        for sensor_id, value, lat, lon, observed_at in readings
    ]
    return json.dumps({"results": list(map(drop_random_fields, results))})


def _responses(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(20):
        poll_metadata = {
            "poll_id": poll_id,
            "row_limit": 3,
            "fetched_at": FIRST_TIME + poll_id // 2 * HALF_HOUR,
        }
        for source, num_pages in (
            ("openaq", rng.randint(0, 8)),
            ("airnow", 1),
            ("purpleair", 2),
            ("AIRNOW", 1),
        ):
            for page in rng.choices(range(1, num_pages + 1), k=num_pages // 3) + list(
                range(1, num_pages + 1)
            ):
                body = _body(rng, source, rng.choice((0, 2, 3, 3, 3, 3, 3, 3, 4, 4)))
                if rng.random() < 0.1:
                    body = rng.choice((None, "<html>", "{}", body[:-1]))
                outcome = rng.choices(("ok", "error", "no_key"), (18, 1, 1))[0]
                rows.append(
                    {
                        **poll_metadata,
                        "source": source,
                        "page": page,
                        "outcome": outcome,
                        "body": body,
                    }
                )
    rows = filled("feed_responses", rows)
    return rows + rng.sample(rows, 10)


def _archive(rng: random.Random) -> list[dict]:
    files = []
    for location in ("7", "07", "31"):
        for day in (date(2025, 2, 26) + timedelta(days) for days in (0, 1, 2, 3, 5, 6)):
            header = rng.sample(
                [
                    "location_id",
                    "location",
                    "datetime",
                    "lat",
                    "lon",
                    "parameter",
                    "value",
                ],
                7,
            )
            header = [
                name for name in header if name != "location_id" or rng.random() < 0.7
            ]
            lines = [",".join(header)]
            for hour in rng.choices(range(8), k=10):
                offset = rng.choice(("", "Z", "-05:00"))
                fields = {
                    "location_id": location,
                    "location": '"Elm St, ""old"" site"',
                    "datetime": f"{day}T{rng.choice((hour, hour, hour, 25)):02}:00:00{offset}",
                    "lat": rng.choice(("40.1",) * 6 + ("",)),
                    "lon": "-74.2",
                    "parameter": rng.choice(("pm25",) * 6 + ("o3", "PM25")),
                    "value": rng.choice(
                        ("12.5", "12.5", " 99 ", "1e2", "NaN", "-999", '"1,5"', "n/a")
                    ),
                }
                lines.append(
                    ",".join(
                        [fields[name] for name in header][
                            : rng.choice((7,) * 9 + (3, 0))
                        ]
                    )
                )
            text = rng.choices(
                (rng.choice(("\n", "\r\n")).join(lines), lines[0], "", None),
                (9, 1, 1, 2),
            )[0]
            path = f"locationid={location}/year={day:%Y}/month={day:%m}/location-{location}-{day:%Y%m%d}.csv.gz"
            files.append({"file_path": path, "csv_text": text})
    return [
        *files,
        {"file_path": files[0]["file_path"] + ".tmp", "csv_text": files[1]["csv_text"]},
    ]


def _requests() -> list[dict]:
    start, end = date(2025, 2, 25), date(2025, 3, 6)
    requests = [(" 7, 07,,7 ,99", start, end), ("", start, end), ("7", end, start)] + [
        ("31", start, end)
    ] * 25
    return [
        dict(zip(("locations", "start_day", "end_day"), request))
        for request in requests
    ]


def _places() -> list[dict]:
    def build_polygon(*vertices: tuple) -> list[dict]:
        return [vertex and {"lon": vertex[0], "lat": vertex[1]} for vertex in vertices]

    concave_polygon = build_polygon(
        (-75, 40.05),
        (-73, 40.05),
        (-73, 40.15),
        (-74.5, 40.17),
        (-73, 40.19),
        (-73, 41),
        (-75, 41),
    )
    places = (
        (40.1, -74.1, "-74.102, 40.101 ,-74.101,40.102", concave_polygon),
        (
            40.102,
            -74.102,
            "-125,24,-66,50",
            build_polygon((-125, 24), (-66, 24), (-66, 50), (-125, 50)),
        ),
        (
            -17.0,
            -179.5,
            "-180,-90,180,90",
            build_polygon((179, -18), (181, -18), (180.5, -15)),
        ),
        (-90.0, 0.0, "1,2,3", build_polygon((0, 0), (1, 1))),
        (
            None,
            -74.0,
            "-66,24,-125,50",
            build_polygon((-80, 30), None, (-60, 30), (-70, 50)),
        ),
        (
            91.0,
            0.0,
            "a,b,c,d",
            build_polygon((-80, 30), (None, 30), (-60, 30), (-70, 50)),
        ),
        (math.nan, 0.0, "-inf,0,NaN,1", None),
        (0.0, 0.0, "1e1,10,11,11", []),
        (60.0, 100.0, None, None),
    )
    return [
        dict(zip(("lat", "lon", "bbox", "outline"), place), name="Springfield")
        for place in places
    ]
