"""Compare parsing, date arithmetic and rounding with the Python standard library. Malformed inputs are synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hazeline.functions import clock
from hazeline.functions.parsing import (
    comma_list,
    split_csv_fields,
    split_csv_lines,
    csv_unquote,
    is_json,
    iso_time,
    number,
)
from hazeline.functions.rounding import nearest_tenth, one_decimal
from hazeline.functions.screening import US_BBOX, Box, rejection_reason
from hazeline.schemas import READING_FIELDS
from hazeline.sources.messages import encode_messages, decode_messages, message_status
from tests.comparing import assert_same_rows, collect_rows
from tests.rows import START, message, table


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    """Assert that `column_fn` maps each key in `cases`, typed as `input_type`, to its expected value."""
    df = spark.createDataFrame([(case,) for case in cases], f"given {input_type}")
    assert_same_rows(
        df.select("given", column_fn(F.col("given")).alias("found")),
        list(cases.items()),
    )


def test_parses_numbers(spark):
    valid = {
        text: float(text)
        for text in (
            "1",
            " -2.5 ",
            "\t+.5",
            "7.",
            "1E-3",
            "NaN",
            "nan",
            "-inf",
            "Infinity",
        )
    }
    invalid = dict.fromkeys(
        (None, "", " ", ".", "1,5", "1.5f", "2d", "0x10", "1e", "1 2", "n/a")
    )
    assert_maps(spark, number, "string", valid | invalid)


def test_timestamp_parsing_ignores_session_timezone(strained):
    tz_aware = (
        "2025-03-01T01:02:03Z",
        "2025-03-01T01:02:03-05:30",
        "2025-03-01T01:02:03.25+0100",
        "20250301T0102Z",
    )
    naive = (
        "2025-03-01T01:02",
        "2025-03-01 01:02:03",
        "2024-02-29",
        "2025-03-09T02:30:00",
    )
    invalid = (
        "2025-02-29T00:00:00Z",
        "2025-03-01T25:00:00Z",
        "2025-13-01",
        "2025",
        "01:02",
        "now",
        "",
        None,
    )
    cases = {text: datetime.fromisoformat(text) for text in tz_aware}
    cases |= {text: datetime.fromisoformat(text).replace(tzinfo=UTC) for text in naive}
    assert_maps(strained, iso_time, "string", cases | dict.fromkeys(invalid))


def test_is_json_requires_single_complete_value(spark):
    valid = ("{}", ' {"a": [1, {"b": null}]}\n', "[]", "42", '""', "null")
    invalid = (
        None,
        "",
        "{",
        '{"a": 1',
        '{"a": 1}x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
    )
    assert_maps(
        spark,
        is_json,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    "rest",
    ['],"x":[1', '],"closed":true} junk', ',null],"x":[1', ',"x":1', "]}", ",{}"],
)
def test_payload_with_trailing_content_is_unreadable(spark, rest):
    # The malformed payloads are synthetic test data.
    payload = message(0, 60.0)["payload"]
    decoded = decode_messages(
        table(
            spark,
            "reading_messages",
            [{"payload": payload}, {"payload": payload + rest}],
        )
    )
    assert [status for (status,) in decoded.select(message_status()).collect()] == [
        "ok",
        "unreadable",
    ]


def test_number_decoding_is_unaffected_by_type_mismatch_in_other_field(spark):
    literals = ("1e999", "-1e999", "0.1", "12345678901234567890123", "7", "1e-3")
    payloads = [
        {"payload": f'{{"value": {literal}{extra}}}'}
        for literal in literals
        for extra in ("", ', "lat": "north"')
    ]
    actual = (
        decode_messages(table(spark, "reading_messages", payloads))
        .select("value")
        .collect()
    )
    assert [value for (value,) in actual] == [
        float(literal) for literal in literals for _ in range(2)
    ]


def test_parses_comma_separated_lists(spark):
    assert_maps(
        spark,
        comma_list,
        "string",
        {" 7,\t07 ,, 7,a b,": ["7", "07", "7", "a b"], " , ": [], "": []},
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    rng, cases = random.Random(1), {}
    for _ in range(200):
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
        line_ending = rng.choice(("\n", "\r\n"))
        cells = ("", "a", " b ", "1,5", 'say "hi"', '"', "two\nlines", "µg/m³")
        rows = [rng.choices(cells, k=rng.randint(0, 4)) for _ in range(4)]
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(rows)
        cases[buffer.getvalue()] = [
            row for row in csv.reader(io.StringIO(buffer.getvalue())) if row
        ]

    def parse_csv(text):
        return F.transform(
            split_csv_lines(text),
            lambda line: F.transform(split_csv_fields(line), csv_unquote),
        )

    assert_maps(
        spark, parse_csv, "string", cases | {'5" pipe,x\ny': [['5" pipe', "x"], ["y"]]}
    )


def test_date_functions_use_utc_regardless_of_session_timezone(strained):
    def extract_date_parts(ts):
        return F.struct(
            clock.utc_hour(ts),
            clock.utc_day(ts),
            clock.utc_month(ts),
            clock.to_iso_string(ts),
        )

    timestamps = (
        START,
        datetime(2024, 2, 29, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    )
    cases = {
        ts: (
            ts.replace(minute=0, second=0, microsecond=0),
            date(ts.year, ts.month, ts.day),
            datetime(ts.year, ts.month, 1, tzinfo=UTC),
            f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
        )
        for ts in timestamps
    }
    assert_maps(strained, extract_date_parts, "timestamp", cases)


def test_from_epoch_seconds_preserves_microseconds(spark):
    cases = {
        seconds: datetime.fromtimestamp(seconds, UTC)
        for seconds in (0.0, -0.25, 1767225600.000001, 1.9999999)
    }
    assert_maps(
        spark,
        clock.from_epoch_seconds,
        "double",
        cases | dict.fromkeys((1.8e12, -1e300, math.inf, math.nan)),
    )


def test_nearest_tenth_matches_python_round(spark):
    values = [step / 100 for step in range(3000)] + [1e300, math.inf, math.nan]
    assert_maps(
        spark,
        nearest_tenth,
        "double",
        {value: round(value, 1) for value in values} | {None: None},
    )


def test_one_decimal_rounds_half_away_from_zero(spark):
    cases = {
        0.25: 0.3,
        -0.25: -0.3,
        13.149999999999999: 13.2,
        13.1499: 13.1,
        math.nan: math.nan,
    }
    assert_maps(spark, one_decimal, "double", cases)


def test_rejection_reasons(spark):
    cases = [
        ({"value": 1000.0, "lat": 24.0, "lon": -66.0}, None),
        ({"value": -999.0, "pollutant": "o3"}, None),
        ({"value": None, "pollutant": None}, None),
        ({"value": math.nan, "lat": None}, "bad_value"),
        ({"lon": None}, "no_position"),
        ({"lat": math.nan}, "outside_box"),
    ]
    readings = table(spark, "readings", (row for row, _ in cases)).orderBy("id")
    assert collect_rows(readings.select(rejection_reason(US_BBOX))) == [
        (reason,) for _, reason in cases
    ]
    assert readings.filter(rejection_reason(None).isNotNull()).count() == 1


@pytest.mark.parametrize("text", ["", "1,2,3", "a,b,c,d", "3,2,1,4", "0,0,inf,1"])
def test_rejects_invalid_bounding_box(text):
    with pytest.raises(ValueError):
        Box.parse(text)


def test_readings_round_trip_through_message_encoding(strained):
    names = ("", None, " padded\t", 'Zoë "north"\\ 😀', "two\nlines", "17")
    rows = [{"sensor_id": name} for name in names] + [
        {"ts": START.replace(microsecond=1), "value": 1e-7}
    ]
    readings = table(strained, "readings", [*rows, dict.fromkeys(READING_FIELDS)])
    messages = encode_messages(readings)
    assert_same_rows(
        decode_messages(messages).select("msg_offset", *READING_FIELDS), readings
    )
    for (payload,) in collect_rows(messages.select("payload")):
        assert "\n" not in payload and list(json.loads(payload)) == list(READING_FIELDS)


def test_type_mismatch_nulls_only_affected_field(spark):
    common_fields = '"pollutant": "pm25", "ts": 0'
    cases = {
        f'{{"sensor_id": 17, "value": 4e1, "extra": {{"value": 1}}, {common_fields}}}': (
            "ok",
            "17",
            40.0,
        ),
        f'{{"sensor_id": "a", "value": 1, "lat": {{"deg": [1]}}, {common_fields}}}': (
            "ok",
            "a",
            1.0,
        ),
        f'{{"sensor_id": "a", "value": "2", "value": 1, {common_fields}}}': (
            "ok",
            "a",
            1.0,
        ),
        f'{{"sensor_id": "a", "value": 1, "value": "2", {common_fields}}}': (
            "incomplete",
            "a",
            None,
        ),
        f'{{"sensor_id": "a", "Value": 1, {common_fields}}}': ("incomplete", "a", None),
        f'{{"sensor_id": "a", "value": 1, {common_fields}': ("unreadable", None, None),
        f'[{{"sensor_id": "a", "value": 1, {common_fields}}}]': (
            "unreadable",
            None,
            None,
        ),
        "null": ("unreadable", None, None),
        "{}": ("incomplete", None, None),
    }
    decoded = decode_messages(
        table(spark, "reading_messages", ({"payload": payload} for payload in cases))
    )
    actual = decoded.select("payload", message_status(), "sensor_id", "value")
    assert_same_rows(actual, [(payload, *fields) for payload, fields in cases.items()])
