"""Strict parsers for JSON, CSV, numbers and timestamps. Malformed input yields null and never fails a job."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.clock import ISO_FORMAT

_CORRUPT_RECORD_COLUMN = "fault"

# The sentinel is random so that input cannot spoof the end-of-input check.
_END_SENTINEL = f"seal{secrets.token_hex(6)}"

_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_FORMAT,
}

_NUMBER_PATTERN = r"^\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))|(?i:nan))\s*+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_FULL_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
)
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_CSV_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}(?=[,\r\n]|\z)|[^,\r\n]*+)"


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse standard JSON, rejecting the single quotes and unquoted NaN that Spark accepts by default."""
    return F.from_json(text, schema, _JSON_READ_OPTIONS)


def parse_single_json_value(
    text: Column | str, schema: str, well_typed: bool = False
) -> Column:
    """Return the parsed value in a one-element array, or null unless the text is exactly one JSON value.

    The schema must be a struct, a string or an array of strings. Spark's parser ignores anything after the first value,
    so the text is wrapped in a JSON array with a trailing sentinel, which must parse as the second element. A field
    with a type mismatch becomes null; with ``well_typed``, the entire result does.
    """
    is_struct = schema.startswith("struct<")
    is_array = schema.startswith("array<")
    element_schema = f"{schema[:-1]},{_END_SENTINEL}:string>" if is_struct else schema
    sentinel = json.dumps(
        {_END_SENTINEL: _END_SENTINEL}
        if is_struct
        else [_END_SENTINEL] if is_array else _END_SENTINEL
    )
    wrapped = F.concat(F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f",{sentinel}]}}"))
    envelope = parse_strict_json(
        wrapped,
        f"struct<{_END_SENTINEL}:array<{element_schema}>,{_CORRUPT_RECORD_COLUMN}:string>",
    )

    def unwrap(parsed: Column) -> Column:
        value = F.get(parsed[_END_SENTINEL], 0)
        second = F.get(parsed[_END_SENTINEL], 1)
        has_sentinel = (
            second[_END_SENTINEL]
            if is_struct
            else F.get(second, 0) if is_array else second
        ) == _END_SENTINEL
        is_valid = (
            has_sentinel & parsed[_CORRUPT_RECORD_COLUMN].isNull()
            if well_typed
            else has_sentinel
        )
        return F.when(
            is_valid, F.array(value.dropFields(_END_SENTINEL) if is_struct else value)
        )

    return F.get(F.transform(F.array(envelope), unwrap), 0)


def parse_json_document(text: Column | str, schema: str) -> Column:
    """Parse the text as exactly one JSON value with the given schema, or return null."""
    return F.get(parse_single_json_value(text, schema), 0)


def is_json(text: Column | str) -> Column:
    """Check whether the text is a single well-formed JSON value of any type. Never null."""
    return parse_single_json_value(text, "string", well_typed=True).isNotNull()


def extract_json_number(variant: Column) -> Column:
    """Cast a numeric JSON variant to double. Return null for any other type, including quoted numbers."""
    return F.when(
        F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def mark_json_strings(text: Column) -> Column:
    """Prepend a space to each JSON string that may start with a bracket or brace. Return null if there are none.

    When parsed as a string, an object or array is indistinguishable from a string containing the same JSON. The added
    space disambiguates them.
    """
    is_ambiguous = text.contains('"{') | text.contains('"[') | text.contains('"\\u00')
    return F.when(
        is_ambiguous, F.regexp_replace(text, r'"(?=[{\[]|\\u00[57][bB])', '" ')
    )


def to_json_string(value: Column) -> Column:
    """Serialize to single-line JSON, keeping null fields and writing ISO 8601 UTC timestamps with microseconds."""
    return F.to_json(value, _JSON_WRITE_OPTIONS)


def number(text: Column) -> Column:
    """Parse a double, accepting whitespace padding, exponents, infinities and NaN, but not Java's ``1.5f`` or hex."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def iso_time(text: Column) -> Column:
    """Parse a valid ISO 8601 calendar timestamp. Missing time components default to zero, and the offset to UTC."""
    # Spark's cast needs every component, and would interpret a timestamp without an offset in the session time zone.
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN + r"|(?s:.+)", "$1-$2-$3T$4:$5:$6.$7\\0$8"
    )
    zero_filled = F.regexp_replace(normalized, r"(?<=[T:])(?=[:.])", "00")
    with_offset = F.regexp_replace(zero_filled, r"(\.\d+)$", "$1Z")
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(with_offset)
        .try_cast("timestamp")
    )


def comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-blank entries, keeping duplicates."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^,\s](?:[^,]*[^,\s])?"), 0)


def split_csv_lines(text: Column | str) -> Column:
    """Split CSV text into non-empty lines, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"), 0
    )


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into any number of fields, without unquoting them."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )


def csv_unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    quote = F.lit('"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.like('"%"'), F.replace(inner, F.lit('""'), quote)).otherwise(
        field
    )
