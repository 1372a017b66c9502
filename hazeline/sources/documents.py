"""Single-file JSON documents for the dashboard and the map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.parsing import to_json_string
from hazeline.sources.files import Location


def write_json_document(
    df: DataFrame, path: str, content: Column | None = None
) -> None:
    """Write a single-row DataFrame, or an expression over it, as a JSON file, overwriting any existing file."""
    rows = df.select(
        to_json_string(F.struct("*") if content is None else content)
    ).take(2)
    if len(rows) != 1:
        raise ValueError("a document is made from exactly one row")
    Location(df.sparkSession, path).write_text(rows[0][0] + "\n")
