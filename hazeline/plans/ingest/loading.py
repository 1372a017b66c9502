"""The readings table that ingestion jobs append to."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.schemas import READING_FIELDS, READINGS_SCHEMA
from hazeline.sources.jdbc import JdbcTable
from hazeline.sources.tables import AppendTable

# Lineage columns identify the feed response record or backfill request that produced a row.
LINEAGE_FIELDS = {"response_id": "bigint", "record_no": "int", "request_id": "bigint"}


def open_readings_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of ingested readings at ``path``."""
    return AppendTable(spark, path, {**READINGS_SCHEMA, **LINEAGE_FIELDS})


def append_readings(table: AppendTable, readings: DataFrame, ids_after: int = 0) -> int:
    """Append readings with ids that are new to the table and greater than ``ids_after``, and return the row count."""
    null_lineage = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINEAGE_FIELDS.items()
        if name not in readings.columns
    }
    return table.load(readings.withColumns(null_lineage), ids_after=ids_after)


def copy_to_database(spark: SparkSession, path: str, database: str) -> None:
    """Insert the batches missing from a database table, including any left over from an earlier failed copy."""
    table = open_readings_table(spark, path)
    jdbc_table = JdbcTable(spark, database)
    # Batches are copied in order, so the missing ones are always the most recent.
    missing = takewhile(
        lambda batch: not jdbc_table.has_load(table.identity(batch)),
        reversed(table.loads()),
    )
    for batch in sorted(missing):
        jdbc_table.load(
            table.read_batch(batch).select(*READING_FIELDS), table.identity(batch)
        )
