"""Read and write tables by location, and load tables by name from a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.functions.aqi import EPA_SCALE, AqiScale
from hazeline.sources.files import Location
from hazeline.sources.jdbc import JdbcTable, is_jdbc
from hazeline.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    observe_row_count,
    empty_table,
)


def is_table(location: str) -> bool:
    """Return whether a location is a table (JDBC or ``.parquet``) rather than a directory of raw files."""
    return is_jdbc(location) or str(location).rstrip("/").endswith(".parquet")


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read plain Parquet, a table written by one of the jobs, or a JDBC table."""
    if is_jdbc(location):
        return JdbcTable(spark, location).read()
    keyed_table = KeyedTable(spark, location)
    if keyed_table.exists:
        return keyed_table.read()
    # Partition discovery would skip files stored alongside the appended batch directories.
    return spark.read.option(
        "recursiveFileLookup", keyed_table.root.has_match("batch=*")
    ).parquet(str(location))


def append_load(
    df: DataFrame, location: str, load_name: str, table_name: str = "readings"
) -> int:
    """Append 'readings' or 'alerts' to a directory or JDBC table, assigning ids. Return the appended row count.

    Existing rows are never rewritten or compared. Concurrent writers are supported. Each load is atomic and
    idempotent: repeating it with the same ``load_name`` adds nothing.
    """
    schema = schemas.TABLE_SCHEMAS[table_name]
    df = schemas.enforce_schema(
        df,
        {column: dtype for column, dtype in schema.items() if column != "id"},
        table_name,
    )
    if is_jdbc(location):
        return JdbcTable(df.sparkSession, location).load(df, load_name)
    return AppendTable(df.sparkSession, location, schema).load(df, load_name)


def replace_table(df: DataFrame, location: str) -> int:
    """Overwrite a directory or JDBC table with ``df`` and return the number of rows written."""
    spark = df.sparkSession
    df, observation = observe_row_count(df)
    table = (
        JdbcTable(spark, location)
        if is_jdbc(location)
        else SnapshotTable(spark, location, dict(df.dtypes))
    )
    table.replace(df)
    return observation.get["rows"]


def open_validated_table(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    """Read a location and enforce the schema of ``table_name``. An empty directory yields an empty DataFrame."""
    try:
        return schemas.enforce_schema(
            open_table(spark, location), schemas.TABLE_SCHEMAS[table_name], table_name
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_table(spark, schemas.TABLE_SCHEMAS[table_name])


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory and validate its schema."""
    return open_validated_table(spark, table_path(data_dir, table_name), table_name)


def load_scale(spark: SparkSession, data_dir: str) -> AqiScale:
    """Load the AQI scale from a data directory."""
    return AqiScale.from_table(load(spark, data_dir, "aqi_breakpoints"))


def register_sql_objects(spark: SparkSession, data_dir: str) -> None:
    """Register a data directory's tables as temporary views and its AQI scale as SQL functions."""
    existing_tables = [
        name
        for name in schemas.TABLE_SCHEMAS
        if Location(spark, table_path(data_dir, name)).exists()
    ]
    for name in existing_tables:
        load(spark, data_dir, name).createOrReplaceTempView(name)
    (
        load_scale(spark, data_dir)
        if "aqi_breakpoints" in existing_tables
        else EPA_SCALE
    ).register(spark)
