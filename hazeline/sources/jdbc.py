"""JDBC tables, addressed as ``jdbc:<url>#<table>``. The JDBC driver JAR must be on Spark's classpath."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.numbering import with_sequential_ids

FETCH_SIZE = 10_000
MAX_CONNECTIONS = 16

# Key of the lock row in the load history table. Every load locks it to serialize concurrent loads.
_TURN = "turn"


def is_jdbc(location: str) -> bool:
    """Return whether a location is a JDBC table rather than a file path."""
    return str(location).startswith("jdbc:")


class JdbcTable:
    """A database table accessed through a limited number of parallel JDBC connections."""

    def __init__(
        self, spark: SparkSession, location: str, connections: int = MAX_CONNECTIONS
    ):
        self.url, separator, self.name = location.rpartition("#")
        if not (separator and self.name):
            raise ValueError("name a database table as jdbc:<url>#<table>")
        self.spark = spark
        self.connections = connections

    def read(self) -> DataFrame:
        """Read all rows, using parallel range partitions on ``id`` if the table has that column."""
        reader = self._reader()
        df = reader.load()
        if "id" not in df.columns:
            return df
        quoted_id = self._quoted("id")
        bounds_query = f"(SELECT MIN({quoted_id}) AS low, MAX({quoted_id}) AS high FROM {self.name}) bounds"
        min_id, max_id = self._reader().option("dbtable", bounds_query).load().first()
        if min_id is None:
            return df
        return reader.options(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.connections,
        ).load()

    def append(self, df: DataFrame) -> None:
        """Insert rows. Columns missing from ``df`` use the table's defaults."""
        self._writer(df).mode("append").save()

    def load(self, df: DataFrame, load_name: str) -> int:
        """Insert rows with new ids unless ``load_name`` is already committed. Return the inserted row count.

        Tasks write to a staging table, then one transaction copies its rows and records the load in ``<table>_loads``.
        The database assigns ids if ``id`` is auto-increment; otherwise they continue from the current maximum id.
        """
        if self.has_load(load_name):
            return 0
        numbered = with_sequential_ids(df.drop("id"), "id")
        staging = JdbcTable(
            self.spark,
            f"{self.url}#{self.name}_{uuid.uuid4().hex[:12]}",
            self.connections,
        )
        try:
            staging._writer(numbered.rows).mode("errorifexists").save()
            with self._transaction() as statement:
                statement.executeUpdate(
                    f"UPDATE {self.name}_loads SET loaded = 0 WHERE load_key = '{_TURN}'"
                )
                if self._is_noted(statement, load_name):
                    return 0
                inserted_count = statement.executeLargeUpdate(
                    self._move(statement, staging, numbered.rows.columns)
                )
                if inserted_count != numbered.count:
                    raise OSError(
                        f"a repeated task staged rows of {load_name!r} twice; nothing was loaded, so try again"
                    )
                statement.executeUpdate(
                    f"INSERT INTO {self.name}_loads VALUES ('{_load_key(load_name)}', {numbered.count})"
                )
            return numbered.count
        finally:
            with suppress(Py4JJavaError), self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging.name}")

    def has_load(self, load_name: str) -> bool:
        """Return whether ``load_name`` has been committed, creating the load history table if needed."""
        for setup_sql in (
            f"CREATE TABLE {self.name}_loads (load_key VARCHAR(64) PRIMARY KEY, loaded BIGINT)",
            f"INSERT INTO {self.name}_loads VALUES ('{_TURN}', 0)",
        ):
            with suppress(Py4JJavaError), self._transaction() as statement:
                statement.executeUpdate(setup_sql)
        with self._transaction() as statement:
            return self._is_noted(statement, load_name)

    def _is_noted(self, statement: JavaObject, load_name: str) -> bool:
        return statement.executeQuery(
            f"SELECT 1 FROM {self.name}_loads WHERE load_key = '{_load_key(load_name)}'"
        ).next()

    def _move(
        self, statement: JavaObject, staging: "JdbcTable", columns: list[str]
    ) -> str:
        """Build the SQL that inserts the staged rows, matching the target's column names case-insensitively."""
        metadata = statement.executeQuery(
            f"SELECT * FROM {self.name} WHERE 1 = 0"
        ).getMetaData()
        ordinals = {
            metadata.getColumnName(ordinal).lower(): ordinal
            for ordinal in range(1, metadata.getColumnCount() + 1)
        }
        target_cols = {
            name: self._quoted(metadata.getColumnName(ordinal))
            for name, ordinal in ordinals.items()
        }
        select_exprs = {
            target_cols.get(name, name): self._quoted(name)
            for name in columns
            if name != "id"
        }
        if "id" in ordinals and not metadata.isAutoIncrement(ordinals["id"]):
            max_id_result = statement.executeQuery(
                f"SELECT COALESCE(MAX({target_cols['id']}), 0) FROM {self.name}"
            )
            max_id_result.next()
            select_exprs[target_cols["id"]] = (
                f"{self._quoted('id')} + ({max_id_result.getLong(1)})"
            )
        return f"INSERT INTO {self.name} ({', '.join(select_exprs)}) SELECT {', '.join(select_exprs.values())} FROM {staging.name}"

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def replace(self, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its column types, indexes and grants."""
        self._writer(df).option("truncate", "true").mode("overwrite").save()

    def _reader(self):
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=self.name, fetchsize=FETCH_SIZE
        )

    def _writer(self, df: DataFrame):
        writer = df.repartition(self.connections).write.format("jdbc")
        return writer.options(url=self.url, dbtable=self.name, batchsize=FETCH_SIZE)


def _load_key(load_name: str) -> str:
    return hashlib.sha256(load_name.encode()).hexdigest()
