"""Run the named queries against a data directory."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from hazeline.registry import named_queries
from tests.comparing import connect, run_sql

MAX_CONCURRENT_RUNS = 6


class Runs:
    """Cache query results for one data directory. Queries run concurrently because planning dominates small jobs."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.duckdb = connect(self.data_dir)
        self.pool = ThreadPoolExecutor(MAX_CONCURRENT_RUNS)
        self._queries = named_queries()
        self._results: dict[str, Future] = {}

    def __enter__(self) -> "Runs":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.pool.shutdown(cancel_futures=True)

    def __getitem__(self, name: str) -> pa.Table:
        self.start([name])
        return self._results[name].result()

    def start(self, names: Iterable[str]) -> None:
        """Submit the named queries to the thread pool, skipping any already submitted."""
        for name in names:
            if name not in self._results:
                self._results[name] = self.pool.submit(self._run, name)

    def sql(
        self, statement: str, *dependencies: str, result: str | None = None
    ) -> pa.Table:
        """Run SQL in DuckDB against the input tables and the definitions named in ``dependencies``.

        If ``result`` names a query, its output is registered as the ``result`` view.
        """
        if result:
            self.duckdb.register("result", self[result])
        return run_sql(self.duckdb, statement, *dependencies)

    def _run(self, name: str) -> pa.Table:
        return self._queries[name](self.spark, self.data_dir).toArrow()
