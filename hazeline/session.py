"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from hazeline.limits import SHUFFLE_PARTITIONS
from hazeline.workspace import is_local_session

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An exact stream's micro-batch generates more classes than the default 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Each command runs on a dedicated cluster, and isolated sessions share neither generated code nor Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up checkpoint files once they are no longer referenced. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streams commit every state partition in each micro-batch, and Spark's default count is sized for a cluster.
    if (
        is_local_session(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS.setting, None) is None
    ):
        spark.conf.set(
            SHUFFLE_PARTITIONS.setting, spark.sparkContext.defaultParallelism
        )
    return spark
