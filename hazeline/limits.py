"""Size thresholds at which operators switch strategy. Each is a Spark session config, and none affects results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class IntConfig(NamedTuple):
    """The key and default value of an integer Spark config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the config value from the DataFrame's session."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the config value from the given session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A key with more rows than this is treated as a hot key and split across several tasks.
ROWS_PER_PART = IntConfig("spark.hazeline.rowsPerPart", 100_000)

# Target rows per sort or aggregation task, for operators that derive their task count from the input size.
ROWS_PER_TASK = IntConfig("spark.hazeline.rowsPerTask", 500_000)

# A narrow table is broadcast only after a count confirms that it has at most this many rows.
BROADCAST_ROWS = IntConfig("spark.hazeline.broadcastRows", 500_000)

# Number of graph edges that one task holds in memory.
EDGES_PER_TASK = IntConfig("spark.hazeline.edgesPerTask", 250_000)

# A 3D grid cell with more points than this is subdivided before pairwise comparison.
POINTS_PER_CUBE = IntConfig("spark.hazeline.pointsPerCube", 200)

# Streaming state is rewritten on every batch as long as it has at most this many rows.
REWRITTEN_ROWS = IntConfig("spark.hazeline.rewrittenRows", 10_000)

SHUFFLE_PARTITIONS = IntConfig("spark.sql.shuffle.partitions", 200)
