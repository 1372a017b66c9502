"""Repartitioning that scales the partition count with the row count, so per-task memory doesn't grow with the input.

By default, Spark caps the task count at the session's shuffle partitions and coalesces them by compressed size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.limits import ROWS_PER_TASK


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Hash-partition by ``keys`` ahead of a window or aggregation. Small inputs are left to that step's own shuffle."""
    num_partitions = _estimate_partition_count(df, estimated_rows)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_by_range(
    df: DataFrame, order_by: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Range-partition evenly by ``order_by``. Rows that tie on all sort columns stay in the same partition."""
    num_partitions = _estimate_partition_count(df, estimated_rows)
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def _estimate_partition_count(df: DataFrame, estimated_rows: int) -> int | None:
    """Return a partition count that fits the rows and uses all cores, or None if one partition is enough."""
    num_partitions = math.ceil(estimated_rows / ROWS_PER_TASK.of(df))
    return (
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )
