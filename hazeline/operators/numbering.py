"""ID generation for new rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.workspace import materialize

# Size of the ID range that ``with_increasing_ids`` reserves for each partition.
IDS_PER_PARTITION = 2**33


def with_increasing_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Add unique, monotonically increasing IDs greater than ``after``. Needs no extra pass, but may leave gaps.

    IDs may change if the DataFrame is recomputed, so write the result before using it.
    """
    return df.withColumn(id_col, F.monotonically_increasing_id() + (after + 1))


class NumberedRows(NamedTuple):
    """A materialized DataFrame with sequential IDs, and its row count."""

    rows: DataFrame
    count: int


def with_sequential_ids(df: DataFrame, id_col: str, after: int = 0) -> NumberedRows:
    """Add consecutive IDs starting at ``after + 1``, in the existing row order and without a shuffle.

    Each partition generates IDs in its own range, and a per-partition offset then removes the gaps.
    """
    tagged_df = materialize(
        df.withColumns(
            {"_task": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    offsets, row_count = {}, 0
    for partition_id, partition_size, max_id in sorted(
        tagged_df.groupBy("_task").agg(F.count("*"), F.max(id_col)).collect()
    ):
        row_count += partition_size
        offsets[partition_id] = after + row_count - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return NumberedRows(
        tagged_df.select(
            F.expr(f"`{id_col}` + array({offsets_sql})[_task]").alias(id_col),
            *df.columns,
        ),
        row_count,
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest ID in use, or 0 for an empty table."""
    return df.agg(F.max(id_col)).first()[0] or 0
