"""Control where and how often expensive expressions, such as parsers, are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and projections reuse instead of recomputing.

    Predicate pushdown inlines a column's expression into every filter, which would parse a message once per field
    tested. The optimizer cannot push these filters through a generator, so a single-row generator emits the columns.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(columns_struct))
    )


def spread(
    rows: DataFrame, reference_df: DataFrame | None = None, by: str | None = None
) -> DataFrame:
    """Repartition a small file scan across all cores if it would leave most idle. Large scans are returned unchanged.

    If ``rows`` is not a plain file scan (a stream, for example), pass a scan of its files as ``reference_df``.
    If ``by`` is set, range-partition on that column.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    scan_df = rows if reference_df is None else reference_df
    is_small = (
        0 < len(scan_df.inputFiles()) <= parallelism // 2
        and scan_df.rdd.getNumPartitions() <= parallelism
    )
    if not is_small:
        return rows
    return (
        rows.repartitionByRange(parallelism, by)
        if by
        else rows.repartition(parallelism)
    )
