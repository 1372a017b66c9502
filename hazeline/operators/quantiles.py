"""Exact rank-based quantiles. Spark's built-in ``percentile`` holds all values of a group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.running import with_preceding_aggregates, total
from hazeline.operators.skew import HotKeys, salted_join
from hazeline.operators.spreading import repartition_by_key
from hazeline.workspace import materialize

MEDIAN_PERCENTILE = 50


def exact_percentile(
    df: DataFrame, hot_keys: HotKeys, value_col: str, percent: int
) -> DataFrame:
    """Return the row count (``rows``) and exact percentile of ``value_col``, grouped by ``hot_keys.keys``.

    Uses the nearest-rank method: the smallest value with at least ``percent`` percent of the rows at or below it.
    """

    def aggregate_percentile(ranked_df: DataFrame) -> DataFrame:
        return ranked_df.groupBy(*hot_keys.keys, "rows").agg(
            _percentile_bounds(value_col, percent)[0].alias(value_col)
        )

    return hot_keys.divide(
        df,
        lambda regular_df: aggregate_percentile(
            _rank_values(
                repartition_by_key(regular_df, hot_keys.keys, hot_keys.all_rows),
                hot_keys.keys,
                value_col,
            )
        ),
        lambda hot_df: aggregate_percentile(
            _rank_values_in_chunks(hot_df, hot_keys, value_col)
        ),
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each key's row count (``rows``) and median of ``value_col``. Each key's rows must fit in one task."""
    lower, upper = (
        bound.over(Window.partitionBy(*keys))
        for bound in _percentile_bounds(value_col, MEDIAN_PERCENTILE)
    )
    return (
        _rank_values(df, keys, value_col)
        .withColumn(output_col, (lower + upper) / 2)
        .drop("_reached")
    )


def with_median_of_hot_keys(
    df: DataFrame, hot_keys: HotKeys, value_col: str, output_col: str
) -> DataFrame:
    """Add the same columns as ``with_median``, for keys with any number of rows."""
    lower, upper = _percentile_bounds(value_col, MEDIAN_PERCENTILE)
    medians_df = (
        _rank_values_in_chunks(df, hot_keys, value_col)
        .groupBy(*hot_keys.keys, "rows")
        .agg(((lower + upper) / 2).alias(output_col))
    )
    return salted_join(
        df.drop("rows"),
        materialize(medians_df),
        hot_keys.keys,
        df.drop("rows").columns,
        hot=hot_keys,
    )


def _percentile_bounds(value_col: str, percent: int) -> list[Column]:
    """Return aggregates for the first value whose rank reaches the percentile and the first whose rank exceeds it."""
    rank_offset = F.col("_reached") * 100 - F.col("rows") * percent
    return [
        F.min(F.when(condition, F.col(value_col)))
        for condition in (rank_offset >= 0, rank_offset > 0)
    ]


def _rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(ordered_window).cast("bigint")
    return df.withColumns(
        {"_reached": row_number, "rows": F.count("*").over(unbounded_window)}
    )


def _rank_values_in_chunks(
    df: DataFrame, hot_keys: HotKeys, value_col: str
) -> DataFrame:
    """Return one row per key and distinct value, with the cumulative row count up to and including that value."""
    value_counts_df = df.groupBy(*hot_keys.keys, value_col).count()
    value_counts_df = with_preceding_aggregates(
        value_counts_df,
        hot_keys.keys,
        [value_col],
        {"below": total(F.col("count"))},
        size=hot_keys.hot_rows,
    )
    key_counts_df = df.groupBy(*hot_keys.keys).agg(F.count("*").alias("rows"))
    cumulative_count = F.coalesce("below", F.lit(0)) + F.col("count")
    return salted_join(
        value_counts_df, key_counts_df, hot_keys.keys, [value_col], hot=hot_keys
    ).withColumn("_reached", cumulative_count)
