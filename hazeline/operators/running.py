"""Running and rolling aggregates that never process a hot key in a single task.

A plain window sends all rows of a key to one task. These operators split a hot key's rows into chunks, aggregate each
chunk, run a window over those few partial aggregates, and prepend to each chunk one row aggregating all earlier chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.operators.skew import HotKeys, salted_join
from hazeline.operators.spreading import repartition_by_key, repartition_by_range
from hazeline.workspace import materialize

CHUNK_COLUMN = "_chunk"
_BLOCK_COLUMN = "_block"

# Chunks are hash-partitioned across a window's tasks, so each task must have room for several.
_CHUNKS_PER_TASK = 4


class Measure(NamedTuple):
    """A mergeable aggregate: its input expression, aggregate function, and function to merge two partial results."""

    value: Column
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Measure:
    """Return a measure for the sum of the non-null values."""
    return Measure(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def peak(value: Column) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(value, F.max, F.greatest)


def assign_range_chunks(
    df: DataFrame, order_by: Sequence[str], size: int = 0
) -> DataFrame:
    """Range-partition rows into even chunks numbered in ``CHUNK_COLUMN``, splitting hot keys and partial sort ties.

    Given an estimated row count in ``size``, larger inputs produce more chunks rather than larger ones.
    Range boundaries are sampled, so the result must be materialized before it is reused.
    """
    return repartition_by_range(df, order_by, size * _CHUNKS_PER_TASK).withColumn(
        CHUNK_COLUMN, F.spark_partition_id()
    )


def _chunk_totals(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    return df.groupBy(*keys, CHUNK_COLUMN).agg(
        *(measure.fold(name).alias(name) for name, measure in measures.items())
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    hot_keys: HotKeys | None = None,
    size: int = 0,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows of the same key. A key's first row gets null.

    If ``hot_keys`` is given, only those keys are chunked. Otherwise all keys are, and ``keys`` may be empty.
    The task count scales with the row estimate from ``hot_keys``, or else from ``size``, if available.
    """
    chunked_row_count = size if hot_keys is None else hot_keys.hot_rows

    def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: measure.fold(name).over(preceding_window)
                for name, measure in measures.items()
            }
        )

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return aggregate_preceding(
            repartition_by_key(input_df, keys, hot_keys.all_rows),
            Window.partitionBy(*keys).orderBy(*order_by),
        )

    def aggregate_in_chunks(input_df: DataFrame) -> DataFrame:
        chunked_df = materialize(
            assign_range_chunks(input_df, [*keys, *order_by], chunked_row_count)
        )
        prefix_df = aggregate_preceding(
            _chunk_totals(chunked_df, keys, measures),
            Window.partitionBy(*keys).orderBy(CHUNK_COLUMN),
        )
        combined_df = chunked_df.withColumn("_own", F.lit(True)).unionByName(
            prefix_df, allowMissingColumns=True
        )
        combined_df = repartition_by_key(
            combined_df, [*keys, CHUNK_COLUMN], chunked_row_count
        )
        return (
            aggregate_preceding(
                combined_df,
                Window.partitionBy(*keys, CHUNK_COLUMN).orderBy("_own", *order_by),
            )
            .filter("_own")
            .drop("_own", CHUNK_COLUMN)
        )

    df = df.withColumns({name: measure.value for name, measure in measures.items()})
    if hot_keys is None:
        return aggregate_in_chunks(df)
    return hot_keys.divide(df, aggregate_by_key, aggregate_in_chunks)


def with_rolling_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    window_micros: int,
    measures: Mapping[str, Measure],
    include_start: bool = False,
) -> DataFrame:
    """Add each measure per key over a trailing window of ``window_micros``, up to and including the row's time.

    The key columns come from ``hot_keys``, and the ``at`` column holds times in microseconds. Time is split into blocks
    of one window length, so each window covers the tail of one block and the head of the next. For the tail, every row
    is copied to the block in which it expires. Both parts are running aggregates, which for a hot key are chunked by
    rank rather than by time. Nothing is subtracted, so maxima are supported and sums lose no precision. The cost per
    row is independent of the window size.
    """
    block_keys = [*hot_keys.keys, _BLOCK_COLUMN]
    head_cols, tail_cols = (
        {name: f"_{part}_{name}" for name in measures} for part in ("head", "tail")
    )

    def add_expiry_rows(input_df: DataFrame) -> DataFrame:
        """Emit each row plus a copy at the last instant before it expires, with only its values, in tail columns."""
        is_original = F.col("_stays")
        expiry_offset = window_micros if include_start else window_micros - 1
        original_exprs = {
            name: F.when(is_original, F.col(name))
            for name in input_df.columns
            if name not in (*block_keys, "at")
        }
        shifted_exprs = {
            name: F.col(name) + F.when(is_original, 0).otherwise(offset)
            for name, offset in ((_BLOCK_COLUMN, window_micros), ("at", expiry_offset))
        }
        tail_exprs = {
            tail_col: F.when(~is_original, F.col(name))
            for name, tail_col in tail_cols.items()
        }
        return input_df.withColumn(
            "_stays", F.explode(F.lit([True, False]))
        ).withColumns(original_exprs | shifted_exprs | tail_exprs)

    def merge_partials(
        input_df: DataFrame, partial_cols: Mapping[str, str]
    ) -> DataFrame:
        merged_exprs = {
            name: measure.combine(F.col(name), F.col(partial_cols[name]))
            for name, measure in measures.items()
        }
        return input_df.withColumns(merged_exprs).drop(*partial_cols.values())

    def aggregate_regular_keys(regular_df: DataFrame) -> DataFrame:
        asc_window, desc_window = (
            Window.partitionBy(*block_keys).orderBy(sort_fn("at"))
            for sort_fn in (F.asc, F.desc)
        )
        tail_aggs = {
            tail_col: measures[name].fold(tail_col).over(desc_window)
            for name, tail_col in tail_cols.items()
        }
        head_aggs = {
            name: measure.fold(name).over(asc_window)
            for name, measure in measures.items()
        }
        partials_df = (
            add_expiry_rows(regular_df)
            .withColumns(tail_aggs)
            .filter("_stays")
            .withColumns(head_aggs)
        )
        return merge_partials(partials_df, tail_cols).drop("_stays", _BLOCK_COLUMN)

    def aggregate_hot_keys(hot_df: DataFrame) -> DataFrame:
        hot_df = materialize(hot_df)
        agg_exprs = (
            measure.fold(name).alias(name) for name, measure in measures.items()
        )
        per_timestamp_df = hot_df.groupBy(*block_keys, "at").agg(*agg_exprs)
        head_measures = {
            head_col: measures[name]._replace(value=F.col(name))
            for name, head_col in head_cols.items()
        }
        tail_measures = {
            tail_col: measures[name]._replace(value=F.col(tail_col))
            for name, tail_col in tail_cols.items()
        }
        timeline_df = add_expiry_rows(
            with_preceding_aggregates(
                per_timestamp_df, block_keys, ["at"], head_measures
            )
        ).withColumn("_backwards", -F.col("at"))
        rolling_df = with_preceding_aggregates(
            timeline_df, block_keys, ["_backwards", "_stays"], tail_measures
        ).filter("_stays")
        rolling_df = merge_partials(
            merge_partials(rolling_df, head_cols), tail_cols
        ).select(*hot_keys.keys, "at", *measures)
        base_df = hot_df.drop(_BLOCK_COLUMN, *measures)
        return salted_join(base_df, rolling_df, [*hot_keys.keys, "at"], base_df.columns)

    value_exprs = {name: measure.value for name, measure in measures.items()}
    blocks_df = df.withColumns(
        {_BLOCK_COLUMN: F.col("at") - F.pmod("at", F.lit(window_micros)), **value_exprs}
    )
    return hot_keys.divide(blocks_df, aggregate_regular_keys, aggregate_hot_keys)
