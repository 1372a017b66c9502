"""Count distinct members observed within a time tolerance of each query timestamp, without a range join.

Time is bucketed into blocks of twice the tolerance. Regardless of how often it was observed, a member is present for a
prefix of a block, a suffix, or both. Timestamps are in microseconds, in the ``at`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import floor_div
from hazeline.operators.running import with_preceding_aggregates, total
from hazeline.operators.skew import HotKeys


def time_block(timestamp: Column, tolerance_us: int) -> Column:
    """Return the index of the time block containing ``timestamp``."""
    return floor_div(timestamp, 2 * tolerance_us)


def build_presence(
    observations_df: DataFrame, keys: Sequence[str], tolerance_us: int
) -> DataFrame:
    """Build presence intervals per key and ``block``, covering timestamps up to ``until`` and from ``since`` onward."""
    start = F.col("at") - tolerance_us
    end = F.col("at") + tolerance_us
    null_timestamp = F.lit(None).cast("bigint")
    intervals = F.array(
        F.struct(
            time_block(start, tolerance_us).alias("block"),
            null_timestamp.alias("until"),
            start.alias("since"),
        ),
        F.struct(
            time_block(end, tolerance_us).alias("block"),
            end.alias("until"),
            null_timestamp.alias("since"),
        ),
    )
    return merge_presence(observations_df.select(*keys, F.inline(intervals)), keys)


def merge_presence(
    presence_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge presence rows by key and block, computing any additional aggregates."""
    return presence_df.groupBy(*keys, "block").agg(
        F.max("until").alias("until"), F.min("since").alias("since"), *extra_aggs
    )


def count_present(
    queries_df: DataFrame,
    presence_df: DataFrame,
    keys: Sequence[str],
    tolerance_us: int,
    output_col: str,
    is_skewed: bool = False,
) -> DataFrame:
    """Add to each query row the count of presence rows with its key that cover its ``at``. Queries must be distinct.

    Set ``is_skewed`` if a single key and block may have too many rows for one task.
    """

    def delta_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    partition_cols = [*keys, "block"]
    until = F.col("until")
    since = F.col("since")
    boundary_events = F.array(
        delta_event(F.when(until.isNotNull(), F.col("block") * (2 * tolerance_us)), 1),
        delta_event(F.when(since <= until, since).otherwise(until + 1), -1),
        delta_event(since, 1),
    )
    deltas_df = (
        presence_df.select(*partition_cols, F.inline(boundary_events))
        .filter(F.isnotnull("at"))
        .groupBy(*partition_cols, "at")
        .agg(F.sum("change").alias("change"))
    )
    query_events_df = queries_df.withColumns(
        {"block": time_block(F.col("at"), tolerance_us), "asked": F.lit(True)}
    )
    # Deltas sort before queries with the same timestamp because their ``asked`` is null.
    order_by = ["at", "asked", *queries_df.drop(*keys, "at").columns]
    events_df = deltas_df.unionByName(query_events_df, allowMissingColumns=True)
    running_counts_df = with_preceding_aggregates(
        events_df,
        partition_cols,
        order_by,
        {output_col: total(F.col("change"))},
        None if is_skewed else HotKeys(partition_cols),
    )
    return running_counts_df.filter("asked").select(
        *queries_df.columns, F.zeroifnull(output_col).alias(output_col)
    )
