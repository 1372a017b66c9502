"""A mergeable summary of the most frequent keys (heavy hitters)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.selection import top_k


def find_frequent_keys(
    weighted_df: DataFrame, key: str, num_counters: int
) -> DataFrame:
    """Reduce rows of ``key`` and ``count`` to a Misra-Gries summary of at most ``num_counters`` rows.

    The input may include earlier summaries. In any merge order, counts are never overestimated, and are underestimated
    by at most the total divided by ``num_counters + 1`` (Agarwal et al., Mergeable Summaries, PODS 2012).
    """
    counts_df = weighted_df.groupBy(key).agg(F.sum("count").alias("count"))
    top_keys_df = top_k(counts_df, [F.desc("count"), key], num_counters + 1, "rank")
    cutoff_count = F.max(
        F.when(F.col("rank") > num_counters, F.col("count")).otherwise(0)
    ).over(Window.partitionBy())
    return top_keys_df.select(
        key, (F.col("count") - cutoff_count).alias("count")
    ).filter(F.col("count") > 0)
