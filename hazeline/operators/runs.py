"""Gaps and islands: maximal runs of consecutive readings with equal values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import micros_between
from hazeline.operators.running import CHUNK_COLUMN, assign_range_chunks
from hazeline.operators.skew import find_hot_keys
from hazeline.operators.spreading import repartition_by_key

_WHOLE_KEY_CHUNK = -1


def find_maximal_runs(
    readings_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    max_gap_micros: int | None = None,
    value_expr: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per run of a key's readings, ordered by ts and id, that match on the non-null ``compare_cols``.

    A gap longer than ``max_gap_micros`` also ends a run. Besides the keys and ``compare_cols``, each run has
    ``first_id``, ``started_at``, ``ended_at``, ``readings``, ``next_at`` (the time of the key's next reading, if
    any) and ``highest`` (the maximum of ``value_expr``). ``keep`` is a predicate on those columns that filters runs.

    Each reading starts as a partial run, and adjacent partial runs are merged. Hot keys are first merged within evenly
    sized range chunks. Only a key's first and last run in each chunk can cross a boundary, so only those are merged
    across chunks. Larger inputs produce more tasks rather than larger ones.
    """
    hot_keys = find_hot_keys(readings_df, keys)
    keep = F.lit(True) if keep is None else keep
    initial_runs_df = readings_df.select(
        *keys,
        *compare_cols,
        F.col("ts").alias("started_at"),
        F.col("id").alias("first_id"),
        (F.lit(0) if value_expr is None else value_expr).alias("highest"),
        F.col("ts").alias("ended_at"),
        F.lit(1).alias("readings"),
        F.lit(None).cast("timestamp").alias("next_at"),
        F.lit(None).cast("boolean").alias("_opens"),
    )

    def merge_runs(runs_df: DataFrame, estimated_rows: int) -> DataFrame:
        # Without hot keys the chunk column is constant. Spark drops it from the window's partitioning, so
        # repartitioning by it would cause a second shuffle.
        return _merge_partial_runs(
            repartition_by_key(
                runs_df, [*keys, CHUNK_COLUMN] if hot_keys else keys, estimated_rows
            ),
            keys,
            compare_cols,
            max_gap_micros,
        )

    def merge_runs_in_chunks(runs_df: DataFrame) -> DataFrame:
        chunked_df = assign_range_chunks(
            runs_df, [*keys, "started_at", "first_id"], hot_keys.hot_rows
        )
        chunk_runs_df = merge_runs(chunked_df, hot_keys.hot_rows)
        is_boundary_run = F.isnull("_opens") | F.isnull("next_at")
        return chunk_runs_df.filter(is_boundary_run | keep).withColumn(
            CHUNK_COLUMN,
            F.when(is_boundary_run, _WHOLE_KEY_CHUNK).otherwise(F.col(CHUNK_COLUMN)),
        )

    partial_runs_df = hot_keys.treat(
        initial_runs_df.withColumn(CHUNK_COLUMN, F.lit(_WHOLE_KEY_CHUNK)),
        merge_runs_in_chunks,
    )
    return (
        merge_runs(partial_runs_df, hot_keys.all_rows)
        .filter(keep)
        .drop(CHUNK_COLUMN, "_opens")
    )


def _merge_partial_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    max_gap_micros: int | None,
) -> DataFrame:
    """Merge adjacent partial runs within each chunk. ``_opens`` stays null while a run's predecessor is unknown."""
    ordered_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(
        "started_at", "first_id"
    )
    starts_new_run = F.lit(False)
    for name in compare_cols:
        starts_new_run |= F.col(name) != F.lag(name).over(ordered_window)
    if max_gap_micros is not None:
        starts_new_run |= (
            micros_between(F.lag("ended_at").over(ordered_window), "started_at")
            > max_gap_micros
        )
    flagged_df = runs_df.withColumns(
        {
            "_opens": F.coalesce("_opens", starts_new_run),
            "next_at": F.coalesce("next_at", F.lead("started_at").over(ordered_window)),
            "_position": F.row_number().over(ordered_window),
        }
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_df.withColumn("_run", F.count_if("_opens").over(running_window))
        .groupBy(*keys, CHUNK_COLUMN, "_run", *compare_cols)
        .agg(
            *(
                F.min_by(name, "_position").alias(name)
                for name in ("first_id", "started_at", "_opens")
            ),
            *(
                F.max_by(name, "_position").alias(name)
                for name in ("ended_at", "next_at")
            ),
            F.sum("readings").alias("readings"),
            F.max("highest").alias("highest"),
        )
        .drop("_run")
    )
