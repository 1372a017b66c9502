"""Per-key row selection. Each task reduces its rows map-side first, so hot keys shuffle little data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ts", "id")
) -> DataFrame:
    """Return each key's last row by ``order_by``, by default its latest. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``k`` rows, ranked from 1 in ``rank_col``. Spark pushes down limits of up to 1000."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows overall, ranked from 1 in ``rank_col``. Only those rows are ranked in one task."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def collect_sorted_list(item: Column, *order_by: Column | str) -> Column:
    """Collect non-null items into an array sorted by ``order_by``, ascending with nulls first.

    The number of input rows must already be bounded.
    """
    return F.sort_array(
        F.collect_list(
            F.when(item.isNotNull(), F.struct(*order_by, item.alias("item")))
        )
    )["item"]
