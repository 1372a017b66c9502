"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.limits import BROADCAST_ROWS, ROWS_PER_PART, SHUFFLE_PARTITIONS

Transform = Callable[[DataFrame], DataFrame]

MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_MIN_SAMPLE_HITS = 100

# Salt buckets are hash-partitioned, so a few per task are needed to balance the load. More would not help.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys, grouped by the number of salt buckets each one needs.

    ``all_rows`` estimates the total row count, and ``hot_rows`` the number of rows whose key may be hot.
    Both are 0 if the whole input fits in one bucket.
    """

    keys: Sequence[str]
    by_parts: dict[int, list[int]] = field(default_factory=dict)
    all_rows: int = 0
    hot_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.by_parts)

    def parts(self) -> Column:
        """Return the number of salt buckets for a row's key, always a power of two.

        Unlisted keys get one bucket. If the hot key list was truncated, an unlisted key may be as large as the
        smallest listed key, so it gets the same number of buckets as that key.
        """
        hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        when_clauses = (
            f"WHEN {hash_sql} IN ({','.join(map(str, hashes))}) THEN {n}"
            for n, hashes in self.by_parts.items()
        )
        default_buckets = (
            1
            if sum(map(len, self.by_parts.values())) < MAX_HOT_KEYS
            else min(self.by_parts)
        )
        return (
            F.expr(f"CASE {' '.join(when_clauses)} ELSE {default_buckets} END")
            if self
            else F.lit(1)
        )

    def may_be_hot(self) -> Column:
        """Return whether a row's key needs splitting. If the hot key list was truncated, every key counts as hot."""
        return self.parts() > 1

    def divide(self, rows: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply the ``hot`` transform to rows with hot keys and ``regular`` to the rest, then union the results."""
        if not self:
            return regular(rows)
        is_hot = self.may_be_hot()
        return regular(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))

    def treat(self, rows: DataFrame, hot: Transform) -> DataFrame:
        """Apply the ``hot`` transform to rows with hot keys, leaving the rest unchanged."""
        return self.divide(rows, lambda df: df, hot)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], row_cost: int = 1) -> HotKeys:
    """Estimate which keys are hot from a sample, weighting each row as ``row_cost`` regular rows.

    The estimate only affects partitioning, never results.
    """
    rows_per_bucket = max(1, ROWS_PER_PART.of(rows) // row_cost)
    max_buckets = _PARTS_PER_TASK * SHUFFLE_PARTITIONS.of(rows)
    fraction = min(1.0, _MIN_SAMPLE_HITS / rows_per_bucket)
    sample_threshold = rows_per_bucket * fraction
    sample_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("digest"))
    )
    counts_df = (
        sample_df.rollup("digest").count().filter(F.col("count") > sample_threshold)
    )
    hits_by_hash = dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    total_hits = hits_by_hash.pop(None, 0)
    hot_hits = (
        sum(hits_by_hash.values()) if len(hits_by_hash) < MAX_HOT_KEYS else total_hits
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, hits in hits_by_hash.items():
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(min(hits / sample_threshold, max_buckets)))
        ].append(key_hash)
    return HotKeys(
        keys,
        dict(hashes_by_bucket_count),
        round(total_hits / fraction),
        round(hot_hits / fraction),
    )


def null_safe_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named key columns using null-safe equality, plus an optional extra condition."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    joined_df = rows.join(
        other.withColumnsRenamed(key_aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left ``null_safe_join``, salting any hot keys in ``rows``.

    Rows with a hot key are assigned to salt buckets by hashing their ``identity`` columns, and matching rows of
    ``other`` are replicated to each bucket. Unless ``hot`` is given, detecting hot keys takes an extra pass over
    ``rows``, so pass a table scan or a materialized DataFrame.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return null_safe_join(rows, other, keys, how, where)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*identity), hot.parts()))
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.parts() - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    counted: int | None = None,
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast join if it has few enough rows and ``salted_join`` otherwise.

    If the lookup's row count is already known, pass it as ``counted`` to avoid counting again.
    """
    if (lookup.count() if counted is None else counted) <= BROADCAST_ROWS.of(rows):
        return null_safe_join(rows, F.broadcast(lookup), keys, how, where)
    return salted_join(rows, lookup, keys, identity, how, where)
