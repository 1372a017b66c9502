"""Find hash bucket collisions with a single compact shuffle of the bucket keys.

With a good hash function, nearly every bucket holds one row, so keys far outnumber colliding rows. Keys are
shuffled as arrays packed by shard, and only members of colliding buckets are expanded into rows. Each batch sends
at most one member of a bucket to that bucket's primary shard, which avoids skew from hot buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.limits import IntConfig
from hazeline.llm.arrays import run_starts, mix64
from hazeline.workspace import materialize_to_parquet

# Number of keys a task sorts at once, on either side of the shuffle. Higher values give fewer, larger packed rows.
KEYS_PER_SHARD = IntConfig("spark.hazeline.keysPerShard", 1_000_000)

# An array of ids and a matrix with one row of buckets per id. A hasher yields one or more such chunks per batch.
BucketAssignments = tuple[np.ndarray, np.ndarray]
Hasher = Callable[[pa.RecordBatch], Iterable[BucketAssignments]]

_SHARD_BATCH_SCHEMA = (
    "shard bigint, is_shared boolean, ids array<bigint>, buckets array<bigint>"
)


def find_bucket_collisions(df: DataFrame, hasher: Hasher, num_tables: int) -> DataFrame:
    """Return (id, bucket) for buckets with more than one row. Each row has one bucket per hash table.

    ``df`` must be a materialized table with unique ids, so that a retried task produces the same packed rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_keys = KEYS_PER_SHARD.of(df)
    num_shards = max(parallelism, math.ceil(df.count() * num_tables / max_keys))

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _batch_by_key_count(
            (chunk for batch in batches for chunk in hasher(batch)), max_keys
        ):
            ids, buckets = map(np.concatenate, zip(*chunks))
            yield pack_by_shard(np.repeat(ids, num_tables), buckets.ravel(), num_shards)

    packed_df = df.mapInArrow(hash_and_pack, _SHARD_BATCH_SCHEMA)
    return materialize_to_parquet(
        packed_df.groupBy("shard").applyInArrow(
            _filter_colliding_members, "id bigint, bucket bigint"
        )
    )


def _batch_by_key_count(
    chunks: Iterable[BucketAssignments], max_keys: int
) -> Iterator[list[BucketAssignments]]:
    """Group consecutive chunks into batches of at most ``max_keys`` keys. An oversized chunk gets its own batch."""
    batch, key_count = [], 0
    for ids, buckets in chunks:
        if batch and key_count + buckets.size > max_keys:
            yield batch
            batch, key_count = [], 0
        batch.append((ids, buckets))
        key_count += buckets.size
    if batch:
        yield batch


def pack_by_shard(ids: np.ndarray, buckets: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack each (id, bucket) pair exactly once into arrays grouped by shard and ``is_shared``.

    Pairs that collide within this batch are flagged as shared. One member of each bucket goes to the bucket's
    primary shard, and the rest are salted by id to spread them across shards.
    """
    is_first, is_shared = _first_and_duplicate_masks(buckets)
    shard_ids = (
        np.where(is_first, mix64(buckets), mix64(buckets ^ mix64(ids).view(np.int64)))
        % shards
    )
    group_keys = (2 * shard_ids + is_shared).astype(np.min_scalar_type(2 * shards))
    order = np.argsort(group_keys, kind="stable")
    starts = np.flatnonzero(run_starts(group_keys[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    group_keys = group_keys[order[starts]].astype(np.int64)
    list_columns = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (ids, buckets)
    )
    return pa.record_batch(
        [group_keys // 2, group_keys % 2 == 1, *list_columns],
        ["shard", "is_shared", "ids", "buckets"],
    )


def _filter_colliding_members(received: pa.Table) -> pa.Table:
    ids, buckets = (
        pc.list_flatten(received[name]).to_numpy() for name in ("ids", "buckets")
    )
    shared_in_batch = np.repeat(
        received["is_shared"].to_numpy(),
        pc.list_value_length(received["ids"]).to_numpy(),
    )
    _, shared_in_shard = _first_and_duplicate_masks(buckets)
    return pa.table({"id": ids, "bucket": buckets}).filter(
        shared_in_batch | shared_in_shard
    )


def _first_and_duplicate_masks(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: one occurrence of each bucket, and all occurrences of duplicated buckets."""
    order = np.argsort(buckets)
    is_run_start = run_starts(buckets[order])
    is_first, is_shared = np.empty((2, len(buckets)), bool)
    is_first[order], is_shared[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_shared
