"""Skew-tolerant pairwise comparison within hash buckets, without materialising a row per pair.

Each bucket is hash-partitioned into blocks of bounded size, and each pair of blocks to compare forms a tile. Tiles are
assigned to tasks independently, so a hot bucket is spread across the cluster. Pairs exist only as index arrays inside
a task.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import parent_indices, slice_by_size, concat_ranges, run_starts

Pairs = tuple[np.ndarray, np.ndarray]

TILE_KEY = ("bucket", "low_block", "high_block")
TILE_BLOCK_KEY = (*TILE_KEY, "block")

_PAIR_BATCH_SIZE = 1 << 16


def replicate_to_tiles(members: DataFrame, is_settled: Column) -> DataFrame:
    """Replicate each bucket member to its tiles, adding the ``TILE_BLOCK_KEY`` columns.

    Members have an ``id``, a ``bucket``, and that bucket's ``open_blocks`` and ``settled_blocks`` counts. Settled
    members are already in the same component, so they are compared only with the remaining (open) members. The cost
    is therefore linear in the number of settled members.
    """
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(is_settled, open_blocks + F.pmod(id_hash, settled_blocks)).otherwise(
        F.pmod(id_hash, open_blocks)
    )
    n_partners = F.when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    tiled = members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return tiled.withColumns(tile_cols).drop("partner", "open_blocks", "settled_blocks")


def map_tiles(
    tiled: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a kernel to batches of complete tiles, sorted by ``TILE_BLOCK_KEY``."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(kernel, _rebatch_by_tile(batches))

    return (
        tiled.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_BLOCK_KEY, "id")
        .mapInArrow(apply_kernel, schema)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(
            run_starts(*(rows[name].to_numpy() for name in TILE_KEY))
        )[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def tile_pairs(rows: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the row index pairs to compare within each tile, in bounded batches."""
    bucket, low, high, block = (rows[name].to_numpy() for name in TILE_BLOCK_KEY)
    right_starts = np.where(
        low == high, np.arange(1, len(rows) + 1), _run_ends(bucket, low, high, block)
    )
    counts = _run_ends(bucket, low, high) - right_starts
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        yield chunk.start + parent_indices(counts[chunk]), concat_ranges(
            right_starts[chunk], counts[chunk]
        )


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(*columns)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


class FirstCollisionFilter:
    """Deduplicate pairs across hash tables by keeping each pair only in the first table where it collides."""

    def __init__(self, all_buckets: np.ndarray, bucket: np.ndarray):
        is_earlier = np.cumsum(all_buckets == bucket[:, None], axis=1) == 0
        sentinels = np.arange(len(bucket))[:, None]
        self._earlier = np.ascontiguousarray(
            np.where(is_earlier, all_buckets, sentinels).T
        )

    def among(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the pairs that do not collide in any earlier table."""
        for buckets in self._earlier:
            no_collision = buckets[left] != buckets[right]
            left = left[no_collision]
            right = right[no_collision]
        return left, right
