"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Each piece goes into the open sequence, of any length, with the least remaining capacity that fits it. If none fits, a
new sequence is opened at the sufficient length with the lowest cost per token. Finally, each sequence is downsized to
the cheapest length that fits its contents. Only documents that exceed the maximum length are split.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.numbering import with_increasing_ids
from hazeline.workspace import materialize_to_parquet

_PIECE_COLUMNS = ("doc_id", "copy_no", "piece_no", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "position", "sequence_length", "sequence_tokens")

_COPY_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SequenceCosts:
    """The allowed sequence ``lengths`` and their training cost model, measured in tokens.

    The cost is a fixed ``overhead`` plus the length plus a quadratic attention term, which doubles the per-token cost
    at ``attention_span``. With the defaults, length 2,048 has the lowest cost per token.
    """

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 64
    attention_span: float = 65_536

    def __post_init__(self):
        if (
            not self.lengths
            or min(self.lengths) < 1
            or self.overhead < 0
            or self.attention_span <= 0
        ):
            raise ValueError(
                "give at least one length; lengths and span must be positive, the overhead at least 0"
            )

    def cost(self, length: int) -> float:
        """Return the cost of one sequence. It increases with length, so the shortest length that fits is cheapest."""
        return self.overhead + length * (1 + length / self.attention_span)

    def to_open(self, n_tokens: int) -> int:
        """Return the length with the lowest cost per token that fits ``n_tokens``, preferring the longest on ties."""
        return min(
            (n for n in self.lengths if n >= n_tokens),
            key=lambda n: (self.cost(n) / n, -n),
        )

    def downsized(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the shortest allowed length that fits each token count."""
        lengths = np.sort(self.lengths)
        return lengths[np.searchsorted(lengths, token_counts)]


def best_fit(
    sizes: Sequence[int], costs: SequenceCosts
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in input order. Return each piece's sequence id and position, and each sequence's token count."""
    sequence_ids, positions, token_counts = [], [], []
    free_capacities: list[int] = []
    sequences_by_capacity: dict[int, list[int]] = defaultdict(list)
    for size in sizes:
        best_idx = bisect_left(free_capacities, size)
        if best_idx < len(free_capacities):
            capacity = free_capacities[best_idx]
            sequence_id = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[best_idx]
        else:
            capacity = costs.to_open(size)
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        positions.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        if not sequences_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        sequences_by_capacity[capacity - size].append(sequence_id)
    return sequence_ids, positions, token_counts


def pack_sequences(
    token_counts_df: DataFrame,
    costs: SequenceCosts = SequenceCosts(),
    end_tokens: int = 1,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Build a packing plan for documents (``doc_id``, ``n_tokens``), each followed by ``end_tokens`` separators.

    Returns one row per piece: ``doc_id``, ``copy_no``, ``piece_no``, its span in the document (``token_start``,
    ``n_tokens``), its placement (``sequence_id``, ``position``), and that sequence's ``sequence_length`` and used
    ``sequence_tokens``. Pieces are hash-partitioned into shards of about ``pieces_per_shard``, which are packed
    independently. This wastes about one sequence per shard. The plan is independent of input row order.

    Every row is packed. Null or negative counts are treated as 0, and null ids like any other id. Duplicate rows are
    distinguished by ``copy_no``, and ties in size are broken by id. Other columns are ignored, and empty input returns
    an empty result.
    """
    pieces_df = materialize_to_parquet(
        _split_into_pieces(token_counts_df, max(costs.lengths), end_tokens)
    )
    n_shards = max(1, math.ceil(pieces_df.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.select(_PIECE_COLUMNS).sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS[:3]),
            ]
        )
        local_ids, positions, token_counts = map(
            np.array, best_fit(table["n_tokens"].to_pylist(), costs)
        )
        sequence_ids = local_ids * n_shards + key[0].as_py()
        placement = (
            sequence_ids,
            positions,
            costs.downsized(token_counts)[local_ids],
            token_counts[local_ids],
        )
        return pa.table(
            [*table.columns, *placement], names=[*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS]
        )

    sharded_df = pieces_df.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(
        pack_shard,
        ", ".join(f"{name} bigint" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)),
    )


def fill_sequences(
    tokenized_df: DataFrame,
    end_token: int,
    pad_token: int,
    costs: SequenceCosts = SequenceCosts(),
) -> DataFrame:
    """Assemble tokenized documents (``doc_id``, ``token_ids``) into the sequences planned by ``pack_sequences``.

    Returns one row per sequence: ``sequence_id``, padded ``input_ids``, and the ``doc_ids`` and ``positions`` of its
    pieces, which a trainer uses to mask cross-document attention. ``end_token`` is appended to every document.

    Every row is packed, including duplicates and rows with a null id. Null lists are treated as empty, and null tokens
    are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    token_ids = F.coalesce(
        F.array_compact(F.col("token_ids").cast("array<int>")),
        F.array().cast("array<int>"),
    )
    terminated_df = tokenized_df.select(
        "doc_id", F.array_append(token_ids, end_token).alias("tokens")
    )
    documents_df = materialize_to_parquet(with_increasing_ids(terminated_df, "row_no"))
    plan_df = pack_sequences(
        documents_df.select("row_no", F.size("tokens")).toDF("doc_id", "n_tokens"),
        costs,
        end_tokens=0,
    )

    max_length = F.lit(max(costs.lengths))
    token_slices = F.transform(
        F.sequence(F.lit(1), F.size("tokens"), max_length),
        lambda start: F.slice("tokens", start, max_length),
    )
    pieces_df = documents_df.select(
        "row_no", "doc_id", F.posexplode(token_slices).alias("piece_no", "tokens")
    )
    assigned_df = pieces_df.join(
        plan_df.withColumnRenamed("doc_id", "row_no"), ["row_no", "piece_no"]
    )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", "tokens"))
    ).alias("pieces")
    pad_length = (
        (F.col("sequence_length") - F.col("sequence_tokens")).cast("int").alias("room")
    )
    return (
        assigned_df.groupBy("sequence_id", pad_length)
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.concat(
                F.flatten("pieces.tokens"),
                F.array_repeat(F.lit(pad_token), F.col("room")),
            ).alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.position").alias("positions"),
        )
    )


def _split_into_pieces(
    token_counts_df: DataFrame, max_length: int, end_tokens: int
) -> DataFrame:
    """Number duplicate rows in bounded batches, and split each into pieces of at most ``max_length`` tokens."""
    total_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)) + end_tokens
    df = token_counts_df.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id"), total_tokens.alias("total")
    ).count()
    last_copy_no = F.col("count") - 1
    batch_start = F.col("first")
    df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(_COPY_BATCH_SIZE)))
    )
    df = df.repartition("doc_id", "total", "first")
    df = df.withColumn(
        "copy_no",
        F.explode(
            F.sequence(
                batch_start, F.least(batch_start + _COPY_BATCH_SIZE - 1, last_copy_no)
            )
        ),
    )
    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    df = df.select("*", F.posexplode(piece_starts).alias("piece_no", "token_start"))
    size_cols = {
        "n_tokens": F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    }
    return df.withColumns(size_cols).select(
        *(F.col(name).cast("bigint") for name in _PIECE_COLUMNS)
    )
