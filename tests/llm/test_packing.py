"""Tests for sequence packing: a hand-computed example, a reference implementation and plan invariants."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from hazeline.llm.packing import SequenceCosts, best_fit, fill_sequences, pack_sequences
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

# The cost per token is 1.625 at sequence length 4, 1.5 at length 8, and 1.625 at length 16.
COSTS = SequenceCosts((4, 8, 16), overhead=2, attention_span=32)


def token_counts_df(spark, rows):
    return create_dataframe(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def token_ids_df(spark, rows):
    return create_dataframe(
        spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32())
    )


def test_selects_cheapest_length_packs_best_fit_and_shrinks_sequences(spark):
    plan_df = pack_sequences(
        token_counts_df(spark, enumerate([11, 6, 5, 3, 2])), COSTS, end_tokens=0
    )
    assert_same_rows(
        plan_df.select(
            "doc_id", "sequence_id", "position", "sequence_length", "sequence_tokens"
        ),
        [
            (0, 0, 0, 16, 16),
            (2, 0, 11, 16, 16),
            (1, 1, 0, 8, 8),
            (4, 1, 6, 8, 8),
            (3, 2, 0, 4, 3),
        ],
    )


def test_best_fit_selects_smallest_sufficient_capacity():
    rng = random.Random(10)
    sizes = sorted((rng.randint(1, 16) for _ in range(500)), reverse=True)
    remaining_capacities = []
    for size, sequence_id in zip(sizes, best_fit(sizes, COSTS)[0]):
        candidates = [capacity for capacity in remaining_capacities if capacity >= size]
        if not candidates:
            remaining_capacities.append(8 if size <= 8 else 16)
        assert remaining_capacities[sequence_id] == min(
            candidates, default=remaining_capacities[-1]
        )
        remaining_capacities[sequence_id] -= size


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng = random.Random(11)
    token_counts = {doc_id: int(rng.lognormvariate(6, 1.3)) for doc_id in range(3000)}
    plan = pack_sequences(
        token_counts_df(spark, token_counts.items()), pieces_per_shard=1000
    ).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    lengths = {}
    for piece in sorted(plan, key=lambda piece: piece.piece_no):
        assert (
            piece.token_start == tokens_per_doc[piece.doc_id] == 8192 * piece.piece_no
        )
        tokens_per_doc[piece.doc_id] += piece.n_tokens
    for piece in sorted(plan, key=lambda piece: piece.position):
        assert piece.position == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.n_tokens
        lengths[piece.sequence_id] = piece.sequence_length
    assert tokens_per_doc == {
        doc_id: count + 1 for doc_id, count in token_counts.items()
    }
    assert lengths == {
        sequence_id: min(n for n in SequenceCosts().lengths if n >= used)
        for sequence_id, used in tokens_per_sequence.items()
    }
    assert sum(tokens_per_sequence.values()) > 0.99 * sum(lengths.values())
    assert_same_rows(
        pack_sequences(
            token_counts_df(spark, reversed(token_counts.items())),
            pieces_per_shard=1000,
        ),
        plan,
    )


def test_pack_sequences_handles_edge_case_rows(spark):
    rows = [(1, None), (2, -5), (None, 3), (3, 2), (3, 2), (4, 32)]
    plan_df = pack_sequences(
        with_conflicting_columns(token_counts_df(spark, rows)), COSTS
    )
    assert_same_rows(
        plan_df.select("doc_id", "copy_no", "piece_no", "n_tokens"),
        [
            (1, 0, 0, 1),
            (2, 0, 0, 1),
            (None, 0, 0, 4),
            (3, 0, 0, 3),
            (3, 1, 0, 3),
            (4, 0, 0, 16),
            (4, 0, 1, 16),
            (4, 0, 2, 1),
        ],
    )
    assert pack_sequences(token_counts_df(spark, [])).isEmpty()


def test_duplicate_rows_are_numbered_and_distributed_across_shards(spark):
    plan_df = pack_sequences(
        spark.range(25_000).selectExpr("7 AS doc_id", "3 AS n_tokens"),
        COSTS,
        pieces_per_shard=5000,
    )
    counts_df = plan_df.selectExpr(
        "count(DISTINCT copy_no)", "count(*)", "count(DISTINCT sequence_id % 5)"
    )
    assert counts_df.first() == (25_000, 25_000, 5)


def test_documents_round_trip_through_filled_sequences(spark):
    rng = random.Random(12)
    end_token = 999
    pad_token = -1
    tokens_by_doc = {
        doc_id: sorted(rng.sample(range(end_token), rng.randint(0, 40)))
        for doc_id in range(200)
    }
    pieces_by_doc = defaultdict(list)
    for sequence in fill_sequences(
        token_ids_df(spark, tokens_by_doc.items()), end_token, pad_token, COSTS
    ).collect():
        assert len(sequence.input_ids) in COSTS.lengths
        end_offsets = [
            *sequence.positions[1:],
            len(sequence.input_ids) - sequence.input_ids.count(pad_token),
        ]
        for doc_id, start, stop in zip(
            sequence.doc_ids, sequence.positions, end_offsets, strict=True
        ):
            pieces_by_doc[doc_id].append(sequence.input_ids[start:stop])
    reconstructed = {
        doc_id: sum(sorted(pieces), []) for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*tokens, end_token] for doc_id, tokens in tokens_by_doc.items()
    }


def test_fill_sequences_handles_edge_case_rows(spark):
    rows = [(1, None), (None, [3, None, 4]), (2, [5] * 4), (2, [5] * 4)]
    sequences_df = fill_sequences(
        with_conflicting_columns(token_ids_df(spark, rows)),
        end_token=9,
        pad_token=0,
        costs=COSTS,
    )
    assert_same_rows(
        sequences_df.drop("sequence_id"),
        [
            ([5, 5, 5, 5, 9, 3, 4, 9], [2, None], [0, 5]),
            ([5, 5, 5, 5, 9, 9, 0, 0], [2, 1], [0, 5]),
        ],
    )
    assert fill_sequences(token_ids_df(spark, []), end_token=9, pad_token=0).isEmpty()


def test_sequence_costs_rejects_empty_lengths():
    with pytest.raises(ValueError, match="at least one length"):
        SequenceCosts(())
