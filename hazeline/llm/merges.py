"""Byte-pair encoding (BPE) as a deterministic finite-state transducer that reads bytes and emits token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. So the last token of a prefix is the
unique token that ends there and can follow the last token of the preceding prefix. A state lists the partially
matched candidate tokens, each as its bytes so far, its previous token, and the count emitted since it started.
The state space is finite but too large to precompute, so transitions are built lazily.
"""

import math
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from hazeline.llm.arrays import slice_by_size, mix64

Merge = tuple[bytes, bytes]
State = tuple[int, ...]

_NUM_BYTE_VALUES = 256
_NO_TOKEN = -1
_ROOT = 0
_START_STATE: State = (_ROOT, _NO_TOKEN, 0)

# About 150 MB. The table is reset when full, which costs time but does not affect the counts.
_MAX_TRANSITIONS = 1 << 20

# Below this many active pieces, a scalar loop is cheaper than a vectorized step.
_MIN_VECTORIZED_BATCH = 24


class _TransitionTable:
    """A linear-probing hash table that maps (state, byte) keys to a ``target`` state and an ``emitted`` count."""

    def __init__(self, capacity: int):
        self.size = 0
        self.edges = np.full(capacity, -1)
        self.target, self.emitted = np.zeros((2, capacity), np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        slots = (mix64(keys) % len(self.edges)).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.edges[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.edges)
        return slots

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys, which must be new and distinct, retrying those that collide on a slot."""
        self.size += len(keys)
        while len(keys):
            self.edges[slots := self.slots(keys)] = keys
            is_inserted = self.edges[slots] == keys
            self.target[slots[is_inserted]], self.emitted[slots[is_inserted]] = values[
                is_inserted
            ].T
            keys = keys[~is_inserted]
            values = values[~is_inserted]


class MergeTransducer:
    """Counts the BPE tokens in pieces of text, given a ranked list of merges."""

    def __init__(
        self, merges: Iterable[Merge], most_transitions: int = _MAX_TRANSITIONS
    ):
        self._most_transitions = most_transitions
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {bytes([byte]): byte for byte in range(_NUM_BYTE_VALUES)}
        for left, right in merges:
            pair = (vocab.get(left), vocab.get(right))
            token = len(vocab)
            # Skip unreachable merges, where an earlier merge always consumes some of their bytes.
            if None not in pair and self._stay_apart(*pair, before=token):
                vocab[left + right], self._halves[token], self._merged[pair] = (
                    token,
                    pair,
                    token,
                )

        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_bytes, token in vocab.items():
            node = _ROOT
            for byte in token_bytes:
                node = self._children.setdefault(
                    node + byte, (len(self._children) + 1) * _NUM_BYTE_VALUES
                )
            self._token_at[node] = token
        self._forget_states()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each piece of ``data`` delimited by ``offsets``, by summing its transition outputs.

        A transition emits a negative count if its byte merges tokens that were already counted.
        """
        totals = np.zeros(len(offsets) - 1, np.int64)
        for chunk in slice_by_size(np.diff(offsets), self._most_transitions // 2):
            if self._transitions.size > self._most_transitions:
                self._forget_states()
            totals[chunk] = self._run_in_step(
                data, offsets[:-1][chunk], offsets[1:][chunk]
            )
        return totals

    def _run_in_step(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Advance all pieces in lockstep, one byte at a time, and return their token counts."""
        totals = np.zeros(len(positions), np.int64)
        table = self._transitions
        active_pieces = np.flatnonzero(positions < ends)
        positions = positions[active_pieces]
        state_ids = np.zeros(len(active_pieces), np.int64)
        while len(active_pieces) >= _MIN_VECTORIZED_BATCH:
            keys = state_ids * _NUM_BYTE_VALUES + data[positions]
            slots = table.slots(keys)
            if (is_missing := table.edges[slots] < 0).any():
                self._build(np.unique(keys[is_missing]))
                slots[is_missing] = table.slots(keys[is_missing])
            totals[active_pieces] += table.emitted[slots]
            has_next = positions + 1 < ends[active_pieces]
            active_pieces = active_pieces[has_next]
            positions = positions[has_next] + 1
            state_ids = table.target[slots[has_next]].astype(np.int64)

        cached_step = lru_cache(1 << 16)(self._step)
        for piece, position, state_id in zip(active_pieces, positions, state_ids):
            state, total = self._states[state_id], 0
            for byte in data[position : ends[piece]].tobytes():
                state, emitted = cached_step(state, byte)
                total += emitted
            totals[piece] += total
        return totals

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return whether no merge with a rank less than ``before`` crosses the boundary between two tokens.

        Token ids are merge ranks. Merges are undone latest first. For equal ranks, the leftmost merge applies first.
        """
        while self._merged.get((left, right), math.inf) >= before:
            if left < _NUM_BYTE_VALUES and right < _NUM_BYTE_VALUES:
                return True
            if left > right:
                before, left = left, self._halves[left][1]
            else:
                before, right = right + 1, self._halves[right][0]
        return False

    def _forget_states(self) -> None:
        self._transitions = _TransitionTable(2 * self._most_transitions)
        self._numbers: dict[State, int] = {_START_STATE: 0}
        self._states: list[State] = [_START_STATE]

    def _build(self, keys: np.ndarray) -> None:
        transitions = []
        for key in keys.tolist():
            state, emitted = self._step(
                self._states[key // _NUM_BYTE_VALUES], key % _NUM_BYTE_VALUES
            )
            transitions.append(
                (self._numbers.setdefault(state, len(self._states)), emitted)
            )
            if len(self._numbers) > len(self._states):
                self._states.append(state)
        self._transitions.add(keys, np.array(transitions))

    def _step(self, state: State, byte: int) -> tuple[State, int]:
        """Extend the candidate tokens by a byte. Trie node ids are multiples of 256, so node + byte is an edge key."""
        state_iter = iter(state)
        candidates, last_token, emitted = [], None, 0
        for node, prev_token, token_count in zip(state_iter, state_iter, state_iter):
            if node := self._children.get(node + byte):
                candidates += node, prev_token, token_count
                token = None if last_token is not None else self._token_at.get(node)
                if token is not None and (
                    prev_token == _NO_TOKEN or self._stay_apart(prev_token, token)
                ):
                    last_token, emitted = token, 1 - token_count
        candidates[2::3] = [token_count + emitted for token_count in candidates[2::3]]
        return (*candidates, _ROOT, last_token, 0), emitted
