"""Find passages within a given edit distance of known items, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over words. Each step emits the current
word, and a random bit that depends only on the step and that word decides whether to advance. Identical passages
produce identical walks, and walks resynchronize soon after an edit, so a small edit distance gives a small Hamming
distance. Each hash table samples a few positions of the embedding. Tables are added until the target recall is reached
on edited copies of the items.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hazeline.llm.arrays import (
    random_odd_multipliers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Sliding window sizes in words. Each item is indexed using the largest size that fits within its shortest match.
WINDOW_WORDS = (1, 2, 4, 8, 16, 32, 64)

_SAMPLED_POSITIONS = 4
_TABLES_PER_WALK = 6
_MAX_WALKS = 200
_TRIAL_COPIES = 600
_WINDOW_BATCH_SIZE = 1 << 14
_SLOTS_PER_KEY = 32


class Items(NamedTuple):
    """The concatenated word hashes of all items, with each item's start offset and edit limit."""

    words: np.ndarray
    bounds: np.ndarray
    allowed_edits: np.ndarray

    @classmethod
    def of(cls, word_lists: Sequence[np.ndarray], edit_percent: int) -> "Items":
        """Build items from non-empty word lists, allowing edits to ``edit_percent`` of each item's words."""
        lengths = np.array([len(words) for words in word_lists], np.int64)
        words = np.concatenate([np.zeros(0, np.uint64), *word_lists])
        return cls(words, lengths_to_offsets(lengths), lengths * edit_percent // 100)


class Candidates(NamedTuple):
    """LSH collisions: the last sampled ``word`` position, the ``item``, and its ``start`` assuming no earlier edits."""

    word: np.ndarray
    item: np.ndarray
    start: np.ndarray


def embed(
    words: np.ndarray, starts: np.ndarray, step_multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a CGK walk from each start. Return the emitted 32-bit words (steps by starts) and their relative offsets."""
    emitted = np.empty((len(step_multipliers), len(starts)), np.uint32)
    walk_offsets = np.zeros((len(step_multipliers) + 1, len(starts)), np.uint8)
    for step, multiplier in enumerate(step_multipliers):
        words.take(starts + walk_offsets[step], out=emitted[step], mode="clip")
        np.add(
            walk_offsets[step],
            (emitted[step] * multiplier >= 2**31).view(np.uint8),
            out=walk_offsets[step + 1],
        )
    return emitted, walk_offsets


def _hash_keys(
    emitted: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    return sum(
        emitted[position] * multiplier
        for position, multiplier in zip(positions, multipliers)
    )


@dataclass(frozen=True)
class _HashTable:
    """Sorted hash keys of item windows sampled at ``places``, each with its item and last sampled word offset."""

    places: np.ndarray
    factors: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    last_word: np.ndarray

    def sieve(self) -> np.ndarray:
        """Build a prefilter on the leading bits of the keys, which rejects most windows with a single lookup."""
        prefix_bits = min(30, (_SLOTS_PER_KEY * len(self.keys) + 1).bit_length())
        prefilter = np.zeros(2**prefix_bits, bool)
        prefilter[self.keys >> (32 - prefix_bits)] = True
        return prefilter

    def collisions(
        self,
        prefilter: np.ndarray,
        starts: np.ndarray,
        emitted: np.ndarray,
        walk_offsets: np.ndarray,
    ) -> Candidates:
        keys = _hash_keys(emitted, self.places, self.factors)
        hits = np.flatnonzero(
            prefilter.take(keys >> (33 - len(prefilter).bit_length()))
        )
        first_entry = np.searchsorted(self.keys, keys[hits])
        is_match = self.keys.take(first_entry, mode="clip") == keys[hits]
        hits = hits[is_match]
        first_entry = first_entry[is_match]
        counts = np.searchsorted(self.keys, keys[hits], "right") - first_entry
        window_idx = np.repeat(hits, counts)
        entry_idx = concat_ranges(first_entry, counts)
        word_idx = starts[window_idx] + walk_offsets[self.places[-1], window_idx]
        return Candidates(
            word_idx, self.item[entry_idx], word_idx - self.last_word[entry_idx]
        )


class EditIndex:
    """An LSH index with enough hash tables to reach ``recall`` on item copies with the maximum allowed edits.

    ``measured_recall`` maps each window size to the fraction of these trial copies that were found. Recall is higher
    for copies with fewer edits, and exact matches are always found.
    """

    def __init__(self, items: Items, recall: float, seed: int = 0):
        self.items = items
        self.measured_recall: dict[int, float] = {}
        rng = np.random.default_rng(seed)
        self._coins = random_odd_multipliers(
            rng, _MAX_WALKS * 2 * WINDOW_WORDS[-1]
        ).reshape(_MAX_WALKS, -1)
        self._tables: list[list[_HashTable]] = [[] for _ in self._coins]
        self._sieves: dict[tuple[int, int], np.ndarray] = {}
        min_match_lengths = np.diff(items.bounds) - items.allowed_edits
        window_sizes = np.array(WINDOW_WORDS)[
            np.searchsorted(WINDOW_WORDS, min_match_lengths, "right") - 1
        ]
        for window_size in np.unique(window_sizes).tolist():
            self._add_tables(
                np.flatnonzero(window_sizes == window_size), window_size, recall, rng
            )

    def candidates(self, words: np.ndarray) -> Iterator[Candidates]:
        """Embed the window starting at each word and probe every hash table, in batches of bounded size."""
        symbols = words.astype(np.uint32)
        for batch_start in range(0, len(words), _WINDOW_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(words))
            )
            for walk, tables in enumerate(filter(None, self._tables)):
                embedding = embed(
                    symbols,
                    starts,
                    self._coins[walk, : 1 + max(table.places[-1] for table in tables)],
                )
                for table_idx, table in enumerate(tables):
                    if (walk, table_idx) not in self._sieves:
                        self._sieves[walk, table_idx] = table.sieve()
                    yield table.collisions(
                        self._sieves[walk, table_idx], starts, *embedding
                    )

    def _add_tables(
        self,
        item_indices: np.ndarray,
        window_size: int,
        recall: float,
        rng: np.random.Generator,
    ) -> None:
        trial_items = np.resize(rng.permutation(item_indices), _TRIAL_COPIES)
        copies = [
            self._edited_copy(item_idx, window_size, rng) for item_idx in trial_items
        ]
        copy_offsets = lengths_to_offsets([len(copy) for copy in copies])
        copy_words = np.concatenate(copies).astype(np.uint32)
        starts = np.arange(len(copy_words))
        is_found = np.zeros(len(trial_items), bool)
        unindexed_items = item_indices
        for walk, step_multipliers in enumerate(self._coins[:, : 2 * window_size]):
            embedding = embed(copy_words, starts, step_multipliers)
            for table in self._sampled_tables(
                item_indices, window_size, step_multipliers, rng
            ):
                self._tables[walk].append(table)
                hits = table.collisions(table.sieve(), starts, *embedding)
                copy = np.searchsorted(copy_offsets, hits.word, "right") - 1
                is_found[copy[trial_items[copy] == hits.item]] = True
                unindexed_items = np.setdiff1d(unindexed_items, table.item)
                if is_found.mean() >= recall and not len(unindexed_items):
                    self.measured_recall[window_size] = float(is_found.mean())
                    return
        raise ValueError(
            f"{_MAX_WALKS} embeddings don't reach a recall of {recall}; allow fewer edits"
        )

    def _sampled_tables(
        self,
        item_indices: np.ndarray,
        window_size: int,
        step_multipliers: np.ndarray,
        rng: np.random.Generator,
    ) -> Iterator[_HashTable]:
        """Yield the hash tables for one walk. Each samples one position per equal-sized segment of the embedding."""
        lengths = np.diff(self.items.bounds)[item_indices]
        item_idx = item_indices[parent_indices(lengths)]
        offset = concat_ranges(0, lengths)
        emitted, walk_offsets = embed(
            self.items.words.astype(np.uint32),
            self.items.bounds[item_idx] + offset,
            step_multipliers,
        )
        segments = np.array_split(
            np.arange(len(step_multipliers)), min(_SAMPLED_POSITIONS, window_size)
        )
        for _ in range(_TABLES_PER_WALK):
            positions = np.array([rng.choice(segment) for segment in segments])
            multipliers = random_odd_multipliers(rng, len(positions))
            keys = _hash_keys(emitted, positions, multipliers)
            last_word = offset + walk_offsets[positions[-1]]
            # Skip keys that sample past the item's end (they match no copy) or sample a word twice (too many false hits).
            is_valid = (last_word < np.repeat(lengths, lengths)) & (
                np.diff(walk_offsets[positions], axis=0) > 0
            ).all(axis=0)
            selected = np.flatnonzero(is_valid)[np.argsort(keys[is_valid])]
            yield _HashTable(
                positions,
                multipliers,
                keys[selected],
                *np.array([item_idx[selected], last_word[selected]], np.int32),
            )

    def _edited_copy(
        self, item_idx: int, window_size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return a copy of an item with its allowed edits applied at random positions, padded with random words.

        Long items are truncated to twice the largest window size, with proportionally fewer edits.
        """
        words = self.items.words[
            self.items.bounds[item_idx] : self.items.bounds[item_idx + 1]
        ]
        length = min(len(words), 2 * WINDOW_WORDS[-1])
        num_edits = self.items.allowed_edits[item_idx] * length // len(words)
        words = words[:length].tolist()
        random_words = rng.integers(0, 2**63, num_edits + window_size + length).tolist()
        for position in sorted(
            rng.choice(length, num_edits, replace=False), reverse=True
        ):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[position : position + num_deleted] = [random_words.pop()][
                :num_inserted
            ]
        return np.array(
            [*random_words[window_size:], *words, *random_words[:window_size]],
            np.uint64,
        )
