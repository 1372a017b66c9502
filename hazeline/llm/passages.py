"""Split texts into passages and encode each passage as a fixed-length feature vector."""

import string
import unicodedata
from dataclasses import dataclass, field

import numpy as np

from hazeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
)
from hazeline.llm.texts import Words, code_points, find_words, fold

# Characters are counted by Unicode category, except that newline and each ASCII punctuation mark get their own class.
_CHAR_CLASSES = (
    "Z",
    "\n",
    "Lu",
    "Ll",
    "L",
    "M",
    "N",
    "P",
    "S",
    "C",
    *string.punctuation,
)
_WORD_CHAR_CLASSES = slice(_CHAR_CLASSES.index("Lu"), _CHAR_CLASSES.index("P"))
_CLASSIFIED_CODE_POINTS = 0x20001

_WORD_LENGTH_BINS = np.array([2, 3, 4, 6, 9, 13, 20, 40])
_WORD_BUCKETS = 32

# Bin edges for the distance, in words, to the previous occurrence of the same unigram or trigram in the text.
_REPEAT_DISTANCE_BINS = np.array([1, 2, 4, 16, 64, 256])
_REPEAT_NGRAM_SIZES = (1, 3)

NUM_FEATURES = (
    1
    + len(_CHAR_CLASSES)
    + len(_WORD_LENGTH_BINS)
    + 1
    + _WORD_BUCKETS
    + len(_REPEAT_NGRAM_SIZES) * (len(_REPEAT_DISTANCE_BINS) + 1)
)


def _char_class_table() -> np.ndarray:
    class_ids = {name: class_id for class_id, name in enumerate(_CHAR_CLASSES)}

    def classify(character: str) -> int:
        if character == "\n" or character in string.punctuation:
            return class_ids[character]
        category = "Z" if character.isspace() else unicodedata.category(character)
        return class_ids.get(category, class_ids[category[0]])

    return np.array(
        [classify(chr(code)) for code in range(_CLASSIFIED_CODE_POINTS)], np.uint8
    )


@dataclass(frozen=True)
class PassageEncoder:
    """Splits texts into evenly sized passages of at most ``passage_chars``. An empty text yields one empty passage."""

    passage_chars: int = 512
    classes: np.ndarray = field(default_factory=_char_class_table, repr=False)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of ``NUM_FEATURES`` features per passage, and the passage count of each text.

        The features are the square roots of the relative passage length and of the normalised histograms of character
        classes, word lengths, word hash buckets and repeat distances.
        """
        codes, offsets = code_points(texts)
        text_lengths = np.diff(offsets)
        passage_counts = -(-text_lengths // self.passage_chars)
        text_ids = parent_indices(passage_counts)
        passage_lengths = np.diff(
            offsets[text_ids]
            + concat_ranges(0, passage_counts)
            * text_lengths[text_ids]
            // passage_counts[text_ids],
            append=len(codes),
        )

        classes = fold(codes, self.classes)
        words = find_words(
            codes
            * (
                (classes >= _WORD_CHAR_CLASSES.start)
                & (classes < _WORD_CHAR_CLASSES.stop)
            )
        )
        words_per_passage = np.diff(
            np.searchsorted(words.starts, lengths_to_offsets(passage_lengths))
        )
        word_text_ids = np.repeat(text_ids, words_per_passage)
        word_features = [
            (
                np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts, "right"),
                len(_WORD_LENGTH_BINS) + 1,
            ),
            ((words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS),
            *(
                (
                    _bin_repeat_distances(words, word_text_ids, ngram_size),
                    len(_REPEAT_DISTANCE_BINS) + 1,
                )
                for ngram_size in _REPEAT_NGRAM_SIZES
            ),
        ]
        proportions = [
            (passage_lengths / self.passage_chars)[:, None],
            _class_proportions(passage_lengths, classes, len(_CHAR_CLASSES)),
            *(
                _class_proportions(words_per_passage, class_ids, num_classes)
                for class_ids, num_classes in word_features
            ),
        ]
        return np.sqrt(np.hstack(proportions), dtype=np.float32), passage_counts


def _class_proportions(
    group_sizes: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_classes, group_sizes) + class_ids
    )
    return (
        np.bincount(flat_indices, minlength=len(group_sizes) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(group_sizes, 1)[:, None]
    )


def _bin_repeat_distances(
    words: Words, text_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For the n-gram ending at each word, bin the distance to its previous occurrence in the text (0 if none)."""
    keys = words.hashes + mix64(text_ids)
    for lag in range(1, ngram_size):
        keys[lag:] += (words.hashes[:-lag] * np.uint64(2 * lag + 1)) * (
            text_ids[lag:] == text_ids[:-lag]
        )
    # Pack the position into the low bits so that a single sort orders by key and then by position.
    position_bits = len(keys).bit_length()
    sorted_keys = np.sort(
        keys >> position_bits << position_bits | np.arange(len(keys), dtype=np.uint64)
    )
    positions = (sorted_keys & (2**position_bits - 1)).astype(np.int64)
    distances = np.empty_like(positions)
    distances[positions] = np.diff(positions, prepend=0) * ~run_starts(
        sorted_keys >> position_bits
    )
    return np.searchsorted(_REPEAT_DISTANCE_BINS, distances, "right")
