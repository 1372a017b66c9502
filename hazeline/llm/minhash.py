"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

import hashlib
import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import random_odd_multipliers, slice_by_size, run_starts, mix64
from hazeline.llm.texts import SLICE_BYTES, code_points, find_words, to_list_column

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>, bands array<bigint>"

_SHINGLE_BATCH_SIZE = 1024

# About 1 in 50,000 pairs at the threshold is underestimated by this many standard errors.
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class MinHash:
    """MinHash sketch parameters, with ``percent`` as the Jaccard similarity threshold for near duplicates.

    A sketch has ``bands * band_size`` minhashes. LSH band keys use the full values, while the signature packs only
    their lowest ``bits``. With the defaults, the probability that a pair shares no band is 1 in 50,000 at the
    threshold, and 1 in 8 million at 80 percent similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.percent <= 100:
            raise ValueError("bits must be 1, 2, 4 or 8, and percent from 1 to 100")

    @property
    def minima(self) -> int:
        """The number of permutations."""
        return self.bands * self.band_size

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair might meet the threshold and needs exact verification."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.percent / 100 - _STANDARD_ERRORS * std_error

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle yields one shingle.

        Words are split on ASCII whitespace, and only A to Z are lowercased.
        """
        chunks = slice_by_size([len(text) for text in texts], SLICE_BYTES)
        return [
            self._shingles(word_hashes)
            for chunk in chunks
            for word_hashes in _word_hashes_by_text(texts[chunk])
        ]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += word_hashes[offset : offset + len(shingles)]
        shingles.sort()
        return shingles[run_starts(shingles)]

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        combined = np.concatenate([left, right])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )

    def sketch(self, texts: list[str]) -> dict:
        """Compute the ``SKETCH_SCHEMA`` columns. Equal shingle sets share a fingerprint; it is null for empty sets."""
        shingle_sets = self.shingle_sets(texts)
        permutations = random_odd_multipliers(
            np.random.default_rng(self.seed), self.minima
        )[:, None]
        minhashes = np.full((len(shingle_sets), self.minima), 2**32 - 1, np.uint32)
        for text_minhashes, shingles in zip(minhashes, shingle_sets):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    text_minhashes,
                    (
                        permutations * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                    ).min(axis=1),
                    out=text_minhashes,
                )
        # Multiplicative hashes have weak low bits, so rehash each minhash with a per-permutation salt.
        minhashes = mix64(minhashes + (np.arange(self.minima, dtype=np.uint64) << 32))
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in shingle_sets
            ],
            "signature": to_list_column(self._packed(minhashes).view(np.int64)),
            "bands": to_list_column(
                minhashes.reshape(len(shingle_sets), self.bands, -1)
                .sum(axis=2)
                .view(np.int64)
            ),
        }

    @property
    def _signature_words(self) -> int:
        return math.ceil(self.minima * self.bits / 64)

    @property
    def _lowest_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of each packed minhash."""
        return int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).view(
                np.int64
            )
        )

    def _packed(self, minhashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = np.zeros(
            (len(minhashes), self._signature_words * len(shifts)), np.uint64
        )
        low_bits[:, : self.minima] = minhashes & (2**self.bits - 1)
        return (low_bits.reshape(len(minhashes), -1, len(shifts)) << shifts).sum(axis=2)

    def _corrected(self, mismatches):
        """Convert a minhash mismatch count to a Jaccard estimate, correcting for random b-bit collisions."""
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two signature columns by counting mismatched minhashes."""
        mismatch_counts = []
        for word_idx in range(self._signature_words):
            diff_bits = left[word_idx].bitwiseXOR(right[word_idx])
            mismatch_flags = reduce(
                lambda a, b: a.bitwiseOR(b),
                (F.shiftright(diff_bits, bit) for bit in range(self.bits)),
            )
            mismatch_counts.append(
                F.bit_count(mismatch_flags.bitwiseAND(self._lowest_bits))
            )
        return self._corrected(reduce(add, mismatch_counts))

    def estimate_rows(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute ``estimate`` in NumPy for pairs of row indices into a signature matrix."""
        mismatches = np.zeros(len(left), np.int32)
        for word in signatures.T:
            diff_bits = word[left] ^ word[right]
            mismatch_flags = reduce(
                np.bitwise_or, (diff_bits >> bit for bit in range(self.bits))
            )
            mismatches += np.bitwise_count(
                (mismatch_flags & self._lowest_bits).view(np.uint64)
            )
        return self._corrected(mismatches)


def _word_hashes_by_text(texts: list[str]) -> list[np.ndarray]:
    codes, offsets = code_points(texts)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    is_upper = (codes >= ord("A")) & (codes <= ord("Z"))
    words = find_words((codes + (is_upper.view(np.uint8) * 32 + 1)) * ~is_space)
    return np.split(words.hashes, np.searchsorted(words.starts, offsets[1:-1]))
