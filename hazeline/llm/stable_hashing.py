"""Euclidean locality-sensitive hashing with 2-stable projections (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from hazeline.llm.arrays import mix64

# Candidate bucket widths, as multiples of the distance threshold for linking vectors.
_BUCKET_WIDTHS = (2, 3, 4, 5, 6, 8)
_MAX_PROJECTIONS = 48

# Fetching a vector for a false-positive collision costs about as much as shuffling this many bucket keys.
_FALSE_POSITIVE_COST = 10

_PROJECTION_BATCH_SIZE = 1 << 18


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at this distance collide under one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class StableHashing:
    """LSH with ``tables`` hash tables, each keyed on ``projections`` values of floor((a . v + b) / ``width``)."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def planned(cls, n_vectors: int, cosine: float, recall: float) -> "StableHashing":
        """Choose the cheapest parameters that achieve ``recall`` for unit vectors with similarity ``cosine``.

        A larger ``n_vectors`` needs longer keys to limit false positives, and more tables to maintain recall.
        """
        radius = math.sqrt(max(2 - 2 * cosine, 1e-6))

        def plan(width: float, projections: int) -> "StableHashing":
            table_recall = collision_probability(radius, width * radius) ** projections
            return cls(
                math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
                projections,
                width * radius,
            )

        def cost(hashing: "StableHashing") -> float:
            false_positives = (
                n_vectors
                * collision_probability(math.sqrt(2), hashing.width)
                ** hashing.projections
            )
            return hashing.tables * (1 + _FALSE_POSITIVE_COST * false_positives)

        return min(
            (
                plan(*params)
                for params in product(_BUCKET_WIDTHS, range(1, _MAX_PROJECTIONS + 1))
            ),
            key=cost,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's 64-bit bucket key per table. Vectors of different dimensions get different keys.

        The high bits hold the table index, so keys from earlier tables sort first.
        """
        n_projections = self.tables * self.projections
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        # Fixed-point quantisation makes every dot product exact, so bucket keys are identical on all machines.
        directions = _quantize(
            rng.standard_normal((vectors.shape[1], n_projections)), 16
        )
        offsets = rng.uniform(0, self.width, n_projections)
        multipliers = rng.integers(0, 2**63, n_projections)
        key_bits = 63 - self.tables.bit_length()

        buckets = np.empty((len(vectors), self.tables), np.int64)
        batch_size = max(1, _PROJECTION_BATCH_SIZE // n_projections)
        for start in range(0, len(vectors), batch_size):
            bins = np.floor(
                (
                    _quantize(vectors[start : start + batch_size], 26) @ directions
                    + offsets
                )
                / self.width
            )
            keys = (
                (bins.astype(np.int64) * multipliers)
                .reshape(-1, self.tables, self.projections)
                .sum(axis=2)
            )
            buckets[start : start + batch_size] = mix64(keys) >> (64 - key_bits)
        return buckets + (np.arange(self.tables) << key_bits)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits) / 2.0**bits
