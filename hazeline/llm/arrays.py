"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array."""

from collections.abc import Iterator

import numpy as np
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: ArrayLike, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``max_size``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective 64-bit mixing function."""
    # Constants and shifts are from the SplitMix64 generator.
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def random_odd_multipliers(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate random odd 32-bit multipliers. Each defines a permutation of the 32-bit integers."""
    return rng.integers(0, 2**32, count, dtype=np.uint32) | 1
