"""Exact word-level edit distance between items and text passages, vectorized over candidates."""

from typing import NamedTuple

import numpy as np

from hazeline.llm.edit_hashing import Items

_CELL_BATCH_SIZE = 1 << 18

# Each DP cell is encoded as edits * _EDIT_COST + the starting diagonal of its best alignment.
_EDIT_COST = 1 << 24


class Matches(NamedTuple):
    """Matches of items in texts, each with its edit distance (``edits``) and word span [``start``, ``end``)."""

    text: np.ndarray
    item: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def verify_candidates(
    items: Items, words: np.ndarray, text_offsets: np.ndarray, candidates: np.ndarray
) -> Matches:
    """Return matches for the (text, item, start) candidates whose item aligns near that start within its edit limit."""
    matches = [np.zeros((len(Matches._fields), 0), np.int64)]
    band_radii = 2 ** np.ceil(
        np.log2(np.maximum(items.allowed_edits[candidates[:, 1]], 1))
    ).astype(np.int64)
    for radius in np.unique(band_radii).tolist():
        group, batch_size = candidates[band_radii == radius], max(
            1, _CELL_BATCH_SIZE // radius
        )
        matches += (
            _align(items, words, text_offsets, group[i : i + batch_size], radius)
            for i in range(0, len(group), batch_size)
        )
    return Matches(*np.concatenate(matches, axis=1))


def _align(
    items: Items,
    words: np.ndarray,
    text_offsets: np.ndarray,
    candidates: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Run a banded semi-global alignment over the diagonals within ``radius`` of each candidate.

    The start and end in the text are free. An alignment with at most ``radius`` edits cannot leave the band. A candidate
    is pruned once all its cells exceed the item's edit limit.
    """
    diagonals = np.arange(2 * radius + 1)
    cells = np.tile(diagonals, (len(candidates), 1))
    matches = [np.zeros((len(Matches._fields), 0), np.int64)]
    item_pos = 0
    while len(candidates):
        text_idx, item_idx, start = candidates.T
        text_start = text_offsets[text_idx]
        text_end = text_offsets[text_idx + 1]
        positions = (start + item_pos - radius)[:, None] + diagonals
        is_equal = (
            words.take(positions, mode="clip")
            == items.words[items.bounds[item_idx] + item_pos][:, None]
        )
        row = cells + _EDIT_COST * ~(
            is_equal
            & (positions >= text_start[:, None])
            & (positions < text_end[:, None])
        )
        np.minimum(row[:, :-1], cells[:, 1:] + _EDIT_COST, out=row[:, :-1])
        cells = (
            np.minimum.accumulate(row - _EDIT_COST * diagonals, axis=1)
            + _EDIT_COST * diagonals
        )
        item_pos += 1

        edits, start_diagonal = np.divmod(cells.min(axis=1), _EDIT_COST)
        within_limit = edits <= items.allowed_edits[item_idx]
        is_complete = items.bounds[item_idx] + item_pos == items.bounds[item_idx + 1]
        if (within_limit & is_complete).any():
            spans = np.clip(
                [
                    start - radius + start_diagonal,
                    start - radius + item_pos + cells.argmin(axis=1),
                ],
                text_start,
                text_end,
            )
            matches.append(
                np.stack([text_idx, item_idx, edits, *spans])[
                    :, within_limit & is_complete
                ]
            )
        candidates = candidates[within_limit & ~is_complete]
        cells = cells[within_limit & ~is_complete]
    return np.concatenate(matches, axis=1)
