"""A character-level BiLSTM-CRF that finds spans in texts of any length.

Each text is split into overlapping windows, which are scored and decoded independently. When a window contains a
candidate span, the scores of its core (the middle part, with enough context on both sides) are concatenated with
those of its neighbours and decoded again as one sequence. This prevents conflicting predictions between windows and
lets a span cross any number of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazeline.llm import crf, lstm
from hazeline.llm.arrays import parent_indices, concat_ranges, run_starts
from hazeline.llm.learning import Weights, minimize_adam
from hazeline.llm.texts import code_points

LabelledText = tuple[str, Sequence[tuple[str, int, int]]]

EXAMPLE_CHARS = 96

# The vocabulary is ASCII plus one symbol for all other characters. Positions outside a text are padded with newlines.
_SYMBOLS, _PADDING = 129, ord("\n")
_WIDTH, _HIDDEN = 8, 12
_EXAMPLES_PER_STEP, _RATE, _DECAY = 32, 0.03, 0.01

_CORE_CHARS, _MARGIN_CHARS = 384, 32
_WINDOW_BATCH_SIZE = 400


def _gather_symbols(
    codes: np.ndarray, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the symbols at ``positions`` (time, batch), padding those outside the text bounds ``[starts, ends)``."""
    symbols = np.minimum(codes.take(positions, mode="clip"), _SYMBOLS - 1)
    return np.where(
        (positions >= starts) & (positions < ends), symbols, _PADDING
    ).astype(np.uint8)


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger, holding the span ``kinds`` it predicts and its BiLSTM and CRF transition weights."""

    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def trained(
        cls,
        examples: Sequence[LabelledText],
        kinds: tuple[str, ...],
        steps: int,
        seed: int = 0,
    ) -> "SpanTagger":
        """Train by maximising the likelihood of the spans (kind, start, end) in texts of at most ``EXAMPLE_CHARS``."""
        examples = examples or [("", [])]
        codes, offsets = code_points([text for text, _ in examples])
        symbols = _gather_symbols(
            codes,
            offsets[:-1] + np.arange(EXAMPLE_CHARS)[:, None],
            offsets[:-1],
            offsets[1:],
        )
        tags = np.full(symbols.shape, crf.OUTSIDE_TAG, np.int8)
        for i, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                tags[start:end, i], tags[start, i] = (
                    2 * kinds.index(kind) + 2,
                    2 * kinds.index(kind) + 1,
                )
        rng = np.random.default_rng(seed)
        transition_mask = crf.forbidden_transitions(len(kinds))

        def compute_batch_gradient(weights: Weights) -> Weights:
            batch = rng.integers(0, len(examples), _EXAMPLES_PER_STEP)
            scores, trace = lstm.emissions(weights, symbols[:, batch], traced=True)
            transitions = weights["transitions"] + transition_mask
            d_scores, d_transitions = crf.nll_gradient(
                scores, transitions, tags[:, batch]
            )
            return lstm.backward(weights, trace, d_scores / len(batch)) | {
                "transitions": d_transitions / len(batch)
            }

        weights = lstm.initial_weights(
            rng, _SYMBOLS, len(transition_mask), _WIDTH, _HIDDEN
        )
        weights["embedding"] = _init_char_class_embeddings(weights["embedding"])
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        weights = minimize_adam(
            weights | {"transitions": np.zeros_like(transition_mask)},
            compute_batch_gradient,
            steps,
            _RATE,
            _DECAY,
        )
        return cls(
            kinds, weights | {"transitions": weights["transitions"] + transition_mask}
        )

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Predict non-overlapping spans (kind, start, end) for each text, ordered by start."""
        codes, offsets = code_points(texts)
        window_counts = -(-(np.diff(offsets) - 1) // _CORE_CHARS)
        text_ids = parent_indices(window_counts)
        core_starts = offsets[text_ids] + concat_ranges(0, window_counts) * _CORE_CHARS
        window_ids, scores = self._windows_with_spans(
            codes, core_starts, offsets[text_ids], offsets[text_ids + 1] - 1
        )
        spans_per_text = [[] for _ in texts]
        if not len(window_ids):
            return spans_per_text

        text_ids = text_ids[window_ids]
        positions = core_starts[window_ids] + np.arange(_CORE_CHARS)[:, None]
        scores[:, 1:] += (
            np.float32(crf.FORBIDDEN_SCORE)
            * (positions >= offsets[text_ids + 1] - 1)[:, None]
        )
        is_chain_start = run_starts(text_ids, window_ids - np.arange(len(window_ids)))
        tags = np.append(
            crf.decode_chains(scores, self.weights["transitions"], is_chain_start).T,
            crf.OUTSIDE_TAG,
        )
        boundaries = np.flatnonzero((tags == crf.OUTSIDE_TAG) | (tags % 2 == 1))
        for begin in np.flatnonzero(tags % 2 == 1):
            window, core_offset = divmod(begin, _CORE_CHARS)
            start = int(positions[core_offset, window] - offsets[text_ids[window]])
            length = int(
                boundaries[np.searchsorted(boundaries, begin, "right")] - begin
            )
            spans_per_text[text_ids[window]].append(
                (self.kinds[tags[begin] // 2], start, start + length)
            )
        return spans_per_text

    def _windows_with_spans(
        self,
        codes: np.ndarray,
        core_starts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return the indices and core emission scores of those that may contain a span."""
        window_ids = [np.zeros(0, np.int64)]
        core_scores = [
            np.zeros((_CORE_CHARS, len(self.weights["bias"]), 0), np.float32)
        ]
        relative_positions = np.arange(-_MARGIN_CHARS, _CORE_CHARS + _MARGIN_CHARS)[
            :, None
        ]
        for batch in filter(
            len,
            np.array_split(
                np.arange(len(core_starts)), len(core_starts) // _WINDOW_BATCH_SIZE + 1
            ),
        ):
            scores, _ = lstm.emissions(
                self.weights,
                _gather_symbols(
                    codes,
                    core_starts[batch] + relative_positions,
                    starts[batch],
                    ends[batch],
                ),
            )
            candidates = np.flatnonzero(
                ~crf.is_all_outside(scores, self.weights["transitions"])
            )
            window_ids.append(batch[candidates])
            core_scores.append(scores[_MARGIN_CHARS:-_MARGIN_CHARS, :, candidates])
        return np.concatenate(window_ids), np.ascontiguousarray(
            np.concatenate(core_scores, axis=2)
        )


def _init_char_class_embeddings(embedding: np.ndarray) -> np.ndarray:
    """Initialise similar embeddings within each class (digits, lowercase, uppercase) so training generalises within it."""
    embedding = embedding.copy()
    for first, last in ("09", "az", "AZ"):
        char_range = slice(ord(first), ord(last) + 1)
        embedding[char_range] = embedding[ord(first)] + 0.2 * embedding[char_range]
    return embedding
