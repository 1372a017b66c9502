"""Vectorised execution of a finite automaton over a long input.

Each input chunk defines a state map from its entry state to its exit state. Map composition is associative, so a
work-efficient parallel prefix scan (Blelloch, 1990) computes the state before every symbol.
"""

from dataclasses import dataclass

import numpy as np

_IDENTITY = 0


@dataclass(frozen=True)
class StateMaps:
    """All reachable state maps, indexed by id: their target states (``targets``) and composition (``compose``)."""

    targets: np.ndarray
    compose: np.ndarray
    of_symbol: np.ndarray

    @classmethod
    def of_automaton(cls, next_state: np.ndarray) -> "StateMaps":
        """Compute the closure under composition of the per-symbol maps (the columns of ``next_state``)."""
        symbol_maps = [tuple(column) for column in next_state.T.tolist()]
        maps = [tuple(range(len(next_state)))]
        map_ids = {maps[0]: _IDENTITY}
        for state_map in maps:
            for composed in (
                _compose(state_map, symbol_map) for symbol_map in symbol_maps
            ):
                if map_ids.setdefault(composed, len(maps)) == len(maps):
                    maps.append(composed)
        dtype = np.min_scalar_type(len(maps) * max(len(maps), len(next_state)))
        compose = np.array(
            [[map_ids[_compose(first, second)] for second in maps] for first in maps],
            dtype,
        )
        return cls(
            np.array(maps, dtype),
            compose,
            np.array([map_ids[symbol_map] for symbol_map in symbol_maps], dtype),
        )

    def states_before(self, symbols: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the automaton's state before it consumes each symbol."""
        return self._entry_states(self.of_symbol.take(symbols), initial_state)

    def _entry_states(self, chunks: np.ndarray, initial_state: int) -> np.ndarray:
        """Compose adjacent chunks pairwise, recurse, then derive both chunks' entry states from their pair's."""
        states = np.full(len(chunks), initial_state, self.targets.dtype)
        if len(chunks) > 1:
            left, right = chunks[0:-1:2], chunks[1::2]
            composed = self.compose.take(left * len(self.compose) + right)
            states[::2] = self._entry_states(
                np.concatenate([composed, chunks[2 * len(composed) :]]), initial_state
            )
            states[1::2] = self.targets.take(
                left * self.targets.shape[1] + states[0:-1:2]
            )
        return states


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
