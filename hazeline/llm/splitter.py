"""Byte-level BPE pre-tokenizer implemented as a deterministic transducer that splits text into pre-tokens.

A pre-token (piece) is an English contraction such as 's or 'll; a run of letters, digits or punctuation and symbols,
each with an optional leading space; or a run of whitespace. The transducer uses no lookahead. When a split depends on
the next character, the transition on that character emits the split at the previous position.
"""

import sys
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from hazeline.llm.state_maps import StateMaps

Symbol = IntEnum(
    "Symbol", "LETTER STMD RV E L DIGIT MARK APOSTROPHE SPACE BLANK BORDER", start=0
)
State = IntEnum(
    "State", "START WORD NUMBER MARKS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)

# Characters that need their own symbols to match the contractions 's 't 'm 'd 're 've 'll and the leading space.
_SPECIAL_CHAR_SYMBOLS = {
    "stmd": Symbol.STMD,
    "rv": Symbol.RV,
    "e": Symbol.E,
    "l": Symbol.L,
    "'": Symbol.APOSTROPHE,
    " ": Symbol.SPACE,
}

_CUT_HERE, _CUT_ONE_BACK = 1, 2
_PROBE_BATCH_SIZE = 1 << 14


def _run_state(symbol: Symbol) -> State:
    """Return the state for a run of this symbol's character class."""
    if symbol <= Symbol.L:
        return State.WORD
    run_states = {
        Symbol.DIGIT: State.NUMBER,
        Symbol.SPACE: State.SPACE,
        Symbol.BLANK: State.BLANK,
        Symbol.BORDER: State.START,
    }
    return run_states.get(symbol, State.MARKS)


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    run_state = _run_state(symbol)
    new_piece_state = State.QUOTE if symbol == Symbol.APOSTROPHE else run_state
    if state in (State.SPACE, State.BLANK) and symbol != Symbol.BORDER:
        if run_state in (State.SPACE, State.BLANK):
            return run_state, 0
        return (
            (run_state, _CUT_ONE_BACK)
            if state == State.SPACE
            else (new_piece_state, _CUT_ONE_BACK | _CUT_HERE)
        )
    if (state, symbol) in (
        (State.QUOTE, Symbol.STMD),
        (State.QUOTE_RV, Symbol.E),
        (State.QUOTE_L, Symbol.L),
    ):
        return State.START, 0
    if state == State.QUOTE:
        pending_states = {Symbol.RV: State.QUOTE_RV, Symbol.L: State.QUOTE_L}
        return (
            (pending_states[symbol], 0)
            if symbol in pending_states
            else _transition(State.MARKS, symbol)
        )
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, split_flags = _transition(State.WORD, symbol)
        return next_state, split_flags | _CUT_ONE_BACK
    return (
        (state, 0)
        if state == run_state != State.START
        else (new_piece_state, _CUT_HERE)
    )


@dataclass(frozen=True)
class Splitter:
    """Compiled pre-tokenizer: a symbol per code point, the automaton's state maps and split flags per transition."""

    symbols: np.ndarray
    maps: StateMaps
    cuts: np.ndarray

    @classmethod
    def compiled(cls, pre_tokenizer) -> "Splitter":
        """Build the transition tables, using the character classes of the library's pre-tokenizer."""
        table = np.array(
            [[_transition(state, symbol) for symbol in Symbol] for state in State],
            np.uint8,
        )
        return cls(
            _probe_symbols(pre_tokenizer),
            StateMaps.of_automaton(table[..., 0]),
            table[..., 1].copy(),
        )

    def piece_starts(self, codes: np.ndarray, separators: np.ndarray) -> np.ndarray:
        """Return a mask of piece starts. Each index in ``separators``, which includes the last, is its own piece."""
        symbols = self.symbols.take(codes)
        symbols[separators] = Symbol.BORDER
        split_flags = self.cuts.take(
            self.maps.states_before(symbols, State.START) * len(Symbol) + symbols
        )
        is_start = split_flags & _CUT_HERE != 0
        is_start[:-1] |= split_flags[1:] & _CUT_ONE_BACK != 0
        return is_start


def _probe_symbols(pre_tokenizer) -> np.ndarray:
    """Classify code points by probing the pre-tokenizer, since Unicode versions differ on what counts as a letter."""

    def is_one_piece(first: str, second: str) -> bool:
        return len(pre_tokenizer.pre_tokenize_str(first + second)) == 1

    examples = {
        "a": Symbol.LETTER,
        "1": Symbol.DIGIT,
        "\n": Symbol.BLANK,
        "!": Symbol.MARK,
    }
    symbols = np.full(sys.maxunicode + 1, Symbol.MARK, np.uint8)
    codes = np.setdiff1d(
        np.arange(len(symbols)),
        [ord(" "), ord("'"), *range(0xD800, 0xE000)],
        assume_unique=True,
    )
    for batch in np.array_split(codes, len(codes) // _PROBE_BATCH_SIZE):
        text = batch.astype("<u4").tobytes().decode("utf-32-le")
        for _, (start, end) in pre_tokenizer.pre_tokenize_str(text):
            symbols[batch[start:end]] = next(
                kind
                for char, kind in examples.items()
                if is_one_piece(char, text[start])
            )
    for characters, symbol in _SPECIAL_CHAR_SYMBOLS.items():
        symbols[list(map(ord, characters))] = symbol
    return symbols
