"""Test token counts against the ``tokenizers`` library."""

import itertools
import os
import random
import re
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm.arrays import lengths_to_offsets
from hazeline.llm.merges import MergeTransducer
from hazeline.llm.splitter import Splitter
from hazeline.llm.state_maps import StateMaps
from hazeline.llm.tokens import (
    DEFAULT_TOKENIZER,
    TokenizerRules,
    count_tokens,
    tokens_per_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *"'stmdrvelaSR1²!é语😀\x00\x1c\x85\xa0\n\r\t  ",
    "'re",
    "'ll",
    "...",
    "the",
    SPECIAL_TOKEN,
    SPECIAL_TOKEN[:5],
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def assert_counts_agree(library):
    splitter = Splitter.compiled(library.pre_tokenizer)
    transducer = MergeTransducer(TokenizerRules.read().merges)

    def check(texts: list[str]) -> None:
        expected = [
            len(library.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert (
            tokens_per_text(
                texts, splitter, transducer, re.escape(SPECIAL_TOKEN)
            ).tolist()
            == expected
        )

    return check


def test_counts_match_for_all_short_character_class_combinations(assert_counts_agree):
    assert_counts_agree(
        ["".join(chars) for chars in itertools.product("'srelx1! \n", repeat=4)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
def test_counts_match_for_arbitrary_texts(assert_counts_agree, texts):
    assert_counts_agree(texts)


def test_counts_match_for_concatenated_tokens_long_runs_and_rare_characters(
    library, assert_counts_agree
):
    rng = random.Random(8)
    concatenated = [
        library.decode(rng.choices(range(256, 50_000), k=6)).replace(" ", "")
        for _ in range(2000)
    ]
    rare_char_texts = [
        f"a{chr(code)}'s 1"
        for code in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code < 0xE000
    ]
    assert_counts_agree(
        [
            *concatenated,
            *rare_char_texts,
            *(
                unit * count
                for unit in ("a", "=", " ", "ab", "0")
                for count in (63, 5000)
            ),
        ]
    )


def merged(pretoken: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in pretoken]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_for_random_merges_when_transition_table_overflows(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    pretokens = [
        bytes(
            rng.choices(
                b"aaaaabbbbb" + bytes(rng.sample(range(256), 3)), k=rng.randrange(16)
            )
        )
        for _ in range(900)
    ]
    data = np.frombuffer(b"".join(pretokens), np.uint8)
    offsets = lengths_to_offsets(list(map(len, pretokens)))
    counts = MergeTransducer(merges, most_transitions=800).count(data, offsets)
    assert counts.tolist() == [len(merged(pretoken, merges)) for pretoken in pretokens]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 1001])
def test_prefix_scan_matches_sequential_run(length):
    rng = np.random.default_rng(length)
    next_state = rng.integers(0, 4, (4, 3))
    symbols = rng.integers(0, 3, length)
    expected = list(
        itertools.accumulate(
            symbols, lambda state, symbol: next_state[state, symbol], initial=2
        )
    )
    assert (
        StateMaps.of_automaton(next_state).states_before(symbols, 2).tolist()
        == expected[:-1]
    )


def test_handles_edge_case_rows_and_long_text(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, f"é{SPECIAL_TOKEN}"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_prose(random.Random(9), 250_000)),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(with_conflicting_columns(documents(spark, rows))), expected
    )
    assert count_tokens(documents(spark, [])).isEmpty()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        TokenizerRules.read(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
