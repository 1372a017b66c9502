"""Tests for PII detection: regex patterns, the LSTM tagger and CRF decoding. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import crf, lstm
from hazeline.llm.pii import (
    find_pii,
    fit_tagger,
    mask_pii,
    generate_synthetic_examples,
    detect_spans,
)
from hazeline.llm.pii_examples import generate_examples_from_text
from hazeline.llm.pii_patterns import (
    Span,
    is_plausible,
    passes_luhn,
    find_pattern_spans,
)
from hazeline.llm.span_tagger import SpanTagger
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradient_matches

CARD = "4111111111111111"
FRAGMENTS = [
    *"@.-+ _(a0",
    "b.c",
    "25",
    "256",
    "007",
    "1.2.",
    CARD,
    "4111 1111",
    "+4",
    "555 0100",
]


def reference_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_matches(text)


def test_patterns_handle_edge_cases_and_adversarial_input():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    for text in (
        "a@b.c_d@e.f",
        "@b.c@e.f",
        "a@b@c.d",
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8",
        f"+{CARD[:15]} {CARD}",
    ):
        assert find_pattern_spans(text) == reference_matches(text)
    assert (
        find_pattern_spans("a" * 10**6 + "@ " + "7" * 10**5 + ".1.1.1 +1" + " " * 10**5)
        == []
    )


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    """Score every tag path for one sequence, given emission scores of shape (time steps, tags)."""
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(emissions))
    }


def test_nll_gradient_matches_finite_differences_over_all_paths():
    rng = np.random.default_rng(21)
    weights = lstm.initial_weights(rng, 5, 3, 2, 4) | {
        "transitions": rng.normal(size=(3, 3))
    }
    symbols = rng.integers(0, 5, (4, 2))
    tags = rng.integers(0, 3, (4, 2))

    def compute_loss(params) -> float:
        emissions, _ = lstm.emissions(params, symbols)
        batch_scores = [
            path_scores(emissions[:, :, index], params["transitions"])
            for index in range(2)
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(true_tags)]
            for scores, true_tags in zip(batch_scores, tags.T)
        )

    emissions, trace = lstm.emissions(weights, symbols, traced=True)
    d_emissions, d_transitions = crf.nll_gradient(
        emissions, weights["transitions"], tags
    )
    assert_gradient_matches(
        lstm.backward(weights, trace, d_emissions) | {"transitions": d_transitions},
        compute_loss,
        weights,
    )


@pytest.mark.parametrize("seed", range(30))
def test_windowed_decoding_matches_full_sequence_decoding(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(6, 3)) + [seed % 3, 0, 0]
    transitions = rng.normal(size=(3, 3)) + crf.forbidden_transitions(1)
    scores_by_path = path_scores(emissions, transitions)
    best_path = max(scores_by_path, key=scores_by_path.get)
    windows = np.moveaxis(np.tile(emissions.reshape(3, 2, 3), (2, 1, 1)), 0, 2)
    assert (
        tuple(crf.decode_chains(windows, transitions, np.arange(6) % 3 == 0).T.ravel())
        == best_path * 2
    )
    assert not (
        any(best_path) and crf.is_all_outside(emissions[:, :, None], transitions)[0]
    )


@pytest.fixture(scope="module")
def tagger(spark) -> SpanTagger:
    rng = random.Random(22)
    texts = [
        generate_prose(rng, 300, language) for language in SYLLABLES for _ in range(30)
    ]
    return fit_tagger(
        generate_synthetic_examples(
            with_conflicting_columns(
                documents(spark, [*enumerate(texts), (None, "x"), (99, None)])
            )
        )
    )


def test_tagger_predicts_exact_spans_for_unseen_values(tagger):
    examples = list(
        generate_examples_from_text(generate_prose(random.Random(23), 5000, "de"), 1000)
    )
    predictions = tagger.spans([text for text, _ in examples])
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predictions, examples)]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "ann.lee [at] example [dot] org"),
        ("phone", "(202) 555-0143"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", CARD[:-1] + "2"),
    ],
)
def test_tagger_detects_alternate_formats_at_any_window_offset(tagger, kind, value):
    text = generate_prose(random.Random(24), 200)
    starts = [match.end() for match in re.finditer(" ", text)]
    detections = detect_spans(
        [f"{text[:start]}{value} {text[start:]}" for start in starts], tagger
    )
    assert list(detections) == [
        ([], [(kind, start, start + len(value))]) for start in starts
    ]


def test_ignores_non_pii_numbers(tagger):
    text = "On 2021-03-24 at 14:35, version v2.0.1 cost $149.99, up +3.5% on 12,500 units (1998-2004). "
    text += f"See www.example.org, revision e{CARD[:-1]}2fa."
    assert list(detect_spans([text], tagger)) == [([], [])]


def test_ignores_implausible_card_and_phone_numbers(tagger):
    rng = random.Random(27)
    texts = [
        f"{generate_prose(rng, 30)} {number} {generate_prose(rng, 30)}"
        for number in ("9807915762804490", "0933572829065724")
    ]
    assert list(detect_spans(texts, tagger)) == [([], [])] * 2


# All numbers and codes below are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "possible", "impossible"),
    [
        ("ip", "192[.]0[.]2[.]17", "192[.]0[.]2[.]317"),
        ("ip", "2001:db8::1", "0cf1bbc67ab39b2ddebadc809bed189e"),
        ("card", "5555.5555.5555.4440", "9555.5555.5555.4440"),
        ("phone", "0049 30 12345678901", "0493 01 2345678901"),
    ],
)
def test_is_plausible_validates_spans_by_pii_type(kind, possible, impossible):
    assert is_plausible(possible, Span(kind, 0, len(possible)))
    assert not is_plausible(impossible, Span(kind, 0, len(impossible)))


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, tagger):
    long_text = generate_prose(random.Random(25), 200_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "😀 a@example.org")] * 2,
        (3, f"{long_text} (202) 555-0143"),
    ]
    assert_same_rows(
        find_pii(with_conflicting_columns(documents(spark, rows)), tagger),
        [
            (1, [], []),
            (2, [], []),
            *[(None, [("email", 2, 15)], [])] * 2,
            (3, [], [("phone", len(long_text) + 1, len(long_text) + 15)]),
        ],
    )
    assert find_pii(documents(spark, []), tagger).isEmpty()


def test_masking_preserves_columns_and_non_pii_text(spark, tagger):
    rows = [
        (1, None),
        (2, "Nothing here."),
        (3, f"Ha {CARD}@example.org in 192.0.2.17, then (202) 555-0143 on."),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    masked_df = mask_pii(input_df, tagger)
    assert masked_df.columns == input_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*rows[:2], (3, "Ha <EMAIL> in <IP>, then <PHONE> on.")],
    )


def test_tagger_learns_new_format_from_labelled_documents(spark):
    rng = random.Random(26)
    rows = [
        (None, None),
        ("short", [None, ("name", 0, 2), ("ip", 3, 99), ("ip", None, 2)]),
    ]
    for _ in range(300):
        prefix = generate_prose(rng, rng.randint(5, 40)) + " "
        value = f"ext~{rng.randrange(10**4, 10**5)}"
        rows.append(
            (
                f"{prefix}{value} {generate_prose(rng, 5)}",
                [("phone", len(prefix), len(prefix) + len(value))],
            )
        )
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert fit_tagger(labelled_df, steps=150).spans(["Then ext~31415 haing."]) == [
        [("phone", 5, 14)]
    ]
