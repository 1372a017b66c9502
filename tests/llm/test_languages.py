"""Tests for language identification on texts with known languages and proportions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.languages import (
    LanguageMixture,
    fit_language_identifier,
    fit_proportions,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_dataframe,
    generate_prose,
    with_conflicting_columns,
)


def labelled_text_df(spark, rows):
    return create_dataframe(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark) -> LanguageMixture:
    rng = random.Random(16)
    rows = [
        (generate_prose(rng, 100, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit_language_identifier(
        with_conflicting_columns(
            labelled_text_df(
                spark, [*rows, (None, "en"), ("no label", None), ("123", "digits")]
            )
        )
    )


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == ("de", "en", "fr")


@pytest.mark.parametrize(
    "mixture",
    [{"de": 600}, {"en": 4000, "fr": 1000}, {"fr": 5000, "de": 3000, "en": 2000}],
)
def test_identifies_languages_and_proportions(spark, model, mixture):
    rng = random.Random(17)
    text = " ".join(
        generate_prose(rng, num_chars, language)[:num_chars]
        for language, num_chars in mixture.items()
    )
    result = model.identify(documents(spark, [(1, text)])).first()
    assert result.proportions == pytest.approx(
        {language: num_chars / len(text) for language, num_chars in mixture.items()},
        abs=0.02,
    )
    assert result.lang_pred == next(iter(mixture)) and result.score == pytest.approx(
        result.proportions[result.lang_pred]
    )


def test_single_loanword_does_not_add_a_language(spark, model):
    rng = random.Random(18)
    text = f"{generate_prose(rng, 200)} mentelleaux {generate_prose(rng, 200)}"
    assert model.identify(documents(spark, [(1, text)])).first().proportions == {
        "en": 1.0
    }


def test_expectation_maximisation_matches_grid_search():
    log_likelihoods = np.random.default_rng(19).normal(0, 4, (2, 300)) + [[2], [0]]
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_scores = np.log(
        grid * np.exp(log_likelihoods[0]) + (1 - grid) * np.exp(log_likelihoods[1])
    ).sum(axis=1)
    proportions, fitted_scores = fit_proportions(log_likelihoods, np.array([300]))
    assert proportions[0, 0] == pytest.approx(grid[grid_scores.argmax(), 0], abs=0.002)
    assert fitted_scores[0] == pytest.approx(grid_scores.max(), abs=0.01)


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, model):
    rng = random.Random(20)
    rows = [(1, None), (2, ""), (3, "12 ?! ² 😀"), *[(None, "Einung KEITSCH")] * 2]
    predictions_df = model.identify(
        with_conflicting_columns(
            documents(
                spark,
                [
                    *rows,
                    (
                        4,
                        generate_prose(rng, 80_000)
                        + generate_prose(rng, 120_000, "fr"),
                    ),
                ],
            )
        )
    )
    expected = [
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        *[(None, "de", True)] * 2,
        (4, "fr", True),
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )
    assert model.identify(documents(spark, [])).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    input_df = documents(spark, [(1, "same")])
    tied_model = fit_language_identifier(
        labelled_text_df(spark, [("same", "b"), ("same", "a")])
    )
    assert_same_rows(
        tied_model.identify(input_df).select("lang_pred", "score"), [("a", 0.5)]
    )
    assert_same_rows(
        fit_language_identifier(labelled_text_df(spark, []))
        .identify(input_df)
        .select("lang_pred", "score"),
        [("und", 0.0)],
    )
