"""Tests for the quality classifier: gradients, learning from document-level labels only, and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.passages import PassageEncoder
from hazeline.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    gradient,
    initial_weights,
    pool,
)
from tests.comparing import sorted_column_values
from tests.llm.corpus import (
    documents,
    create_dataframe,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradient_matches


def labels(spark, rows):
    return create_dataframe(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def sample_text(rng: random.Random, junk_index: int | None) -> str:
    """Generate a six-passage document, with a low-quality passage at `junk_index` unless it is None."""
    passages = (
        (
            generate_junk_text(rng, 200)
            if index == junk_index
            else generate_prose(rng, 200)
        )
        for index in range(6)
    )
    return "".join(passage[:500] for passage in passages)


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(12)
    doc_rows = [
        (doc_id, sample_text(rng, None if doc_id % 2 else rng.randrange(6)))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)]
    edge_case_labels = [(None, 0), (1, None), (3, 1), (5, 7), (999, 0), (200, 1)]
    train_df = documents(spark, [*doc_rows, doc_rows[0], (None, "no id"), (200, None)])
    return fit_quality_model(
        with_conflicting_columns(train_df),
        with_conflicting_columns(labels(spark, label_rows + edge_case_labels)),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(13)
    weights = initial_weights(rng, 5)
    passages = rng.normal(size=(9, 5))
    passage_counts = np.array([1, 3, 5])
    targets = np.array([1.0, 0.0, 0.5])

    def compute_loss(params) -> float:
        logits = pool(params, passages, passage_counts).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    assert_gradient_matches(
        gradient(weights, passages, passage_counts, targets), compute_loss, weights
    )


def test_attention_locates_junk_passage_in_unseen_documents(spark, model):
    rng = random.Random(14)
    junk_indices = [None] * 30 + [rng.randrange(6) for _ in range(30)]
    scored_rows = model.score(
        documents(spark, enumerate(sample_text(rng, index) for index in junk_indices))
    ).collect()
    assert [row.score >= QUALITY_THRESHOLD for row in scored_rows] == [
        index is None for index in junk_indices
    ]
    assert [row.top_passage for row in scored_rows[30:]] == junk_indices[30:]


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(15)
    rows = [
        (1, None),
        (None, ""),
        (3, "Same."),
        (3, "Same."),
        (4, generate_prose(rng, 200_000) + generate_junk_text(rng, 50_000)),
    ]
    null_row, empty_row, original_row, duplicate_row, long_row = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert (
        0 <= null_row.score == empty_row.score <= 1
        and null_row.n_passages == 1
        and original_row == duplicate_row
    )
    assert long_row.score < QUALITY_THRESHOLD and long_row.top_passage > 2000
    assert model.score(documents(spark, [])).isEmpty()


def test_passage_encoding_is_independent_of_batching():
    texts = ["one two three one two three", "", "two three one", "x" * 1300]
    batch_features, passage_counts = (encoder := PassageEncoder()).encode(texts)
    assert passage_counts.tolist() == [1, 1, 1, 3]
    assert np.array_equal(
        batch_features, np.concatenate([encoder.encode([text])[0] for text in texts])
    )


def test_model_without_training_examples_accepts_all_documents(spark):
    input_df = documents(spark, [(1, "word " * 500)])
    for untrained_model in (
        fit_quality_model(input_df, labels(spark, [])),
        fit_quality_model(input_df, labels(spark, [(1, 0)]), max_passages=2),
    ):
        assert sorted_column_values(untrained_model.score(input_df), "score") == [1.0]
