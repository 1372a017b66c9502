"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.embedding_dedup import VECTORS_PER_BLOCK, cluster_embeddings
from hazeline.llm.stable_hashing import StableHashing
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    create_dataframe,
    reference_components,
    with_conflicting_columns,
)

NEAR_CERTAIN_PROBABILITY = 1 - 1e-7


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows, element_type=pa.float32()):
    return create_dataframe(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type)
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return a dense cluster, neighbours near the threshold, exact and scaled duplicates, and unrelated vectors."""
    rng = np.random.default_rng(2)
    centre = normalize_vectors(rng.normal(size=(1, 24)))
    neighbours = [
        centre + noise_scale * normalize_vectors(rng.normal(size=(count, 24)))
        for count, noise_scale in ((70, 0.1), (30, 0.28))
    ]
    all_vectors = np.concatenate(
        [
            *neighbours,
            neighbours[0][:5],
            neighbours[1][:5],
            4 * neighbours[1][5:9],
            rng.normal(size=(80, 24)),
        ]
    )
    return rng.permutation(all_vectors).astype(np.float32)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


def test_clusters_match_brute_force(spark, vectors):
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), recall=NEAR_CERTAIN_PROBABILITY
    )
    assert_same_rows(clusters_df, brute_force_dedup(vectors))


def test_clusters_match_brute_force_with_cliques_and_split_buckets(crowded, vectors):
    crowded.conf.set(VECTORS_PER_BLOCK.setting, 16)
    crowded.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    clusters_df = cluster_embeddings(
        embeddings(crowded, enumerate(vectors.tolist())),
        recall=NEAR_CERTAIN_PROBABILITY,
    )
    assert_same_rows(clusters_df, brute_force_dedup(vectors))


@pytest.mark.parametrize("count", [1_000, 10**6, 10**9])
def test_lsh_tables_reach_recall_at_threshold_and_separate_orthogonal_vectors(count):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(2000, 32)))
    orthogonal = normalize_vectors(rng.normal(size=(2000, 32)))
    orthogonal = normalize_vectors(
        orthogonal - np.vecdot(orthogonal, base)[:, None] * base
    )
    lsh = StableHashing.planned(count, 0.95, 0.99)
    base_buckets, similar_buckets, orthogonal_buckets = map(
        lsh.buckets,
        (base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal, orthogonal),
    )
    assert (base_buckets == similar_buckets).any(axis=1).mean() > 0.98
    assert (base_buckets == orthogonal_buckets).mean() < 0.001
    assert np.array_equal(lsh.buckets(base[:1]), base_buckets[:1])


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *((1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [1e300, 1e300]), (3, [1e-300, 1e-300])),
        *((4, [-1.0, -1.0]), (5, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(100, 114))),
        *((1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (None, 0, None, True)),
    ]
    assert_same_rows(
        cluster_embeddings(
            with_conflicting_columns(embeddings(spark, rows, pa.float64()))
        ),
        expected,
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
