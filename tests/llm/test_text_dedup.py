"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm.minhash import MinHash
from hazeline.llm.text_dedup import (
    SHINGLES_PER_BLOCK,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hazeline.llm.texts import to_matrix
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    reference_components,
    with_conflicting_columns,
    words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_components(shingle_sets, edges).items()
    ]


def apply_random_edits(rng: random.Random, original: list[str], num_edits: int) -> str:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.random()}"
    return " ".join(edited)


def corpus() -> dict[int, str | None]:
    """Build a corpus with near-duplicates, borderline matches, a transitive chain, a shared prefix and edge cases."""
    rng = random.Random(1)
    duplicate_base, borderline_base, chain_words, shared_prefix = (
        words(rng, count) for count in (150, 70, 300, 40)
    )
    texts = [
        *(apply_random_edits(rng, duplicate_base, rng.randrange(3)) for _ in range(60)),
        *(apply_random_edits(rng, borderline_base, 1) for _ in range(25)),
        *(apply_random_edits(rng, borderline_base, 2) for _ in range(25)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 12)),
        *(
            " ".join(shared_prefix + words(rng, suffix_length))
            for suffix_length in range(1, 30)
        ),
        *(
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "a\x00",
            "a",
            "😀 " * 9,
            "😀 " * 5,
        ),
    ]
    return dict(zip(rng.sample(range(-300, 300), len(texts)), texts))


def test_clusters_match_brute_force(spark):
    assert_same_rows(
        cluster_near_duplicates(documents(spark, corpus().items())),
        brute_force_dedup(corpus()),
    )


def test_splitting_skewed_buckets_preserves_clusters(crowded):
    crowded.conf.set(SHINGLES_PER_BLOCK.setting, 4_000)
    assert_same_rows(
        cluster_near_duplicates(documents(crowded, corpus().items())),
        brute_force_dedup(corpus()),
    )


def test_handles_edge_case_rows_long_texts_and_exact_threshold(spark):
    numbers = [str(number) for number in range(300_000)]
    rows = [
        (1, " ".join(numbers)),
        (2, " ".join(numbers[:-1])),
        (3, " ".join(numbers[:200_000])),
        (4, " ".join(numbers[:104])),
        (5, " ".join(numbers[:79])),
        (6, " ".join(numbers[1000:1104])),
        (7, " ".join(numbers[1000:1078])),
        *[(8, "the same row")] * 3,
        *[(None, "the same row")] * 2,
    ]
    assert_same_rows(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        [
            *((1, 299_996, 1, True), (2, 299_995, 1, False), (3, 199_996, 3, True)),
            *(
                (4, 100, 4, True),
                (5, 75, 4, False),
                (6, 100, 6, True),
                (7, 74, 7, True),
            ),
            *((8, 1, 8, True), (None, 1, None, True), (None, 1, None, True)),
        ],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (4, None),
        (5, None),
        (None, "a b c"),
        (3, "a b c"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A B C"), (4, None), (5, None), (None, "a b c")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_collisions_and_matches_in_numpy_and_spark(
    spark, bits
):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(shift, shift + 90))
        for pair in range(200)
        for shift in (0, 30)
    ]
    signatures = to_matrix(minhash.sketch(texts)["signature"])
    estimates = minhash.estimate_rows(
        signatures, np.arange(0, 400, 2), np.arange(1, 400, 2)
    )
    assert signatures.shape[1] == -(
        -200 * bits // 64
    ) and estimates.mean() == pytest.approx(0.5, abs=0.015)
    first, second = (
        F.lit(signature.tolist()).cast("array<bigint>") for signature in signatures[:2]
    )
    assert spark.range(1).select(minhash.estimate(first, second)).first()[
        0
    ] == pytest.approx(estimates[0])
