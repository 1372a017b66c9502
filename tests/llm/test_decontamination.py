"""Tests for benchmark leak detection, checked against a reference edit distance implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.arrays import random_odd_multipliers
from hazeline.llm.decontamination import (
    LeakRule,
    BenchmarkIndex,
    drop_contaminated,
    find_leaks,
)
from hazeline.llm.edit_hashing import embed
from tests.comparing import assert_same_rows, sorted_column_values
from tests.llm.corpus import (
    documents,
    create_dataframe,
    generate_prose,
    with_conflicting_columns,
    words,
)

QUESTION = "Which gas makes up most of the air that we breathe at sea level?"


def benchmark(spark, rows):
    return create_dataframe(spark, rows, item_id=pa.int64(), text=pa.string())


def min_edit_distance(item: str, text: str, match_substring: bool = True) -> int:
    """Return the word-level edit distance from `item` to the closest substring of `text`.

    If `match_substring` is false, compare against the whole text instead.
    """
    item_words, text_words = (
        re.findall(r"[^\W_]+", string.lower()) for string in (item, text)
    )
    row = [0 if match_substring else j for j in range(len(text_words) + 1)]
    for i, item_word in enumerate(item_words, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(rng: random.Random, item: str, num_edits: int) -> str:
    tokens = item.split()
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        tokens[position : position + num_deleted] = words(rng, num_inserted, "de")
    return " ".join(tokens)


@pytest.fixture(scope="module")
def items() -> list[str]:
    rng = random.Random(5)
    return [generate_prose(rng, length, "fr") for length in (*range(3, 70), 90, 200)]


@pytest.fixture(scope="module")
def search(items) -> BenchmarkIndex:
    return BenchmarkIndex(list(enumerate(items)), LeakRule())


@pytest.mark.parametrize(("percent", "least_recall"), [(0, 1.0), (7, 0.99), (15, 0.95)])
def test_finds_edited_items_with_exact_edit_distance(
    items, search, percent, least_recall
):
    rng = random.Random(percent)
    injected_items = [*enumerate(items)] * 8
    edit_counts = [len(item.split()) * percent // 100 for item in items]
    texts = [
        " ".join(
            [
                generate_prose(rng, rng.randrange(9)),
                apply_random_edits(rng, item, edit_counts[index]),
                generate_prose(rng, 3),
            ]
        )
        for index, item in injected_items
    ]
    leaks_per_text = search(texts)["leaks"]
    for text, leaks in zip(texts, leaks_per_text):
        for distance, item_id, start, end in leaks:
            assert (
                distance
                == min_edit_distance(items[item_id], text)
                == min_edit_distance(items[item_id], text[start:end], False)
            )
    is_detected = [
        item_id in [leak[1] for leak in leaks]
        for (item_id, _), leaks in zip(injected_items, leaks_per_text)
    ]
    assert np.mean(is_detected) >= least_recall


def test_ignores_matches_above_max_edit_distance(items, search):
    rng = random.Random(6)
    texts = [
        apply_random_edits(rng, item, len(item.split()) * 15 // 100 + 1)
        for item in items
    ]
    for item, text, leaks in zip(items, texts, search(texts)["leaks"]):
        assert (
            not leaks or min_edit_distance(item, text) <= len(item.split()) * 15 // 100
        )


def test_matches_do_not_cross_document_boundaries(items, search):
    halves = np.array_split(items[40].split(), 2)
    assert search([" ".join(half) for half in halves])["leaks"] == [[], []]


def test_repetitive_text_reports_only_first_match():
    assert BenchmarkIndex([(1, "ha " * 12)], LeakRule())(["ha " * 100_000])[
        "leaks"
    ] == [[(0, 1, 0, 35)]]


def test_single_insertion_changes_few_embedding_positions():
    rng = np.random.default_rng(7)
    word_hashes = random_odd_multipliers(rng, 300)
    embedding_pairs = (
        embed(word_hashes, np.array([0, 1]), random_odd_multipliers(rng, 128))[0]
        for _ in range(200)
    )
    assert (
        np.median([(pair[:, 0] != pair[:, 1]).sum() for pair in embedding_pairs]) < 10
    )


def test_handles_edge_case_documents_and_items(spark):
    long_text = "word " * 400_000
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, long_text + QUESTION),
            (None, QUESTION),
            (None, "other"),
        ),
        *[(5, f"😀 {QUESTION.upper()} {QUESTION}")] * 2,
        (6, QUESTION.replace("most", "nearly all")),
        (7, QUESTION[:30]),
        (8, "他说空气质量很好。"),
    ]
    benchmark_df = benchmark(
        spark, [(1, QUESTION), (1, QUESTION), (2, None), (3, " - "), (None, "空气质量")]
    )
    assert_same_rows(
        find_leaks(
            with_conflicting_columns(documents(spark, rows)),
            with_conflicting_columns(benchmark_df),
        ),
        [
            *((doc_id, False, 0, []) for doc_id in (1, 2, 3, 7, None)),
            (4, True, 1, [(0, 1, len(long_text), len(long_text) + 63)]),
            (None, True, 1, [(0, 1, 0, 63)]),
            (5, True, 1, [(0, 1, 2, 65)]),
            (6, True, 1, [(2, 1, 0, 69)]),
            (8, True, 1, [(0, None, 2, 6)]),
        ],
    )


def test_searches_all_benchmark_blocks(spark, items):
    rule = LeakRule(block_chars=300)
    benchmark_df = benchmark(spark, enumerate(items[10:18]))
    input_df = with_conflicting_columns(
        documents(
            spark,
            [(-1, "clean"), (-2, " ".join(items[10:18])), *enumerate(items[10:18])],
        )
    )
    assert sorted_column_values(
        find_leaks(input_df, benchmark_df, rule), "n_leaks"
    ) == [0, *[1] * 8, 8]
    assert_same_rows(
        drop_contaminated(input_df, benchmark_df, rule), input_df.filter("doc_id = -1")
    )


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).isEmpty()
    assert_same_rows(
        find_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark, [])),
        [(1, False, 0, [])],
    )
