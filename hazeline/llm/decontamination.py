"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

The benchmark is indexed in blocks of bounded size, and each index is sent to the tasks that scan the corpus. LSH
generates candidates, which are verified by exact edit distance. The search does not shuffle document text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import run_starts
from hazeline.llm.edit_distance import Matches, verify_candidates
from hazeline.llm.edit_hashing import EditIndex, Items
from hazeline.llm.texts import (
    Words,
    annotate,
    code_points,
    find_words,
    fold,
    case_folding_table,
    text_version_hash,
    row_struct,
)
from hazeline.operators.skew import lookup_join
from hazeline.workspace import materialize_to_parquet

_DOCUMENT_KEY = ["doc_id", "version"]
_LEAKS_SCHEMA = (
    "leaks array<struct<edits: int, item_id: bigint, start: bigint, end: bigint>>"
)

# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGE = (0x3040, 0x9FFF)

_CANDIDATE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakRule:
    """Matching and indexing parameters for leak detection.

    A passage leaks an item if their word-level edit distance is at most ``edit_percent`` of the item's word count,
    rounded down. Words are case-insensitive alphanumeric runs. Exact matches are always found, and ``recall`` is the
    detection rate at the maximum allowed edit distance. Each index covers about ``block_chars`` characters of the
    benchmark, and the corpus is scanned once per block.
    """

    edit_percent: int = 15
    recall: float = 0.97
    block_chars: int = 500_000

    def __post_init__(self):
        if not (0 <= self.edit_percent < 50 and 0 < self.recall <= 1):
            raise ValueError(
                "edit_percent must be from 0 to 49, and recall above 0 and at most 1"
            )


class BenchmarkIndex:
    """A search index over one block of benchmark items, given as (id, text) pairs."""

    def __init__(self, items: list[tuple[int | None, str]], rule: LeakRule):
        self._alphabet = case_folding_table(str.isalnum)
        words, offsets, _ = self._words([text for _, text in items])
        non_empty_indices = np.flatnonzero(np.diff(offsets))
        self._item_ids = [items[i][0] for i in non_empty_indices]
        word_lists = [
            words.hashes[offsets[i] : offsets[i + 1]] for i in non_empty_indices
        ]
        self.index = EditIndex(Items.of(word_lists, rule.edit_percent), rule.recall)

    def _words(self, texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenize the texts and return the words, along with each text's word offset and character offset."""
        codes, char_offsets = code_points(texts)
        words = find_words(
            fold(codes, self._alphabet),
            (codes >= _CJK_RANGE[0]) & (codes <= _CJK_RANGE[1]),
        )
        return words, np.searchsorted(words.starts, char_offsets), char_offsets

    def __call__(self, texts: list[str]) -> dict:
        """Return each text's ``leaks``: the closest passage per matched item, breaking ties by earliest position."""
        words, word_offsets, char_offsets = self._words(texts)
        best_matches = np.zeros((len(Matches._fields), 0), np.int64)
        for candidates in self._candidates(words.hashes, word_offsets):
            verified = verify_candidates(
                self.index.items, words.hashes, word_offsets, candidates
            )
            best_matches = _select_best_matches(
                Matches(*np.concatenate([best_matches, verified], axis=1))
            )
        leaks = [[] for _ in texts]
        for text_idx, item_idx, edits, start, end in best_matches.T.tolist():
            span = (
                words.starts[start] - char_offsets[text_idx],
                words.ends[end - 1] - char_offsets[text_idx],
            )
            leaks[text_idx].append((edits, self._item_ids[item_idx], *span))
        return {"leaks": leaks}

    def _candidates(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, start) candidates in batches of bounded size, even for highly repetitive texts."""
        buffer, num_rows = [], 0
        for hits in self.index.candidates(words):
            rows = np.stack(
                [
                    np.searchsorted(text_offsets, hits.word, "right") - 1,
                    hits.item,
                    hits.start,
                ],
                axis=1,
            )
            buffer.append(rows[hits.word < len(words)])
            if (num_rows := num_rows + len(rows)) >= _CANDIDATE_BATCH_SIZE:
                yield _distinct_rows(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield _distinct_rows(buffer)


def _distinct_rows(chunks: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(chunks)
    rows = rows[np.lexsort(rows.T)]
    return rows[run_starts(*rows.T)]


def _select_best_matches(matches: Matches) -> np.ndarray:
    """Select the match with the fewest edits for each (text, item) pair, breaking ties by earliest position."""
    order = np.lexsort(
        (matches.end, matches.start, matches.edits, matches.item, matches.text)
    )
    return np.stack(matches)[
        :, order[run_starts(matches.text[order], matches.item[order])]
    ]


def _build_benchmark_indexes(
    benchmark_df: DataFrame, rule: LeakRule
) -> Iterator[BenchmarkIndex]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).dropna(subset="text")
    items_df = items_df.distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / rule.block_chars
    )
    for block in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        yield BenchmarkIndex(block_df.orderBy("item_id", "text").collect(), rule)


def _scan_for_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return ``leaks`` for all rows against the first benchmark block, and for contaminated rows against later blocks.

    Later blocks are scanned sequentially and their results materialized, so their indexes don't accumulate in memory.
    """
    texts_df = documents_df.select("doc_id", text_version_hash(), "text")
    scans = (
        annotate(texts_df, index, _LEAKS_SCHEMA, _DOCUMENT_KEY)
        for index in _build_benchmark_indexes(benchmark_df, rule)
    )
    first_scan_df = next(scans)
    return reduce(
        DataFrame.union,
        (
            materialize_to_parquet(scan_df.filter(F.size("leaks") > 0))
            for scan_df in scans
        ),
        first_scan_df,
    )


def find_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Search documents (``doc_id``, ``text``) for benchmark items (``item_id``, ``text``).

    Returns one row per document with ``doc_id``, ``contaminated``, ``n_leaks`` and ``leaks``, the last sorted by edit
    distance. Each leak has its word-level ``edits``, the ``item_id``, and ``start`` and ``end`` offsets in code points.

    Texts are never truncated. Null and empty texts are uncontaminated, and an item without words matches nothing. If
    several passages match an item equally well, the earliest is reported. Rows with the same ID (including null) and
    text are deduplicated, and other columns are ignored. An empty corpus returns no rows, and an empty benchmark leaves
    all documents uncontaminated.
    """
    exploded_df = _scan_for_leaks(documents_df, benchmark_df, rule).select(
        *_DOCUMENT_KEY, F.explode_outer("leaks").alias("leak")
    )
    leaks_df = exploded_df.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    n_leaks = F.size("leaks").cast("bigint")
    return leaks_df.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_leaks"), "leaks"
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns and any remaining duplicates."""
    contaminated_df = (
        _scan_for_leaks(documents_df, benchmark_df, rule)
        .filter(F.size("leaks") > 0)
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    keyed_df = documents_df.select(
        "doc_id", text_version_hash(), row_struct(documents_df)
    )
    return lookup_join(
        keyed_df,
        materialize_to_parquet(contaminated_df),
        _DOCUMENT_KEY,
        _DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")
