"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "ein ich ung sch ber keit tz pf ü ä ge ver".split(),
    "fr": "eau ou é è ment que oi ier ç elle aux ré".split(),
}

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = """id row version score bucket component kept count leaks masked content payload record_id original
    fingerprint vector total shard first labels segments entry day action matched lang_pred n_bytes""".split()


def words(rng: random.Random, num_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate `num_words` random words, grouped into sentences."""
    sentences = (
        words(rng, min(12, remaining), language)
        for remaining in range(num_words, 0, -12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def generate_junk_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic low-quality text by uppercasing words, appending symbols or repeating words."""
    corrupt = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + "###",
            lambda word: f"{word} " * 8,
        ]
    )
    return " ".join(map(corrupt, words(rng, num_words)))


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components naively, relabelling nodes for each edge."""
    components = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components
