"""Utilities for running NumPy kernels over full texts in size-bounded batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges, mix64

Kernel = Callable[[list[str]], Mapping[str, Sequence]]

# Approximate bytes of text per kernel call; a longer text is passed whole. Each row also adds a fixed overhead.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_SYMBOL_BATCH_SIZE = 1 << 16

# Spark's defaults, 64 MB and 4,096 rows, suit narrow rows. A task holds several copies of a batch, most of them
# off-heap, where Spark neither tracks nor spills them.
_BATCH_SIZE_CONFIGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}


def annotate(
    documents: DataFrame, kernel: Kernel, schema: str, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns that the kernel computes from ``text``.

    Null text is treated as empty. Other columns are not read, and computed columns replace ``keep`` columns of the
    same name. No shuffle is needed. Batch size configs that are unset are lowered for the rest of the session.
    """
    _use_small_batches(documents.sparkSession)
    kernel_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(kernel_schema)
    keep_cols = [name for name in keep if name.lower() not in kernel_schema.names]
    inputs = documents.select(
        *(F.col(f"`{name}`") for name in keep_cols), F.col("text").cast("string")
    )
    output_schema = StructType([*inputs.schema.fields[:-1], *kernel_schema.fields])

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches, "text"):
            outputs = kernel(decode_strings(rows["text"]))
            computed = [
                pa.array(outputs[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                [*rows.columns[:-1], *computed], names=output_schema.names
            )

    return inputs.toDF(
        *(f"kept_{i}" for i in range(len(keep_cols))), "text"
    ).mapInArrow(apply_kernel, output_schema)


def _use_small_batches(spark: SparkSession) -> None:
    """Lower unset batch size configs. Spark reads them at execution time, so they can't be restored after planning."""
    for key, size in _BATCH_SIZE_CONFIGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def row_struct(documents: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row")


def text_version_hash() -> Column:
    """Hash ``text`` into a ``version`` column that distinguishes the texts of rows sharing an id."""
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES``, measured over the given text columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        yield from (
            batch[chunk]
            for chunk in slice_by_size(sizes + _ROW_OVERHEAD_BYTES, SLICE_BYTES)
        )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by a newline, and the text offsets."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) + 1 for text in texts])


def case_folding_table(predicate: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table that maps code points matching ``predicate`` to lowercase and all others to 0."""
    characters = list(filter(predicate, map(chr, range(sys.maxunicode + 1))))
    table = np.zeros(ord(characters[-1]) + 2, np.uint32)
    table[list(map(ord, characters))] = [
        ord(character.lower()[0]) for character in characters
    ]
    return table


def fold(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map code points through a lookup table, clipping out-of-range values to the last entry."""
    return table.take(codes, mode="clip")


class Words(NamedTuple):
    """64-bit word hashes, with each word's start and end offsets in the symbol array."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(symbols: np.ndarray, is_standalone: np.ndarray | None = None) -> Words:
    """Find and hash words: runs of nonzero symbols, with each ``is_standalone`` symbol forming its own word."""
    in_word = symbols != 0
    can_join = in_word if is_standalone is None else in_word & ~is_standalone
    continues_word = np.concatenate([[False], can_join[:-1] & can_join[1:], [False]])
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    strides = np.diff(starts, append=len(symbols))
    sums = np.empty(len(starts), np.uint64)
    weights = mix64(np.arange(strides.max(initial=0)))
    for chunk in slice_by_size(strides, _SYMBOL_BATCH_SIZE):
        offset = starts[chunk.start]
        terms = weights.take(concat_ranges(0, strides[chunk]))
        terms *= symbols[offset : offset + len(terms)]
        sums[chunk] = np.add.reduceat(terms, starts[chunk] - offset)
    return Words(mix64(sums), starts, ends)


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)
