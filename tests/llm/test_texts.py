"""Test how texts are batched for the Python kernels. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from hazeline.llm.texts import SLICE_BYTES, annotate
from tests.comparing import sorted_column_values


def test_long_texts_reach_python_untruncated_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    documents = (
        spark.newSession()
        .range(0, 300, 1, 1)
        .select(F.repeat(F.lit("word "), 20_000).alias("text"))
    )
    annotated_df = annotate(
        documents,
        lambda texts: {"n_chars": list(map(len, texts))},
        "n_chars bigint",
        [],
    )
    assert sorted_column_values(annotated_df, "n_chars") == [100_000] * 300
    assert (
        max(
            sorted_column_values(
                documents.mapInArrow(get_batch_sizes, "bytes bigint"), "bytes"
            )
        )
        < 5 * SLICE_BYTES
    )


def test_lowers_batch_sizes_only_when_not_explicitly_configured(spark):
    configured_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    unset_key = "spark.sql.parquet.columnarReaderBatchSize"
    session = spark.newSession()
    session.conf.set(configured_key, "32m")
    annotate(
        session.sql("SELECT 'word' AS text"),
        lambda texts: {"n": [0] * len(texts)},
        "n bigint",
        [],
    )
    assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
        "32m",
        "512",
    )
