"""Tests for bucket collision detection, checked against naive counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.buckets import KEYS_PER_SHARD, find_bucket_collisions, pack_by_shard
from hazeline.llm.texts import to_matrix
from hazeline.workspace import materialize_to_parquet
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_dataframe


def members(spark, buckets: np.ndarray):
    df = materialize_to_parquet(
        create_dataframe(
            spark,
            enumerate(buckets.tolist()),
            id=pa.int64(),
            buckets=pa.list_(pa.int64()),
        )
    )
    return find_bucket_collisions(
        df,
        lambda batch: [(batch["id"].to_numpy(), to_matrix(batch["buckets"]))],
        buckets.shape[1],
    )


def test_finds_collisions_within_and_across_batches(crowded):
    crowded.conf.set(KEYS_PER_SHARD.setting, 10)
    rng = np.random.default_rng(0)
    buckets = np.stack(
        [
            rng.integers(0, 900, 600),
            rng.integers(-(2**63), -1, 600),
            np.full(600, 2**63 - 1),
        ],
        1,
    )
    sizes = Counter(buckets.ravel().tolist())
    expected = [
        (row_id, bucket)
        for row_id, row_buckets in enumerate(buckets.tolist())
        for bucket in row_buckets
        if sizes[bucket] > 1
    ]
    assert_same_rows(members(crowded, buckets), expected)


def test_hot_bucket_is_distributed_across_shards():
    packed = pack_by_shard(np.arange(8_000), np.zeros(8_000, np.int64), shards=8)
    shard_sizes = np.bincount(
        packed["shard"].to_numpy(), pc.list_value_length(packed["ids"]).to_numpy()
    )
    assert shard_sizes.sum() == 8_000
    assert shard_sizes.max() < 1_200


def test_singleton_buckets_and_empty_input_have_no_collisions(spark):
    assert members(spark, np.arange(6).reshape(3, 2)).isEmpty()
    assert members(spark, np.zeros((0, 2), np.int64)).isEmpty()
