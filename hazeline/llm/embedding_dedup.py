"""Embedding deduplication: p-stable LSH generates candidate pairs, and exact cosine similarity verifies them.

Exact duplicates collapse into one weighted vector. Dense groups of near duplicates collapse into a clique: vectors
within half the threshold angle of a shared centroid all match, so they are counted without pairwise comparison.
All other pairs that share a bucket are compared within tiles, which return match counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.limits import IntConfig
from hazeline.llm.buckets import BucketAssignments, find_bucket_collisions
from hazeline.llm.duplicates import (
    deduplicate_by_id,
    select_representatives,
    with_duplicate_clusters,
    with_components,
)
from hazeline.llm.stable_hashing import StableHashing
from hazeline.llm.texts import to_matrix
from hazeline.llm.tiles import (
    TILE_BLOCK_KEY,
    FirstCollisionFilter,
    replicate_to_tiles,
    map_tiles,
    tile_pairs,
)
from hazeline.operators.components import connected_components, find_component_roots
from hazeline.operators.skew import lookup_join, salted_join
from hazeline.workspace import materialize_to_parquet

# Number of vectors per block of a bucket. Buckets larger than one block go through clique detection first.
VECTORS_PER_BLOCK = IntConfig("spark.hazeline.vectorsPerBlock", 256)

_ELEMENT_BATCH_SIZE = 1 << 20

# Safety margin that keeps clique pairs above the threshold despite rounding error in their centroid similarities.
_EPSILON = 1e-9


def cluster_embeddings(
    embeddings_df: DataFrame, cosine: float = 0.95, recall: float = 0.99
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) by linking pairs with float64 cosine similarity >= ``cosine``.

    Pairs at the threshold are found with probability ``recall``, and more similar pairs almost always. Pairs below it
    are never linked. Returns one row per vector: ``vec_id``, ``n_links`` (number of direct matches), ``component_id``
    (minimum id in its connected component) and ``kept`` (whether the vector has that id).

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked, nor are vectors of
    different dimensions. Rows are deduplicated by id, keeping the vector with the lowest hash. Rows with a null id are
    kept, with no links and a null component. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("id"), vector
    )
    vectors_df = vectors_df.withColumns(
        {"version": F.xxhash64("vector"), "fingerprint": _fingerprint(F.col("vector"))}
    )
    vectors_df = deduplicate_by_id(vectors_df, "version")
    distinct_df = materialize_to_parquet(select_representatives(vectors_df, "vector"))

    hashing = StableHashing.planned(distinct_df.count(), cosine, recall)
    members_df = find_bucket_collisions(
        distinct_df.select("id", "vector"),
        partial(_hash_vectors, hashing),
        hashing.tables,
    )
    cliques_df = _find_cliques(members_df, distinct_df, cosine)
    singleton_defaults = {
        "clique": F.coalesce("clique", "id"),
        "clique_size": F.coalesce("clique_size", "copies"),
    }
    distinct_df = distinct_df.join(cliques_df, "id", "left").withColumns(
        singleton_defaults
    )
    matches_df = materialize_to_parquet(
        _compare_in_tiles(members_df, distinct_df, hashing, cosine)
    )

    edges_df = (
        matches_df.select("id", "root")
        .union(cliques_df.select("id", "clique"))
        .toDF("a", "b")
        .filter("a != b")
        .distinct()
    )
    link_counts_df = distinct_df.join(
        matches_df.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left"
    )
    link_counts_df = link_counts_df.withColumn(
        "n_links", F.col("clique_size") - 1 + F.coalesce("partners", F.lit(0))
    )
    clusters_df = with_components(
        link_counts_df.filter(F.col("n_links") > 0), edges_df
    ).select("fingerprint", "component", "n_links")
    n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    return with_duplicate_clusters(vectors_df, clusters_df).select(
        F.col("id").alias("vec_id"), n_links, "component_id", "kept"
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalized."""
    # array_contains returns null rather than false if the array contains a null.
    is_complete = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_valid = is_complete & (_max_abs(vector) > 0) & (_max_abs(vector) < math.inf)
    return F.when(
        is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )


def _max_abs(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``vector`` dimension, and yield each group with its unit vectors."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        group = batch.filter(dimensions == dimension)
        yield group, _unit_vectors(group["vector"])


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = to_matrix(column).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(
    hashing: StableHashing, batch: pa.RecordBatch
) -> Iterator[BucketAssignments]:
    chunk_size = max(1, _ELEMENT_BATCH_SIZE // hashing.tables)
    for start in range(0, len(batch), chunk_size):
        for group, unit_vectors in _group_by_dimension(
            batch[start : start + chunk_size]
        ):
            yield group["id"].to_numpy(), hashing.buckets(unit_vectors)


def _find_cliques(
    members_df: DataFrame, distinct_df: DataFrame, cosine: float
) -> DataFrame:
    """Return (id, clique, clique_size) for vectors near the centroid of a group of overlapping oversized buckets."""
    bucket_sizes_df = members_df.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    oversized_df = materialize_to_parquet(
        bucket_sizes_df.filter(F.col("size") > VECTORS_PER_BLOCK.of(members_df))
    )
    if oversized_df.isEmpty():
        return oversized_df.toDF("id", "clique", "clique_size").limit(0)

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, unit_vectors in _group_by_dimension(batch):
                is_near = (
                    np.vecdot(unit_vectors, _unit_vectors(group["centre"]))
                    >= math.sqrt((1 + cosine) / 2) + _EPSILON
                )
                yield group.select(["id", "crowd", "copies"]).filter(is_near)

    oversized_members_df = lookup_join(members_df, oversized_df, ["bucket"], ["id"])
    components_df = connected_components(
        oversized_members_df.select("leader", "id").toDF("a", "b").distinct()
    ).toDF("id", "crowd")
    vectors_df = materialize_to_parquet(
        components_df.join(distinct_df.select("id", "copies", "vector"), "id")
    )
    with_centroids_df = salted_join(
        vectors_df,
        materialize_to_parquet(_compute_centroids(vectors_df)),
        ["crowd"],
        ["id"],
    )
    clique_members_df = materialize_to_parquet(
        with_centroids_df.mapInArrow(
            filter_near_centroid, "id bigint, crowd bigint, copies bigint"
        )
    )
    clique_sizes_df = clique_members_df.groupBy("crowd").agg(
        F.min("id").alias("clique"), F.sum("copies").alias("clique_size")
    )
    return materialize_to_parquet(
        salted_join(
            clique_members_df,
            materialize_to_parquet(clique_sizes_df),
            ["crowd"],
            ["id"],
        ).select("id", "clique", "clique_size")
    )


def _compute_centroids(vectors_df: DataFrame) -> DataFrame:
    """Compute the mean direction per ``crowd``. Integer sums make the result independent of row order."""
    with_scale_df = vectors_df.select(
        "crowd", "vector", _max_abs(F.col("vector")).alias("largest")
    )
    exploded_df = with_scale_df.select(
        "crowd", "largest", F.posexplode("vector").alias("axis", "part")
    )
    total = F.sum((F.col("part") / F.col("largest") * 2**16).cast("bigint")).alias(
        "total"
    )
    axis_totals = F.sort_array(F.collect_list(F.struct("axis", "total")))
    centroids_df = (
        exploded_df.groupBy("crowd", "axis")
        .agg(total)
        .groupBy("crowd")
        .agg(axis_totals["total"].alias("centre"))
    )
    return centroids_df.filter(_max_abs(F.col("centre")) > 0)


def _compare_in_tiles(
    members_df: DataFrame, distinct_df: DataFrame, hashing: StableHashing, cosine: float
) -> DataFrame:
    """Return (id, partners, root): partial counts of a vector's cross-clique links, and a local component root.

    Similar vectors collide in most hash tables, so buckets with identical members are deduplicated, keeping the first,
    before the vectors are joined in.
    """
    members_df = materialize_to_parquet(
        members_df.join(distinct_df.select("id", "clique"), "id")
    )
    block_size = VECTORS_PER_BLOCK.of(members_df)
    members_hash = F.bit_xor(F.xxhash64("id")).alias("roster")
    clique_sizes_df = members_df.groupBy("bucket", "clique").agg(
        F.count("*").alias("count"), members_hash
    )
    buckets_df = clique_sizes_df.groupBy("bucket").agg(
        F.max_by("clique", F.struct("count", "clique")).alias("largest"),
        F.ceil(F.max("count") / block_size).alias("settled_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("open_blocks"),
        F.bit_xor("roster").alias("roster"),
    )
    grouped_buckets = buckets_df.filter(F.col("open_blocks") > 0).groupBy(
        "roster", "largest", "settled_blocks", "open_blocks"
    )
    unique_buckets_df = materialize_to_parquet(
        grouped_buckets.agg(F.min("bucket").alias("bucket")).drop("roster")
    )
    candidates_df = salted_join(members_df, unique_buckets_df, ["bucket"], ["id"])
    vectors_df = candidates_df.join(distinct_df.select("id", "copies", "vector"), "id")
    tiles_df = replicate_to_tiles(
        vectors_df, F.col("clique") == F.col("largest")
    ).select(*TILE_BLOCK_KEY, "id", "clique", "copies", "vector")
    return map_tiles(
        tiles_df,
        partial(_count_links, hashing, cosine),
        "id bigint, partners bigint, root bigint",
    )


def _count_links(
    hashing: StableHashing, cosine: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    results = []
    for group, unit_vectors in _group_by_dimension(batch):
        ids, node_indices = np.unique(group["id"].to_numpy(), return_inverse=True)
        copies = group["copies"].to_numpy()
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in _linked_pairs(group, unit_vectors, hashing, cosine):
            np.add.at(link_counts, node_indices[left], copies[right])
            np.add.at(link_counts, node_indices[right], copies[left])
            roots = find_component_roots(roots, node_indices[np.stack([left, right])])
        results.append(
            pa.record_batch(
                {"id": ids, "partners": link_counts, "root": ids[roots]}
            ).filter(link_counts > 0)
        )
    return pa.concat_batches(results)


def _linked_pairs(
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    hashing: StableHashing,
    cosine: float,
) -> Iterator:
    """Yield the matching cross-clique pairs whose first bucket collision is in these tiles."""
    clique_ids = batch["clique"].to_numpy()
    collision_filter = FirstCollisionFilter(
        hashing.buckets(unit_vectors), batch["bucket"].to_numpy()
    )
    chunk_size = max(1, _ELEMENT_BATCH_SIZE // unit_vectors.shape[1])
    for left, right in tile_pairs(batch):
        is_cross_clique = clique_ids[left] != clique_ids[right]
        left, right = collision_filter.among(
            left[is_cross_clique], right[is_cross_clique]
        )
        for start in range(0, len(left), chunk_size):
            left_chunk = left[start : start + chunk_size]
            right_chunk = right[start : start + chunk_size]
            is_linked = (
                np.vecdot(unit_vectors[left_chunk], unit_vectors[right_chunk]) >= cosine
            )
            yield left_chunk[is_linked], right_chunk[is_linked]
