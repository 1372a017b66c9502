"""Near-duplicate detection: MinHash LSH candidates, filtered by b-bit signatures and verified on full shingle sets.

Exact duplicates are collapsed first. Each document is then compared with one of its bucket leaders, which clusters
large groups of near duplicates in linear time. Finally, buckets that still span multiple connected components are
searched exhaustively.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.limits import IntConfig
from hazeline.llm.buckets import BucketAssignments, find_bucket_collisions
from hazeline.llm.duplicates import (
    deduplicate_by_id,
    select_representatives,
    with_duplicate_clusters,
    with_components,
)
from hazeline.llm.minhash import SKETCH_SCHEMA, MinHash
from hazeline.llm.texts import (
    annotate,
    to_matrix,
    slice_batches,
    decode_strings,
    text_version_hash,
    row_struct,
)
from hazeline.llm.tiles import (
    TILE_BLOCK_KEY,
    FirstCollisionFilter,
    Pairs,
    replicate_to_tiles,
    map_tiles,
    tile_pairs,
)
from hazeline.operators.skew import lookup_join, salted_join
from hazeline.workspace import materialize_to_parquet

# Target number of shingles per bucket block. A short document counts as a thousandth of the default.
SHINGLES_PER_BLOCK = IntConfig("spark.hazeline.shinglesPerBlock", 1_000_000)
_MIN_LOAD = 1_000

_LINKS_SCHEMA = "a bigint, b bigint"


def cluster_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and
    ``kept`` (whether it has that id). Null and blank texts have no shingles and match nothing, including each other.
    Texts are compared without truncation, and the similarity threshold is inclusive. Rows that share an id count as
    one document, using the text with the smallest hash. Rows with a null id are kept, with a null component.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"),
        text_version_hash(),
        F.col("text").cast("string"),
    )
    sketches = deduplicate_by_id(
        materialize_to_parquet(
            annotate(texts, minhash.sketch, SKETCH_SCHEMA, ["id", "version"])
        ),
        "version",
    )
    representatives = materialize_to_parquet(
        select_representatives(sketches, "version", "n_shingles", "signature", "bands")
    )

    members = find_bucket_collisions(
        representatives.select("id", "bands"), _band_buckets, minhash.bands
    )
    candidates = materialize_to_parquet(
        representatives.join(members.select("id").distinct(), "id")
    )
    matched_texts = lookup_join(
        texts, candidates.select("id", "version"), ["id", "version"], ["id"]
    )
    candidate_texts = materialize_to_parquet(
        matched_texts.select("id", "text").dropDuplicates(["id"])
    )

    links = materialize_to_parquet(
        _links_to_leaders(members, candidates, candidate_texts, minhash)
    )
    candidates = materialize_to_parquet(with_components(candidates, links))
    links = links.union(
        materialize_to_parquet(
            _links_between_components(members, candidates, candidate_texts, minhash)
        )
    )

    clusters = with_components(representatives, links).filter(
        (F.col("copies") > 1) | (F.col("component") != F.col("id"))
    )
    labelled = with_duplicate_clusters(
        sketches, clusters.select("fingerprint", "component")
    )
    return labelled.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``cluster_near_duplicates`` keeps."""
    rows = documents.select("doc_id", text_version_hash(), row_struct(documents))
    duplicate_ids = (
        rows.groupBy("doc_id")
        .count()
        .filter((F.col("count") > 1) & F.col("doc_id").isNotNull())
    )
    clusters = cluster_near_duplicates(documents, minhash).join(
        duplicate_ids, "doc_id", "left"
    )
    affected = materialize_to_parquet(
        clusters.filter(~F.col("kept") | F.col("count").isNotNull()).select(
            "doc_id", "kept"
        )
    )

    unaffected = lookup_join(rows, affected, ["doc_id"], ["version"], "left").filter(
        F.col("kept").isNull()
    )
    duplicate_rows = lookup_join(rows, affected.filter("kept"), ["doc_id"], ["version"])
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.min_by("row", "version").alias("row")
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _band_buckets(rows: pa.RecordBatch) -> Iterator[BucketAssignments]:
    yield rows["id"].to_numpy(), to_matrix(rows["bands"])


def _links_to_leaders(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each document against the leader (a bucket's minimum id) with the most similar signature."""

    def join_both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        lookup = table.select("id", column)
        return salted_join(
            pairs.join(lookup, "id"),
            lookup.toDF("leader", f"leader_{column}"),
            ["leader"],
            ["id"],
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches, "text", "leader_text"):
            shingles = (
                minhash.shingle_sets(decode_strings(rows[name]))
                for name in ("text", "leader_text")
            )
            linked = rows.filter(np.fromiter(map(minhash.are_linked, *shingles), bool))
            yield pa.record_batch({"a": linked["leader"], "b": linked["id"]})

    leaders = materialize_to_parquet(
        members.groupBy("bucket").agg(F.min("id").alias("leader"))
    )
    with_leaders = salted_join(members, leaders, ["bucket"], ["id"])
    pairs = materialize_to_parquet(
        with_leaders.filter(F.col("id") != F.col("leader"))
        .select("id", "leader")
        .distinct()
    )
    estimate = minhash.estimate(F.col("signature"), F.col("leader_signature"))
    candidates = join_both_sides(pairs, sketches, "signature").withColumn(
        "estimate", estimate
    )
    candidates = candidates.filter(F.col("estimate") >= minhash.least_estimate)
    closest = candidates.groupBy("id").agg(
        F.max_by("leader", F.struct("estimate", "leader")).alias("leader")
    )
    return join_both_sides(materialize_to_parquet(closest), texts, "text").mapInArrow(
        verify_pairs, _LINKS_SCHEMA
    )


def _links_between_components(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links in multi-component buckets. A text is shuffled only to tiles where it has a candidate match."""
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
    members = materialize_to_parquet(
        members.join(sketches.select("id", "component", load), "id")
    )
    loads = members.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    block_size = SHINGLES_PER_BLOCK.of(members)
    buckets = loads.groupBy("bucket").agg(
        F.max_by("component", F.struct("load", "component")).alias("largest"),
        F.ceil(F.max("load") / block_size).alias("settled_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_size).alias("open_blocks"),
    )
    multi_component = salted_join(
        members,
        materialize_to_parquet(buckets.filter(F.col("open_blocks") > 0)),
        ["bucket"],
        ["id"],
    )
    with_sketches = multi_component.join(
        sketches.select("id", "signature", "bands"), "id"
    )
    tiled = replicate_to_tiles(with_sketches, F.col("component") == F.col("largest"))
    tiled = tiled.select(*TILE_BLOCK_KEY, "id", "component", "signature", "bands")
    candidates = map_tiles(
        tiled, partial(_filter_candidate_rows, minhash), tiled.schema.toDDL()
    )
    return map_tiles(
        candidates.join(texts, "id"), partial(_verify_links, minhash), _LINKS_SCHEMA
    )


def _candidate_pairs(minhash: MinHash, rows: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield cross-component pairs that first collide in their current bucket and pass the signature filter."""
    component = rows["component"].to_numpy()
    signatures = np.asfortranarray(to_matrix(rows["signature"]))
    first_collisions = FirstCollisionFilter(
        to_matrix(rows["bands"]), rows["bucket"].to_numpy()
    )
    for left, right in tile_pairs(rows):
        is_similar = (
            minhash.estimate_rows(signatures, left, right) >= minhash.least_estimate
        )
        is_candidate = is_similar & (component[left] != component[right])
        yield first_collisions.among(left[is_candidate], right[is_candidate])


def _filter_candidate_rows(minhash: MinHash, rows: pa.RecordBatch) -> pa.RecordBatch:
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _candidate_pairs(minhash, rows):
        is_candidate[left] = is_candidate[right] = True
    return rows.filter(is_candidate)


def _verify_links(minhash: MinHash, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of verified links between components, skipping pairs that are already connected."""
    shingles = minhash.shingle_sets(decode_strings(rows["text"]))
    component = rows["component"].to_numpy().copy()
    links = []
    for left, right in _candidate_pairs(minhash, rows):
        is_cross_component = component[left] != component[right]
        for first, second in zip(
            left[is_cross_component].tolist(), right[is_cross_component].tolist()
        ):
            if component[first] != component[second] and minhash.are_linked(
                shingles[first], shingles[second]
            ):
                links.append((component[first], component[second]))
                component[component == component[second]] = component[first]
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )
