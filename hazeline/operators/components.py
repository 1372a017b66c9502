"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.limits import EDGES_PER_TASK
from hazeline.workspace import materialize, materialize_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` of the bigint edges (a, b) with its ``component``, the minimum node ID connected to it.

    Each task contracts a bounded range partition of the edges to local components. Nodes shared between partitions
    link those components into a smaller graph for the next pass. High-degree nodes are split across partitions too.
    If neighbouring nodes have similar IDs, few edges remain after the first pass, even for very long chains.
    """
    normalized_df = materialize(
        edges_df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    num_partitions = math.ceil(normalized_df.count() / EDGES_PER_TASK.of(edges_df))
    schema = "node bigint, component bigint"
    if num_partitions <= 1:
        return normalized_df.coalesce(1).mapInArrow(_contract_edges, schema)

    local_labels_df = materialize_to_parquet(
        normalized_df.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            _contract_edges, schema
        )
    )
    roots_df = local_labels_df.groupBy("node").agg(F.min("component").alias("root"))
    contracted_edges_df = (
        local_labels_df.join(roots_df, "node")
        .filter(F.col("root") != F.col("component"))
        .select("root", "component")
        .distinct()
    )
    merged_df = connected_components(contracted_edges_df.toDF("a", "b")).toDF(
        "root", "component"
    )
    return roots_df.join(merged_df, "root", "left").select(
        "node", F.coalesce("component", "root").alias("component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the minimum node ID reachable through that partition's edges."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = find_component_roots(np.arange(len(nodes)), node_indices.reshape(2, -1))
    yield pa.RecordBatch.from_pydict({"node": nodes, "component": nodes[roots]})


def find_component_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node connected to each node, given the current ``roots`` and a (2, n) array of new ``edges``.

    Uses union-find: attach each root to its smallest adjacent root, compress paths, and repeat.
    """
    roots, edges = roots.copy(), roots[edges]
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
