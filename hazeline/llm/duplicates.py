"""Shared helpers for near-duplicate detection. Exact duplicates are collapsed first and assigned to clusters last.

Input rows have an ``id`` and a ``fingerprint``, which is equal for exact duplicates and null for rows excluded from
matching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.components import connected_components
from hazeline.operators.skew import lookup_join
from hazeline.workspace import materialize_to_parquet


def deduplicate_by_id(df: DataFrame, version_col: str) -> DataFrame:
    """Keep the row with the lowest ``version_col`` per ID. Rows with a null ID are all kept, with a null fingerprint."""
    agg_exprs = (
        F.min_by(name, version_col).alias(name) for name in df.columns if name != "id"
    )
    deduplicated_df = df.filter(F.col("id").isNotNull()).groupBy("id").agg(*agg_exprs)
    return deduplicated_df.unionByName(
        df.filter(F.col("id").isNull()).withColumn("fingerprint", F.lit(None))
    )


def select_representatives(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null fingerprint: the minimum ID, that row's ``columns``, and the number of ``copies``."""
    agg_exprs = (F.min_by(name, "id").alias(name) for name in columns)
    fingerprinted_df = df.filter(F.col("fingerprint").isNotNull())
    return fingerprinted_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *agg_exprs
    )


def with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``: the minimum ID reachable through the edges (a, b), or the row's own ID if it has no edges."""
    components_df = materialize_to_parquet(
        connected_components(edges_df)
    ).withColumnRenamed("node", "id")
    return df.join(components_df, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def with_duplicate_clusters(df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by looking up each fingerprint's ``component``. Unmatched rows are singletons."""
    joined_df = lookup_join(
        df, materialize_to_parquet(clusters_df), ["fingerprint"], ["id"], "left"
    )
    component = F.coalesce("component", "id")
    return joined_df.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(F.col("id"))}
    )
