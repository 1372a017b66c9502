"""Grid-based geospatial clustering that compares cubes instead of all pairs of nearby points.

Cubes are small enough that all points within one are connected, so it suffices to find the neighbouring cubes that
share at least one connected pair, as in grid-based DBSCAN (Gan and Tao, SIGMOD 2015).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.sphere import (
    CARTESIAN_COLUMNS,
    to_cartesian,
    chord_km,
    cube,
    length,
)
from hazeline.operators.components import connected_components
from hazeline.operators.proximity import (
    SLACK_KM,
    bounding_box,
    min_box_distance,
    neighbouring_cubes,
    join_within_distance,
)
from hazeline.operators.selection import top_k_per_key
from hazeline.operators.skew import salted_join
from hazeline.workspace import materialize

PROBES_PER_CUBE = 32
SPLIT_FACTOR = 4

# Subcubes of this size are at the limit of floating-point precision, so further splitting has no benefit.
_FINEST_SIDE_KM = 1e-12


def single_linkage_clusters(
    points_df: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    probes: int = PROBES_PER_CUBE,
) -> DataFrame:
    """Run single-linkage clustering per non-null key, connecting points (lat, lon) at most ``radius_km`` apart.

    Each point must have a unique, orderable ``name``. Adds ``cluster``, the minimum name in the point's cluster, and
    ``cluster_points``, the cluster's size.
    """
    max_chord = chord_km(radius_km)
    side = (max_chord - SLACK_KM) / math.sqrt(3)
    indexed_df = materialize(
        points_df.withColumns(to_cartesian()).withColumn(
            "cube", F.struct(*keys, cube(side).alias("at"))
        )
    )
    cube_stats_df = _summarize_subcubes(
        indexed_df.withColumn("part", F.col("cube.at")),
        probes,
        F.min("name").alias("name"),
    )
    # Assign node IDs in cube order to preserve locality, which speeds up connected components.
    cubes_df = materialize(
        cube_stats_df.orderBy("cube").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    components_df = connected_components(
        _find_cube_edges(indexed_df, cubes_df, keys, max_chord, side, probes)
    )
    labelled_df = materialize(
        cubes_df.join(components_df, "node", "left").select(
            "cube", "name", "points", F.coalesce("component", "node").alias("component")
        )
    )
    clusters_df = labelled_df.groupBy("component").agg(
        F.min("name").alias("cluster"), F.sum("points").alias("cluster_points")
    )
    cube_clusters_df = salted_join(
        labelled_df.select("cube", "component"), clusters_df, ["component"], ["cube"]
    ).drop("component")
    return salted_join(indexed_df, cube_clusters_df, ["cube"], ["name"]).drop(
        "cube", *CARTESIAN_COLUMNS
    )


def _summarize_subcubes(
    points_df: DataFrame, probes: int, *extra_aggs: Column
) -> DataFrame:
    """Compute the count (``points``), bounding ``box`` and sample points (``probes``) of each subcube (``part``)."""
    group_cols = ["cube", "part"]
    stats_df = points_df.groupBy(*group_cols).agg(
        F.count("*").alias("points"), bounding_box().alias("box"), *extra_aggs
    )
    sample_df = top_k_per_key(
        points_df.select(*group_cols, *CARTESIAN_COLUMNS),
        group_cols,
        [F.xxhash64(*CARTESIAN_COLUMNS)],
        probes,
        "rank",
    )
    return stats_df.join(
        sample_df.groupBy(*group_cols).agg(
            F.collect_list(F.struct(*CARTESIAN_COLUMNS)).alias("probes")
        ),
        group_cols,
    )


def _find_cube_edges(
    indexed_df: DataFrame,
    cubes_df: DataFrame,
    keys: Sequence[str],
    max_chord: float,
    side: float,
    probes: int,
) -> DataFrame:
    """Return edges (a, b) between the node IDs of cubes that have a pair of points at most ``max_chord`` apart.

    Two subcubes are connected if any pair of probes is, and disconnected if their boxes are too far apart or all their
    points were probed. Other pairs are split until resolved. Subcubes at the minimum size get more probes instead.
    """
    cube_summary = F.struct("node", "cube", "part", "points", "box", "probes")
    search_radius = max_chord + side + SLACK_KM
    min_corner = [F.col(f"box.low.{axis}") for axis in CARTESIAN_COLUMNS]
    key_cols = [f"cube.{key}" for key in keys]
    left_df = cubes_df.select(
        *key_cols,
        cube_summary.alias("a"),
        F.explode(neighbouring_cubes(search_radius, min_corner)).alias("area"),
    )
    right_df = cubes_df.select(
        *key_cols,
        cube_summary.alias("b"),
        cube(2 * search_radius, min_corner).alias("area"),
    )
    pairs_df = left_df.join(right_df, [*keys, "area"]).filter(
        F.col("a.node") < F.col("b.node")
    )

    is_linked = F.exists(
        "a.probes",
        lambda p: F.exists(
            "b.probes",
            lambda q: length([p[axis] - q[axis] for axis in CARTESIAN_COLUMNS])
            <= max_chord,
        ),
    )
    edge_dfs = []
    while True:
        evaluated_df = materialize(
            pairs_df.filter(
                min_box_distance(F.col("a.box"), F.col("b.box")) <= max_chord
            ).select(
                F.struct(F.col("a.node").alias("a"), F.col("b.node").alias("b")).alias(
                    "edge"
                ),
                *(
                    F.struct(f"{end}.node", f"{end}.cube", f"{end}.part").alias(
                        f"parent_{end}"
                    )
                    for end in "ab"
                ),
                is_linked.alias("linked"),
                (F.greatest("a.points", "b.points") > probes).alias("partial"),
            )
        )
        edge_dfs.append(evaluated_df.filter("linked").select("edge"))
        undecided_df = evaluated_df.filter(F.col("partial") & ~F.col("linked")).join(
            edge_dfs[-1], "edge", "left_anti"
        )
        if undecided_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs).select("edge.*")
        child_side, probes = (
            (side / SPLIT_FACTOR, probes)
            if side > _FINEST_SIDE_KM
            else (side, probes * SPLIT_FACTOR)
        )
        pairs_df = _split_undecided_pairs(
            undecided_df, indexed_df, side, child_side, probes
        )
        side = child_side


def _split_undecided_pairs(
    undecided_df: DataFrame,
    indexed_df: DataFrame,
    side: float,
    child_side: float,
    probes: int,
) -> DataFrame:
    """Expand each undecided pair of subcubes of size ``side`` into all pairs of their children."""
    parents_df = undecided_df.select(
        F.inline(F.array("parent_a", "parent_b"))
    ).distinct()
    parent_points_df = salted_join(
        indexed_df.withColumn("part", cube(side)),
        parents_df,
        ["cube", "part"],
        ["name"],
    )
    child_points_df = parent_points_df.withColumns(
        {"parent": F.struct("node", "cube", "part"), "part": cube(child_side)}
    )
    subcubes_df = materialize(
        _summarize_subcubes(
            child_points_df, probes, F.first("parent").alias("parent")
        ).select(
            "parent", F.struct("parent.node", "cube", "part", "points", "box", "probes")
        )
    )
    return undecided_df.join(subcubes_df.toDF("parent_a", "a"), "parent_a").join(
        subcubes_df.toDF("parent_b", "b"), "parent_b"
    )


def _keep_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], threshold: int
) -> DataFrame:
    """Keep groups with fewer than ``threshold`` rows. Larger groups are truncated before the shuffle."""
    top_k_df = top_k_per_key(df, keys, order_by, threshold, "rank")
    counted_df = top_k_df.withColumn(
        "last_rank", F.max("rank").over(Window.partitionBy(*keys))
    )
    return counted_df.filter(F.col("last_rank") < threshold).drop("rank", "last_rank")


def dbscan_clusters(
    points_df: DataFrame, keys: Sequence[str], radius_km: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on the distinct points of each non-null key, adding ``role`` and ``cluster`` (a lat, lon struct).

    A point is 'core' if at least ``min_points`` points, including itself, are within ``radius_km``. Otherwise it is
    'border' if a core point is in range, or 'noise' with a null cluster. Each cluster is labelled with its minimum
    core point, and a border point takes the minimum label in range.
    """
    points_df = materialize(points_df)
    point_cols = [*keys, "lat", "lon"]
    neighbour_cols = [*keys, "other_lat", "other_lon"]
    positions_df = points_df.select(*point_cols)

    # Points in dense cubes are always core. Searching only from sparse cubes bounds the comparisons per point.
    side = (chord_km(radius_km) - SLACK_KM) / math.sqrt(3)
    indexed_df = positions_df.withColumn(
        "cube", cube(side, list(to_cartesian().values()))
    )
    sparse_df = materialize(
        _keep_small_groups(
            indexed_df, [*keys, "cube"], ["lat", "lon"], min_points
        ).drop("cube")
    )
    neighbours_df = join_within_distance(
        sparse_df, positions_df.toDF(*neighbour_cols), radius_km, keys
    ).drop("distance_km")
    non_core_pairs_df = materialize(
        _keep_small_groups(
            neighbours_df, point_cols, ["other_lat", "other_lon"], min_points
        )
    )

    core_df = points_df.join(non_core_pairs_df, point_cols, "left_anti").withColumn(
        "name", F.struct("lat", "lon")
    )
    clustered_df = materialize(
        single_linkage_clusters(core_df, keys, radius_km).select(
            *points_df.columns, "cluster"
        )
    )
    non_core_labels_df = (
        non_core_pairs_df.join(
            clustered_df.select(*point_cols, "cluster").toDF(
                *neighbour_cols, "cluster"
            ),
            neighbour_cols,
            "left",
        )
        .groupBy(*point_cols)
        .agg(F.min("cluster").alias("cluster"))
        .withColumn("role", F.when(F.isnull("cluster"), "noise").otherwise("border"))
    )
    return clustered_df.withColumn("role", F.lit("core")).unionByName(
        points_df.join(non_core_labels_df, point_cols)
    )
