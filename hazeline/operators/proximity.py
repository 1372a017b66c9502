"""Geospatial distance joins, implemented as equi-joins on the cubes of a 3D grid."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.sphere import (
    CARTESIAN_COLUMNS,
    to_cartesian,
    chord_km,
    cube,
    distance_km,
    length,
)
from hazeline.limits import POINTS_PER_CUBE
from hazeline.operators.selection import top_k_per_key
from hazeline.operators.skew import find_hot_keys, lookup_join, salted_join
from hazeline.workspace import materialize

# Tolerance for floating-point error in bounds used for pruning.
SLACK_KM = 1e-6

# Each row in a dense cube is compared with many others, so cubes are salted at a lower threshold than ordinary keys.
CUBE_ROW_COST = 20

# The nearest-neighbour search divides the side length of a dense cube by this factor at each level.
SEARCH_FACTOR = 8

# Expected number of sampled points from a cube that is exactly at capacity.
_MIN_SAMPLE_HITS = 20


def neighbouring_cubes(radius_km: float, coordinates: Sequence[Column]) -> Column:
    """Return the eight cubes of side ``2 * radius_km`` that cover ``radius_km`` around a point along each axis."""
    min_indices = [
        F.floor((coord - radius_km) / (2 * radius_km)) for coord in coordinates
    ]
    axis_indices = [
        (index.alias(axis), (index + 1).alias(axis))
        for axis, index in zip(CARTESIAN_COLUMNS, min_indices)
    ]
    return F.array(*(F.struct(*cube_index) for cube_index in product(*axis_indices)))


def estimate_skewed_cube_sizes(
    points_df: DataFrame, keys: Sequence[str], side: float, split_factor: int
) -> list[float]:
    """Return the side lengths, descending from ``side``, at which a key has too many distinct points in some cube.

    The result is estimated from a sample and affects only the search strategy.
    """
    sides = [
        side / split_factor**level
        for level in range(max(1, math.ceil(math.log(side / SLACK_KM, split_factor))))
    ]
    fraction = min(1.0, _MIN_SAMPLE_HITS / POINTS_PER_CUBE.of(points_df))
    sampled_cubes_df = points_df.sample(fraction, seed=0).select(
        *keys, F.posexplode(F.array(*map(cube, sides)))
    )
    skewed_cubes_df = (
        sampled_cubes_df.groupBy(*sampled_cubes_df.columns)
        .count()
        .filter(F.col("count") > POINTS_PER_CUBE.of(points_df) * fraction)
    )
    return sides[: skewed_cubes_df.agg(F.max("pos") + 1).first()[0] or 0]


def point_box() -> Column:
    """Return a zero-size bounding box at the row's lat and lon."""
    point = F.struct(*(coord.alias(axis) for axis, coord in to_cartesian().items()))
    return F.struct(point.alias("low"), point.alias("high"))


def bounding_box() -> Column:
    """Aggregate points into their bounding box, a struct of ``low`` and ``high`` corners."""
    low, high = (
        F.struct(*(agg_func(axis).alias(axis) for axis in CARTESIAN_COLUMNS))
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in CARTESIAN_COLUMNS
    ]
    return length(gaps)


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum Euclidean distance between two bounding boxes."""
    return length(
        [
            F.greatest(
                a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis]
            )
            for axis in CARTESIAN_COLUMNS
        ]
    )


def join_within_distance(
    points_df: DataFrame,
    other_df: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join distinct points (lat, lon) to other points (other_lat, other_lon) with equal keys within ``radius_km``.

    The result includes ``distance_km``. Deduplicate positions first so that each is compared only once.
    """
    search_radius = chord_km(radius_km) + SLACK_KM
    left_coords = [F.col(axis) for axis in CARTESIAN_COLUMNS]
    right_coords = [F.col(f"other_{axis}") for axis in CARTESIAN_COLUMNS]
    left_df = points_df.withColumns(to_cartesian()).withColumn(
        "cube", F.explode(neighbouring_cubes(search_radius, left_coords))
    )
    right_df = other_df.withColumns(
        {
            f"other_{axis}": coord
            for axis, coord in to_cartesian("other_lat", "other_lon").items()
        }
    )

    surface_distance = distance_km("lat", "lon", "other_lat", "other_lon")
    chord_length = length([a - b for a, b in zip(left_coords, right_coords)])
    is_in_range = (chord_length <= search_radius) & (
        (chord_length < search_radius - 2 * SLACK_KM) | (surface_distance <= radius_km)
    )
    joined_df = salted_join(
        left_df,
        right_df.withColumn("cube", cube(2 * search_radius, right_coords)),
        [*keys, "cube"],
        identity=["lat", "lon"],
        where=is_in_range if where is None else where & is_in_range,
        hot=find_hot_keys(left_df, [*keys, "cube"], CUBE_ROW_COST),
    )
    return joined_df.drop(
        "cube", *CARTESIAN_COLUMNS, *(f"other_{axis}" for axis in CARTESIAN_COLUMNS)
    ).withColumn("distance_km", surface_distance)


def find_k_nearest(
    queries_df: DataFrame,
    query_id_col: str,
    targets_df: DataFrame,
    target_id_col: str,
    k: int,
    within_km: float = math.inf,
) -> DataFrame:
    """Return each query point's ``k`` nearest targets, with the target columns, ``distance_km`` and ``rank``.

    Both inputs need lat, lon and a unique ID column. Distance is unbounded by default, and ties are broken by target
    ID. The grid is refined until no cube is skewed, so each query point is compared only with nearby targets.
    """
    eligible_targets_df = top_k_per_key(
        targets_df, ["lat", "lon"], [target_id_col], k, "rank"
    )
    target_coords_df = materialize(eligible_targets_df.withColumns(to_cartesian()))
    search_radius = chord_km(within_km) + SLACK_KM
    query_cubes_df = queries_df.select(
        query_id_col,
        F.struct("lat", "lon").alias("from"),
        point_box().alias("origin"),
        F.explode(
            neighbouring_cubes(search_radius, list(to_cartesian().values()))
        ).alias("cube"),
    )
    side = 2 * search_radius
    for parent_side in estimate_skewed_cube_sizes(
        target_coords_df.filter(F.col("rank") == 1), [], side, SEARCH_FACTOR
    ):
        side = parent_side / SEARCH_FACTOR
        subcubes_df = target_coords_df.groupBy(
            cube(parent_side).alias("cube"), cube(side).alias("part")
        ).agg(F.count("*").alias("targets"), bounding_box().alias("box"))
        candidates_df = _prune_candidates(
            lookup_join(query_cubes_df, subcubes_df, ["cube"], [query_id_col]),
            query_id_col,
            k,
            search_radius,
        )
        query_cubes_df = materialize(
            candidates_df.select(
                query_id_col, "from", "origin", F.col("part").alias("cube")
            )
        )

    target_cubes_df = target_coords_df.select(
        *targets_df.columns, cube(side).alias("cube")
    )
    distances_df = lookup_join(
        query_cubes_df, target_cubes_df, ["cube"], [query_id_col]
    ).select(
        query_id_col,
        *targets_df.columns,
        distance_km("from.lat", "from.lon", "lat", "lon").alias("distance_km"),
    )
    return top_k_per_key(
        distances_df, [query_id_col], ["distance_km", target_id_col], k, "rank"
    ).filter(F.col("distance_km") <= within_km)


def _prune_candidates(
    subcubes_df: DataFrame, query_id_col: str, k: int, search_radius: float
) -> DataFrame:
    """Drop subcubes beyond ``search_radius`` or the upper bound on the distance to a query's k-th nearest target."""
    origin, box = F.col("origin"), F.col("box")
    distance_window = Window.partitionBy(query_id_col).orderBy("span")
    upper_bound = F.min(F.when(F.col("found") >= k, F.col("span"))).over(
        Window.partitionBy(query_id_col)
    )
    return (
        subcubes_df.withColumns(
            {
                "gap": min_box_distance(origin, box),
                "span": max_box_distance(origin, box),
            }
        )
        .withColumn("found", F.sum("targets").over(distance_window))
        .withColumn("limit", F.least(upper_bound + SLACK_KM, F.lit(search_radius)))
        .filter(F.col("gap") <= F.col("limit"))
    )
