"""Count distinct members observed near a position and time, avoiding a pairwise join in dense areas.

Dense positions are grouped into a hierarchy of grid areas. A member in range of all or none of an area is resolved
once at that level. Only members near the range boundary are evaluated against subareas, and ultimately individual
positions. The count for a query point is the sum over the areas that contain it.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.sphere import CARTESIAN_COLUMNS, to_cartesian, chord_km, cube
from hazeline.operators.presence import (
    time_block,
    count_present,
    merge_presence,
    build_presence,
)
from hazeline.operators.proximity import (
    CUBE_ROW_COST,
    SLACK_KM,
    bounding_box,
    min_box_distance,
    max_box_distance,
    estimate_skewed_cube_sizes,
    neighbouring_cubes,
    point_box,
)
from hazeline.operators.skew import find_hot_keys, salted_join
from hazeline.workspace import materialize

SPLIT_FACTOR = 4

# An area of this size is treated as a single position.
_MIN_CUBE_SIDE_KM = 1e-10


def count_nearby(
    observations_df: DataFrame,
    member_col: str,
    radius_km: float,
    tolerance_us: int,
    output_col: str,
) -> DataFrame:
    """Count members within ``radius_km`` and ``tolerance_us`` microseconds of each distinct lat, lon and ``at``."""
    query_cols = ["lat", "lon", "at"]
    queries_df = materialize(
        observations_df.select(*query_cols).distinct().withColumns(to_cartesian())
    )
    block = time_block(F.col("at"), tolerance_us).alias("block")
    positions_df = queries_df.select(block, *CARTESIAN_COLUMNS).distinct()
    sides = [
        *estimate_skewed_cube_sizes(
            positions_df, ["block"], radius_km / 2, SPLIT_FACTOR
        ),
        _MIN_CUBE_SIDE_KM,
    ]
    is_skewed = len(sides) > 1 or bool(
        find_hot_keys(
            observations_df.select("lat", "lon", block), ["lat", "lon", "block"]
        )
    )

    presence_df = build_presence(
        observations_df.withColumnRenamed(member_col, "member"),
        ["member", "lat", "lon"],
        tolerance_us,
    )
    area_presence_df = reduce(
        DataFrame.unionByName,
        _resolve_presence_by_area(
            presence_df.withColumn("origin", point_box()),
            positions_df,
            sides,
            chord_km(radius_km),
        ),
    )
    area_queries_df = queries_df.select(
        *query_cols, F.explode(F.array(*map(_area_key, sides))).alias("area")
    )
    counts_df = count_present(
        area_queries_df, area_presence_df, ["area"], tolerance_us, output_col, is_skewed
    )
    return counts_df.groupBy(*query_cols).agg(F.sum(output_col).alias(output_col))


def _area_key(side: float) -> Column:
    return cube(side).withField("side", F.lit(side))


def _compute_area_bounds(
    positions_df: DataFrame, side: float, *extra_keys: Column
) -> DataFrame:
    return positions_df.groupBy(
        "block", _area_key(side).alias("area"), *extra_keys
    ).agg(bounding_box().alias("box"))


def _resolve_presence_by_area(
    presence_df: DataFrame,
    positions_df: DataFrame,
    sides: Sequence[float],
    max_chord: float,
) -> Iterator[DataFrame]:
    """For each grid level, yield the member presence rows that are identical for all positions in an area."""
    origin = F.col("origin")
    box = F.col("box")
    group_cols = ["area", "member"]
    any_in_range = min_box_distance(origin, box) <= max_chord
    all_in_range = max_box_distance(origin, box) <= max_chord

    search_radius = max_chord + sides[0] + SLACK_KM
    neighbour_cube = F.explode(
        neighbouring_cubes(
            search_radius, [box["low"][axis] for axis in CARTESIAN_COLUMNS]
        )
    )
    indexed_df = presence_df.withColumn(
        "cube",
        cube(2 * search_radius, [origin["low"][axis] for axis in CARTESIAN_COLUMNS]),
    )
    hot_keys = find_hot_keys(indexed_df, ["block", "cube"], CUBE_ROW_COST)
    areas_df = _compute_area_bounds(positions_df, sides[0]).withColumn(
        "cube", neighbour_cube
    )
    candidates_df = salted_join(
        indexed_df,
        areas_df,
        hot_keys.keys,
        ["member", "origin"],
        where=any_in_range,
        hot=hot_keys,
    )

    # A member is resolved if its observations in range of the entire area cover the same times as all its candidates.
    until, since = (F.when(all_in_range, F.col(bound)) for bound in ("until", "since"))
    is_resolved = F.max(until).eqNullSafe(F.max("until")) & F.min(since).eqNullSafe(
        F.min("since")
    )
    for side, child_side in pairwise(sides):
        candidates_df = materialize(
            candidates_df.select(
                *group_cols, "block", "until", "since", "origin", "box"
            )
        )
        evaluated_df = materialize(
            merge_presence(candidates_df, group_cols, is_resolved.alias("settled"))
        )
        yield evaluated_df.filter("settled").drop("settled")
        unresolved_df = candidates_df.join(
            evaluated_df.filter(~F.col("settled")), [*group_cols, "block"], "left_semi"
        )
        parents_df = materialize(
            unresolved_df.withColumnRenamed("area", "parent").drop("box")
        )
        hot_keys = find_hot_keys(parents_df, ["block", "parent"], CUBE_ROW_COST)
        subareas_df = _compute_area_bounds(
            positions_df, child_side, _area_key(side).alias("parent")
        )
        candidates_df = salted_join(
            parents_df,
            subareas_df,
            hot_keys.keys,
            ["member", "origin"],
            where=any_in_range,
            hot=hot_keys,
        )
    yield merge_presence(candidates_df, group_cols)
