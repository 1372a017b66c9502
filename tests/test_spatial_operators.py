"""Tests comparing graph and spatial operators with brute-force results, including at the antimeridian and pole."""

import math
import random
from collections.abc import Iterable
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hazeline.functions.sphere import EARTH_RADIUS_KM
from hazeline.operators.areas import join_polygons
from hazeline.operators.clustering import dbscan_clusters, single_linkage_clusters
from hazeline.operators.components import connected_components
from hazeline.operators.neighbourhood import count_nearby
from hazeline.operators.proximity import join_within_distance, find_k_nearest
from tests.comparing import assert_same_rows

_rng = random.Random(5)

# Centre latitude and longitude, followed by the maximum offset in degrees along each axis.
_AREAS = (
    (40.0, -74.0, 0.2, 0.3),
    (-17.0, 180.0, 0.1, 0.2),
    (89.9, 0.0, 0.1, 180.0),
    (0.0, 0.0, 0.01, 0.01),
)
POINTS = [
    (
        lat + _rng.uniform(-lat_spread, lat_spread),
        (lon + _rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
    )
    for lat, lon, lat_spread, lon_spread in _AREAS
    for _ in range(60)
]


def km(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        phi, lam = math.radians(lat), math.radians(lon)
        return (
            math.cos(phi) * math.cos(lam),
            math.cos(phi) * math.sin(lam),
            math.sin(phi),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def reference_components(edges: Iterable[tuple]) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def close_pairs() -> list[tuple]:
    return [(a, b) for a, b in product(POINTS, repeat=2) if km(a, b) <= 5]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, "lat double, lon double").cache()


def test_connected_components_of_chain_star_and_isolated_edges(either_session):
    chain = list(pairwise(random.Random(6).sample(range(-100, 100), 200)))
    edges = [
        *chain,
        *((5000, leaf) for leaf in range(1000, 1120)),
        (7000, 7001),
        (7001, 7000),
        (8000, 8000),
    ]
    result = connected_components(
        either_session.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(result, list(reference_components(edges).items()))


def test_distance_join_matches_brute_force(either_session, close_pairs):
    points = either_session.createDataFrame(POINTS, "lat double, lon double")
    result = join_within_distance(points, points.toDF("other_lat", "other_lon"), 5)
    assert_same_rows(result, [(*a, *b, km(a, b)) for a, b in close_pairs])


@pytest.mark.parametrize("probes", [1, 32])
def test_single_linkage_is_exact_for_any_probe_count(points, close_pairs, probes):
    result = single_linkage_clusters(
        points.withColumn("name", F.struct("lat", "lon")), [], 5, probes
    )
    assert_same_rows(
        result.select("name", "cluster"),
        list(reference_components(close_pairs).items()),
    )


def test_single_linkage_is_exact_when_cells_cannot_be_subdivided(
    points, close_pairs, monkeypatch
):
    monkeypatch.setattr("hazeline.operators.clustering._FINEST_SIDE_KM", math.inf)
    result = single_linkage_clusters(
        points.withColumn("name", F.struct("lat", "lon")), [], 5, probes=1
    )
    assert_same_rows(
        result.select("name", "cluster"),
        list(reference_components(close_pairs).items()),
    )


def test_dbscan_matches_brute_force(points, close_pairs):
    neighbours = {point: [b for a, b in close_pairs if a == point] for point in POINTS}
    labels = reference_components(
        (a, b)
        for a, b in close_pairs
        if min(len(neighbours[a]), len(neighbours[b])) >= 4
    )
    expected = []
    for point in POINTS:
        cluster = min(
            (
                labels[neighbour]
                for neighbour in neighbours[point]
                if neighbour in labels
            ),
            default=None,
        )
        expected.append(
            (
                *point,
                "core" if point in labels else "border" if cluster else "noise",
                cluster,
            )
        )
    assert {role for *_, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        dbscan_clusters(points, [], 5, 4).select("lat", "lon", "role", "cluster"),
        expected,
    )


@pytest.mark.parametrize(
    ("available", "within"), [(2, math.inf), (None, math.inf), (None, 4.0)]
)
def test_k_nearest_handles_distant_or_fewer_than_k_targets(strained, available, within):
    targets = list(enumerate([POINTS[0]] * 6 + POINTS))[:available]
    queries = list(
        enumerate(
            [
                POINTS[0],
                (-17.0, -179.99),
                (90.0, 0.0),
                (0.0, 0.0),
                (-60.0, 100.0),
                (20.0, -40.0),
            ]
        )
    )
    expected = [
        (query_id, target_id, rank)
        for query_id, centre in queries
        for rank, (distance, target_id) in enumerate(
            sorted((km(centre, point), key) for key, point in targets)[:3], 1
        )
        if distance <= within
    ]

    def make_df(rows: list[tuple], id_col: str):
        return strained.createDataFrame(
            [(key, *point) for key, point in rows],
            f"{id_col} int, lat double, lon double",
        )

    result = find_k_nearest(
        make_df(queries, "seeker"),
        "seeker",
        make_df(targets, "target"),
        "target",
        3,
        within,
    )
    assert_same_rows(result.select("seeker", "target", "rank"), expected)


def test_moving_sensors_are_counted_once_per_neighbourhood(either_session):
    rng = random.Random(11)
    events = [
        (rng.randrange(40), rng.choice(POINTS), rng.randrange(-30, 30))
        for _ in range(500)
    ]
    expected = {
        (
            *centre,
            ts,
            len(
                {
                    sensor
                    for sensor, point, t in events
                    if abs(t - ts) <= 8 and km(centre, point) <= 9
                }
            ),
        )
        for _, centre, ts in events
    }
    rows = [(sensor, *point, ts) for sensor, point, ts in events]
    df = either_session.createDataFrame(
        rows, "sensor int, lat double, lon double, at bigint"
    )
    assert_same_rows(count_nearby(df, "sensor", 9.0, 8, "sensors"), list(expected))


def test_polygon_join_follows_even_odd_rule(spark, points):
    rng = random.Random(7)
    rings = [
        [(rng.uniform(-74.4, -73.6), rng.uniform(39.7, 40.3)) for _ in range(size)]
        for size in (2, 3, 9, 60)
    ]

    def contains_point(ring: list[tuple], lat: float, lon: float) -> bool:
        edges = [
            (a, b)
            for a, b in pairwise([*ring, ring[0]])
            if (a[0] > lon) != (b[0] > lon)
        ]
        return (
            sum(
                lat < a[1] + (b[1] - a[1]) * (lon - a[0]) / (b[0] - a[0])
                for a, b in edges
            )
            % 2
            == 1
        )

    expected = [
        (*point, key)
        for key, ring in enumerate(rings)
        for point in POINTS
        if contains_point(ring, *point)
    ]
    polygons = spark.createDataFrame(
        list(enumerate(rings)), "key int, outline array<struct<lon:double,lat:double>>"
    )
    assert len(expected) > 20
    assert_same_rows(join_polygons(points, polygons, "key"), expected)
