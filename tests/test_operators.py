"""Compare operators with brute-force results, using low thresholds to exercise large-data paths."""

import random

import numpy as np
import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.catalog import QUERIES, get_query_sql
from listing_lake.operators.components import with_component
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.matching import (
    build_cohorts,
    count_distinct_matches,
    join_in_slices,
)
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.numbering import add_row_index
from listing_lake.operators.point_tree import PointTree, find_nearest_points
from listing_lake.operators.quantiles import compute_quantiles, compute_ranks
from listing_lake.operators.range_join import BoxTree, count_within
from listing_lake.plans.valuation.peers import peer_valuation
from listing_lake.sources.tables import read_table
from tests.support import assert_same_rows, haversine, run_sql, create_df, values

POINTS_SCHEMA = "point_id bigint, lat double, lon double"
COORDINATES_SCHEMA = "lat double, lon double"


def generate_random_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points within a city, across the antimeridian, near a pole and worldwide."""
    rng = random.Random(seed)

    def sample_point() -> tuple[float, float]:
        regions = [(-24, -46, 0.01), (5, 180, 0.01), (89.99, 0, 0.01), (0, 0, 90)]
        lat, lon, spread = rng.choice(regions)
        lon += rng.uniform(-1, 1) * (180 if lat > 89 else spread)
        return lat + rng.uniform(-spread, spread), (lon + 180) % 360 - 180

    return [sample_point() for _ in range(count)]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "hot": [rng.lognormvariate(9, 0.01) for _ in range(3_000)] + [8103.0] * 1_500,
        "signs": [
            rng.choice([-1e9, -2.5, -1e-300, 0.0, 1e-300, 0.5, 1e300])
            for _ in range(41)
        ],
        "pair": [1.0, 1e6],
        None: [7.0],
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    rows = [(key, x) for key, xs in groups.items() for x in [*xs, None]] + [
        ("no values", None)
    ]
    return create_df(spark, "key string, x double", rows).repartition(5)


@pytest.mark.parametrize(
    ("options", "method"),
    [
        ({}, "linear"),
        ({"max_sorted": 3}, "linear"),
        ({"interpolate": False}, "inverted_cdf"),
    ],
)
def test_quantiles_are_exact(groups, grouped_rows, options, method):
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.75, "most": 1.0}
    expected = [
        (
            key,
            len(xs),
            *np.quantile(xs, list(quantiles.values()), method=method).tolist(),
        )
        for key, xs in groups.items()
    ]
    assert_same_rows(
        compute_quantiles(grouped_rows, ["key"], "x", quantiles, **options), expected
    )


def test_ranks_count_smaller_and_equal_values(groups, grouped_rows):
    expected = {
        (key, x): (int(np.less(xs, x).sum()), xs.count(x), len(xs))
        for key, xs in groups.items()
        for x in set(xs)
    }
    assert {
        row[:2]: row[2:] for row in compute_ranks(grouped_rows, ["key"], "x").collect()
    } == expected


def test_row_index_is_contiguous_across_partitions(spark):
    indexed_df, count = add_row_index(
        spark.range(0, 1000, 1, 7).selectExpr("999 - id AS x"), ["x"], "n"
    )
    assert (count, values(indexed_df)) == (1000, [(n, n) for n in range(1000)])


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "a string, b int", [("x", None), (None, None), ("y", 1)])
    right_df = create_df(
        spark, "a string, b int, n int", [("x", None, 1), (None, None, 2)]
    )
    assert values(join_null_safe(left_df, right_df, ["a", "b"], "left"), "n") == [
        None,
        1,
        2,
    ]


@pytest.mark.parametrize("options", [{}, {"fan_out": 5, "broadcast_rows": 0}])
def test_nearest_points_match_brute_force_worldwide(spark, options):
    points, probes = generate_random_points(500, seed=1), generate_random_points(
        200, seed=2
    )
    points += points[:50]
    probes += points[:5]
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    result_df = find_nearest_points(
        create_df(spark, COORDINATES_SCHEMA, probes), points_df, ["point_id"], **options
    )
    expected = [
        (
            *probe,
            *min((haversine(probe, point), i) for i, point in enumerate(points))[::-1],
        )
        for probe in probes
    ]
    assert_same_rows(result_df, expected)


def test_in_task_and_join_based_landmark_lookups_match(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "flat_listings").select(
        "href", "lat", "lon"
    )
    points_df = read_table(spark, awkward_dir, "beach_points")
    joined_df = Landmarks(points_df, max_in_task=3).with_nearest(listings_df)
    assert_same_rows(joined_df, Landmarks(points_df).with_nearest(listings_df))


def test_weighted_radius_counts_match_brute_force(spark):
    points = generate_random_points(600, seed=3)
    circles = [
        (*center, r)
        for center in generate_random_points(20, seed=4)
        for r in (300.0, 5e3, 8e6, 3e7)
    ]
    tree = PointTree(
        create_df(spark, COORDINATES_SCHEMA, points).withColumn("w", F.lit(2)),
        weight="w",
        fan_out=6,
    )
    probes_df = create_df(spark, f"{COORDINATES_SCHEMA}, r double", circles)
    result_df = tree.count_within(probes_df, probes_df.columns, "r")
    counts = [
        sum(round(haversine(c[:2], point), 2) <= c[2] for point in points)
        for c in circles
    ]
    assert_same_rows(
        result_df, [(*circle, 2 * n) for circle, n in zip(circles, counts) if n]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_radius_counts_include_only_points_in_same_group(spark, broadcast_rows):
    points = [
        (i % 2, *point) for i, point in enumerate(generate_random_points(200, seed=7))
    ]
    # Group 2 has no points.
    circles = [
        (g, *center, r)
        for g in range(3)
        for center in generate_random_points(6, seed=8)
        for r in (900.0, 3e7)
    ]
    points_df = create_df(spark, f"g int, {COORDINATES_SCHEMA}", points)
    tree = PointTree(points_df, ["g"], fan_out=4, broadcast_rows=broadcast_rows)
    probes_df = create_df(spark, f"g int, {COORDINATES_SCHEMA}, r double", circles)
    result_df = tree.count_within(probes_df, probes_df.columns, "r")
    counts = [
        sum(
            point[0] == g and round(haversine(center, point[1:]), 2) <= r
            for point in points
        )
        for g, *center, r in circles
    ]
    assert_same_rows(
        result_df, [(*circle, n) for circle, n in zip(circles, counts) if n]
    )


@pytest.mark.parametrize("radius_m", [400, 2e6])
def test_range_counts_match_brute_force_in_dense_cells(spark, radius_m):
    points, probes = generate_random_points(300, seed=5), generate_random_points(
        150, seed=6
    )
    points += [(0.0, 179.999), (0.001, -179.999)]
    probes = sorted({*probes, (0.0, 180.0), (0.0, -179.9975)})
    rows = [
        (*point, 1 + i % 2, i % 40, [None, *"abc"][i % 4])
        for i, point in enumerate(points)
    ]
    points_df = create_df(
        spark, f"{COORDINATES_SCHEMA}, weight bigint, group int, kind string", rows
    )
    expected = []
    for probe in probes:
        neighbors = [
            row for row in rows if round(haversine(probe, row[:2]), 2) <= radius_m
        ]
        weights, groups, kinds = (
            [row[column] for row in neighbors] for column in (2, 3, 4)
        )
        expected.append(
            (*probe, sum(weights), len(set(groups)), len(set(kinds) - {None}))
        )
    for block_rows in (40, 1_000):
        result_df = count_within(
            create_df(spark, COORDINATES_SCHEMA, probes),
            points_df,
            radius_m,
            block_rows,
        )
        assert_same_rows(result_df, expected)


def test_box_tree_comparisons_scale_subquadratically_with_density():
    def count_comparisons(count: int) -> int:
        probes, points = np.random.default_rng(count).integers(0, 1_024, (2, count, 2))
        z_order = sum((probes >> bit & 1) @ [1, 2] << 2 * bit for bit in range(10))
        tree = BoxTree(probes[np.argsort(z_order)].astype(float))
        list(tree.covers(points.astype(float), 300))
        return tree.n_tests

    assert count_comparisons(5_000) < 40 * count_comparisons(500)


def test_join_stays_small_and_balanced_with_advertiser_and_wildcard_skew(spark):
    profile_expr = (
        "named_struct('extracted_date', DATE '2023-01-01', 'kind', id % 4) AS profile"
    )
    members_df = spark.range(4_000).selectExpr(
        profile_expr, "'n' AS measure", "string(id div 4) AS member"
    )
    members_df = members_df.union(
        spark.range(2).selectExpr(profile_expr, "'n'", "'dominant'")
    )
    matches_df = spark.range(2_000).selectExpr("id div 4 AS query", profile_expr)
    assert values(build_cohorts(members_df), "n") == [1, 1, *[1_000] * 4]
    assert set(values(count_distinct_matches(matches_df, members_df, ["n"]), "n")) == {
        1_001
    }

    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {name}", "'any' AS key") for name in "ab"
    )
    joined_df = join_in_slices(left_df, right_df, "key", pairs_per_slice=2_000)
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        joined_df.distinct().count() == sum(partition_sizes) == 90_000
        and max(partition_sizes) < 90_000 / 2
    )


@pytest.mark.parametrize("edges_per_chunk", [5, 1_000_000])
def test_connected_components_handle_long_chains_and_high_degree_links(
    spark, edges_per_chunk
):
    nodes = [f"n{number:04d}" for number in range(700)]
    random.Random(7).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:690]
    isolated = nodes[690:]
    memberships = [
        (node, str(i + offset)) for i, node in enumerate(chain) for offset in (0, 1)
    ]
    memberships += [(node, "shared by many") for node in star] + [
        (isolated[0], "its own")
    ] * 2
    result_df = with_component(
        create_df(spark, "id string", [(node,) for node in nodes]),
        "id",
        create_df(spark, "id string, link string", memberships),
        "component",
        edges_per_chunk,
    )
    components = [chain, star, *([node] for node in isolated)]
    assert_same_rows(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_peer_valuation_matches_sql_with_small_slab_size(spark, awkward_dir):
    result_df = peer_valuation(
        read_table(spark, awkward_dir, "flat_listings"), slab_size=4
    )
    assert_same_rows(
        result_df, run_sql(awkward_dir, get_query_sql(QUERIES["peer_valuation"]))
    )
