"""Tests for results with no SQL equivalent: error bounds, and regressions against brute-force fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from listing_lake.catalog import QUERIES
from listing_lake.operators.regression import fit_least_squares
from listing_lake.plans.market import sketches
from tests.support import (
    FEB,
    JAN,
    assert_same_rows,
    haversine,
    run_sql_with_views,
    create_df,
    values,
)


def to_unit_vectors(points: pd.DataFrame) -> np.ndarray:
    lat = np.radians(points.lat)
    lon = np.radians(points.lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_shoreline_distance_is_within_two_metres_of_exact_arc_distance(spark, data_dir):
    actual_df = QUERIES["shoreline_distance"](spark, data_dir)
    assert_same_rows(
        actual_df.drop("shore_m"), run_sql_with_views(data_dir, "FROM locations")
    )
    actual_df = actual_df.toPandas()
    shore_df = run_sql_with_views(
        data_dir, "SELECT lat, lon FROM beach_points ORDER BY point_id"
    ).to_pandas()
    locations = to_unit_vectors(actual_df)
    vertices = to_unit_vectors(shore_df)
    angles = 2 * np.arcsin(
        np.linalg.norm(locations[:, None] - vertices, axis=2).min(axis=1) / 2
    )
    for index, (start, end) in enumerate(zip(vertices, vertices[1:])):
        if 0 < haversine(shore_df.iloc[index], shore_df.iloc[index + 1]) <= 500:
            normal = np.cross(start, end) / np.linalg.norm(np.cross(start, end))
            projects_onto_arc = (locations @ np.cross(normal, start) > 0) & (
                locations @ np.cross(end, normal) > 0
            )
            angles[projects_onto_arc] = np.minimum(
                angles, np.abs(np.arcsin(locations @ normal))
            )[projects_onto_arc]
    assert (actual_df.shore_m - 6_367_000 * angles).between(-0.01, 2).all()


def test_hedonic_model_matches_ordinary_least_squares(spark, data_dir):
    sql = """
        SELECT city, ln(price_n) AS y, 1 AS intercept, ln(area_n) AS ln_area, bedrooms,
            ln(1 + metres) AS ln_dist, elevator, oceanView
        FROM priced JOIN nearest_beach USING (lat, lon)
        WHERE is_located AND city IS NOT NULL AND rate BETWEEN 1000 AND 100000
            AND bedrooms BETWEEN 0 AND 10 AND metres <= 20000
    """
    expected = []
    for city, city_df in run_sql_with_views(data_dir, sql).to_pandas().groupby("city"):
        features_df = city_df.drop(columns=["city", "y"])
        coefficients, squared_error, rank, _ = np.linalg.lstsq(features_df, city_df.y)
        if len(city_df) >= 100 and rank == 6:
            r_squared = 1 - squared_error[0] / city_df.y.var(ddof=0) / len(city_df)
            expected += [
                (city, *term, len(city_df), r_squared)
                for term in zip(features_df, coefficients)
            ]
    assert expected
    assert_same_rows(QUERIES["hedonic_price_model"](spark, data_dir), expected)


def test_least_squares_omits_degenerate_groups(spark):
    data = [("exact", 1.0 + 2 * x - x * x, float(x), float(x * x)) for x in range(9)]
    data += [("dependent", float(x * x), float(x), 3.0 * x + 1) for x in range(9)]
    data += [("constant", 5.0, float(x), float(x * x)) for x in range(9)]
    data = create_df(spark, "key string, y double, a double, b double", data)
    (fit,) = fit_least_squares(data, ["key"], "y", ["a", "b"]).collect()
    assert (fit.key, fit.n) == ("exact", 9)
    assert [*fit.coefficients, fit.r_squared] == pytest.approx([1, 2, -1, 1])


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT city, extracted_date, count(*) AS n_rows, count(DISTINCT href) AS in_snapshot,
            (SELECT count(DISTINCT href) FROM flat b WHERE b.city IS NOT DISTINCT FROM a.city
                AND b.extracted_date <= a.extracted_date) AS to_date
        FROM flat a WHERE href IS NOT NULL GROUP BY city, extracted_date
    """
    groups = run_sql_with_views(data_dir, sql).to_pylist()
    exact_counts = {
        tuple(group.values())[:3]: tuple(group.values())[3:] for group in groups
    }
    estimates_df = QUERIES["approx_distinct_listings"](spark, data_dir)
    actual = {row[:3]: row[3:] for row in estimates_df.collect()}
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in exact_counts.items()
    }


def test_persisted_sketches_merge_without_source_rows(spark, tmp_path):
    sketch_store = sketches.DistinctAdSketches(spark, str(tmp_path))
    for snapshot_date, start_id in ((FEB, 100_000), (JAN, 0), (JAN, 0)):
        ids_df = spark.range(start_id, start_id + 200_000)
        ads_df = ids_df.selectExpr("string(id) AS href", "'Santos' AS city")
        sketch_store.add(ads_df.withColumn("extracted_date", F.lit(snapshot_date)))
    cumulative_counts = values(sketch_store.estimates(), "ads_to_date")
    assert cumulative_counts == pytest.approx([200_000, 300_000], rel=0.03)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = "SELECT city, bedrooms, list(rate) AS rates FROM priced GROUP BY ALL"
    rates_by_group = {
        (group["city"], group["bedrooms"]): np.array(group["rates"])
        for group in run_sql_with_views(data_dir, sql).to_pylist()
    }
    actual = QUERIES["approx_price_quantiles"](spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*g, p) for g in rates_by_group for p in (5, 25, 50, 75, 95)
    }
    for city, bedrooms, percentile, n, rate in actual:
        rates = rates_by_group[city, bedrooms]
        assert n == len(rates) and rate in rates
        assert (rates < rate).sum() <= (percentile + 1) / 100 * n + 1
        assert (rates <= rate).sum() >= (percentile - 1) / 100 * n - 1


def test_finds_heavy_hitters_when_accounts_exceed_sketch_capacity(spark):
    account_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
             WHEN id % 300 = 5 THEN 'a third of a percent' ELSE string(id) END
    """
    records_df = spark.range(0, 300_000, 1, 6).selectExpr(
        f"struct({account_id_expr} AS id) AS account"
    )
    actual_df = sketches.find_heavy_hitter_advertisers(
        records_df.withColumn("extracted_date", F.lit(JAN))
    )
    assert values(actual_df, "account_id", "est_records") == [
        ("flood", pytest.approx(100_000, abs=750)),
        ("one percent", pytest.approx(3_000, abs=750)),
    ]


def test_approx_top_advertisers_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT extracted_date, account_id, count(*) AS n,
            (sum(count(*)) OVER (PARTITION BY extracted_date))::BIGINT AS n_all
        FROM records WHERE account_id IS NOT NULL GROUP BY extracted_date, account_id
    """
    exact_df = run_sql_with_views(data_dir, sql).to_pandas()
    estimates_df = QUERIES["approx_top_advertisers"](spark, data_dir).toPandas()
    joined_df = exact_df.merge(
        estimates_df, how="outer", on=["extracted_date", "account_id"]
    )
    reported_df = joined_df[joined_df.est_records.notna()]
    assert joined_df[joined_df.n >= 0.01 * joined_df.n_all].est_records.notna().all()
    assert (reported_df.n >= 0.005 * reported_df.n_all).all()
    assert (reported_df.n_records == reported_df.n_all).all()
    assert (
        (reported_df.est_records - reported_df.n).abs() <= 0.0025 * reported_df.n_all
    ).all()
