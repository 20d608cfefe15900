"""Landmark and shoreline proximity, computed once per distinct listing location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import cartesian, haversine_m, is_valid_point
from listing_lake.operators.numbering import add_row_index
from listing_lake.operators.point_tree import find_nearest_points
from listing_lake.operators.range_join import count_within
from listing_lake.sources.scratch import checkpoint

_LOCATION_KEYS = ["lat", "lon"]


def get_distinct_locations(listings: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates with their row counts in ``n_rows``."""
    return (
        listings.filter(is_valid_point())
        .groupBy(*_LOCATION_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )


def nearest_landmark(listings: DataFrame, points: DataFrame) -> DataFrame:
    """Find the nearest point for each location and landmark kind, with no distance limit."""
    nearest = find_nearest_points(
        get_distinct_locations(listings),
        points.filter("kind IS NOT NULL"),
        ["list_id", "position"],
        per="kind",
    )
    return nearest.selectExpr(
        *_LOCATION_KEYS,
        "kind",
        "list_id",
        "position",
        "round(distance_m, 2) AS distance_m",
        "n_rows",
    )


def landmarks_nearby(
    listings: DataFrame, points: DataFrame, radius_m: float = 300
) -> DataFrame:
    """Count the points, landmarks and landmark kinds within ``radius_m`` of each location."""
    weighted_points = points.groupBy(
        F.col("list_id").alias("group"), "kind", *_LOCATION_KEYS
    ).agg(F.count("*").alias("weight"))
    counts = count_within(
        checkpoint(get_distinct_locations(listings)),
        checkpoint(weighted_points),
        radius_m,
    )
    return counts.withColumnRenamed("n_groups", "n_lists")


def interpolate_shoreline(
    coast_points: DataFrame, max_gap_m: float = 500, spacing_m: float = 3.8
) -> DataFrame:
    """Densify the coast points along great-circle arcs, with points at most ``spacing_m`` apart.

    Consecutive points more than ``max_gap_m`` apart belong to different beaches, so the gap
    between them is not interpolated.
    """
    indexed_points, _ = add_row_index(
        coast_points.withColumns(cartesian()), ["point_id"], "n"
    )
    next_points = indexed_points.selectExpr(
        "n - 1 AS n",
        *(f"{name} AS next_{name}" for name in ("lat", "lon", "x", "y", "z")),
    )
    gap_m = haversine_m("lat", "lon", "next_lat", "next_lon")
    n_segments = F.when(
        gap_m <= max_gap_m, F.greatest(F.ceil(gap_m / spacing_m), F.lit(1))
    ).otherwise(1)
    # Interpolate along the chord: each point has the same lat/lon as its projection onto the arc.
    interpolated_coords = {
        axis: f"IF(step = 0, {axis}, {axis} + (next_{axis} - {axis}) * step / pieces)"
        for axis in "xyz"
    }
    return (
        indexed_points.join(next_points, "n", "left")
        .withColumn("pieces", n_segments)
        .withColumn("step", F.expr("explode(sequence(0, pieces - 1))"))
        .selectExpr(
            "point_id",
            *(
                f"{coord_sql} AS {axis}"
                for axis, coord_sql in interpolated_coords.items()
            ),
        )
        .selectExpr(
            "point_id",
            "degrees(atan2(z, hypot(x, y))) AS lat",
            "degrees(atan2(y, x)) AS lon",
        )
    )


def shoreline_distance(
    listings: DataFrame, coast_points: DataFrame, tolerance_m: float = 1.9
) -> DataFrame:
    """Compute each location's distance to the polyline through the coast points.

    The result never underestimates the distance and overestimates it by at most ``tolerance_m``.
    """
    shoreline_points = interpolate_shoreline(coast_points, spacing_m=2 * tolerance_m)
    nearest = find_nearest_points(
        get_distinct_locations(listings), shoreline_points, ["point_id"]
    )
    return nearest.selectExpr(*_LOCATION_KEYS, "n_rows", "distance_m AS shore_m")
