"""Fixes for issues found by data profiling, applied to processed rows before curation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import is_valid_point
from listing_lake.operators.grouping import join_null_safe
from listing_lake.plans.quality import profiles
from listing_lake.sources.scratch import broadcast_if_small


def repair_places(listings: DataFrame) -> DataFrame:
    """Standardize neighborhood spellings and clean coordinates, keeping every row.

    Swapped coordinates are corrected. Invalid, outlier and placeholder coordinates are set to null.
    ``respelled`` and ``point_fault`` record what changed. The lookup tables hold only the detected
    issues, so they are usually small enough to broadcast, which avoids shuffling the listings.
    """
    spellings = profiles.map_neighborhood_spellings(listings).filter(
        "neighborhood != canonical"
    )
    lookups = [
        (spellings, ["city", "neighborhood"], "canonical"),
        (profiles.find_geocode_outliers(listings), ["city", "lat", "lon"], "swapped"),
        (profiles.placeholder_coordinates(listings), ["lat", "lon"], "n_addresses"),
    ]
    joined = listings
    for lookup, join_keys, column in lookups:
        joined = join_null_safe(
            joined,
            broadcast_if_small(lookup.select(*join_keys, column)),
            join_keys,
            "left",
        )
    point_fault = (
        F.when(F.isnull("lat") & F.isnull("lon"), None)
        .when(~is_valid_point(), "invalid")
        .when(F.isnotnull("n_addresses"), "placeholder")
        .when(F.col("swapped"), "swapped")
        .when(~F.col("swapped"), "far_from_city")
    )
    repair_template = (
        "CASE WHEN point_fault IS NULL THEN {} WHEN point_fault = 'swapped' THEN {} END"
    )
    column_updates = {
        "lat": F.expr(repair_template.format("lat", "lon")),
        "lon": F.expr(repair_template.format("lon", "lat")),
        "neighborhood": F.coalesce("canonical", "neighborhood"),
        "respelled": F.isnotnull("canonical"),
    }
    return (
        joined.withColumn("point_fault", point_fault)
        .withColumns(column_updates)
        .select(*listings.columns, "respelled", "point_fault")
    )
