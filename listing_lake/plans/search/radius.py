"""Geospatial radius search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import is_valid_point
from listing_lake.operators.grouping import join_null_safe, get_top_n_per_key
from listing_lake.operators.point_tree import PointTree
from listing_lake.operators.snapshots import get_latest_ads
from listing_lake.sources.scratch import MAX_BROADCAST_ROWS, checkpoint

_CIRCLE_KEYS = ["lat", "lon", "radius_m"]
_LOCATION_KEYS = ["lat", "lon"]


def radius_search(
    searches: DataFrame, records: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return the first page of nearest current ads and the total match count for each radius search.

    Neither requires enumerating all matches: the total is aggregated by bounding box, and the
    page comes from a nearest-neighbor search. Among ads at the same location, only the first
    ``page_size`` by ID can appear on any page.
    """
    queries = searches.selectExpr(
        "search_id", "point_lat AS lat", "point_lon AS lon", "radius_m"
    )
    queries = queries.filter(
        is_valid_point() & F.expr("radius_m > 0 AND radius_m < double('inf')")
    )
    circles = queries.select(*_CIRCLE_KEYS).distinct()

    ads = get_latest_ads(
        records, "listing.address.point.lat", "listing.address.point.lon"
    )
    ads = checkpoint(ads.filter(is_valid_point()).select("listing_id", *_LOCATION_KEYS))
    top_listing_ids = (
        get_top_n_per_key(ads, _LOCATION_KEYS, ["listing_id"], page_size, "n")
        .groupBy(*_LOCATION_KEYS)
        .agg(F.collect_list("listing_id").alias("listing_ids"))
    )
    locations = join_null_safe(
        ads.groupBy(*_LOCATION_KEYS).count(), top_listing_ids, _LOCATION_KEYS
    )
    # Each location holds up to page_size IDs, so scale down the broadcast row limit.
    tree = PointTree(
        locations, weight="count", broadcast_rows=MAX_BROADCAST_ROWS // page_size
    )

    nearest_ads = (
        tree.candidates(circles, _CIRCLE_KEYS, k=page_size, radius="radius_m")
        .withColumn("distance_m", F.round("distance_m", 2))
        .filter("distance_m <= radius_m")
        .select(
            *_CIRCLE_KEYS, F.explode("listing_ids").alias("listing_id"), "distance_m"
        )
    )
    pages = (
        get_top_n_per_key(
            nearest_ads,
            _CIRCLE_KEYS,
            ["distance_m", "listing_id"],
            page_size,
            "result_rank",
        )
        .groupBy(*_CIRCLE_KEYS)
        .agg(
            F.collect_list(F.struct("result_rank", "listing_id", "distance_m")).alias(
                "page"
            )
        )
    )
    results = join_null_safe(
        pages, tree.count_within(circles, _CIRCLE_KEYS, "radius_m"), _CIRCLE_KEYS
    )
    return join_null_safe(queries, results, _CIRCLE_KEYS).selectExpr(
        "search_id", "inline(page)", "n_within AS n_matches"
    )
