"""Nearest-neighbor search for comparable flats for sale, as used in appraisals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import is_valid_point
from listing_lake.functions.records import first_area, first_element, sale_price
from listing_lake.operators.grouping import join_null_safe, get_top_n_per_key
from listing_lake.operators.point_tree import PointTree
from listing_lake.operators.snapshots import get_latest_ads
from listing_lake.sources.scratch import checkpoint

# Ads that share these keys have the same comparables, excluding self-matches.
_COMPARISON_KEYS = ["lat", "lon", "bedrooms", "area"]
_AREA_BAND_RATIO = 1.18


def nearest_comparables(
    records: DataFrame, n: int = 5, tolerance_percent: int = 20, radius_m: float = 1_000
) -> DataFrame:
    """Return each current ad's ``n`` nearest ads with the same bedroom count and a similar area.

    The search runs once per comparison key, which many ads can share (e.g. those geocoded to a city
    centre). Only the first ``n + 1`` ads per key can be comparables, allowing for one self-match.
    Flats are indexed by bedroom count and area band, and the search is pruned once it has enough
    candidates, so it does not scan every ad in the radius.
    """
    ads = checkpoint(_get_ads_for_sale(records))
    candidates = get_top_n_per_key(
        ads, _COMPARISON_KEYS, ["listing_id"], n + 1, "rank"
    ).selectExpr(
        "lat",
        "lon",
        "bedrooms",
        f"{_area_band_sql('area')} AS band",
        "listing_id AS comparable_id",
        "area AS other_area",
        "rate AS other_rate",
    )
    min_area = f"greatest(area * {100 - tolerance_percent} div 100, 1)"
    max_area = f"area * {100 + tolerance_percent} div 100"
    probes = (
        ads.select(*_COMPARISON_KEYS)
        .distinct()
        .selectExpr(
            "*",
            f"{_area_band_sql(min_area)} AS lowest",
            f"{_area_band_sql(max_area)} AS highest",
        )
        .withColumn("band", F.expr("explode(sequence(lowest, highest))"))
    )
    # The outermost bands also contain areas outside the tolerance.
    is_inner_band = "band > lowest AND band < highest"
    matches = (
        PointTree(candidates, ["bedrooms", "band"])
        .candidates(
            probes, _COMPARISON_KEYS, n + 1, f"{radius_m}D", certain=is_inner_band
        )
        .filter(f"100 * abs(other_area - area) <= {tolerance_percent} * area")
        .withColumn("distance_m", F.round("distance_m", 2))
        .filter(F.col("distance_m") <= radius_m)
    )
    comparable_struct = F.struct("distance_m", "comparable_id", "other_rate")
    nearest_per_key = (
        get_top_n_per_key(
            matches, _COMPARISON_KEYS, ["distance_m", "comparable_id"], n + 1, "rank"
        )
        .groupBy(*_COMPARISON_KEYS)
        .agg(F.sort_array(F.collect_list(comparable_struct)).alias("shortlist"))
    )
    comparables_sql = (
        f"slice(filter(shortlist, other -> other.comparable_id != listing_id), 1, {n})"
    )
    return (
        join_null_safe(ads, nearest_per_key, _COMPARISON_KEYS)
        .selectExpr(
            "listing_id", "rate", f"posexplode({comparables_sql}) AS (position, other)"
        )
        .selectExpr(
            "listing_id",
            "position + 1 AS comparable_rank",
            "other.comparable_id",
            "other.distance_m",
            "rate / other.other_rate AS rate_ratio",
        )
    )


def _get_ads_for_sale(records: DataFrame) -> DataFrame:
    return (
        get_latest_ads(
            records,
            "listing.address.point.lat",
            "listing.address.point.lon",
            first_element("bedrooms").alias("bedrooms"),
            first_area().alias("area"),
            sale_price().alias("price"),
        )
        .filter(
            is_valid_point() & F.expr("bedrooms IS NOT NULL AND area > 0 AND price > 0")
        )
        .selectExpr("listing_id", *_COMPARISON_KEYS, "price / area AS rate")
    )


def _area_band_sql(area_sql: str) -> str:
    return f"floor(log({_AREA_BAND_RATIO}D, {area_sql}))"
