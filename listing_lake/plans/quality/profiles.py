"""Data profiling for the processed layer: completeness, spelling variants and geocoding errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from listing_lake.functions.columns import is_true
from listing_lake.functions.geo import haversine_m, is_valid_point
from listing_lake.functions.text import fold
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.quantiles import compute_medians
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import broadcast_if_small, checkpoint

_DIGEST_BYTES = 32


def compute_snapshot_completeness(listings: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the fill rate per snapshot and column.

    ``previous_share`` is the previous snapshot's fill rate, to spot fields that stop being populated.
    All columns are profiled in one scan. Long values are hashed with SHA-256 before the shuffle.
    """
    fields = [field for field in listings.schema if field.name != SNAPSHOT_COLUMN]
    stack_args = ", ".join(f"'{field.name}', {_to_text_sql(field)}" for field in fields)
    value_or_hash = f"IF(octet_length(text) < {_DIGEST_BYTES}, binary(text), unhex(sha2(text, 256)))"
    is_filled = "length(value) > 0"
    column_window = f"PARTITION BY column_name ORDER BY {SNAPSHOT_COLUMN}"
    return (
        listings.selectExpr(
            SNAPSHOT_COLUMN,
            f"stack({len(fields)}, {stack_args}) AS (column_name, text)",
        )
        .groupBy(SNAPSHOT_COLUMN, "column_name", F.expr(f"{value_or_hash} AS value"))
        .agg(F.count("*").alias("n"))
        .groupBy(SNAPSHOT_COLUMN, "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(length(value) = 0, n, 0)) AS n_empty"),
            F.expr(f"count_if({is_filled}) AS n_distinct"),
            F.expr(f"sum(IF({is_filled}, n, 0)) / sum(n) AS filled_share"),
        )
        .selectExpr("*", f"lag(filled_share) OVER ({column_window}) AS previous_share")
    )


def _to_text_sql(field: StructField) -> str:
    """Build SQL that converts a field to a string, preserving nulls, emptiness and distinctness."""
    name = f"`{field.name}`"
    if isinstance(field.dataType, ArrayType):
        return f"IF(size({name}) = 0, '', to_json({name}))"
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"CASE WHEN isnan({name}) THEN '' WHEN {name} = 0 THEN '0' ELSE string({name}) END"
    return f"string({name})"


def map_neighborhood_spellings(listings: DataFrame) -> DataFrame:
    """Map each spelling of a neighborhood to its canonical (most frequent) spelling."""
    normalized_keys = ["folded_city", "folded"]
    spellings = checkpoint(
        listings.groupBy("city", "neighborhood")
        .agg(F.count("*").alias("n_rows"))
        .withColumns({"folded_city": fold("city"), "folded": fold("neighborhood")})
        .filter("folded_city != '' AND folded != ''")
    )
    canonical_names = (
        spellings.groupBy(*normalized_keys, "neighborhood")
        .agg(F.sum("n_rows").alias("n"))
        .groupBy(*normalized_keys)
        .agg(
            F.expr("min_by(neighborhood, struct(-n, neighborhood)) AS canonical"),
            F.expr("count(1) AS n_spellings"),
        )
    )
    return join_null_safe(spellings, canonical_names, normalized_keys).drop(
        "folded_city"
    )


def find_geocode_outliers(
    listings: DataFrame, max_distance_m: float = 10_000
) -> DataFrame:
    """Find coordinates far from their city's median point and flag latitude/longitude swaps."""
    geocoded = listings.filter(is_valid_point() & F.isnotnull("city"))
    points = checkpoint(geocoded.select("city", "lat", "lon").distinct())
    centres = compute_medians(
        points, ["city"], {"centre_lat": "lat", "centre_lon": "lon"}
    )
    swapped_distance_m = haversine_m("lon", "lat", "centre_lat", "centre_lon")
    outlier_columns = {
        "distance_m": haversine_m("lat", "lon", "centre_lat", "centre_lon"),
        "swapped": is_true(
            is_valid_point("lon", "lat") & (swapped_distance_m <= max_distance_m)
        ),
    }
    return (
        join_null_safe(geocoded, broadcast_if_small(centres), ["city"])
        .withColumns(outlier_columns)
        .filter(F.col("distance_m") > max_distance_m)
        .groupBy("city", "lat", "lon")
        .agg(
            F.max("distance_m").alias("distance_m"),
            F.count("*").alias("n_rows"),
            F.count_distinct("href").alias("n_hrefs"),
            F.max("swapped").alias("swapped"),
        )
    )


def placeholder_coordinates(listings: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Find coordinates shared by many distinct addresses, such as a geocoder's city-level fallback.

    These look valid, but do not reflect the property's actual distance from the beach.
    """
    address_sql = (
        "IF(street != '' AND streetNumber != '', struct(street, streetNumber), NULL)"
    )
    return (
        listings.filter(is_valid_point())
        .groupBy("lat", "lon")
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr(f"count(DISTINCT {address_sql}) AS n_addresses"),
        )
        .filter(F.col("n_addresses") >= min_addresses)
    )
