"""Validation rules for parsed records, applied before flattening."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import is_amount
from listing_lake.functions.columns import all_of, is_true
from listing_lake.functions.geo import is_valid_point
from listing_lake.functions.records import (
    SALE,
    first_element,
    pricing_field,
    pricing_index,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import join

MAX_ROOMS = 20
_ROOM_COUNT_FIELDS = ("bedrooms", "bathrooms", "suites", "parkingSpaces")


def build_validation_rules() -> dict[str, Column]:
    """Return the conditions downstream jobs rely on, keyed by violation name. A null result fails."""
    lat = F.col("listing.address.point.lat")
    lon = F.col("listing.address.point.lon")
    areas = F.col("listing.usableAreas")
    return {
        "no_id": F.col("listing.id") != "",
        "no_href": F.col("link.href") != "",
        "no_neighborhood": F.col("listing.address.neighborhood") != "",
        "bad_area": (F.array_size(areas) > 0)
        & F.forall(areas, lambda area: is_amount(area)),
        "bad_price": is_amount(first_element("pricingInfos.price")),
        "bad_point": is_valid_point(lat, lon) & ((lat != 0) | (lon != 0)),
        "bad_rooms": all_of(
            F.coalesce(first_element(name), F.lit(0)).between(0, MAX_ROOMS)
            for name in _ROOM_COUNT_FIELDS
        ),
    }


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each record violates."""
    violations = [
        F.when(~is_true(condition), name)
        for name, condition in build_validation_rules().items()
    ]
    return records.withColumn("rules", F.array_compact(F.array(*violations)))


def validate(records: DataFrame, destination: str) -> tuple[DataFrame, DataFrame]:
    """Split the records into a clean and a quarantined table, and read both back.

    A single write produces both partitions, ``records/verdict=clean`` and
    ``records/verdict=quarantine``, so each record lands in exactly one, even after a failure or retry.
    """
    path = join(destination, "records")
    validated = with_rule_violations(records).withColumn(
        "verdict", F.expr("IF(size(rules) = 0, 'clean', 'quarantine')")
    )
    writer = validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(path)
    stored = records.sparkSession.read.schema(validated.schema).parquet(path)
    return (
        stored.filter("verdict = 'clean'").drop("verdict", "rules"),
        stored.filter("verdict = 'quarantine'").drop("verdict"),
    )


def audit_first_pricing(records: DataFrame) -> DataFrame:
    """Return records whose processed price is not a sale price, with their sale pricing if present."""
    first_type = first_element("pricingInfos.businessType")
    has_entries = F.array_size("listing.pricingInfos.businessType") > 0
    return records.filter(has_entries & ~first_type.eqNullSafe(SALE)).select(
        "record_id",
        SNAPSHOT_COLUMN,
        "link.href",
        first_type.alias("first_type"),
        first_element("pricingInfos.price").alias("first_price"),
        pricing_index(SALE).alias("sale_index"),
        pricing_field(SALE, "price").alias("sale_price"),
        pricing_field(SALE, "monthlyCondoFee").alias("sale_condo_fee"),
        pricing_field(SALE, "yearlyIptu").alias("sale_tax"),
    )
