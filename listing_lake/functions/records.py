"""Field accessors for nested listing records.

Each expression references only the leaf fields it needs, so Parquet scans can prune the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount

SALE = "SALE"
RENTAL = "RENTAL"


def first_element(array_field: str) -> Column:
    """Return the first element of a listing's array field, or null if there is none."""
    return F.get(f"listing.{array_field}", 0)


def pricing_index(business_type: str) -> Column:
    """Return the zero-based index of the business type's first pricing entry, or null if absent."""
    position = F.array_position("listing.pricingInfos.businessType", business_type)
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def pricing_field(business_type: str, field: str) -> Column:
    """Return a field of the business type's first pricing entry, as a string."""
    return F.get(f"listing.pricingInfos.{field}", pricing_index(business_type))


def sale_price() -> Column:
    return amount(pricing_field(SALE, "price"))


def monthly_rent() -> Column:
    return amount(pricing_field(RENTAL, "price"))


def first_area() -> Column:
    return amount(first_element("usableAreas"))
