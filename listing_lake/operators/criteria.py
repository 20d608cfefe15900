"""Search criteria and the predicates that match listing records against them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import all_of

# Sentinel in `unit_sub_types` that matches listings with no subtype.
NO_SUBTYPE = "UnitSubType_NONE"


@dataclass(frozen=True)
class SearchCriteria:
    """Listing search filters. Empty criteria are ignored, and strings must match exactly."""

    city: str | None = None
    state: str | None = None
    country: str | None = None
    neighborhood: str | None = None
    business: str | None = None
    listing_type: str | None = None
    unit_types: Sequence[str] = ()
    unit_sub_types: Sequence[str] = ()
    usage_types: Sequence[str] = ()


# The lake's default search: used residential apartments for sale in Santos.
DEFAULT_SEARCH = SearchCriteria(
    city="Santos",
    state="São Paulo",
    country="Brasil",
    business="SALE",
    listing_type="USED",
    unit_types=("APARTMENT",),
    unit_sub_types=(NO_SUBTYPE, "DUPLEX", "LOFT", "STUDIO", "TRIPLEX"),
    usage_types=("RESIDENTIAL",),
)

# Maps each single-value criterion to the record field that must equal it.
EQUALITY_FIELDS = {
    "city": "listing.address.city",
    "state": "listing.address.state",
    "country": "listing.address.country",
    "neighborhood": "listing.address.neighborhood",
    "listing_type": "listing.listingType",
}

# Maps each criterion to the array field that must contain at least one of its accepted values.
ARRAY_FIELDS = {
    "business": "listing.pricingInfos.businessType",
    "unit_types": "listing.unitTypes",
    "unit_sub_types": "listing.unitSubTypes",
    "usage_types": "listing.usageTypes",
}


def matches_criteria(criteria: SearchCriteria) -> Column:
    """Build a predicate on nested records from all non-empty criteria. Null fields never match."""
    conditions = [
        F.col(field) == value
        for name, field in EQUALITY_FIELDS.items()
        if (value := getattr(criteria, name))
    ]
    for name, field in ARRAY_FIELDS.items():
        if accepted := getattr(criteria, name):
            values = [accepted] if isinstance(accepted, str) else list(accepted)
            has_overlap = F.arrays_overlap(
                field, F.lit([v for v in values if v != NO_SUBTYPE])
            )
            conditions.append(
                has_overlap | (F.size(field) == 0)
                if NO_SUBTYPE in values
                else has_overlap
            )
    return all_of(conditions)


def filter_listings(
    records_df: DataFrame, criteria: SearchCriteria = DEFAULT_SEARCH
) -> DataFrame:
    """Filter records by the criteria. Equality predicates are pushed down to the Parquet scan."""
    return records_df.filter(matches_criteria(criteria))


def build_query_struct(*leading_cols: str) -> Column:
    """Build the ``query`` struct from a saved search, with unused criteria set to null."""
    field_exprs = {name: f"nullif({name}, '')" for name in EQUALITY_FIELDS}
    field_exprs |= {
        name: f"IF(size({name}) > 0, {name}, NULL)" for name in ARRAY_FIELDS
    }
    field_exprs["business"] = "IF(business != '', array(business), NULL)"
    return _build_struct(leading_cols, field_exprs).alias("query")


def build_profile_struct(*leading_cols: str) -> Column:
    """Build the ``profile`` struct from the searchable fields of a nested record."""
    sub_types_expr = f"IF(size(listing.unitSubTypes) = 0, array('{NO_SUBTYPE}'), listing.unitSubTypes)"
    field_exprs = EQUALITY_FIELDS | ARRAY_FIELDS | {"unit_sub_types": sub_types_expr}
    return _build_struct(leading_cols, field_exprs).alias("profile")


def build_match_conditions() -> dict[str, Column]:
    """Build one condition per criterion: true if ``profile`` matches or ``query`` omits it."""
    conditions = {name: f"query.{name} = profile.{name}" for name in EQUALITY_FIELDS}
    conditions |= {
        name: f"arrays_overlap(query.{name}, profile.{name})" for name in ARRAY_FIELDS
    }
    return {
        name: F.expr(f"query.{name} IS NULL OR {condition}")
        for name, condition in conditions.items()
    }


def _build_struct(columns: Sequence[str], field_exprs: Mapping[str, str]) -> Column:
    return F.struct(
        *columns, *(F.expr(f"{expr} AS {name}") for name, expr in field_exprs.items())
    )
