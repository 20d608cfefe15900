"""Flatten nested listing records and prune nested fields."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from listing_lake import schemas
from listing_lake.functions.columns import ColumnOrName, named

# Source expression for each processed-layer column except `area`. Prices come from the first
# pricing entry, whether it is a sale or a rental.
SOURCE_EXPRESSIONS = {
    "href": "link.href",
    "title": "listing.title",
    "description": "listing.description",
    "street": "listing.address.street",
    "streetNumber": "listing.address.streetNumber",
    "neighborhood": "listing.address.neighborhood",
    "city": "listing.address.city",
    "state": "listing.address.state",
    "zipcode": "listing.address.zipCode",
    "lat": "listing.address.point.lat",
    "lon": "listing.address.point.lon",
    "price": "get(listing.pricingInfos.price, 0)",
    "monthlyCondoFee": "get(listing.pricingInfos.monthlyCondoFee, 0)",
    "yearlyIptu": "get(listing.pricingInfos.yearlyIptu, 0)",
    "bedrooms": "get(listing.bedrooms, 0)",
    "bathrooms": "get(listing.bathrooms, 0)",
    "suites": "get(listing.suites, 0)",
    "parkingSpace": "get(listing.parkingSpaces, 0)",
    "amenities": "listing.amenities",
}


def flatten_listings(
    records: DataFrame,
    extra_cols: Sequence[ColumnOrName] = (),
    *,
    keep_without_area: bool = False,
) -> DataFrame:
    """Flatten listings to one row per record and usable area.

    The output has ``extra_cols``, ``area_index`` and the processed columns. Records without an area
    are dropped or, with ``keep_without_area``, kept with a null area and an index of -1. Missing
    structs, fields and elements become null. Duplicates are preserved.
    """
    source_cols = [
        F.expr(f"{source} AS {name}") for name, source in SOURCE_EXPRESSIONS.items()
    ]
    flat_df = records.select(
        *extra_cols, *source_cols, F.expr("listing.usableAreas AS areas")
    )
    extra_names = flat_df.columns[: len(extra_cols)]
    generator = "posexplode_outer" if keep_without_area else "posexplode"
    return flat_df.selectExpr(
        "*", f"{generator}(areas) AS (area_index, area)"
    ).selectExpr(
        *extra_names, "coalesce(area_index, -1) AS area_index", *schemas.LISTING.names
    )


def select_fields(records: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Select the fields at the dotted ``paths``, preserving their nesting.

    Paths may traverse arrays of structs at any depth: ``listing.pricingInfos.price`` keeps each
    entry with only its price. Null structs, arrays and elements stay null. Fields are ordered by
    first occurrence in ``paths``, and an unknown field raises a ``ValueError``.
    """
    return records.select(
        *_pick(named, records.schema, [path.split(".") for path in paths])
    )


def _pick(
    get_field: Callable[[str], Column],
    data_type: DataType,
    paths: Sequence[Sequence[str]],
) -> list[Column]:
    fields = (
        {f.name.lower(): f for f in data_type}
        if isinstance(data_type, StructType)
        else {}
    )
    selected = []
    for name in dict.fromkeys(path[0].lower() for path in paths):
        if (field := fields.get(name)) is None:
            raise ValueError(f"there is no field {name} in {data_type.simpleString()}")
        subpaths = [path[1:] for path in paths if path[0].lower() == name]
        value = get_field(field.name)
        pruned = (
            _prune_nested_fields(value, field.dataType, subpaths)
            if all(subpaths)
            else value
        )
        selected.append(pruned.alias(field.name))
    return selected


def _prune_nested_fields(
    value: Column, data_type: DataType, paths: Sequence[Sequence[str]]
) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _prune_nested_fields(element, data_type.elementType, paths),
        )
    return F.when(value.isNotNull(), F.struct(*_pick(value.getField, data_type, paths)))
