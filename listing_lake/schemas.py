"""Explicit schemas for the lake's layers. Reading a layer never relies on schema inference."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOT_COLUMN = "extracted_date"

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_with_snapshot_date(*fields: StructField) -> StructType:
    return StructType([*fields, StructField(SNAPSHOT_COLUMN, DateType())])


def _build_record_schema(count: DataType, alt_zipcode_field: str) -> StructType:
    address = _struct(
        street=_STRING,
        streetNumber=_STRING,
        neighborhood=_STRING,
        city=_STRING,
        state=_STRING,
        zipCode=_STRING,
        **{alt_zipcode_field: _STRING},
        point=_struct(lat=DoubleType(), lon=DoubleType()),
    )
    listing = _struct(
        title=_STRING,
        description=_STRING,
        address=address,
        pricingInfos=ArrayType(
            _struct(price=_STRING, monthlyCondoFee=_STRING, yearlyIptu=_STRING)
        ),
        usableAreas=_STRING_ARRAY,
        bedrooms=ArrayType(count),
        bathrooms=ArrayType(count),
        suites=ArrayType(count),
        parkingSpaces=ArrayType(count),
        amenities=_STRING_ARRAY,
    )
    return _struct(link=_struct(href=_STRING), listing=listing)


# The raw record fields used to build the processed layer. Counts are read as strings so that 2 and
# "2" parse the same. RECORD_SCHEMA renames `zipcode`, which Spark can't distinguish from `zipCode`.
RAW_RECORD_SCHEMA = _build_record_schema(_STRING, "zipcode")
RECORD_SCHEMA = _build_record_schema(_LONG, "otherZipCode")

# The same fields, with the keys and types the service is expected to send.
EXPECTED_RECORD_SCHEMA = _build_record_schema(_LONG, "zipcode")

# Minimal schema for counting the processed rows that a raw record produces.
RECORD_AREAS_SCHEMA = _struct(listing=_struct(usableAreas=_STRING_ARRAY))

# One row per listing and usable area.
LISTING = _struct(
    href=_STRING,
    title=_STRING,
    description=_STRING,
    street=_STRING,
    streetNumber=_STRING,
    neighborhood=_STRING,
    city=_STRING,
    state=_STRING,
    zipcode=_STRING,
    lat=DoubleType(),
    lon=DoubleType(),
    price=_STRING,
    monthlyCondoFee=_STRING,
    yearlyIptu=_STRING,
    area=_STRING,
    bedrooms=_LONG,
    bathrooms=_LONG,
    suites=_LONG,
    parkingSpace=_LONG,
    amenities=_STRING_ARRAY,
)


def build_response_schema(result_type: DataType) -> StructType:
    """Build the schema of a search response body, with each result typed as ``result_type``."""
    results_schema = _struct(listings=ArrayType(result_type))
    return _struct(search=_struct(result=results_schema, totalCount=_STRING))


# Projections of a search result. With a struct type, a non-object result is parsed as null.
JSON_STRING_TYPE = _STRING
IDS_ONLY_SCHEMA = _struct(listing=_struct(id=_STRING), link=_struct(href=_STRING))
COUNT_ONLY_SCHEMA = _struct()
SEARCH_FIELDS_SCHEMA = _struct(
    listing=_struct(
        address=_struct(
            city=_STRING, state=_STRING, country=_STRING, neighborhood=_STRING
        ),
        listingType=_STRING,
        pricingInfos=ArrayType(_struct(businessType=_STRING)),
        unitTypes=_STRING_ARRAY,
        unitSubTypes=_STRING_ARRAY,
        usageTypes=_STRING_ARRAY,
    )
)

RAW_SCHEMA = _struct_with_snapshot_date(StructField("line", _STRING))

PROCESSED_SCHEMA = _struct_with_snapshot_date(*LISTING)


def processed(extra_columns: Iterable[StructField]) -> StructType:
    """Return ``PROCESSED_SCHEMA`` extended with ``extra_columns``."""
    return _struct_with_snapshot_date(*LISTING, *extra_columns)


def curated(
    flags: Iterable[str], extra_columns: Iterable[StructField] = ()
) -> StructType:
    """Return the curated schema: processed and extra columns, flags and distance to the beach."""
    derived_columns = _struct(
        **dict.fromkeys(flags, IntegerType()), dist_from_beach=FloatType()
    )
    return _struct_with_snapshot_date(*LISTING, *extra_columns, *derived_columns)


DEFAULT_FLAG_COLUMNS = ("elevator", "oceanView")
CURATED_SCHEMA = curated(DEFAULT_FLAG_COLUMNS)

# One row per attempt to fetch a search page, numbered by `response_id`. `status` and `body` are
# null after a timeout. `n_records` is set only on usable responses, `outcome` on final attempts.
RESPONSES_SCHEMA = _struct_with_snapshot_date(
    *_struct(
        response_id=LongType(),
        search_id=LongType(),
        page_offset=LongType(),
        fetched_at=TimestampType(),
        status=IntegerType(),
        body=_STRING,
        n_records=LongType(),
        outcome=_STRING,
    )
)

# One row per parsed response, with its results as JSON lines or the `reason` it is unusable.
# `row_id` distinguishes duplicates of the same response.
PAGES_SCHEMA = _struct_with_snapshot_date(
    *_struct(
        row_id=LongType(),
        response_id=LongType(),
        search_id=LongType(),
        page_offset=LongType(),
        status=IntegerType(),
        reason=_STRING,
        total_count=LongType(),
        listings=_STRING_ARRAY,
    )
)

# Raw lines that produce no processed rows.
QUARANTINE_SCHEMA = _struct_with_snapshot_date(
    *_struct(file_name=_STRING, line=_STRING, reason=_STRING)
)

# The number of raw lines containing each (type, path) pair. The pair is stored in `found`.
PATH_COUNTS_SCHEMA = _struct_with_snapshot_date(*_struct(found=_STRING, count=_LONG))

_IDENTIFIER_PATTERN = "[A-Za-z][A-Za-z0-9_]*"


@dataclass(frozen=True)
class ExtraField:
    """An extra column in the processed layer, extracted from a dotted ``path`` in the raw record.

    ``type`` may be string, bigint, double, boolean, or arrays and structs of those, such as
    ``array<struct<url: string>>``. If omitted, it is inferred from the raw lines.
    """

    name: str
    path: str
    type: DataType | str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(
            rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN})*", self.path
        ):
            raise ValueError(f"{self.path!r} is not a dotted path of plain keys")

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")

    def as_column(self) -> StructField:
        """Return a field with the path in its metadata. Raise ``ValueError`` for non-JSON types."""
        try:
            data_type = (
                DataType.fromDDL(self.type) if isinstance(self.type, str) else self.type
            )
        except ParseException:
            data_type = None
        if not _is_json_type(data_type):
            raise ValueError(f"{self.name} can't have the type {self.type}")
        return StructField(self.name, data_type, metadata={"path": self.path})

    @classmethod
    def of_column(cls, column: StructField) -> "ExtraField":
        return cls(column.name, column.metadata["path"], column.dataType)


def _is_json_type(data_type: DataType | None) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_json_type(data_type.elementType)
    if isinstance(data_type, StructType):
        has_unique_fields = (
            0 < len(data_type) == len({name.lower() for name in data_type.names})
        )
        return has_unique_fields and all(
            _is_json_type(field.dataType) for field in data_type
        )
    return data_type in (_STRING, _LONG, DoubleType(), BooleanType())


def validate_new_column_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> None:
    """Raise ``ValueError`` unless each name is a valid identifier and unique, ignoring case."""
    seen = {name.lower() for name in existing_names}
    for name in names:
        if not re.fullmatch(_IDENTIFIER_PATTERN, name) or name.lower() in seen:
            raise ValueError(
                f"{name!r} is not a plain name, or clashes with another column"
            )
        seen.add(name.lower())
