"""Parse and validate JSON lines from the raw layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from listing_lake import schemas
from listing_lake.functions import json_values
from listing_lake.functions.columns import bind_once, evaluate_once
from listing_lake.functions.documents import (
    line_payload,
    may_contain_key,
    with_document,
)
from listing_lake.operators.inference import InferredSchema

# Rejection reasons for lines that are not JSON objects. The others are `no_listing` and `no_area`.
UNREADABLE_REASONS = ("blank", "malformed", "not_object")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``n_areas`` and the rejection ``reason``, which is null for valid lines."""
    parsed_df = with_document(
        lines_df, line_payload("line"), schemas.RECORD_AREAS_SCHEMA
    )
    return _with_rejection_reason(parsed_df).drop("is_json", "document")


def parse_lines(
    lines_df: DataFrame,
    extra_fields: Sequence[schemas.ExtraField] = (),
    inferred_schema: InferredSchema | None = None,
) -> DataFrame:
    """Parse each line, adding ``link`` and ``listing`` (null if absent) and a rejection ``reason``.

    Accepts quoted counts and either spelling of the zip code key. If ``inferred_schema`` is given,
    lines are parsed with it instead of the declared schema, and all keys are case-insensitive.

    Extra fields are returned in the ``extras`` struct, with null for any part that is missing or
    has the wrong type. They are parsed separately, and only from lines that may contain their keys,
    so declaring an extra field never affects another column.
    """
    payload = line_payload("line")
    if inferred_schema is None:
        parsed_df = with_document(lines_df, payload, schemas.RAW_RECORD_SCHEMA)
        record = F.col("document").try_cast(schemas.RECORD_SCHEMA)
    else:
        parsed_df = inferred_schema.parse(lines_df, payload)
        record = inferred_schema.narrowed(F.col("document"), schemas.RECORD_SCHEMA)
    zip_code = F.coalesce("listing.address.zipCode", "listing.address.otherZipCode")
    return (
        _with_rejection_reason(parsed_df.withColumn("document", evaluate_once(record)))
        .withColumn("extras", _extract_extra_fields(payload, extra_fields))
        .select(
            *lines_df.columns, "reason", "document.link", "document.listing", "extras"
        )
        .withColumn("listing", F.col("listing").withField("address.zipCode", zip_code))
    )


def unreadable_reason() -> Column:
    """Classify a ``line`` parsed by ``with_document`` as one of ``UNREADABLE_REASONS``, or null."""
    return (
        F.when(F.isnotnull("document"), None)
        .when(F.col("is_json"), "not_object")
        .when(line_payload("line") == "", "blank")
        .otherwise("malformed")
    )


def _with_rejection_reason(parsed_df: DataFrame) -> DataFrame:
    n_areas = F.array_size("document.listing.usableAreas")
    reason = (
        F.when(n_areas > 0, None)
        .when(F.isnotnull("document.listing"), "no_area")
        .otherwise(F.coalesce(unreadable_reason(), F.lit("no_listing")))
    )
    return parsed_df.withColumns({"n_areas": n_areas, "reason": reason})


def _extract_extra_fields(
    payload: Column, fields: Sequence[schemas.ExtraField]
) -> Column:
    if not fields:
        return F.struct()

    def build_typed_struct(raw_values: Column) -> Column:
        def parse_field(name: str, data_type: DataType) -> Column:
            return json_values.read_as(
                raw_values[name], data_type, json_values.strict
            ).alias(name)

        return F.struct(
            *(parse_field(field.name, field.as_column().dataType) for field in fields)
        )

    def extract_fields(root: Column) -> Column:
        paths = {field.name: field.keys for field in fields}
        return bind_once(json_values.values_at(root, paths), build_typed_struct)

    leaf_keys = (field.keys[-1] for field in fields)
    may_have_extras = F.isnotnull("document") & may_contain_key(payload, leaf_keys)
    return evaluate_once(
        F.when(
            may_have_extras, bind_once(json_values.tag_strings(payload), extract_fields)
        )
    )
