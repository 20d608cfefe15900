"""Transformation job: flatten raw JSON lines into the processed layer."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.functions.amounts import postcode, written_decimal
from listing_lake.functions.columns import any_of, flag
from listing_lake.functions.documents import line_payload, may_contain_key
from listing_lake.operators.inference import infer_schema
from listing_lake.operators.lines import parse_lines
from listing_lake.operators.reshape import SOURCE_EXPRESSIONS, flatten_listings
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.plans.layers.quarantine import (
    FAULT,
    Quarantine,
    encode_fault,
    with_file_name,
)
from listing_lake.schemas import (
    CURATED_SCHEMA,
    PROCESSED_SCHEMA,
    SNAPSHOT_COLUMN,
    ExtraField,
    validate_new_column_names,
)
from listing_lake.sources.further_columns import ExtraColumnRegistry
from listing_lake.sources.increments import (
    WriteConfig,
    SourceFiles,
    group_dates_by_settings,
)
from listing_lake.sources.lake import RawLayer, get_processed_layer

# Schema modes for parsing a snapshot's lines, as recorded in its metadata.
_DECLARED, _INFERRED = "declared", "inferred"

_NUMERIC_TEXT_COLUMNS = ("price", "monthlyCondoFee", "yearlyIptu", "area")


def process(
    spark: SparkSession,
    source: str,
    destination: str,
    dates: Iterable[date] | None = None,
    quarantine: str | None = None,
    extra_fields: Sequence[ExtraField] = (),
    *,
    infer: bool | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Rebuild the given processed snapshots (default: all) from the raw layer at ``source``.

    Each line is read and parsed once, and its rows are written without a shuffle. Lines that
    produce no row are written with their rejection reason to the ``quarantine`` layer, by default
    ``destination/_quarantine``, and are returned.

    ``extra_fields`` become additional columns. They are registered with the layer, so later runs
    populate them automatically. With ``infer``, lines are parsed with a schema inferred in a first
    pass instead of the declared schema. By default each snapshot keeps its previous schema mode,
    and a new one inherits its predecessor's. With ``incremental``, only unprocessed raw files are
    appended to a snapshot, unless its source files were replaced or its fields have changed.
    """
    raw = RawLayer(spark, source)
    quarantine_store = Quarantine(spark, quarantine, destination)
    dates = raw.finished(dates)
    extra_columns = _resolve_extra_columns(raw, destination, dates, extra_fields)
    ExtraColumnRegistry(spark, destination).extend(extra_columns)
    processed = get_processed_layer(spark, destination)
    fields = [*map(ExtraField.of_column, extra_columns)]
    requested_modes = {_INFERRED if infer else _DECLARED: dates}
    for mode, mode_dates in (
        group_dates_by_settings(processed, dates) if infer is None else requested_modes
    ).items():
        files = SourceFiles(raw, mode_dates)
        inferred = (
            infer_schema(raw.read(mode_dates), line_payload("line"))
            if mode == _INFERRED
            else None
        )
        write_config = WriteConfig(f"{fields} {inferred}", mode or _DECLARED)
        for paths, change in files.due_work(processed, write_config, incremental):
            lines = with_file_name(raw.reader().schema(raw.schema).load(paths))
            records = parse_lines(lines, fields, inferred)
            listings = flatten_listings(
                records,
                [SNAPSHOT_COLUMN, "extras", encode_fault()],
                keep_without_area=True,
            )
            listings = listings.select(*PROCESSED_SCHEMA.names, "extras.*", FAULT)
            quarantine_store.write_rest(processed, listings, change)
    return quarantine_store.read(dates)


def backfill(
    spark: SparkSession,
    source: str,
    destination: str,
    extra_fields: Sequence[ExtraField],
    dates: Iterable[date] | None = None,
    quarantine: str | None = None,
) -> list[date]:
    """Add extra fields and rebuild the given snapshots (default: all) that have values for them.

    Returns the rebuilt dates. Other snapshots are not rewritten and read the new columns as null.
    Previously added fields do not need to be passed again.
    """
    raw = RawLayer(spark, source)
    dates = raw.finished(dates)
    names = {field.name for field in extra_fields}
    extra_columns = _resolve_extra_columns(raw, destination, dates, extra_fields)
    fields = [
        ExtraField.of_column(column) for column in extra_columns if column.name in names
    ]
    records = parse_lines(_prefilter_by_field_keys(raw.read(dates), fields), fields)
    has_extra = any_of(F.isnotnull(f"extras.{name}") for name in names)
    affected_dates = get_snapshot_dates(records.filter(F.isnull("reason") & has_extra))
    process(spark, source, destination, affected_dates, quarantine, fields)
    return affected_dates


def _resolve_extra_columns(
    raw: RawLayer,
    destination: str,
    dates: Sequence[date],
    extra_fields: Sequence[ExtraField],
) -> StructType:
    """Merge the layer's registered extra columns with ``extra_fields``, inferring missing types."""
    validate_new_column_names(
        (field.name for field in extra_fields), CURATED_SCHEMA.names
    )
    if duplicate_paths := [
        field.path
        for field in extra_fields
        if field.path in SOURCE_EXPRESSIONS.values()
    ]:
        raise ValueError(
            f"the layer has a column for {', '.join(duplicate_paths)} already"
        )
    registry = ExtraColumnRegistry(raw.spark, destination)
    registered_types = {column.name: column.dataType for column in registry.read()}
    fields = [
        replace(field, type=field.type or registered_types.get(field.name))
        for field in extra_fields
    ]
    if untyped := [field for field in fields if field.type is None]:
        inferred = infer_schema(
            _prefilter_by_field_keys(raw.read(dates), untyped), line_payload("line")
        )
        fields = [
            replace(field, type=field.type or inferred.type_at(field.keys))
            for field in fields
        ]
    return registry.including(field.as_column() for field in fields)


def _prefilter_by_field_keys(
    lines: DataFrame, fields: Sequence[ExtraField]
) -> DataFrame:
    return lines.filter(
        may_contain_key(F.col("line"), (field.keys[-1] for field in fields))
    )


def with_typed_values(listings: DataFrame) -> DataFrame:
    """Parse the amounts and area as decimals, and normalize the postcode to eight digits.

    Non-numeric text becomes null and is counted in ``n_unparsed``.
    """
    n_nonempty = sum(flag(F.col(name) != "") for name in _NUMERIC_TEXT_COLUMNS)
    n_parsed = sum(flag(F.isnotnull(name)) for name in _NUMERIC_TEXT_COLUMNS)
    decimal_columns = {name: written_decimal(name) for name in _NUMERIC_TEXT_COLUMNS}
    return listings.withColumns(
        {"n_unparsed": n_nonempty, "zipcode": postcode("zipcode"), **decimal_columns}
    ).withColumn("n_unparsed", F.col("n_unparsed") - n_parsed)
