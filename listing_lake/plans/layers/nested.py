"""Schema inference job: store all keys of the raw lines as nested Parquet."""

import json
from collections.abc import Iterator
from datetime import date
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from listing_lake.functions.columns import bind_once, rename_fields_by_position, named
from listing_lake.functions.documents import line_payload
from listing_lake.operators.inference import (
    InferredSchema,
    count_paths,
    schema_from_path_counts,
    is_additive_change,
)
from listing_lake.operators.lines import unreadable_reason
from listing_lake.plans.layers.quarantine import (
    FAULT,
    Quarantine,
    encode_fault,
    with_file_name,
)
from listing_lake.schemas import PATH_COUNTS_SCHEMA, SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.increments import (
    WriteConfig,
    SourceFiles,
    read_snapshot_settings,
)
from listing_lake.sources.lake import REJECTED_DIR, Layer, RawLayer

_RESERVED_COLUMNS = {"file_name", SNAPSHOT_COLUMN, FAULT, REJECTED_DIR}

# Length of a SHA-256 hex digest. Values at least this long are compared by their hash.
_DIGEST_LENGTH = 64


class NestedTable(NamedTuple):
    """The stored ``records`` and the quarantined lines (``faults``).

    ``actions`` maps each snapshot to ``new``, ``rebuilt``, ``extended`` or ``untouched``.
    """

    records: DataFrame
    faults: DataFrame
    actions: dict[date, str]


def store_nested(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine: str | None = None,
    *,
    incremental: bool = False,
) -> NestedTable:
    """Write each JSON object in the raw layer at ``source`` as a row, partitioned by snapshot.

    One pass infers a schema from all lines of all snapshots, using the rules of ``infer_schema``,
    and a second writes them without a shuffle. Each row has its ``file_name`` and a column per
    top-level key. Keys that collide with reserved column names get underscores appended; each
    column's metadata holds its original ``key``. Lines that are not JSON objects go to
    ``quarantine``, by default ``destination/_quarantine``.

    With ``incremental``, the result is the same but only new raw files are read: path and type
    counts for earlier files are persisted in ``destination/_paths``. New keys read as null from
    older files, so a snapshot is rebuilt only if one of its stored fields changes type or
    spelling, or if its raw files were replaced. An interrupted run is completed by the next call.
    """
    raw = RawLayer(spark, source)
    quarantine_store = Quarantine(spark, quarantine, destination)
    files = SourceFiles(raw)
    path_counts = Layer(spark, join(destination, "_paths"), PATH_COUNTS_SCHEMA)

    def read_lines(paths: list[str]) -> DataFrame:
        return raw.reader().schema(raw.schema).load(paths)

    for paths, change in files.due_work(path_counts, WriteConfig(), incremental):
        path_counts.write(
            count_paths(read_lines(paths), line_payload("line"), [SNAPSHOT_COLUMN]),
            change,
        )
    inferred = schema_from_path_counts(path_counts.read(files.dates))
    table = Layer(
        spark, destination, _records(raw.read(()), inferred).drop(FAULT).schema
    )

    table.finish_deliveries()
    existing_dates = set(table.dates())
    actions = dict.fromkeys(files.dates, "untouched")
    incompatible_dates = {
        day for day in existing_dates if incremental and not _is_readable(table, day)
    }
    write_config = WriteConfig(settings=table.schema.json())
    for paths, change in files.due_work(
        table, write_config, incremental, incompatible_dates
    ):
        quarantine_store.write_rest(
            table, _records(read_lines(paths), inferred), change
        )
        action = "extended" if change.adds else "rebuilt"
        actions |= {
            day: action if day in existing_dates else "new" for day in change.dates
        }
    return NestedTable(
        table.read(files.dates), quarantine_store.read(files.dates), actions
    )


def build_update_report(table: NestedTable) -> DataFrame:
    """Report the ``action`` taken and the current record and fault counts for each snapshot."""
    spark = table.records.sparkSession
    report = spark.createDataFrame(
        [*table.actions.items()], f"{SNAPSHOT_COLUMN} date, action string"
    )
    for df, name in ((table.records, "n_records"), (table.faults, "n_faults")):
        report = report.join(
            df.groupBy(SNAPSHOT_COLUMN).agg(F.count("*").alias(name)),
            SNAPSHOT_COLUMN,
            "left",
        )
    return report.fillna(0)


def profile_fields(records: DataFrame) -> DataFrame:
    """Return each stored scalar field's type, total and distinct value counts, and first-seen date.

    A ``path`` joins lower-cased keys with ``.`` and adds ``[]`` for an array. Nulls are ignored.
    All fields are counted in one pass and one shuffle of their distinct values.
    """
    columns = [column for column in records.schema if "key" in column.metadata]
    schema = StructType(
        [StructField(column.metadata["key"], column.dataType) for column in columns]
    )
    leaf_fields = list(_iter_scalar_fields(schema, None))
    field_info = {
        "number": pa.array(range(len(leaf_fields)), pa.int32()),
        "path": pa.array([path for path, _ in leaf_fields], pa.string()),
        "data_type": pa.array(
            [data_type.simpleString() for _, data_type in leaf_fields], pa.string()
        ),
    }
    scalar_values = _flatten_scalar_values(
        F.struct(*(named(column.name) for column in columns)), schema, count()
    )
    needs_hash = F.octet_length("value") >= _DIGEST_LENGTH
    field_stats = (
        records.select(SNAPSHOT_COLUMN, F.inline(scalar_values))
        .filter("value IS NOT NULL")
        .groupBy(
            "number", F.when(needs_hash, F.sha2("value", 256)).otherwise(F.col("value"))
        )
        .agg(F.count("*").alias("n"), F.min(SNAPSHOT_COLUMN).alias("first_date"))
        .groupBy("number")
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_distinct"),
            F.min("first_date").alias("first_date"),
        )
    )
    fields = records.sparkSession.createDataFrame(pa.table(field_info))
    return fields.join(field_stats, "number", "left").drop("number").fillna(0)


def _records(lines: DataFrame, inferred: InferredSchema) -> DataFrame:
    document = rename_fields_by_position(F.col("document"), inferred.schema)
    columns = (
        document[f"_{index}"].alias(
            _column_name(key, inferred.schema), metadata={"key": key}
        )
        for index, key in enumerate(inferred.schema.names)
    )
    return (
        inferred.parse(with_file_name(lines), line_payload("line"))
        .withColumn("reason", unreadable_reason())
        .select("file_name", *columns, SNAPSHOT_COLUMN, encode_fault())
    )


def _is_readable(table: Layer, day: date) -> bool:
    """Return whether the table's schema is backward compatible with all of a snapshot's files."""
    written_schemas = (
        StructType.fromJson(json.loads(schema_json))
        for schema_json in read_snapshot_settings(table, day)
    )
    return all(is_additive_change(table.schema, schema) for schema in written_schemas)


def _column_name(key: str, schema: StructType) -> str:
    name = key
    other_keys = {other.lower() for other in schema.names if other != key}
    while name.lower() in _RESERVED_COLUMNS | other_keys:
        name += "_"
    return name


def _iter_scalar_fields(
    data_type: DataType, path: str | None
) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            key = field.name.lower()
            yield from _iter_scalar_fields(
                field.dataType, key if path is None else f"{path}.{key}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_scalar_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type


def _flatten_scalar_values(
    value: Column, data_type: DataType, field_ids: Iterator[int]
) -> Column:
    """Return all nested scalars as strings, numbered by field in ``_iter_scalar_fields`` order."""
    empty_array = F.array().cast("array<struct<number: int, value: string>>")

    def flatten_struct(struct: Column) -> Column:
        children = (
            _flatten_scalar_values(struct[f"_{i}"], field.dataType, field_ids)
            for i, field in enumerate(data_type)
        )
        return F.concat(empty_array, *children)

    if isinstance(data_type, StructType):
        return bind_once(rename_fields_by_position(value, data_type), flatten_struct)
    if isinstance(data_type, ArrayType):
        children = F.transform(
            value,
            lambda element: _flatten_scalar_values(
                element, data_type.elementType, field_ids
            ),
        )
        return F.coalesce(F.flatten(children), empty_array)
    # Adding zero normalizes -0.0 to 0.0.
    text = (value + 0.0 if isinstance(data_type, DoubleType) else value).cast("string")
    return F.array(
        F.struct(F.lit(next(field_ids)).alias("number"), text.alias("value"))
    )
