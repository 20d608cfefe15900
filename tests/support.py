"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listing_lake import schemas
from listing_lake.catalog import with_shared_views
from listing_lake.operators.nearest import Landmarks
from listing_lake.sources.lake import Lake

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of processed listings, with `extracted_date` defaulting to `JAN`."""
    return create_df(
        spark,
        schemas.PROCESSED_SCHEMA,
        ({"extracted_date": JAN, **row} for row in rows),
    )


def coast(
    spark: SparkSession, *points: tuple[float, float], **options: int
) -> Landmarks:
    rows = [(index, float(lat), float(lon)) for index, (lat, lon) in enumerate(points)]
    return Landmarks(
        create_df(spark, "point_id bigint, lat double, lon double", rows), **options
    )


def write_raw_file(
    lake: Lake, snapshot_date: date, filename: str, *lines: str | dict
) -> Path:
    """Write lines to a file in a local lake's raw layer, serializing dicts as JSON."""
    path = Path(lake.raw.folder(snapshot_date), filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), "utf-8")
    return path


def make_ad_record(href: str, **listing) -> dict:
    """Build a raw record that produces one processed row."""
    return {"link": {"href": href}, "listing": {"usableAreas": [1], **listing}}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted values if exactly one column is given."""
    rows = sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_sql_with_views(data_dir: str, sql: str) -> pa.Table:
    return run_sql(data_dir, with_shared_views(sql))


def haversine(a: Sequence[float], b: Sequence[float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    term = math.sin((lat_b - lat_a) / 2) ** 2
    term += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_367_000 * math.asin(min(1.0, math.sqrt(abs(term))))


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert _get_normalized_schema(actual) == _get_normalized_schema(expected)
        expected = _to_tuples(expected)
    actual = sorted(_to_tuples(actual), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        if pa.types.is_struct(data_type):
            return f"struct of {[(field.name, normalize_type(field.type)) for field in data_type]}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> list:
    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1,)
        if isinstance(value, float):
            return (2, float(f"{value:.8g}"))
        return (2, repr(value) if isinstance(value, list | dict) else value)

    return [value_sort_key(value) for value in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _values_match(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
