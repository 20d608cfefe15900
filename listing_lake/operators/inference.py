"""Schema inference for JSON objects with no declared schema.

Spark's built-in inference fails on keys that differ only in case, accepts trailing garbage and
infers long numbers as decimals. This module flattens each document into (path, type) pairs, counts
them in a distributed aggregation, and merges only the distinct pairs into a tree on the driver.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from listing_lake.functions import json_values
from listing_lake.functions.columns import bind_once, rename_fields_by_position
from listing_lake.functions.documents import (
    may_contain_key,
    parse_json_object,
    with_document,
)

# Exceeding this many (path, type) pairs indicates that an object uses data values as keys.
MAX_PATHS = 20_000

# Values nested deeper than this are kept as JSON strings.
MAX_DEPTH = 24

# Paths are JSON pointers, with this token representing an array element.
_ARRAY_ELEMENT_TOKEN = "~*"

_SCALAR_TYPES = {
    frozenset({"bigint"}): LongType(),
    frozenset({"number"}): DoubleType(),
    frozenset({"bigint", "number"}): DoubleType(),
    frozenset({"boolean"}): BooleanType(),
}


@dataclass(frozen=True)
class InferredSchema:
    """A schema that uses each key's most common casing, plus the other case variants observed."""

    schema: StructType
    other_spellings: tuple[str, ...]

    def parse(self, df: DataFrame, json_col: Column) -> DataFrame:
        """Add ``is_json`` and ``document`` via ``with_document``, ignoring key case."""
        may_have_case_variant = (
            may_contain_key(json_col, self.other_spellings)
            if self.other_spellings
            else None
        )
        return with_document(df, json_col, self.schema, may_have_case_variant)

    def type_at(self, keys: Sequence[str]) -> DataType:
        """Return the data type at a path, or raise ``ValueError`` if it is not in the schema."""
        data_type = self.schema
        for key in keys:
            if (index := _find_field_index(key, data_type)) is None:
                raise ValueError(f"no type can be inferred for {'.'.join(keys)}")
            data_type = data_type[index].dataType
        return data_type

    def narrowed(self, document: Column, target_schema: StructType) -> Column:
        """Cast a parsed document to ``target_schema``, filling missing fields with null."""
        return _cast_to_type(document, self.schema, target_schema)


def infer_schema(
    df: DataFrame,
    json_col: Column,
    max_paths: int = MAX_PATHS,
    max_depth: int = MAX_DEPTH,
) -> InferredSchema:
    """Infer the narrowest schema that fits all JSON objects in ``json_col``, ignoring other values.

    Keys that differ only in case map to one field; within an object, the last occurrence is used.
    Ignoring nulls, a field is a bigint if all its values are 64-bit integer literals, otherwise a
    double if all are numbers, a boolean or an array if all have that type, and a struct if all are
    objects and at least one is non-empty. Any other field falls back to string, with non-string
    values kept as JSON text.
    """
    return schema_from_path_counts(count_paths(df, json_col), max_paths, max_depth)


def count_paths(
    df: DataFrame, json_col: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the objects in each group that contain each type-prefixed path (column ``found``)."""
    typed_paths = bind_once(
        parse_json_object(json_col),
        lambda root: json_values.walk(
            root, _append_path_key, _prefix_path_with_type, True
        ),
    )
    return (
        df.select(*group_by, F.explode(typed_paths).alias("found"))
        .groupBy(*group_by, "found")
        .count()
    )


def schema_from_path_counts(
    path_counts_df: DataFrame, max_paths: int = MAX_PATHS, max_depth: int = MAX_DEPTH
) -> InferredSchema:
    """Build a merged schema from ``count_paths`` results without rescanning the source data."""
    path_counts = (
        path_counts_df.groupBy("found")
        .agg(F.sum("count").alias("count"))
        .select(F.split("found", "/").alias("steps"), "count")
        .filter(F.size("steps") <= max_depth + 1)
        .select("steps", F.transform("steps", F.lower), "count")
        .take(max_paths + 1)
    )
    if len(path_counts) > max_paths:
        raise ValueError(f"the objects have over {max_paths} paths and types")
    root = _Field()
    for (json_type, *segments), (_, *lowercase_segments), count in path_counts:
        node = root
        for segment in lowercase_segments:
            node = node.inner[segment]
        node.kinds.add(json_type)
        node.spellings[
            re.sub("~([01])", lambda match: "~/"[int(match[1])], segments[-1])
        ] += count
    return InferredSchema(root.as_struct(), tuple(sorted(set(root.other_spellings()))))


def is_additive_change(new_type: DataType, old_type: DataType) -> bool:
    """Return True if ``new_type`` equals ``old_type`` apart from added fields at any depth."""
    if isinstance(new_type, StructType) and isinstance(old_type, StructType):
        new_fields_by_name = {
            struct_field.name: struct_field for struct_field in new_type
        }
        return all(
            (new_field := new_fields_by_name.get(old_field.name))
            and new_field.metadata == old_field.metadata
            and is_additive_change(new_field.dataType, old_field.dataType)
            for old_field in old_type
        )
    if isinstance(new_type, ArrayType) and isinstance(old_type, ArrayType):
        return is_additive_change(new_type.elementType, old_type.elementType)
    return new_type == old_type


@dataclass
class _Field:
    """Schema tree node holding the types, key case variants and child fields observed at a path."""

    kinds: set[str] = field(default_factory=set)
    spellings: Counter = field(default_factory=Counter)
    inner: dict[str, "_Field"] = field(default_factory=lambda: defaultdict(_Field))

    def name(self) -> str:
        return min(
            self.spellings, key=lambda spelling: (-self.spellings[spelling], spelling)
        )

    def as_type(self) -> DataType:
        json_types = frozenset(self.kinds - {"null"})
        if json_types == {"array"}:
            return ArrayType(self.inner.get(_ARRAY_ELEMENT_TOKEN, _Field()).as_type())
        if json_types == {"object"} and self.inner:
            return self.as_struct()
        return _SCALAR_TYPES.get(json_types, StringType())

    def as_struct(self) -> StructType:
        children = (child for _, child in sorted(self.inner.items()))
        return StructType(
            [StructField(child.name(), child.as_type()) for child in children]
        )

    def other_spellings(self) -> Iterator[str]:
        for child in self.inner.values():
            yield from child.spellings.keys() - {child.name()}
            yield from child.other_spellings()


def _append_path_key(path: Column, key: Column | None) -> Column:
    if key is None:
        return F.concat(path, F.lit(f"/{_ARRAY_ELEMENT_TOKEN}"))
    escaped = F.replace(
        F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    return F.concat_ws("/", path, escaped)


def _prefix_path_with_type(path: Column, value: Column) -> Column:
    json_type = json_values.type_of(value)
    is_integer = (json_type == "number") & value.try_cast("bigint").isNotNull()
    return F.concat_ws("/", F.when(is_integer, "bigint").otherwise(json_type), path)


def _find_field_index(key: str, data_type: DataType) -> int | None:
    names = (
        [name.lower() for name in data_type.names]
        if isinstance(data_type, StructType)
        else []
    )
    return names.index(key.lower()) if key.lower() in names else None


def _cast_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    def cast_field(target_field: StructField) -> Column:
        if (index := _find_field_index(target_field.name, source_type)) is None:
            return F.lit(None).cast(target_field.dataType).alias(target_field.name)
        field_value = rename_fields_by_position(value, source_type)[f"_{index}"]
        return _cast_to_type(
            field_value, source_type[index].dataType, target_field.dataType
        ).alias(target_field.name)

    match source_type, target_type:
        case StructType(), StructType():
            return F.when(value.isNotNull(), F.struct(*map(cast_field, target_type)))
        case ArrayType(elementType=source_element_type), ArrayType(
            elementType=target_element_type
        ):
            return F.transform(
                value,
                lambda element: _cast_to_type(
                    element, source_element_type, target_element_type
                ),
            )
        case StringType(), StructType() | ArrayType():
            tagged_json = json_values.tag_strings(value)
            return bind_once(
                tagged_json,
                lambda json_col: json_values.read_as(
                    json_col, target_type, any_case=True
                ),
            )
        case _, StructType() | ArrayType():
            return F.lit(None).cast(target_type)
        case StructType() | ArrayType(), _:
            return F.to_json(value).try_cast(target_type)
        case DoubleType(), StringType() | LongType():
            integer_value = F.when(value % 1 == 0, value.try_cast("bigint"))
            return F.coalesce(
                integer_value.cast("string"), value.cast("string")
            ).try_cast(target_type)
    return value.cast("string").try_cast(target_type)
