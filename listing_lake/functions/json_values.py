"""Parse JSON values of unknown type one nesting level at a time with ``from_json``.

With a string schema, Spark's parser accepts any value: it returns a string's content and any other
value's JSON text. Type mismatches cannot occur, and duplicate keys resolve to the last occurrence
regardless of session config. The only loss is the distinction between ``"7"`` and ``7``, or
``"[]"`` and ``[]``. To preserve it, ``tag_strings`` first prefixes every string with a space.

A *value* in this module is such tagged text: either a space followed by a string's content, or
JSON text. JSON null maps to SQL null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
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

from listing_lake.functions.columns import bind_once, rename_fields_by_position

# Converts a value to a string, bigint, double or boolean.
ScalarReader = Callable[[Column, DataType], Column]

_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    StringType: "string",
    LongType: "number",
    DoubleType: "number",
    BooleanType: "boolean",
}

_TAG = " "
_TAGGED_STRING = r'" ((?:[^"\\]++|\\.)*+")'


def tag_strings(json: Column) -> Column:
    """Prefix every string in a JSON object or array with the tag. Invalid JSON stays invalid."""
    # After escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote
    # delimits a string, and a space after a closing quote is harmless.
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', f'"{_TAG}')):
        json = F.replace(json, F.lit(old), F.lit(new))
    return json


def type_of(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def members(value: Column, any_case: bool = False) -> Column:
    """Return the ``key`` and ``value`` of each member of a JSON object, or null for any other type.

    Duplicate keys resolve to the last occurrence. With ``any_case``, key comparison ignores case.
    """

    def deduplicate_entries(parsed: Column, keys: Column) -> Column:
        def is_last_occurrence(_: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), F.get(keys, index)
            )

        entries = F.map_entries(parsed)
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.transform(
            F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
                entries
            ),
            lambda entry: F.struct(
                _strip_tag(entry.key).alias("key"), entry.value.alias("value")
            ),
        )

    def to_entries(parsed: Column) -> Column:
        keys = (
            F.transform(F.map_keys(parsed), F.lower) if any_case else F.map_keys(parsed)
        )
        return bind_once(keys, lambda keys: deduplicate_entries(parsed, keys))

    return F.when(
        value.startswith("{"),
        bind_once(F.from_json(value, "map<string, string>"), to_entries),
    )


def lenient(value: Column, kind: DataType) -> Column:
    """Cast a string's content or any other value's JSON text to ``kind``; null if that fails."""
    is_nested = value.startswith("{") | value.startswith("[")
    return (
        F.when(value.startswith(_TAG), _strip_tag(value))
        .when(is_nested, F.regexp_replace(value, _TAGGED_STRING, '"$1'))
        .otherwise(value)
        .try_cast(kind)
    )


def strict(value: Column, kind: DataType) -> Column:
    """Cast to ``kind``; null on a type mismatch. Quoted and unquoted integers are equivalent."""
    expected_types = {
        StringType: "string",
        DoubleType: "number",
        BooleanType: "boolean",
        LongType: "",
    }
    is_compatible = type_of(value) == expected_types[type(kind)]
    if not isinstance(kind, BooleanType):
        is_compatible |= value.rlike(rf"\A{_TAG}?-?[0-9]+\z")
    return F.when(is_compatible, lenient(value, kind))


def read_as(
    value: Column,
    kind: DataType,
    scalar_reader: ScalarReader = lenient,
    any_case: bool = False,
) -> Column:
    """Parse the value as ``kind``. A type mismatch nulls only the affected field or element.

    Keys must match field names exactly, or case-insensitively with ``any_case``.
    """

    def read_child(child: Column, child_type: DataType) -> Column:
        return read_as(child, child_type, scalar_reader, any_case)

    def build_struct(children: list[Column]) -> Column:
        return F.struct(
            *(
                read_child(child, f.dataType).alias(f.name)
                for child, f in zip(children, kind)
            )
        )

    def read_case_insensitive(entries: Column) -> Column:
        keys = F.transform(entries["key"], F.lower)
        return bind_once(
            F.map_from_arrays(keys, entries["value"]),
            lambda by_key: build_struct(
                [by_key[F.lower(F.lit(name))] for name in kind.names]
            ),
        )

    if isinstance(kind, ArrayType):
        return F.transform(
            elements(value), lambda element: read_child(element, kind.elementType)
        )
    if not isinstance(kind, StructType):
        return scalar_reader(value, kind)
    if any_case:
        return F.when(
            value.startswith("{"),
            bind_once(members(value, any_case), read_case_insensitive),
        )
    parsed = bind_once(
        _fields(value, kind.names),
        lambda row: build_struct([row[f"_{i}"] for i in range(len(kind))]),
    )
    return F.when(value.startswith("{"), parsed)


def find_type_mismatches(value: Column, kind: DataType, path: str = "") -> Column:
    """Find the parts of a value that ``read_as`` must coerce or can only read as null.

    Each mismatch has a ``path``, ``declared_type``, actual ``json_type`` and ``is_lost`` flag.
    Nulls and undeclared keys are not mismatches, and children of a mismatch are not inspected.
    """

    def find_field_mismatches(row: Column) -> Column:
        paths = (f"{path}.{name}" if path else name for name in kind.names)
        per_field = (
            find_type_mismatches(row[f"_{i}"], kind[i].dataType, p)
            for i, p in enumerate(paths)
        )
        return F.concat(*per_field)

    is_nested = isinstance(kind, StructType | ArrayType)
    type_differs = type_of(value) != _JSON_TYPES[type(kind)]
    is_lost = type_differs if is_nested else lenient(value, kind).isNull()
    mismatch = F.struct(
        F.lit(path).alias("path"),
        F.lit(kind.typeName() if is_nested else kind.simpleString()).alias(
            "declared_type"
        ),
        type_of(value).alias("json_type"),
        is_lost.alias("is_lost"),
    )
    if isinstance(kind, StructType):
        child_mismatches = bind_once(_fields(value, kind.names), find_field_mismatches)
    elif isinstance(kind, ArrayType):
        per_element = F.transform(
            elements(value),
            lambda x: find_type_mismatches(x, kind.elementType, f"{path}[]"),
        )
        child_mismatches = F.flatten(per_element)
    else:
        child_mismatches = F.array()
    return (
        F.when(value.isNull(), F.array())
        .when(type_differs | is_lost, F.array(mismatch))
        .otherwise(child_mismatches)
    )


def values_at(value: Column, paths: Mapping[str, Sequence[str]]) -> Column:
    """Map each name to the value at its key path, parsing each intermediate object only once."""
    keys = list(dict.fromkeys(path[0] for path in paths.values() if path))

    def extract_nested(row: Column) -> Column:
        subpaths_by_key = [{} for _ in keys]
        for name, path in paths.items():
            if path:
                subpaths_by_key[keys.index(path[0])][name] = path[1:]
        return F.map_concat(
            *(
                values_at(row[f"_{i}"], subpaths)
                for i, subpaths in enumerate(subpaths_by_key)
            )
        )

    leaf_maps = [
        F.create_map(F.lit(name), value) for name, path in paths.items() if not path
    ]
    return F.map_concat(
        *leaf_maps, *([bind_once(_fields(value, keys), extract_nested)] if keys else [])
    )


def walk(
    root: Column,
    extend_path: Callable[[Column, Column | None], Column],
    format_node: Callable[[Column, Column], Column],
    any_case: bool = False,
) -> Column:
    """Return the distinct ``format_node(path, value)`` strings for all descendants of ``root``.

    ``extend_path`` takes the parent path (null at the root) and a key (None for an array element).
    Spark's parser treats JSON nested about a thousand levels deep as malformed.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        children = members(parent.value, any_case), elements(parent.value)
        return F.coalesce(
            F.transform(
                children[0],
                lambda entry: make_node(
                    extend_path(parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                children[1],
                lambda element: make_node(extend_path(parent.path, None), element),
            ),
            F.array(),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        expanded = F.array_append(
            levels, F.flatten(F.transform(frontier, get_children))
        )
        return F.when(F.size(frontier) > 0, expanded).otherwise(levels)

    initial_levels = F.array(F.array(make_node(F.lit(None), root)))
    unbracketed = F.replace(F.replace(root, F.lit("{")), F.lit("["))
    iterations = F.array_repeat(
        F.lit(0), F.octet_length(root) - F.octet_length(unbracketed)
    )
    levels = F.aggregate(
        iterations,
        initial_levels.cast("array<array<struct<path: string, value: string>>>"),
        append_next_level,
    )
    descendants = F.filter(F.flatten(levels), lambda node: node.path.isNotNull())
    # Deduplicate as strings, because Spark hashes strings but compares structs pairwise.
    return F.array_distinct(
        F.transform(descendants, lambda node: format_node(node.path, node.value))
    )


def _fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys from an object as ``_0``, ``_1`` and so on, ignoring other keys."""
    schema = StructType([StructField(_TAG + key, StringType()) for key in keys])
    return F.when(
        value.startswith("{"),
        rename_fields_by_position(F.from_json(value, schema), schema),
    )


def _strip_tag(string: Column) -> Column:
    return F.substr(string, F.lit(len(_TAG) + 1))
