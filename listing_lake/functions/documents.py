"""Parse JSON that may be truncated, mistyped or malformed. No session config is required."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from listing_lake.functions import json_values
from listing_lake.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    bind_once,
    evaluate_once,
)

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's parser stops after the first value and would accept `{"a": 1}<html>`. To detect trailing
# content, parse the text as the only element of an array and require this sentinel key after it.
_END_MARKER = "end_of_document_5f0c1e7a"


def line_payload(line: ColumnOrName) -> Column:
    """Strip a raw line's surrounding whitespace and the trailing comma found in older files."""
    line = as_column(line)
    # Trimming and counting characters both scan the whole line, so the common case skips them.
    is_trimmed = line.startswith("{") & (line.endswith("},") | line.endswith("}"))
    trimmed = F.when(is_trimmed, line).otherwise(
        F.btrim(line, F.lit(_ASCII_WHITE_SPACE))
    )
    without_comma = F.substr(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    )
    return F.when(trimmed.endswith(","), without_comma.cast("string")).otherwise(
        trimmed
    )


def with_document(
    df: DataFrame,
    text: Column,
    schema: StructType,
    may_differ_in_case: Column | None = None,
) -> DataFrame:
    """Add ``is_json`` (whether the text is exactly one JSON value) and the parsed ``document``.

    The document has the given schema and is null unless the value is an object. A type mismatch
    nulls only the affected field, a string field accepts any value as JSON text, and duplicate keys
    resolve to the last occurrence. Most texts match the schema and are parsed directly. The rest
    fall back to field-by-field parsing with the same parser, so both paths format numbers alike.

    ``may_differ_in_case`` flags texts whose keys may differ in case from the schema. If provided,
    keys are matched case-insensitively.
    """

    def parse_by_field(envelope: Column) -> Column:
        value = F.get(envelope["found"], 0)
        document = json_values.read_as(
            value, schema, any_case=may_differ_in_case is not None
        )
        return F.when(_is_single_value(envelope), F.array(document))

    fast_path = _parse_with_envelope(
        text if may_differ_in_case is None else F.when(~may_differ_in_case, text),
        schema,
    )
    parsed = F.when(
        _is_single_value(F.col("_direct")), F.col("_direct.found")
    ).otherwise(
        bind_once(
            _parse_with_envelope(json_values.tag_strings(text), StringType()),
            parse_by_field,
        )
    )
    return (
        df.withColumn("_direct", evaluate_once(fast_path))
        .withColumn("_found", evaluate_once(parsed))
        .withColumns({"is_json": F.isnotnull("_found"), "document": F.get("_found", 0)})
        .drop("_direct", "_found")
    )


def parse_json_object(text: Column) -> Column:
    """Parse the text as a tagged ``json_values`` value; null unless it is exactly one object."""

    def extract_object(envelope: Column) -> Column:
        value = F.get(envelope["found"], 0)
        return F.when(_is_single_value(envelope) & value.startswith("{"), value)

    return bind_once(
        _parse_with_envelope(json_values.tag_strings(text), StringType()),
        extract_object,
    )


def may_contain_key(text: Column, keys: Iterable[str]) -> Column:
    """Return false only if the JSON text contains none of the keys, in literal or escaped form."""
    keys = sorted(set(keys))
    if not keys or not all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return F.lit(bool(keys))
    has_ascii_escape = text.contains("\\u00") & text.rlike(r"\\u00[3-7]")
    return any_of(text.contains(f'"{key}"') for key in keys) | has_ascii_escape


def typed_paths(text: Column) -> Column:
    """Return the distinct ``type:path`` of all values in a JSON object, or null for other text.

    Paths join keys with ``.`` and append ``[]`` for array elements.
    """

    def extend_path(path: Column, key: Column | None) -> Column:
        return (
            F.concat(path, F.lit("[]")) if key is None else F.concat_ws(".", path, key)
        )

    def format_node(path: Column, value: Column) -> Column:
        return F.concat(json_values.type_of(value), F.lit(":"), path)

    return bind_once(
        parse_json_object(text),
        lambda root: json_values.walk(root, extend_path, format_node),
    )


def _parse_with_envelope(text: Column, schema: StructType | StringType) -> Column:
    marker_fields = (
        StructField(name, StringType()) for name in (_END_MARKER, "misfit")
    )
    envelope_schema = StructType(
        [StructField("found", ArrayType(schema)), *marker_fields]
    )
    wrapped = F.concat(F.lit('{"found":['), text, F.lit(f'],"{_END_MARKER}":""}}'))
    return F.from_json(wrapped, envelope_schema, _STRICT_JSON)


def _is_single_value(envelope: Column) -> Column:
    is_fully_parsed = envelope["misfit"].isNull() & envelope[_END_MARKER].isNotNull()
    return is_fully_parsed & F.array_size(envelope["found"]).eqNullSafe(1)
