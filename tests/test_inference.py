"""Test schema inference on raw lines against a pure-Python reference implementation."""

import json
import random
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_lake import cli
from listing_lake.catalog import QUERIES
from listing_lake.operators.inference import infer_schema
from listing_lake.operators.lines import parse_lines
from listing_lake.operators.reshape import flatten_listings
from listing_lake.plans.layers.nested import profile_fields, store_nested
from listing_lake.sources.lake import Lake
from listing_lake.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    make_ad_record,
    assert_same_rows,
    write_raw_file,
    create_df,
    values,
)


def reference_profile(lines: list[tuple]) -> list[tuple]:
    records = []
    for line, day in lines:
        try:
            record = json.loads(
                line.strip(" \t\v\f").removesuffix(","),
                object_pairs_hook=lambda pairs: {
                    key.lower(): value for key, value in pairs
                },
                parse_constant=int,
            )
        except ValueError:
            continue
        records += [(record, day)] if isinstance(record, dict) else []
    return [
        (path[1:], *stats)
        for path, *stats in reference_field_profiles("", records)
        if path
    ]


def reference_field_profiles(path: str, samples: list[tuple]) -> Iterator[tuple]:
    samples = [(value, day) for value, day in samples if value is not None]
    types = {
        float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
        for v, _ in samples
    }
    if types == {list}:
        yield from reference_field_profiles(
            f"{path}[]", [(item, day) for items, day in samples for item in items]
        )
    elif types == {dict} and (keys := {key for value, _ in samples for key in value}):
        for key in keys:
            yield from reference_field_profiles(
                f"{path}.{key}", [(obj.get(key), day) for obj, day in samples]
            )
    else:
        if types in ({int}, {bool}):
            type_name, cast = "bigint" if int in types else "boolean", int
        elif types and types <= {int, float}:
            type_name, cast = "double", float
        else:
            type_name, cast = "string", as_text
        first_seen = min((day for _, day in samples), default=None)
        yield path, type_name, len(samples), len(
            {cast(value) for value, _ in samples}
        ), first_seen


def as_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def store_nested_lines(spark, root, lines: list[tuple]):
    lake = Lake(spark, str(root))
    for day in {day for _, day in lines}:
        write_raw_file(
            lake, day, "a.json", *(line for line, line_day in lines if line_day == day)
        )
    return store_nested(spark, lake.raw.root, (root / "nested").as_uri())


def test_catalog_profile_matches_reference(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/raw_lines.parquet").to_pydict()
    expected = reference_profile(list(zip(lines["line"], lines["extracted_date"])))
    assert_same_rows(QUERIES["inferred_raw_table"](spark, data_dir), expected)


def test_type_merging_matches_reference_for_arbitrary_keys(spark, tmp_path):
    value_pool = [
        None,
        7,
        -(2**63),
        2**63,
        7.0,
        -0.0,
        0,
        True,
        "7",
        "",
        "[7]",
        [],
        [None],
        [7, 2.5],
    ]
    value_pool += [
        [[7], []],
        [{"a": 7}, None],
        {},
        {"a": None},
        {"a": {"b": [True]}},
        "x" * 64,
    ]
    keys = [
        "",
        " ",
        "a.b",
        "a`b",
        "a/b~1",
        "~*",
        "é[]",
        '"',
        "_metadata",
        "line",
        "reason",
    ]
    keys += ["extracted_date", "extracted_date_", "File_Name", "_fault", "_rejected"]
    rng = random.Random(1)
    choices = {key: rng.sample(value_pool, 2) for key in [*keys, *map(str, range(60))]}
    records = (
        {key: rng.choice(options) for key, options in choices.items()}
        for _ in range(12)
    )
    lines = [
        (json.dumps({**record, "inner": record}), rng.choice([JAN, FEB]))
        for record in records
    ]
    lines += [(line.replace('"inner"', '"INNER"'), day) for line, day in lines[:3]]
    assert_same_rows(
        profile_fields(store_nested_lines(spark, tmp_path, lines).records),
        reference_profile(lines),
    )


def test_unknown_keys_and_both_zipcode_spellings_are_written_to_parquet(
    spark, tmp_path
):
    # The last four lines are intentionally invalid.
    texts = [
        '{"at":{"zipCode":"01"},"price":450000,"new":[{"ok":true}]},',
        '{"at":{"zipCode":"02"},"price":"on request"}',
        '{"at":{"zipCode":{"old":1},"zip\\u0063ode":"03"},"price":{"from":1}}',
        *('{"cut":[1', " ", '[{"array":1}]', '{"tail":1}<html>'),
    ]
    rejected_df = store_nested_lines(
        spark, tmp_path, list(zip(texts, [JAN, FEB] * 4))
    ).faults
    nested_df = spark.read.parquet(str(tmp_path / "nested"))
    assert nested_df.schema.simpleString() == (
        "struct<file_name:string,at:struct<zipCode:string>,new:array<struct<ok:boolean>>,"
        "price:string,extracted_date:date>"
    )
    assert values(nested_df, "at.zipCode", "price", "new", "extracted_date") == [
        ("01", "450000", [{"ok": True}], JAN),
        ("02", "on request", None, FEB),
        ("03", '{"from":1}', None, JAN),
    ]
    reasons = ["malformed", "blank", "not_object", "malformed"]
    assert_same_rows(rejected_df.select("line", "reason"), zip(texts[3:], reasons))


@pytest.mark.parametrize("texts", [[], ["{}", "{}", "7"]])
def test_lines_without_keys_produce_no_fields(spark, tmp_path, texts):
    records = store_nested_lines(
        spark, tmp_path, [(text, JAN) for text in texts]
    ).records
    assert records.count() == texts.count("{}")
    assert profile_fields(records).count() == 0


def test_infer_schema_enforces_max_depth_and_max_paths(spark):
    df = create_df(spark, "line string", [('{"a":' * 300 + "1" + "}" * 300,)])
    inferred_schema = infer_schema(df, F.col("line"), max_depth=2)
    parsed_df = inferred_schema.parse(df, F.col("line"))
    assert values(parsed_df, "document.a.a") == ['{"a":' * 298 + "1" + "}" * 298]
    with pytest.raises(ValueError, match="paths"):
        infer_schema(spark.range(50), F.format_string('{"%d":1}', "id"), max_paths=49)


def test_inferred_and_declared_schemas_produce_same_rows(spark, data_dir):
    lines = read_table(spark, data_dir, "raw_lines")
    inferred_schema = infer_schema(lines, F.regexp_replace("line", r",\s*$", ""))
    inferred_df, declared_df = (
        flatten_listings(
            parse_lines(lines, (), schema),
            ["line_id", "reason"],
            keep_without_area=True,
        )
        for schema in (inferred_schema, None)
    )
    assert_same_rows(inferred_df, declared_df)


def test_cli_infers_schema(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    typed_dir = tmp_path / "typed"
    profile_dir = tmp_path / "profile"
    mixed_case_record = {
        "LINK": {"Href": "b"},
        "Listing": {"UsableAreas": [2.5], "address": "unknown"},
    }
    write_raw_file(
        lake,
        JAN,
        "a.json",
        make_ad_record("a", address={"City": "Santos"}),
        mixed_case_record,
    )
    cli.main(["process", lake.raw.root, lake.processed.root, "--infer"], spark)
    assert values(lake.processed.read(), "href", "area", "city", "price") == [
        ("a", "1", "Santos", None),
        ("b", "2.5", None, None),
    ]
    cli.main(
        ["nest", lake.raw.root, str(typed_dir), "--profile", str(profile_dir)], spark
    )
    assert values(spark.read.parquet(str(typed_dir)), "listing.usableAreas") == [
        [1.0],
        [2.5],
    ]
    assert spark.read.parquet(str(profile_dir)).count() == 3
