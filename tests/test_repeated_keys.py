"""Tests that all jobs parse valid but unusual JSON consistently. The input lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from listing_lake import schemas
from listing_lake.operators.lines import parse_lines
from listing_lake.operators.reshape import flatten_listings
from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.monthly import run_snapshots
from listing_lake.plans.layers.process import backfill, process
from listing_lake.plans.layers.queries import ENERGY_FIELDS
from listing_lake.plans.quality import raw_lines
from listing_lake.sources.lake import Lake
from tests.support import (
    JAN,
    assert_same_rows,
    coast,
    write_raw_file,
    create_df,
    values,
)

DUPLICATE_KEY_JSON = '{"link":{"href":"x"},"listing":{"title":"a","title":"b","address":"x","usableAreas":["1"]}}'


@pytest.fixture(autouse=True)
def no_setting_helps(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def lines(spark, *texts: str):
    df = create_df(spark, "line_id bigint, line string", enumerate(texts))
    metadata_columns = {
        "extracted_date": F.lit(JAN),
        "file_name": F.lit("a"),
        "landed_at": F.now(),
    }
    return df.withColumns(metadata_columns)


def create_response_df(spark, *results: str):
    body = '{"search":{"result":{"listings":7,"listings":[' + ",".join(results) + "]}}}"
    page = {"response_id": 1, "search_id": 1, "page_offset": 0, "extracted_date": JAN}
    return create_df(
        spark, schemas.RESPONSES_SCHEMA, [{**page, "status": 200, "body": body}]
    )


def test_duplicate_keys_resolve_to_last_value_regardless_of_type(spark):
    lines_df = lines(
        spark,
        DUPLICATE_KEY_JSON,
        '{"listing":7,"listing":{"usableAreas":{"a":[]},"usableAreas":[2],"title":"c"}}',
        '{"listing":{"usableAreas":[3]},"listing":[{"usableAreas":[4]}]}',
        '{"listing":{"title":"d","ti\\u0074le":null,"usableAreas":[5],"bedrooms":5}}',
    )
    listings_df = flatten_listings(parse_lines(lines_df))
    assert values(listings_df, "area", "title") == [("1", "b"), ("2", "c"), ("5", None)]


def test_audits_treat_lines_with_duplicate_keys_as_objects(spark):
    lines_df = lines(
        spark, DUPLICATE_KEY_JSON, DUPLICATE_KEY_JSON.replace('["1"]', '"1"')
    )
    assert values(raw_lines.find_faulty_lines(lines_df), "line_id", "reason") == [
        (1, "no_area")
    ]
    counts = values(
        raw_lines.reconcile_layers(lines_df), "n_rejected", "n_dropped", "n_kept"
    )
    assert counts == [(0, 1, 1)]
    title_drift_df = raw_lines.detect_schema_drift(lines_df).filter(
        "path = 'listing.title'"
    )
    assert values(title_drift_df, "json_type", "n_lines") == [("string", 2)]


def test_json_encoded_strings_remain_strings(spark):
    records = {"listing": json.dumps({"usableAreas": [1]})}, {
        "listing": {"usableAreas": "[1]"}
    }
    lines_df = lines(spark, *map(json.dumps, records), '{"a":["true","7","{}"," ",""]}')
    assert values(raw_lines.find_faulty_lines(lines_df), "reason") == [
        "no_area",
        *["no_listing"] * 2,
    ]
    assert values(
        raw_lines.detect_schema_drift(lines_df).filter("path = 'a[]'"), "json_type"
    ) == ["string"]


def test_mistyped_field_does_not_affect_other_fields(spark):
    titles = [
        "450000.0",
        "1.50",
        "1e3",
        "-0",
        "9" * 30,
        "true",
        '" "',
        '""',
        '"\\u0022 \\\\"',
    ]
    titles += [
        json.dumps(value) for value in ('\\" a\\', {" k\\": ['" é', 1.5, None]}, "🌊\n")
    ]
    template = (
        '{"listing":{"title":%s,"usableAreas":[%s],"amenities":[%s],"address":%s}}'
    )
    valid_df, mistyped_df = (
        flatten_listings(
            parse_lines(lines(spark, *(template % (t, t, t, address) for t in titles)))
        )
        for address in ("null", "7")
    )
    assert valid_df.count() == len(titles)
    assert_same_rows(mistyped_df, valid_df)


def test_backfill_preserves_existing_values(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    listing = (
        '"title":"a","title":"b","pricingInfos":[{"price":450000.0}],"usableAreas":[1]'
    )
    ratings = '"A"', '{"label":{}, "label":"B"}'
    records = (
        '{"listing":{%s,"energyRating":%s}}' % (listing, rating) for rating in ratings
    )
    write_raw_file(lake, JAN, "a.json", *records)
    process(spark, lake.raw.root, lake.processed.root)
    before = lake.processed.read().toArrow()
    assert backfill(spark, lake.raw.root, lake.processed.root, ENERGY_FIELDS) == [JAN]
    assert_same_rows(lake.processed.read().select(before.column_names), before)
    assert values(lake.processed.read(), "energy_label") == [None, "B"]


def test_record_with_duplicate_keys_and_escapes_reaches_curated_layer(spark, tmp_path):
    record = DUPLICATE_KEY_JSON.replace('"b"', '"\\\\🌊\\\\uD83C\\\\uDF0A"')
    response_df = create_response_df(spark, record, json.dumps(record))
    assert values(extract(response_df, str(tmp_path)).records, "record") == [record]
    run_snapshots(response_df, str(tmp_path), coast(spark, (0, 0)))
    assert values(Lake(spark, str(tmp_path)).curated.read(), "title") == [
        "\\🌊\\uD83C\\uDF0A"
    ]
