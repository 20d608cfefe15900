"""Tests that the type mismatch audit agrees with the behavior of the permissive parser."""

import json

from listing_lake.operators.lines import parse_lines
from listing_lake.plans.quality.raw_lines import mistyped_values
from tests.support import JAN, create_df, values

MIXED_TYPE_VALUES = [
    None,
    7,
    7.5,
    2**63,
    True,
    "7",
    " 7 ",
    "7.5",
    "",
    "sete",
    "[7]",
    [],
    [7],
    {},
    {"a": 7},
]


def create_lines_df(spark, texts: list[str]):
    rows = [(line_id, JAN, text) for line_id, text in enumerate(texts)]
    return create_df(spark, "line_id bigint, extracted_date date, line string", rows)


def test_reports_type_mismatches_by_path_and_type(spark):
    # All of these lines are deliberately malformed or mistyped.
    texts = [
        '{"listing":{"bedrooms":["2",3,null],"pricingInfos":[{"price":450000},"ask"]}},',
        '{"listing":{"bedrooms":["dois","1",2.5],"address":[{"city":7}],"unknown":[1]}}',
        '{"listing":{"title":7,"title":"the last counts"},"link":null}',
        '{"listing":{"bedrooms":"cut',
        '[{"listing":7}]',
    ]
    assert values(
        mistyped_values(create_lines_df(spark, texts)).drop("extracted_date")
    ) == [
        ("listing.address", "struct", "array", 0, 1, 1),
        ("listing.bedrooms[]", "bigint", "number", 0, 1, 1),
        ("listing.bedrooms[]", "bigint", "string", 2, 1, 1),
        ("listing.pricingInfos[]", "struct", "string", 0, 1, 0),
        ("listing.pricingInfos[].price", "string", "number", 1, 0, 0),
    ]
    assert mistyped_values(create_lines_df(spark, [])).count() == 0


def test_lost_value_counts_match_parsed_null_counts(spark):
    records = (
        {
            "link": x,
            "listing": {"title": x, "suites": [x], "amenities": x, "address": address},
        }
        for x in MIXED_TYPE_VALUES
        for address in [{"point": {"lat": x}}]
    )
    lines_df = create_lines_df(spark, list(map(json.dumps, records)))
    lost_counts = dict(
        mistyped_values(lines_df).groupBy("path").sum("n_lost").collect()
    )
    fields_by_path = {
        "link": "link",
        "listing.title": "listing.title",
        "listing.suites[]": "listing.suites[0]",
        "listing.amenities": "listing.amenities",
        "listing.address.point.lat": "listing.address.point.lat",
    }
    parsed_df = parse_lines(lines_df.filter("line_id > 0"))
    null_counts = parsed_df.selectExpr(
        *(f"count_if({field} IS NULL)" for field in fields_by_path.values())
    ).first()
    assert lost_counts == dict(zip(fields_by_path, null_counts)) | {
        "listing.amenities[]": 0
    }
