"""Small test cases with hand-computed results, covering ties, nulls and boundary values."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from listing_lake.catalog import QUERIES
from listing_lake.plans.valuation.backtest import backtest, build_error_report
from listing_lake.sources.tables import read_table
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    coast,
    listings,
    create_df,
    values,
)


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Run a query on tables given as lists of dicts. ``extracted_date`` defaults to January."""

    def run_query(query_name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            schema = read_table(spark, sample_dir, table_name).schema
            dated_rows = ({"extracted_date": JAN, **row} for row in rows)
            create_df(spark, schema, dated_rows).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_ad_history(href: str | None, prices_by_date: dict, **fields) -> list[dict]:
    """Build one row per snapshot date for a single ad."""
    return [
        {"href": href, "extracted_date": d, "price": p, **fields}
        for d, p in prices_by_date.items()
    ]


def make_response(
    search_id: int, response_id: int, offset: int, results: list | None, total=None
) -> dict:
    body = {"search": {"result": {"listings": results}, "totalCount": total}}
    metadata = {
        "response_id": response_id,
        "fetched_at": datetime(2023, 1, 1),
        "status": 200,
    }
    return {
        "search_id": search_id,
        "page_offset": offset,
        "body": json.dumps(body),
        **metadata,
    }


def test_survival_counts_gaps_and_censors_active_ads(run):
    rows = [
        *make_ad_history("there from the start", {JAN: "1", FEB: "1"}, city="A"),
        *make_ad_history("gone at once", {FEB: "1"}, city="A") * 2,
        *make_ad_history("just new", {APR: "1"}, city="A"),
        *make_ad_history("moved", {FEB: "1"}, city="a"),
        *make_ad_history("moved", {MAR: "1"}, city="A"),
        *make_ad_history("with a gap", {FEB: "1", APR: "1"}, city="A"),
        *make_ad_history("nowhere", {MAR: "1"}),
        *make_ad_history(None, {FEB: "1"}, city="A"),
    ]
    expected = [
        ("A", 1, 4, 1, 1, 0.75),
        ("A", 2, 2, 1, 0, 0.375),
        ("A", 3, 1, 0, 1, 0.375),
    ]
    result_df = run("listing_survival", flat_listings=rows)
    assert_same_rows(result_df, [*expected, (None, 1, 1, 1, 0, 0.0)])


def test_snapshot_diff_distinguishes_returned_from_new_and_null_from_priced(run):
    rows = [
        *make_ad_history("steady", {JAN: "5", FEB: "5", MAR: "5"}),
        *make_ad_history("steady", {FEB: "9"}),
        *make_ad_history("back", {JAN: "5", MAR: "6"}),
        *make_ad_history("unpriced", {FEB: "0", MAR: "7"}),
        *make_ad_history(
            "never priced", {JAN: "R$ 5", FEB: None, MAR: "1234567890123"}
        ),
        *make_ad_history(None, {FEB: "1"}),
    ]
    assert values(run("snapshot_diff", flat_listings=rows)) == [
        ("back", FEB, "removed", 5, None),
        ("back", MAR, "returned", None, 6),
        ("unpriced", FEB, "new", None, None),
        ("unpriced", MAR, "repriced", None, 7),
    ]


def test_matched_price_index_ratio_bounds_are_inclusive(run):
    rows = [
        *make_ad_history("doubled", {JAN: "100", FEB: "200", MAR: "100"}, city="A"),
        *make_ad_history("doubled", {FEB: "999"}, city="A"),
        *make_ad_history("steady", {JAN: "100", FEB: "100"}, city="A"),
        *make_ad_history("typos", {JAN: "100", FEB: "201", MAR: "100"}, city="A"),
        *make_ad_history("with a gap", {JAN: "100", MAR: "150"}, city="B"),
        *make_ad_history("nowhere", {JAN: "100", FEB: "150"}),
    ]
    sqrt2 = math.sqrt(2)
    expected = [("A", JAN, 0, 1.0, 100.0), ("A", FEB, 2, sqrt2, 100 * sqrt2)]
    expected += [
        ("A", MAR, 1, 0.5, 50 * sqrt2),
        *(("B", d, 0, 1.0, 100.0) for d in (JAN, FEB, MAR)),
    ]
    assert_same_rows(run("matched_price_index", flat_listings=rows), expected)


def test_building_price_adjustment_runs_exactly_ten_iterations(run):
    common_fields = {"city": "A", "street": "B", "area": "1"}
    rows = [
        *make_ad_history(
            "a", {JAN: "1000", FEB: "2000"}, streetNumber="1", **common_fields
        ),
        *make_ad_history(
            "b", {JAN: "50000", MAR: "100001"}, streetNumber="2", **common_fields
        ),
        *make_ad_history("c", {MAR: "5000"}, **common_fields),
    ]
    # Market prices doubled. The first iteration recovers 3/4 of that change, and each later one
    # divides the residual by 4. The second building is off by the final residual, in log space.
    residual = 4.0**-10
    expected = [
        ("A", "B", "1", 2, 2, 2000.0),
        ("A", "B", "2", 1, 1, 50_000 * 2 ** (1 - 2 * residual)),
    ]
    assert_same_rows(run("building_price_levels", flat_listings=rows), expected)


def test_feature_correlations_assign_equal_rank_to_ties(run):
    columns = ("price", "area", "bedrooms", "suites", "bathrooms")
    rows = [("1", "9", 1, 0, -1), ("2", "10", 1, 0, None), ("10", "8", 2, 0, 1)]
    rows.append(("x", "1", 9, 9, 9))
    result_df = run(
        "feature_correlations", flat_listings=[dict(zip(columns, row)) for row in rows]
    )
    expected = [
        ("area", 3, -0.5),
        ("bedrooms", 3, math.sqrt(3) / 2),
        ("suites", 3, None),
    ]
    expected += [("bathrooms", 1, None)]
    expected += [
        (name, 0, None) for name in ("monthlyCondoFee", "yearlyIptu", "parkingSpace")
    ]
    assert_same_rows(result_df, [(None, *row) for row in expected])


def test_crawl_coverage_deduplicates_overlaps_and_uses_latest_valid_page(run):
    def make_ads(*ids) -> list[dict]:
        return [{"listing": {"id": listing_id}} for listing_id in ids]

    pages = [
        make_response(1, 1, 0, make_ads("old", "older"), total=99),
        *[make_response(1, 2, 0, make_ads("a", 7, None), total=8)] * 2,
        make_response(1, 3, 0, None),
        make_response(1, 4, 2, make_ads("7", "b"), total=7),
        make_response(1, 5, 7, make_ads("c", "d")),
        make_response(2, 6, 0, []),
        make_response(9, 7, 0, make_ads("of an unknown search")),
    ]
    searches = [{"search_id": search_id} for search_id in (1, 2, 3)]
    result_df = run("crawl_coverage", searches=searches, search_pages=pages)
    # Of result offsets 0 to 7, the pages cover 0 to 3 and 7.
    assert values(result_df) == [
        (1, 1, 3, 7, 5, 8, 3),
        (2, 0, 1, 0, 0, None, None),
        (3, 0, 0, 0, 0, None, None),
    ]


def test_text_search_matches_whole_words_within_one_record(run):
    def make_ad(listing_id, title, description=None, city="A", day=JAN) -> dict:
        text_fields = {"title": title, "description": description}
        return {
            "listing": {"id": listing_id, "address": {"city": city}, **text_fields},
            "extracted_date": day,
        }

    ads = [
        make_ad("title", "Vista-MAR"),
        make_ad("title", "mar", "vista"),
        make_ad("both", "vísta", "o mar", city=None),
        make_ad("longer word", "vista marina"),
        make_ad("split", "vista"),
        make_ad("split", "mar"),
        make_ad("later", "vista mar", day=FEB),
        make_ad(None, "vista mar"),
    ]
    criteria = [
        ("mar  Vista mar", ""),
        ("vista mar", "A"),
        ("vista mar", "a"),
        ("mar x", None),
    ]
    criteria.append(("!", ""))
    result_df = run(
        "text_search",
        searches=[
            {"search_id": n, "q": q, "city": city}
            for n, (q, city) in enumerate(criteria)
        ],
        raw_listings=[{"record_id": n, **record} for n, record in enumerate(ads)],
    )
    assert values(result_df) == [(0, 2, 2, 1), (1, 2, 1, 1), (2, 2, 0, 0), (3, 2, 0, 0)]


def test_placeholder_coordinates_require_five_complete_addresses(run):
    def make_addresses(lat: float, *street_numbers: str | None) -> list[dict]:
        return [
            {"lat": lat, "lon": 1.0, "street": "A", "streetNumber": n}
            for n in street_numbers
        ]

    rows = [
        *make_addresses(1.0, *"123455", None),
        *make_addresses(2.0, *"12344", "", None),
        *make_addresses(91.0, *"12345"),
    ]
    assert values(run("placeholder_coordinates", flat_listings=rows)) == [
        (1.0, 1.0, 7, 5)
    ]


def test_search_audit_counts_null_as_mismatch_and_skips_unused_criteria(run):
    def make_result(city, subtypes) -> dict:
        return {"listing": {"address": {"city": city}, "unitSubTypes": subtypes}}

    results = [
        make_result("A", []),
        make_result("A", ["LOFT"]),
        make_result("a", ["X"]),
        make_result(None, None),
        5,
    ]
    subtypes = ["UnitSubType_NONE", "LOFT"]
    search = {"search_id": 1, "city": "A", "state": "", "unit_sub_types": subtypes}
    pages = [
        make_response(1, 1, 0, [make_result("outdated", None)]),
        make_response(1, 2, 0, results),
    ]
    result_df = run("search_result_audit", searches=[search], search_pages=pages)
    assert values(result_df) == [(1, "city", 4, 2), (1, "unit_sub_types", 4, 2)]


def test_schema_drift_handles_deep_nesting_and_is_type_and_case_sensitive(run):
    lines = [
        (JAN, '{"zipCode": "1", "a": [1, 2.5, null, [true]]},'),
        (JAN, '{"zipCode": null, "": {"x": {}}}'),
        *((JAN, line) for line in ("[1]", '{"cut": 1', '{"a": 1} tail', "")),
        (FEB, '{"zipCode": "2", "zipcode": 2}'),
        (MAR, '{"d":' * 300 + "1" + "}" * 300),
    ]
    rows = [{"extracted_date": day, "line": line} for day, line in lines]
    result_df = run("raw_schema_inference", raw_lines=rows)
    new_fields = [
        ("zipCode", "string"),
        ("zipCode", "null"),
        ("a", "array"),
        ("a[][]", "boolean"),
    ]
    new_fields += [("", "object"), (".x", "object")]
    expected = [(JAN, *row, 1, True, False) for row in new_fields]
    expected += [
        (JAN, "a[]", json_type, 1, True, True)
        for json_type in ("number", "null", "array")
    ]
    expected += [(FEB, "zipCode", "string", 1, False, False)]
    expected += [(FEB, "zipcode", "number", 1, True, False)]
    for depth in range(1, 301):
        json_type = "object" if depth < 300 else "number"
        expected.append((MAR, ".".join("d" * depth), json_type, 1, True, False))
    assert_same_rows(result_df, expected)


def test_backtest_trains_only_on_earlier_snapshots(spark):
    def run_backtest(march_price: str):
        rows = [
            *make_ad_history("old", {JAN: "1000", FEB: "9000"}, area="1") * 2,
            *make_ad_history("other", {JAN: "4000"}, area="1"),
            *make_ad_history("new", {FEB: "30000"}, area="10"),
            *make_ad_history("new", {FEB: "30000"}, area="15"),
            *make_ad_history("late", {JAN: "999", MAR: march_price}, area="1"),
            *make_ad_history(None, {JAN: "70000"}, area="1"),
        ]
        return backtest(listings(spark, *rows), coast(spark, (0, 0)))

    low_price_df = run_backtest("1000")
    high_price_df = run_backtest("100000")
    assert values(low_price_df.drop("city", "predicted_price")) == [
        ("late", MAR, 1_000, 1, 7, 3_000.0),
        ("new", FEB, 30_000, 10, 3, 10_000.0),
    ]
    assert_same_rows(low_price_df.drop("price"), high_price_df.drop("price"))
    baseline_df = (
        build_error_report(low_price_df)
        .filter("method = 'baseline'")
        .drop("city", "method")
    )
    assert_same_rows(
        baseline_df, [(FEB, 1, math.log(3), -math.log(3)), (MAR, 1, *[math.log(3)] * 2)]
    )


def test_backtested_model_outperforms_median_rate_baseline(spark, sample_dir):
    predictions_df = QUERIES["valuation_backtest"](spark, sample_dir).filter(
        "n_train >= 2000"
    )
    error_exprs = (
        F.expr(f"median(abs(ln({n}_price / price)))") for n in ("predicted", "baseline")
    )
    model_error, baseline_error = predictions_df.agg(*error_exprs).first()
    assert model_error < 0.7 * baseline_error
