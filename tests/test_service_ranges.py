"""Tests that fetching by offset range matches sequential pagination, using a fake endpoint."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.fetch import fetch
from listing_lake.sources import service_ranges
from listing_lake.sources.service import (
    HttpTransport,
    PaginationConfig,
    summarize_crawl_outcomes,
)
from tests.support import JAN, create_df, values

SEARCHES_SCHEMA = "search_id bigint, extracted_date date, q string"


def endpoint(
    failing_offsets: range = range(0), error_status: int = 403
) -> HttpTransport:
    """Return a fake transport with page sizes of 7, 13 or 20, where ``q`` sets the result count."""

    def fake_get(url, headers, timeout_s):
        query = parse_qs(urlsplit(url).query)
        total = int(query["q"][0])
        offset = int(query["from"][0])
        listing_ids = range(total)[offset:][: (20, 7, 20, 13)[offset % 7 % 4]]
        results = {
            "listings": [{"listing": {"id": listing_id}} for listing_id in listing_ids]
        }
        body = {
            "search": {"result": results},
            "task": TaskContext.get().taskAttemptId(),
        }
        return error_status if offset in failing_offsets else 200, json.dumps(body)

    return HttpTransport("https://listings.example", pause_s=0, get=fake_get)


def collect_ingested_ids(responses_df, root) -> list[tuple]:
    records_df = extract(responses_df, str(root)).records
    return values(records_df.selectExpr("search_id", "int(listing_id)"))


def test_ranged_fetch_matches_sequential_fetch_without_duplicates(spark, tmp_path):
    totals = [0, 5, 45, 90, 1_003]
    searches_df = create_df(
        spark, SEARCHES_SCHEMA, [(total, JAN, str(total)) for total in totals]
    )
    sequential_df, ranged_df = (
        fetch(
            searches_df,
            f"{tmp_path}/{size}",
            endpoint(),
            paging=PaginationConfig(10**9),
            range_size=size,
        )
        for size in (None, 45)
    )
    expected = [(total, listing_id) for total in totals for listing_id in range(total)]
    assert (
        collect_ingested_ids(ranged_df, tmp_path / "a")
        == collect_ingested_ids(sequential_df, tmp_path / "b")
        == expected
    )
    for responses_df in (sequential_df, ranged_df):
        outcomes = values(
            summarize_crawl_outcomes(responses_df), "outcome", "n_records"
        )
        assert outcomes == [("complete", total) for total in totals]
    large_search_rows = values(
        ranged_df.filter("search_id = 1003"), "response_id", "page_offset", "body"
    )
    assert [row[1] for row in large_search_rows] == sorted(
        {row[1] for row in large_search_rows}
    )
    assert len({json.loads(row[2])["task"] for row in large_search_rows[-20:]}) > 1


def test_failed_range_stops_search_and_rerun_respects_max_offset(spark, tmp_path):
    searches_df = create_df(spark, SEARCHES_SCHEMA, [(1, JAN, "900")])
    options = {"paging": PaginationConfig(300)}
    responses_df = fetch(
        searches_df,
        str(tmp_path),
        endpoint(range(100, 101), 503),
        range_size=50,
        **options,
    )
    assert values(summarize_crawl_outcomes(responses_df), "outcome", "n_records") == [
        ("failed", 100)
    ]
    responses_df = fetch(
        searches_df, str(tmp_path), endpoint(), range_size=50, **options
    )
    assert values(summarize_crawl_outcomes(responses_df), "outcome") == ["limit"]
    assert collect_ingested_ids(responses_df, tmp_path) == [
        (1, listing_id) for listing_id in range(320)
    ]


def test_rate_limit_is_split_across_connections(monkeypatch):
    now = [0.0]

    def advance_clock(seconds: float) -> float:
        now[0] += seconds
        return now[0] - seconds

    monkeypatch.setattr(service_ranges.time, "sleep", advance_clock)
    monkeypatch.setattr(service_ranges.time, "monotonic", lambda: now[0])
    transport = service_ranges.with_rate_limit(
        lambda _, seconds, __: advance_clock(seconds), 8, connections=4
    )
    request_times = [transport({}, seconds, 0) for seconds in (0.1, 2, 0, 0)]
    assert request_times == pytest.approx([0.5, 1, 3, 3.5])
