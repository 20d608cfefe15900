"""Tests for the paginated search service. Endpoints, headers and responses are synthetic."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException

from listing_lake.plans.layers.fetch import fetch
from listing_lake.sources import service
from listing_lake.sources.service import (
    HttpTransport,
    PaginationConfig,
    PageResponse,
    summarize_crawl_outcomes,
    paginate_search,
)
from tests.support import FEB, JAN, create_df, values


def make_stub_transport(*replies):
    """Return a transport that replays ``replies``: page sizes, or (status,) tuples with no page."""
    pending = [
        PageResponse(r[0], None) if isinstance(r, tuple) else PageResponse(200, r)
        for r in replies
    ]
    return lambda *_: pending.pop(0) if pending else None


@pytest.mark.parametrize(
    ("replies", "offsets", "outcome"),
    [
        ([20] * 10, [0, 20, 40, 60, 80, 100], "limit"),
        ([20, 20, 5, 0], [0, 20, 40, 45], "complete"),
        ([20, 7, 20, 0], [0, 20, 27, 47], "complete"),
        ([(503,), (429,), (None,), 20, (500,), 0], [0, 0, 0, 0, 20, 20], "complete"),
        ([(503,)] * 5, [0, 0, 0, 0], "failed"),
        ([20, (403,), 20], [0, 20], "failed"),
        ([(200,), 20], [0], "failed"),
        ([20], [0], "missing"),
    ],
)
def test_pagination_offsets_and_outcome(replies, offsets, outcome):
    attempts, actual_outcome = paginate_search(
        {}, make_stub_transport(*replies), PaginationConfig()
    )
    assert ([attempt["page_offset"] for attempt in attempts], actual_outcome) == (
        offsets,
        outcome,
    )


def test_max_offset_and_max_tries_are_configurable():
    assert (
        len(
            paginate_search(
                {}, make_stub_transport(*[20] * 9), PaginationConfig(max_offset=20)
            )[0]
        )
        == 2
    )
    assert (
        paginate_search(
            {}, make_stub_transport((503,), 20), PaginationConfig(max_tries=1)
        )[1]
        == "failed"
    )
    with pytest.raises(ValueError):
        PaginationConfig(max_tries=0)


def test_request_includes_criteria_fields_and_headers_and_retries_with_backoff(
    monkeypatch,
):
    delays, requests = [], []
    monkeypatch.setattr(service.time, "sleep", delays.append)

    def fake_get(url, headers, timeout_s):
        requests.append((parse_qs(urlsplit(url).query), headers))
        return 429, "slow down"

    transport = HttpTransport(
        "https://listings.example/search?v=2",
        headers={"X-Client": "test"},
        fields=["link", "listing.id", "listing.address.city"],
        get=fake_get,
    )
    search = {"city": "São Paulo", "q": "", "unit_types": ["APARTMENT", None, "HOME"]}
    assert paginate_search(search, transport, PaginationConfig())[1] == "failed"
    assert delays == [2, 4, 8, 16]
    expected_query = {
        "v": ["2"],
        "addressCity": ["São Paulo"],
        "unitTypes": ["APARTMENT,HOME"],
        "includeFields": [
            "search(result(listings(link,listing(id,address(city)))),totalCount)"
        ],
        "size": ["20"],
        "from": ["0"],
    }
    assert requests == [(expected_query, {"X-Client": "test"})] * 4


def test_connection_error_is_treated_as_timeout(tmp_path):
    assert service.http_get((tmp_path / "nothing").as_uri(), {}, 1) == (None, None)


def test_fetch_is_idempotent_and_isolates_failed_searches(spark, tmp_path):
    def make_transport(total):
        def fake_get(url, headers, timeout_s):
            query = parse_qs(urlsplit(url).query)
            if query["addressCity"] == ["Blocked"]:
                return 403, "forbidden"
            results = [{"n": n} for n in range(total)][int(query["from"][0]) :][:20]
            return 200, json.dumps({"search": {"result": {"listings": results}}})

        return HttpTransport("https://listings.example", pause_s=0, get=fake_get)

    rows = [(1, JAN, "Santos"), (2, JAN, "Blocked"), (3, FEB, "Santos")]
    searches_df = create_df(
        spark, "search_id bigint, extracted_date date, city string", rows
    )
    fetch(searches_df, str(tmp_path), make_transport(45), [JAN])
    assert values(
        summarize_crawl_outcomes(fetch(searches_df, str(tmp_path), make_transport(200)))
    ) == [
        (1, "complete", 4, 45, 4),
        (2, "failed", 0, 0, 1),
        (3, "limit", 6, 120, 6),
    ]
    refetched_df = fetch(
        searches_df, str(tmp_path), make_transport(0), [FEB], again=True
    )
    assert values(summarize_crawl_outcomes(refetched_df)) == [(3, "complete", 1, 0, 1)]


def test_rerun_after_outage_refetches_only_affected_searches(spark, tmp_path):
    def make_transport(statuses):
        def fake_get(url, headers, timeout_s):
            (city,) = parse_qs(urlsplit(url).query)["addressCity"]
            return statuses[city], json.dumps({"search": {"result": {"listings": []}}})

        return HttpTransport("https://listings.example", pause_s=0, get=fake_get)

    def run_fetch(transport):
        responses_df = fetch(
            searches_df, str(tmp_path), transport, connections=1, searches_per_task=2
        )
        return values(
            summarize_crawl_outcomes(responses_df), "search_id", "outcome", "n_tries"
        )

    status_by_city = {"Fine": 200, "Down": 503, "Slow": None, "Blocked": 403}
    rows = [(search_id, JAN, city) for search_id, city in enumerate(status_by_city)]
    searches_df = create_df(
        spark, "search_id bigint, extracted_date date, city string", rows
    )
    assert run_fetch(lambda *_: None) == [
        (search_id, "missing", 0) for search_id in range(4)
    ]
    outage_outcomes = [
        (0, "complete", 1),
        (1, "failed", 4),
        (2, "failed", 4),
        (3, "failed", 1),
    ]
    assert run_fetch(make_transport(status_by_city)) == outage_outcomes
    final_outcomes = [
        (0, "complete", 1),
        (1, "complete", 5),
        (2, "complete", 5),
        (3, "failed", 1),
    ]
    # These transports raise on any unexpected search.
    assert (
        run_fetch(make_transport({"Down": 200, "Slow": 200}))
        == run_fetch(make_transport({}))
        == final_outcomes
    )
    with pytest.raises(PySparkException):
        fetch(searches_df, str(tmp_path), make_transport({}), again=True)
    assert run_fetch(make_transport({})) == final_outcomes
