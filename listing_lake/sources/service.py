"""Client for the offset-paginated search service.

The pages of a search are fetched sequentially, because each offset depends on the previous page.
Searches are independent, so Spark distributes them across tasks, and responses stay on their
executors. ``service_ranges`` splits a search with many pages into several offset ranges.
"""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from listing_lake import schemas
from listing_lake.operators.grouping import get_top_n_per_key
from listing_lake.operators.pages import parse_responses
from listing_lake.schemas import COUNT_ONLY_SCHEMA, SNAPSHOT_COLUMN

Search = Mapping[str, Any]

# Maps search columns to the service's query parameter names.
QUERY_PARAMETERS = {
    "city": "addressCity",
    "state": "addressState",
    "country": "addressCountry",
    "neighborhood": "addressNeighborhood",
    "point_lat": "addressPointLat",
    "point_lon": "addressPointLon",
    "radius_m": "pointRadius",
    "business": "business",
    "listing_type": "listingType",
    "unit_types": "unitTypes",
    "unit_sub_types": "unitSubTypes",
    "usage_types": "usageTypes",
    "q": "q",
}

# Outcome of an offset range when the search continues in the next range.
RANGE_DONE = "range_done"

_ATTEMPTS_PER_BATCH = 500


class PageResponse(NamedTuple):
    """A page response. ``status`` is None on timeout; ``n_records`` is None for an unusable page."""

    status: int | None
    n_records: int | None
    body: str | None = None


# Takes a search, an offset and the number of previous attempts at that offset.
# Returns None if no response is available.
Transport = Callable[[Search, int, int], PageResponse | None]


@dataclass(frozen=True)
class PaginationConfig:
    """Limits on a page's start offset (``max_offset``) and attempts per page (``max_tries``)."""

    max_offset: int = 100
    max_tries: int = 4

    def __post_init__(self) -> None:
        if self.max_offset < 0 or self.max_tries < 1:
            raise ValueError("max_offset must be at least 0 and max_tries at least 1")


def http_get(
    url: str, headers: Mapping[str, str], timeout_s: float
) -> tuple[int | None, str | None]:
    """Return the status and body, or ``(None, None)`` if the connection fails or times out."""
    try:
        try:
            response = urllib.request.urlopen(
                urllib.request.Request(url, headers=dict(headers)), timeout=timeout_s
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpTransport:
    """Transport for a live endpoint. Sleeps before each request, with exponential backoff on retry.

    ``fields`` lists the dotted paths of the record fields to request, or all fields if empty.
    ``parameters`` are sent with every request.
    """

    endpoint: str
    headers: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, str] = field(default_factory=dict)
    fields: Sequence[str] = ()
    page_size: int = 20
    pause_s: float = 2.0
    timeout_s: float = 30.0
    get: Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]] = (
        http_get
    )

    def __call__(self, search: Search, offset: int, earlier_tries: int) -> PageResponse:
        time.sleep(self.pause_s * 2**earlier_tries)
        status, body = self.get(self.url(search, offset), self.headers, self.timeout_s)
        return PageResponse(
            status, _count_results(body) if status == 200 else None, body
        )

    def url(self, search: Search, offset: int) -> str:
        query = dict(self.parameters)
        for column, name in QUERY_PARAMETERS.items():
            value = search.get(column)
            if isinstance(value, list):
                value = ",".join(filter(None, value))
            if value not in (None, ""):
                query[name] = value
        if self.fields:
            field_selector = _format_field_selector(
                [path.split(".") for path in self.fields]
            )
            query["includeFields"] = (
                f"search(result(listings({field_selector})),totalCount)"
            )
        query |= {"size": self.page_size, "from": offset}
        separator = "&" if "?" in self.endpoint else "?"
        return self.endpoint + separator + urllib.parse.urlencode(query)


def replay_transport(
    search: Search, offset: int, earlier_tries: int
) -> PageResponse | None:
    """Replay a response from the search's ``recorded`` column (see ``get_recorded_attempts``)."""
    attempts = [
        attempt
        for attempt in search["recorded"] or ()
        if attempt["page_offset"] == offset
    ]
    if earlier_tries >= len(attempts):
        return None
    attempt = attempts[earlier_tries]
    return PageResponse(attempt["status"], attempt["n_records"], attempt.get("body"))


def get_recorded_attempts(
    log_df: DataFrame, pagination: PaginationConfig, keep_bodies: bool = False
) -> DataFrame:
    """Return one row per ``search_id`` in a response log, with its replayable attempts.

    Regardless of log size, a search keeps at most ``max_tries`` attempts for each offset up to
    ``max_offset``.
    """
    is_in_range = F.col("page_offset").between(0, pagination.max_offset)
    response_columns = ["status", "n_records", *(["body"] if keep_bodies else [])]
    # Null out responses outside the offset range, keeping search_id so the search still appears.
    responses_df = log_df.select(
        "search_id",
        *(
            F.when(is_in_range, F.col(name)).alias(name)
            for name in ("page_offset", "response_id", "status", "body")
        ),
    )
    attempts_df = (
        parse_responses(responses_df, COUNT_ONLY_SCHEMA)
        .withColumn("n_records", F.array_size("listings"))
        .select("search_id", "page_offset", "response_id", *response_columns)
        .distinct()
    )
    earliest_df = get_top_n_per_key(
        attempts_df,
        ["search_id", "page_offset"],
        ["response_id"],
        pagination.max_tries,
        "n",
    )
    recorded = F.sort_array(
        F.collect_list(F.struct("page_offset", "n", *response_columns))
    )
    return earliest_df.groupBy("search_id").agg(recorded.alias("recorded"))


def crawl(
    searches_df: DataFrame,
    transport: Transport,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Paginate every search from offset 0, returning one row per attempt in the response log schema.

    Each partition of ``searches_df`` uses one connection. A search with no responses produces a
    single row with a null ``response_id``. Attempt numbering continues from a search's
    ``last_response``, if that column exists. Every action on the result calls the transport again,
    so write it to storage before reusing it.
    """
    arrow_schema = to_arrow_schema(schemas.RESPONSES_SCHEMA)

    def crawl_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for index in range(len(batch)):
                (search,) = batch.slice(index, 1).to_pylist()
                attempts, outcome = paginate_search(search, transport, pagination)
                search_key = {
                    "search_id": search["search_id"],
                    SNAPSHOT_COLUMN: search.get(SNAPSHOT_COLUMN),
                }
                placeholder = {
                    "page_offset": search.get("range_start"),
                    "fetched_at": _now(),
                }
                rows += [search_key | attempt for attempt in attempts or [placeholder]]
                rows[-1]["outcome"] = outcome
                if len(rows) >= _ATTEMPTS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return searches_df.mapInArrow(crawl_partition, schemas.RESPONSES_SCHEMA)


def paginate_search(
    search: Search, transport: Transport, pagination: PaginationConfig
) -> tuple[list[dict], str]:
    """Paginate one search and return its attempts and outcome: complete, limit, failed or missing.

    The offset advances by the number of records received, so a short page leaves no gap. Timeouts,
    throttling and server errors are retried; any other failure ends only this search.

    A search with a ``range_start`` is paginated from that offset up to its ``range_stop``, if set.
    Records beyond that stay in the body but are excluded from ``n_records``.
    """
    attempts, earlier_tries = [], 0
    offset = search.get("range_start") or 0
    stop = search.get("range_stop")
    while offset <= pagination.max_offset:
        if offset == stop:
            return attempts, RANGE_DONE
        response = transport(search, offset, earlier_tries)
        if response is None:
            return attempts, "missing"
        if stop and response.n_records:
            response = response._replace(
                n_records=min(response.n_records, stop - offset)
            )
        response_id = (search.get("last_response") or 0) + len(attempts) + 1
        metadata = {"response_id": response_id, "fetched_at": _now()}
        attempts.append({"page_offset": offset, **metadata, **response._asdict()})
        if response.n_records == 0:
            return attempts, "complete"
        if response.n_records:
            offset = offset + response.n_records
            earlier_tries = 0
        elif (
            _is_retryable(response.status) and earlier_tries + 1 < pagination.max_tries
        ):
            earlier_tries += 1
        else:
            return attempts, "failed"
    return attempts, "limit"


def summarize_crawl_outcomes(attempts_df: DataFrame) -> DataFrame:
    """Return each search's latest outcome and its page, record and attempt totals over all crawls."""
    return attempts_df.groupBy("search_id").agg(
        _latest_outcome_expr()["outcome"].alias("outcome"),
        F.count("n_records").alias("n_pages"),
        F.expr("coalesce(sum(n_records), 0) AS n_records"),
        F.count("response_id").alias("n_tries"),
    )


def summarize_crawl_progress(attempts_df: DataFrame) -> DataFrame:
    """Return the ``last_response`` and a ``settled`` flag for each search and snapshot.

    ``settled`` is false if the latest crawl got no response, or ended on a timeout, throttling or
    a server error.
    """
    is_retryable = (
        "last.status IS NULL OR last.status = 429 OR last.status BETWEEN 500 AND 599"
    )
    is_terminal = f"last.outcome IN ('complete', 'limit') OR last.outcome = 'failed' AND NOT ({is_retryable})"
    return (
        attempts_df.groupBy("search_id", SNAPSHOT_COLUMN)
        .agg(
            F.max("response_id").alias("last_response"),
            _latest_outcome_expr().alias("last"),
        )
        .selectExpr(
            "search_id",
            SNAPSHOT_COLUMN,
            "last_response",
            f"({is_terminal}) IS TRUE AS settled",
        )
    )


def _latest_outcome_expr() -> Column:
    outcome_struct = F.struct("fetched_at", "response_id", "outcome", "status")
    return F.max(F.when(F.isnotnull("outcome"), outcome_struct))


def _now() -> datetime:
    return datetime.now(UTC)


def _is_retryable(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def _count_results(body: str | None) -> int | None:
    try:
        results = json.loads(body)["search"]["result"]["listings"]
    except (ValueError, LookupError, TypeError, RecursionError):
        return None
    return len(results) if isinstance(results, list) else None


def _format_field_selector(paths: Sequence[Sequence[str]]) -> str:
    """Format field paths in the service's syntax: ``a.b``, ``a.c`` and ``d`` become ``a(b,c),d``."""
    selectors = []
    for name in dict.fromkeys(path[0] for path in paths):
        subpaths = [path[1:] for path in paths if path[0] == name]
        selectors.append(
            f"{name}({_format_field_selector(subpaths)})" if all(subpaths) else name
        )
    return ",".join(selectors)
