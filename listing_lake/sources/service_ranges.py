"""Split searches with many pages into offset ranges and crawl them over parallel connections."""

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe
from listing_lake.schemas import RESPONSES_SCHEMA, SNAPSHOT_COLUMN
from listing_lake.sources.scratch import broadcast_if_small, materialize
from listing_lake.sources.service import (
    RANGE_DONE,
    PaginationConfig,
    PageResponse,
    Search,
    Transport,
    crawl,
)

_SEARCH_KEYS = ["search_id", SNAPSHOT_COLUMN]


def crawl_in_ranges(
    searches_df: DataFrame,
    transport: Transport,
    pagination: PaginationConfig,
    range_size: int,
    connections: int,
) -> DataFrame:
    """Like ``crawl``, but paginate each range of ``range_size`` records independently.

    A range advances by the records it receives, and its last page's ``n_records`` excludes those
    in the next range. Each result up to ``max_offset`` is therefore counted exactly once, even with
    short pages. The first range that reaches the end or fails determines the search's outcome.
    Later ranges are dropped, since a sequential crawl would never have reached them. Response IDs
    are increasing but not consecutive.

    The size of a search is unknown up front, so ranges are crawled in rounds: one range first, then
    about twice as many per round until the search ends. At most ``connections`` ranges run
    concurrently. The result is materialized, so actions on it do not call the transport again.
    """
    if range_size < 1:
        raise ValueError("range_size must be positive")
    n_ranges = pagination.max_offset // range_size + 1
    range_index = F.col("_range")
    base_response_id = F.expr(
        "coalesce(last_response, 0)" if "last_response" in searches_df.columns else "0"
    )
    range_columns = {
        "range_start": range_index * range_size,
        "range_stop": F.when(
            range_index + 1 < n_ranges, (range_index + 1) * range_size
        ),
        "last_response": base_response_id
        + range_index * (range_size * pagination.max_tries),
    }
    is_terminal = F.col("outcome") != RANGE_DONE
    round_dfs = []
    start = 0
    stop = 1
    pending_df = searches_df
    while not round_dfs or (start < n_ranges and not pending_df.isEmpty()):
        range_indices = F.expr(
            f"explode(sequence({start}L, {min(stop, n_ranges) - 1}L))"
        )
        ranges_df = pending_df.withColumn("_range", range_indices).withColumns(
            range_columns
        )
        partition_id = F.pmod(
            F.hash("search_id") + range_index, F.lit(connections)
        ).cast("int")
        attempts_df = crawl(
            ranges_df.repartitionById(connections, partition_id), transport, pagination
        )
        round_dfs.append(materialize(attempts_df, "ranges"))
        finished_df = round_dfs[-1].filter(is_terminal).select(_SEARCH_KEYS)
        pending_df = join_null_safe(pending_df, finished_df, _SEARCH_KEYS, "left_anti")
        start, stop = stop, stop + max(stop, connections)

    page_range_index = F.expr(f"coalesce(page_offset, 0) div {range_size}")
    attempts_df = reduce(DataFrame.union, round_dfs).withColumn(
        "_range", page_range_index
    )
    last_ranges_df = (
        attempts_df.filter(is_terminal)
        .groupBy(_SEARCH_KEYS)
        .agg(F.min("_range").alias("_last"))
    )
    return (
        join_null_safe(attempts_df, broadcast_if_small(last_ranges_df), _SEARCH_KEYS)
        .filter("_range <= _last")
        .withColumn("outcome", F.when(is_terminal, F.col("outcome")))
        .select(RESPONSES_SCHEMA.names)
    )


def with_rate_limit(
    transport: Transport, requests_per_s: float, connections: int
) -> Transport:
    """Wrap a transport so that all ``connections`` combined stay within ``requests_per_s``.

    Each connection gets an equal share of the rate. The first request is also delayed, to avoid a
    burst between consecutive tasks.
    """
    interval, last_request_at = connections / requests_per_s, None

    def fetch_page(
        search: Search, offset: int, earlier_tries: int
    ) -> PageResponse | None:
        nonlocal last_request_at
        time.sleep(
            interval
            if last_request_at is None
            else max(0, last_request_at + interval - time.monotonic())
        )
        last_request_at = time.monotonic()
        return transport(search, offset, earlier_tries)

    return fetch_page
