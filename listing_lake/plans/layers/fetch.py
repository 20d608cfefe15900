"""Fetch job: query the search service and store every response in the lake."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.lake import Lake
from listing_lake.sources.scratch import materialize, make_scratch_path
from listing_lake.sources.service import (
    PaginationConfig,
    Transport,
    crawl,
    summarize_crawl_progress,
)
from listing_lake.sources.service_ranges import crawl_in_ranges, with_rate_limit

# Record fields requested from the search service.
_LISTING_FIELDS = """
    id externalId advertiserId title description address pricingInfos usableAreas totalAreas
    bedrooms bathrooms suites parkingSpaces amenities listingType unitTypes unitSubTypes usageTypes
    propertyType constructionStatus displayAddressType publicationType portal status
    nonActivationReason showPrice advertiserContact whatsappNumber videoTourLink stamps
""".split()
_ACCOUNT_FIELDS = "id name logoUrl licenseNumber showAddress legacyId phones".split()
REQUESTED_FIELDS = (
    "link",
    *(f"listing.{name}" for name in _LISTING_FIELDS),
    *(f"account.{name}" for name in _ACCOUNT_FIELDS),
    "accountLink",
    "medias",
)


def fetch(
    searches: DataFrame,
    lake_root: str,
    transport: Transport,
    dates: Iterable[date] | None = None,
    *,
    paging: PaginationConfig = PaginationConfig(),
    connections: int = 4,
    again: bool = False,
    searches_per_task: int = 250,
    range_size: int | None = None,
    requests_per_s: float | None = None,
) -> DataFrame:
    """Run the searches for the given snapshots (default: all) and return the stored responses.

    The service is slow and its results change, so responses are persisted once for all downstream
    stages. Every search gets an ``outcome``. A rerun crawls only the searches that are new, got no
    response or ended in a transient failure, and appends their attempts to the earlier ones.

    At most ``connections`` requests run concurrently. Responses are written in batches, so a failed
    task repeats about ``searches_per_task`` searches, and an interrupted run keeps its completed
    batches. With ``again``, all searches are refetched, and the old responses are replaced only
    after all new ones have been written.

    With ``range_size``, a large search is split across connections in ranges of that many records.
    ``requests_per_s`` is the combined rate limit for all connections.
    """
    if requests_per_s:
        transport = with_rate_limit(transport, requests_per_s, connections)
    spark = searches.sparkSession
    layer = Lake(spark, lake_root).responses
    dates = get_snapshot_dates(searches) if dates is None else list(dates)
    requested = searches.filter(F.col(SNAPSHOT_COLUMN).isin(dates))
    target = (
        Lake(spark, make_scratch_path(spark, "refetch")).responses if again else layer
    )
    target.finish_deliveries()
    progress = requested.join(
        summarize_crawl_progress(target.read(dates)),
        ["search_id", SNAPSHOT_COLUMN],
        "left",
    )
    pending = materialize(progress.filter("settled IS NOT TRUE"), "searches")
    affected_dates = set(get_snapshot_dates(pending))
    n_batches = -(-pending.count() // (connections * searches_per_task))
    for batch_id in range(n_batches):
        batch = pending.filter(
            F.pmod(F.xxhash64("search_id"), F.lit(n_batches)) == batch_id
        )
        if range_size is None:
            attempts = crawl(
                batch.repartition(connections, "search_id"), transport, paging
            )
        else:
            attempts = crawl_in_ranges(
                batch, transport, paging, range_size, connections
            )
        target.append(attempts, f"fetch-{uuid.uuid4().hex}")
    if again:
        layer.replace(target.read(), dates)
    else:
        layer.mark_finished(
            day for day in dates if day in affected_dates or not layer.is_finished(day)
        )
    return layer.read(dates)
