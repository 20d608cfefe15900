"""Streaming aggregations over the response log. Redelivered responses are deduplicated.

Response bodies are parsed and dropped before any shuffle or stateful operation.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.pages import parse_responses, explode_pages
from listing_lake.schemas import COUNT_ONLY_SCHEMA, IDS_ONLY_SCHEMA, SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.scratch import checkpoint
from listing_lake.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionedTable
from listing_lake.streaming.runner import (
    upsert_streaming_aggregate,
    reduce_and_merge_batches,
)

_RESPONSE_KEYS = ["search_id", "response_id"]

_HEALTH_AGGREGATIONS = {
    "n_responses": "count(1)",
    "n_usable": "count(n_listings)",
    "n_broken": "count_if(status = 200 AND n_listings IS NULL)",
    "n_throttled": "count_if(status = 429)",
    "n_server": "count_if(status BETWEEN 500 AND 599)",
    "n_timeout": "count_if(status IS NULL)",
    "n_other": "count_if(status NOT IN (200, 429) AND status NOT BETWEEN 500 AND 599)",
    "n_records": "coalesce(sum(n_listings), 0)",
}

# Maps each session metric to the aggregate function used when sessions are merged.
_SESSION_AGGREGATIONS = {
    "started_at": "min",
    "ended_at": "max",
    "n_responses": "sum",
    "n_errors": "sum",
    "min_offset": "min",
    "max_offset": "max",
}


def stream_first_seen_ads(
    responses: DataFrame, root: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Maintain each ad's first sighting, sighting count and distinct search count per snapshot.

    Spark's state store holds only response IDs. A separate table tracks which searches returned
    each ad. In both tables, a micro-batch reads only the snapshots and ``buckets`` it touches.
    """
    spark = responses.sparkSession
    ad_keys = [SNAPSHOT_COLUMN, "listing_id"]
    ad_key_schema = f"{SNAPSHOT_COLUMN} date, listing_id string"
    first_seen_type = "struct<fetched_at: timestamp, response_id: bigint, position: int, href: string>"
    schema = f"{ad_key_schema}, first {first_seen_type}, n_sightings bigint, n_searches bigint"
    partitioned_table = partial(
        VersionedTable, spark, buckets=buckets, partition_by=[SNAPSHOT_COLUMN]
    )
    table = partitioned_table(join(root, "table"), schema, ad_keys)
    ad_search_keys = [*ad_keys, "search_id"]
    ad_search_table = partitioned_table(
        join(root, "finders"), f"{ad_key_schema}, search_id bigint", ad_search_keys
    )
    aggregations = [
        F.min("first").alias("first"),
        F.sum("n_sightings").alias("n_sightings"),
    ]

    def aggregate_by_ad_and_search(batch_df: DataFrame) -> DataFrame:
        return (
            explode_pages(batch_df)
            .filter("element.listing.id IS NOT NULL")
            .selectExpr(
                SNAPSHOT_COLUMN,
                "element.listing.id AS listing_id",
                "search_id",
                "struct(fetched_at, response_id, position, element.link.href) AS first",
                "1L AS n_sightings",
            )
            .groupBy(*ad_search_keys)
            .agg(*aggregations)
        )

    def aggregate_by_ad(df: DataFrame) -> DataFrame:
        return df.groupBy(*ad_keys).agg(
            *aggregations, F.sum("n_searches").alias("n_searches")
        )

    def merge_batch(sightings_df: DataFrame, batch_id: int) -> None:
        existing_df = ad_search_table.read(
            before=batch_id, keys_of=sightings_df
        ).withColumn("n_searches", F.lit(0))
        increments_df = checkpoint(
            sightings_df.join(existing_df, ad_search_keys, "left").fillna(
                1, ["n_searches"]
            )
        )
        ad_search_table.upsert(increments_df.filter("n_searches = 1"), batch_id)
        table.merge(aggregate_by_ad(increments_df), aggregate_by_ad, batch_id)

    pages_df = parse_responses(responses, IDS_ONLY_SCHEMA).filter(
        "listings IS NOT NULL"
    )
    pages_df = pages_df.select(
        *_RESPONSE_KEYS, SNAPSHOT_COLUMN, "fetched_at", "listings"
    ).dropDuplicates(_RESPONSE_KEYS)
    reduce_and_merge_batches(pages_df, root, aggregate_by_ad_and_search, merge_batch)
    first_seen_columns = (
        f"first.{name}" for name in ("response_id", "fetched_at", "position", "href")
    )
    return table.read().select(
        *ad_keys, *first_seen_columns, "n_sightings", "n_searches"
    )


def follow_fetch_health(
    responses: DataFrame,
    root: str,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Maintain sliding-window counts of usable, malformed, throttled and failed responses."""
    schema = "window_start timestamp, " + ", ".join(
        f"{name} bigint" for name in _HEALTH_AGGREGATIONS
    )
    table = VersionedTable(
        responses.sparkSession, join(root, "table"), schema, ["window_start"]
    )
    windowed_df = (
        parse_responses(responses, COUNT_ONLY_SCHEMA)
        .select(
            *_RESPONSE_KEYS,
            "fetched_at",
            "status",
            F.array_size("listings").alias("n_listings"),
        )
        .dropDuplicates(_RESPONSE_KEYS)
        .groupBy(F.window("fetched_at", window_duration, slide_duration))
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _HEALTH_AGGREGATIONS.items()
            )
        )
    )
    upsert_streaming_aggregate(
        windowed_df.withColumn("window_start", F.col("window.start")), root, table
    )
    return table.read()


def follow_crawl_sessions(
    responses: DataFrame,
    root: str,
    gap_seconds: int = 300,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Sessionize each search's responses. Only a gap longer than ``gap_seconds`` ends a session.

    Responses in the same tumbling window of ``gap_seconds`` always share a session, so they are
    pre-aggregated to one row per search and window, regardless of volume. These rows are then
    merged with the search's stored sessions, so a late response can extend a session or bridge two.
    """
    schema = """
        search_id bigint,
        sessions array<struct<started_at: timestamp, ended_at: timestamp, n_responses: bigint,
                              n_errors: bigint, min_offset: bigint, max_offset: bigint>>
    """
    spark = responses.sparkSession
    table = VersionedTable(
        spark, join(root, "table"), schema, ["search_id"], buckets=buckets
    )

    def upsert_sessions(new_spans_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(before=batch_id, keys_of=new_spans_df)
        ordered_window = "PARTITION BY search_id ORDER BY started_at, ended_at"
        preceding_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        expires_at = (
            f"max(ended_at) OVER ({preceding_window}) + INTERVAL '{gap_seconds}' SECOND"
        )
        spans_df = (
            existing_df.select("search_id", F.inline("sessions"))
            .unionByName(new_spans_df)
            .selectExpr("*", f"started_at > {expires_at} AS starts")
            .selectExpr("*", f"count_if(starts) OVER ({ordered_window}) AS session")
        )
        sessions = F.collect_list(F.struct(*_SESSION_AGGREGATIONS)).alias("sessions")
        table.upsert(
            _merge_spans(spans_df, "session").groupBy("search_id").agg(sessions),
            batch_id,
        )

    response_spans_df = responses.selectExpr(
        *_RESPONSE_KEYS,
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS n_responses",
        "IF(status = 200, 0L, 1L) AS n_errors",
        "page_offset AS min_offset",
        "page_offset AS max_offset",
    ).dropDuplicates(_RESPONSE_KEYS)
    window_id_expr = f"floor(unix_seconds(started_at) / {gap_seconds})"
    reduce_and_merge_batches(
        response_spans_df,
        root,
        lambda df: _merge_spans(df, window_id_expr),
        upsert_sessions,
    )
    return table.read().select("search_id", F.inline("sessions"))


def _merge_spans(spans_df: DataFrame, group_expr: str) -> DataFrame:
    return (
        spans_df.groupBy("search_id", F.expr(f"{group_expr} AS part"))
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _SESSION_AGGREGATIONS.items()
            )
        )
        .drop("part")
    )
