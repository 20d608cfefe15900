"""Run the streaming jobs to completion on a directory of tables, using fresh state directories."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.snapshots import split_by_arrival_time
from listing_lake.sources.lake import Lake
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table, stream_table
from listing_lake.streaming import ads, layers, responses


def incremental_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines in two batches, run the stream after each, and return the curated layer.

    The stream restarts between batches, and the second includes late-arriving files for the first.
    """
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    for batch_df in split_by_arrival_time(read_table(spark, data_dir, "raw_lines"), 2):
        lake.raw.append(batch_df)
        layers.stream_raw_layer(spark, lake.root, coast)
    return lake.curated.read()


def stream_curated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of the curated features per snapshot and neighborhood."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    listings_df = stream_table(spark, data_dir, "flat_listings")
    return layers.follow_curated_totals(
        listings_df, make_scratch_path(spark, "curated-totals"), coast
    )


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ads per snapshot, keeping the first occurrence in the response log."""
    log_df = stream_table(spark, data_dir, "search_pages")
    return responses.stream_first_seen_ads(
        log_df, make_scratch_path(spark, "first-sightings")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throttling, server errors and malformed bodies in sliding 30-minute windows."""
    log_df = stream_table(spark, data_dir, "search_pages")
    return responses.follow_fetch_health(
        log_df, make_scratch_path(spark, "fetch-health")
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the crawl activity of each search."""
    log_df = stream_table(spark, data_dir, "search_pages")
    return responses.follow_crawl_sessions(
        log_df, make_scratch_path(spark, "crawl-sessions")
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's sale price changes, corrected for late-arriving records."""
    records_df = stream_table(spark, data_dir, "raw_listings")
    return ads.follow_price_changes(
        records_df, make_scratch_path(spark, "price-changes")
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new ads that match each saved search, per snapshot."""
    records_df = stream_table(spark, data_dir, "raw_listings")
    searches_df = read_table(spark, data_dir, "searches")
    return ads.follow_search_alerts(
        records_df, searches_df, make_scratch_path(spark, "search-alerts")
    )
