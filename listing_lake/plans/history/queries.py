"""Run the history jobs on a directory of tables. State tables use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.snapshots import split_by_arrival_time
from listing_lake.plans.history import duplicates, lifecycle, stored
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per ad and snapshot, reporting conflicts between duplicates."""
    return lifecycle.deduplicate_snapshots(read_table(spark, data_dir, "raw_listings"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between consecutive snapshots."""
    return lifecycle.snapshot_diff(read_table(spark, data_dir, "flat_listings"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's continuous periods on the market."""
    return lifecycle.compute_time_on_market(
        read_table(spark, data_dir, "flat_listings")
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new ads stay listed in each city."""
    return lifecycle.listing_survival(read_table(spark, data_dir, "flat_listings"))


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ad's current state by merging the records in three batches, in arrival order."""
    table = stored.CurrentListings(spark, make_scratch_path(spark, "current-listings"))
    for batch in split_by_arrival_time(read_table(spark, data_dir, "raw_listings"), 3):
        table.merge(batch)
    return table.read()


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ad's price history by merging the records in two batches, in arrival order."""
    table = stored.PriceHistory(spark, make_scratch_path(spark, "price-history"))
    for batch in split_by_arrival_time(read_table(spark, data_dir, "raw_listings"), 2):
        table.merge(batch)
    return table.read()


def advertiser_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per advertiser by merging the records in two batches, in arrival order."""
    table = stored.AdvertiserDirectory(spark, make_scratch_path(spark, "advertisers"))
    for batch in split_by_arrival_time(read_table(spark, data_dir, "raw_listings"), 2):
        table.merge(batch)
    return table.read()


def same_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ads that offer the same apartment."""
    return duplicates.cluster_duplicate_ads(read_table(spark, data_dir, "raw_listings"))


def advertiser_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that share phone numbers."""
    return duplicates.find_advertiser_networks(
        read_table(spark, data_dir, "raw_listings")
    )
