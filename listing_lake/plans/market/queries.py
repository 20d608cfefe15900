"""Entry points that run the market queries against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.market import features, prices, sketches, trends
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table


def neighborhood_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of price per square meter by neighborhood and snapshot."""
    return prices.compute_price_stats(read_table(spark, data_dir, "flat_listings"))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply and prices per snapshot, overall and by state, city and neighborhood."""
    return prices.compute_market_rollup(read_table(spark, data_dir, "flat_listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose price per square meter is an outlier for their neighborhood."""
    return prices.find_price_outliers(read_table(spark, data_dir, "flat_listings"))


def top_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's five current ads with the lowest plausible price per square meter."""
    return prices.find_top_bargains(read_table(spark, data_dir, "raw_listings"))


def ownership_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly cost of condo fees and property tax by neighborhood and snapshot."""
    return prices.compute_ownership_cost(read_table(spark, data_dir, "flat_listings"))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross rental yield per neighborhood."""
    return prices.compute_rental_yield(read_table(spark, data_dir, "raw_listings"))


def advertiser_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advertiser concentration metrics per neighborhood."""
    return prices.compute_advertiser_concentration(
        read_table(spark, data_dir, "raw_listings")
    )


def ocean_view_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ocean view price premium among comparable listings."""
    return features.compute_ocean_view_premium(
        read_table(spark, data_dir, "flat_listings")
    )


def amenity_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity's price premium among comparable listings."""
    return features.compute_amenity_premiums(
        read_table(spark, data_dir, "flat_listings")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank correlation of price with area, room counts and charges per city."""
    return features.feature_correlations(read_table(spark, data_dir, "flat_listings"))


def amenity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence metrics for amenity pairs."""
    return features.compute_amenity_associations(
        read_table(spark, data_dir, "raw_listings")
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city regression of log price on area, bedrooms and the curated features."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    return features.fit_hedonic_model(
        read_table(spark, data_dir, "flat_listings"), coast
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled monthly price per square meter for each neighborhood."""
    return trends.compute_monthly_trend(read_table(spark, data_dir, "flat_listings"))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-city price index from ads matched across consecutive snapshots."""
    return trends.compute_matched_price_index(
        read_table(spark, data_dir, "flat_listings")
    )


def indexed_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's last known price, indexed to its neighborhood's latest price level."""
    return trends.revalue_by_index(read_table(spark, data_dir, "flat_listings"))


def building_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's price level, controlling for the market trend."""
    return trends.estimate_building_rates(read_table(spark, data_dir, "flat_listings"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct ad counts by city from persisted sketches."""
    ad_sketches = sketches.DistinctAdSketches(
        spark, make_scratch_path(spark, "distinct-ads")
    )
    ad_sketches.add(read_table(spark, data_dir, "flat_listings"))
    return ad_sketches.estimates()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of price per square meter by city and bedroom count."""
    return sketches.estimate_rate_percentiles(
        read_table(spark, data_dir, "flat_listings")
    )


def approx_top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's heavy-hitter advertisers by estimated record count."""
    return sketches.find_heavy_hitter_advertisers(
        read_table(spark, data_dir, "raw_listings")
    )
