"""Entry points that run the search jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.plans.search import counts, radius
from listing_lake.sources.tables import read_table, read_text_table


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching ads, advertisers and result pages for each stored search in its snapshot."""
    return counts.count_matches(
        read_table(spark, data_dir, "searches"),
        read_table(spark, data_dir, "raw_listings"),
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads matching each free-text search, ignoring case, accents and word order."""
    return counts.count_text_matches(
        read_table(spark, data_dir, "searches"),
        read_text_table(spark, data_dir, "raw_listings"),
    )


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest ads for each radius search."""
    return radius.radius_search(
        read_table(spark, data_dir, "searches"),
        read_table(spark, data_dir, "raw_listings"),
    )


def amenity_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads offering each amenity, per city and snapshot."""
    return counts.compute_amenity_facets(read_table(spark, data_dir, "raw_listings"))
