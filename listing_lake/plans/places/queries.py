"""Entry points that run the geospatial queries against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.places import landmarks, price_maps, proximity
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table


def landmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the coordinate arrays into a persisted points table and record rejected entries."""
    landmark_lists = read_table(spark, data_dir, "landmark_lists")
    return landmarks.publish_landmarks(
        landmark_lists, make_scratch_path(spark, "landmarks")
    )


def landmark_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length, longest gap and outlier points of each landmark's path."""
    return landmarks.audit_paths(read_table(spark, data_dir, "landmark_lists"))


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest landmark of each kind for every listing location."""
    points = landmarks.extract_landmark_points(
        read_table(spark, data_dir, "landmark_lists")
    )
    return proximity.nearest_landmark(
        read_table(spark, data_dir, "flat_listings"), points
    )


def landmarks_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landmarks within 300 meters of each listing location."""
    points = landmarks.extract_landmark_points(
        read_table(spark, data_dir, "landmark_lists")
    )
    return proximity.landmarks_nearby(
        read_table(spark, data_dir, "flat_listings"), points
    )


def shoreline_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's distance to the interpolated shoreline, accurate to 2 meters."""
    return proximity.shoreline_distance(
        read_table(spark, data_dir, "flat_listings"),
        read_table(spark, data_dir, "beach_points"),
    )


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and smoothed median price per square meter for each grid cell."""
    return price_maps.build_price_grid(read_table(spark, data_dir, "flat_listings"))


def beach_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per square meter by beach distance band."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    return price_maps.compute_beach_distance_bands(
        read_table(spark, data_dir, "flat_listings"), coast
    )


def premium_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous zones priced above their city's median."""
    return price_maps.find_premium_zones(read_table(spark, data_dir, "flat_listings"))
