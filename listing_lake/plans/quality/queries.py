"""Entry points that run the data quality checks on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.plans.quality import (
    crawls,
    profiles,
    raw_lines,
    records,
    repairs,
    storage,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_table, read_text_table

SCHEDULE = storage.monthly_schedule(date(2023, 1, 1), date(2023, 12, 1))


def corrupt_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that produce no processed row, recording the reason for each."""
    lines = read_table(spark, data_dir, "raw_lines")
    return raw_lines.quarantine_lines(lines, make_scratch_path(spark, "quarantine"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw file's line count with its rejected, dropped and kept lines."""
    return raw_lines.reconcile_layers(read_text_table(spark, data_dir, "raw_lines"))


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON paths and types in each raw snapshot, flagging new and mixed-type paths."""
    return raw_lines.detect_schema_drift(read_text_table(spark, data_dir, "raw_lines"))


def mistyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that the transformation coerces or sets to null, per snapshot and path."""
    return raw_lines.mistyped_values(read_text_table(spark, data_dir, "raw_lines"))


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into clean and quarantined, and return one row per record and violated rule."""
    parsed = read_table(spark, data_dir, "raw_listings")
    _, quarantined = records.validate(parsed, make_scratch_path(spark, "validated"))
    return quarantined.select(
        "record_id", F.explode("rules").alias("rule"), SNAPSHOT_COLUMN
    )


def first_pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose first pricing entry, used as the processed price, is not a sale."""
    return records.audit_first_pricing(read_table(spark, data_dir, "raw_listings"))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column completeness for each processed snapshot."""
    return profiles.compute_snapshot_completeness(
        read_table(spark, data_dir, "flat_listings")
    )


def neighborhood_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a neighborhood to the most common one."""
    return profiles.map_neighborhood_spellings(
        read_table(spark, data_dir, "flat_listings")
    )


def geocode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates more than 10 km from their city's centre."""
    return profiles.find_geocode_outliers(read_table(spark, data_dir, "flat_listings"))


def placeholder_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder coordinates, defined as points shared by five or more addresses."""
    return profiles.placeholder_coordinates(
        read_table(spark, data_dir, "flat_listings")
    )


def repaired_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed rows with canonical neighborhood names and cleaned coordinates."""
    return repairs.repair_places(read_table(spark, data_dir, "flat_listings"))


def search_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-matching results per search and criterion."""
    return crawls.search_result_audit(
        read_table(spark, data_dir, "searches"),
        read_table(spark, data_dir, "search_pages"),
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing results, duplicates and unusable responses for each search."""
    return crawls.crawl_coverage(
        read_table(spark, data_dir, "searches"),
        read_table(spark, data_dir, "search_pages"),
    )


def snapshot_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which markets and months of 2023 are ready to be curated."""
    return storage.check_snapshot_readiness(
        read_table(spark, data_dir, "lake_objects"), SCHEDULE
    )


def resume_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pipeline stage to resume from for each market and month of 2023."""
    return storage.find_resume_points(
        read_table(spark, data_dir, "lake_objects"), SCHEDULE
    )


def curated_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag curated partitions that have too many small files and need compaction."""
    return storage.audit_curated_files(read_table(spark, data_dir, "lake_objects"))
