"""Incremental updates to the lake's layers and their aggregate totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import empty_to_null
from listing_lake.functions.geo import is_valid_point
from listing_lake.operators.flags import with_curated_flags
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.plans.layers.curate import Curation, curate
from listing_lake.plans.layers.process import process
from listing_lake.schemas import SNAPSHOT_COLUMN, ExtraField
from listing_lake.sources.files import join
from listing_lake.sources.lake import Lake
from listing_lake.sources.stored_table import VersionedTable
from listing_lake.streaming.runner import run_available_now, reduce_and_merge_batches

_TOTAL_COLUMNS = ("n_rows", "n_elevator", "n_ocean_view", "n_located", "n_beachfront")


def stream_raw_layer(
    spark: SparkSession,
    lake_root: str,
    coast: Landmarks,
    extra_fields: Sequence[ExtraField] = (),
    curation: Curation | None = None,
) -> None:
    """Load raw files that arrived since the last call into the processed and curated layers.

    The stream only identifies which snapshots have new files. Each snapshot tracks its source
    files, so a late file requires processing only its own lines. A batch that is replayed after a
    failure, or was already loaded by a batch run, creates no duplicates. A snapshot whose raw files
    were replaced is rebuilt. If ``curation`` is omitted, existing snapshots keep their settings and
    a new snapshot inherits those of the previous one.
    """
    lake = Lake(spark, lake_root)
    raw_dir = lake.raw.root
    processed_dir = lake.processed.root
    quarantine_dir = lake.quarantine.root

    def process_batch(files_df: DataFrame, _: int) -> None:
        dates = get_snapshot_dates(files_df)
        process(
            spark,
            raw_dir,
            processed_dir,
            dates,
            quarantine_dir,
            extra_fields,
            incremental=True,
        )
        curate(
            spark,
            processed_dir,
            lake.curated.root,
            coast,
            dates,
            curation,
            incremental=True,
        )

    run_available_now(
        lake.raw.stream_files(), join(lake.root, "raw_follower"), process_batch
    )


def follow_curated_totals(
    listings: DataFrame, root: str, coast: Landmarks, beachfront_m: float = 250
) -> DataFrame:
    """Incrementally update and return curated feature totals per snapshot and neighborhood."""
    keys = [SNAPSHOT_COLUMN, "neighborhood"]
    schema = f"{SNAPSHOT_COLUMN} date, neighborhood string, " + ", ".join(
        f"{name} bigint" for name in _TOTAL_COLUMNS
    )
    table = VersionedTable(listings.sparkSession, join(root, "table"), schema, keys)

    def count_features(batch_df: DataFrame) -> DataFrame:
        is_located = is_valid_point()
        is_beachfront = is_located & (F.round("distance_m", 2) <= beachfront_m)
        return (
            coast.with_nearest(batch_df)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("elevator").alias("n_elevator"),
                F.sum("oceanView").alias("n_ocean_view"),
                F.count_if(is_located).alias("n_located"),
                F.count_if(is_beachfront).alias("n_beachfront"),
            )
        )

    def sum_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )

    features_df = with_curated_flags(listings).withColumn(
        "neighborhood", empty_to_null("neighborhood")
    )
    reduce_and_merge_batches(
        features_df.select(*keys, "elevator", "oceanView", "lat", "lon"),
        root,
        count_features,
        lambda totals_df, batch_id: table.merge(totals_df, sum_totals, batch_id),
    )
    return table.read()
