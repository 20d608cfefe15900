"""Orchestration of the extract, process and curate stages, and single-snapshot reruns."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.reshape import flatten_listings
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.plans.layers.curate import Curation, curate
from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.process import process
from listing_lake.schemas import SNAPSHOT_COLUMN, ExtraField
from listing_lake.sources.lake import Lake, Layer

_log = logging.getLogger(__name__)


def run_snapshots(
    responses: DataFrame,
    lake_root: str,
    coast: Landmarks,
    dates: Iterable[date] | None = None,
    *,
    resume: bool = False,
    extra_fields: Sequence[ExtraField] = (),
    curation: Curation | None = Curation(),
) -> None:
    """Extract, process and curate the given snapshots, by default all those in ``responses``.

    Every stage overwrites whole snapshots, so an interrupted run is safe to restart.
    With ``resume``, a stage skips the snapshots that it completed after their input last changed.
    """
    spark = responses.sparkSession
    lake = Lake(spark, lake_root)
    dates = get_snapshot_dates(responses) if dates is None else list(dates)

    def get_pending_dates(layer: Layer, source: Layer) -> list[date]:
        pending_dates = [
            day for day in dates if not resume or is_stale(layer, source, day)
        ]
        _log.info(
            "%s: building %d of %d snapshots",
            layer.root,
            len(pending_dates),
            len(dates),
        )
        return pending_dates

    if pending_dates := get_pending_dates(lake.raw, lake.responses):
        extract(responses, lake.root, pending_dates)
    if pending_dates := get_pending_dates(lake.processed, lake.raw):
        process(
            spark,
            lake.raw.root,
            lake.processed.root,
            pending_dates,
            lake.quarantine.root,
            extra_fields,
        )
    if pending_dates := get_pending_dates(lake.curated, lake.processed):
        curate(
            spark,
            lake.processed.root,
            lake.curated.root,
            coast,
            pending_dates,
            curation,
        )


def rerun_snapshot(layer: Layer, records: DataFrame, day: date) -> DataFrame:
    """Overwrite one snapshot of a flat layer with that date's records, and read it back."""
    layer.replace(
        flatten_listings(
            records.filter(F.col(SNAPSHOT_COLUMN) == day), [SNAPSHOT_COLUMN]
        ),
        [day],
    )
    return layer.read([day])


def count_rows_per_partition(listings: DataFrame) -> DataFrame:
    """Count rows and distinct listings per snapshot and neighborhood."""
    return listings.groupBy(SNAPSHOT_COLUMN, "neighborhood").agg(
        F.count("*").alias("n_rows"), F.count_distinct("href").alias("n_hrefs")
    )


def is_stale(layer: Layer, source: Layer, day: date) -> bool:
    """Return whether the layer's snapshot is incomplete or predates its source's last change."""
    completed_at = layer.completed_at(day)
    return completed_at is None or completed_at < (source.changed_at(day) or 0)
