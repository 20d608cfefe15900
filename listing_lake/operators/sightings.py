"""Sale price history across snapshots, stored as one small array per ad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.records import sale_price
from listing_lake.operators.grouping import get_latest_per_key
from listing_lake.operators.snapshots import get_latest_ads_per_snapshot
from listing_lake.schemas import SNAPSHOT_COLUMN

SIGHTINGS_DDL = f"sightings array<struct<{SNAPSHOT_COLUMN}: date, record_id: bigint, sale_price: bigint>>"


def price_sightings(records: DataFrame) -> DataFrame:
    """Return the ``sale_price`` of the latest record for each ad and snapshot."""
    return get_latest_ads_per_snapshot(records, sale_price().alias("sale_price"))


def merge_sightings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge existing and incoming ``sightings`` into one date-ordered array per ad.

    Only the entry with the highest record id is kept per snapshot, so the array stays small and
    the merge is idempotent and independent of arrival order.
    """
    combined = existing.select("listing_id", F.inline("sightings")).unionByName(
        incoming
    )
    sighting = F.struct(SNAPSHOT_COLUMN, "record_id", "sale_price")
    return (
        get_latest_per_key(combined, ["listing_id", SNAPSHOT_COLUMN], ["record_id"])
        .groupBy("listing_id")
        .agg(F.sort_array(F.collect_list(sighting)).alias("sightings"))
    )
