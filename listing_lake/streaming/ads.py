"""Streaming jobs over ad records. A late record may add, update or retract earlier results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.functions.columns import explode_with_total
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.matching import expand_wildcards
from listing_lake.operators.sightings import (
    SIGHTINGS_DDL,
    merge_sightings,
    price_sightings,
)
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.lake import Layer
from listing_lake.sources.scratch import cached
from listing_lake.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionedTable
from listing_lake.streaming.runner import reduce_and_merge_batches

_SEARCH_CRITERIA = ("city", "neighborhood", "business")
_FIRST_RECORD_SCHEMA = f"{SNAPSHOT_COLUMN} date, record_id bigint, city string, neighborhood string, businesses array<string>"


def follow_price_changes(
    records_df: DataFrame, root: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Incrementally update and return the table of sale price changes for each ad.

    An ad's changes are stored as one array and replaced together, which retracts any that a late
    or superseding record has invalidated.
    """
    schema = f"""
        listing_id string, {SIGHTINGS_DDL},
        changes array<struct<{SNAPSHOT_COLUMN}: date, previous_date: date, old_price: bigint,
                             new_price: bigint, ratio: double, is_new_low: boolean>>
    """
    spark = records_df.sparkSession
    table = VersionedTable(
        spark, join(root, "table"), schema, ["listing_id"], buckets=buckets
    )
    changes_sql = f"""
        filter(
            transform(priced, (now, i) -> named_struct(
                '{SNAPSHOT_COLUMN}', now.{SNAPSHOT_COLUMN},
                'previous_date', get(priced, i - 1).{SNAPSHOT_COLUMN},
                'old_price', get(priced, i - 1).sale_price,
                'new_price', now.sale_price,
                'ratio', now.sale_price / get(priced, i - 1).sale_price,
                'is_new_low', now.sale_price < array_min(slice(priced.sale_price, 1, i)))),
            step -> step.old_price != step.new_price)
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ads_df = merge_sightings(
            table.read(before=batch_id, keys_of=batch_df), batch_df
        )
        ads_df = ads_df.withColumn(
            "priced", F.expr("filter(sightings, s -> s.sale_price IS NOT NULL)")
        )
        table.upsert(ads_df.withColumn("changes", F.expr(changes_sql)), batch_id)

    # Prune columns here, because projections in a batch handler are not pushed down to the scan.
    listing_sql = "struct(listing.id, listing.pricingInfos) AS listing"
    reduce_and_merge_batches(
        records_df.selectExpr("record_id", SNAPSHOT_COLUMN, listing_sql),
        root,
        price_sightings,
        merge_batch,
    )
    return table.read().select("listing_id", F.inline("changes"))


def follow_search_alerts(
    records_df: DataFrame,
    searches_df: DataFrame,
    root: str,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update and return counts of new matching ads per search and later snapshot.

    An ad is matched on its earliest record. When an older record arrives, both the ad's previous
    and new snapshots are recounted from a copy of the earliest records partitioned by date.
    """
    spark = records_df.sparkSession
    schema = f"listing_id string, first struct<{_FIRST_RECORD_SCHEMA}>"
    first_records_dir = join(root, "first_records")
    first_records = VersionedTable(
        spark, first_records_dir, schema, ["listing_id"], buckets=buckets
    )
    new_ads_schema = f"{_FIRST_RECORD_SCHEMA}, listing_id string"
    new_ads = Layer(spark, join(root, "new_ads"), StructType.fromDDL(new_ads_schema))
    alerts_schema = f"search_id bigint, {SNAPSHOT_COLUMN} date, n_new bigint, first_listing_id string"
    alerts = Layer(spark, join(root, "table"), StructType.fromDDL(alerts_schema))

    def get_earliest_records(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("listing_id").agg(F.min("first").alias("first"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = first_records.read(
            before=batch_id, keys_of=batch_df
        ).withColumnRenamed("first", "known")
        updates_df = batch_df.join(existing_df, "listing_id", "left").filter(
            "known IS NULL OR first < known"
        )
        with cached(updates_df) as changed_df:
            affected_date = F.explode(
                F.array_compact(
                    F.array(f"first.{SNAPSHOT_COLUMN}", f"known.{SNAPSHOT_COLUMN}")
                )
            )
            dates = get_snapshot_dates(
                changed_df.select(affected_date.alias(SNAPSHOT_COLUMN))
            )
            first_records.upsert(changed_df, batch_id)
            unchanged_df = new_ads.read(dates).join(
                changed_df, "listing_id", "left_anti"
            )
            new_ads.replace(
                unchanged_df.unionByName(changed_df.select("first.*", "listing_id")),
                dates,
            )
        alerts.replace(_count_search_matches(new_ads.read(dates), searches_df), dates)

    sightings_df = records_df.filter("listing.id IS NOT NULL").selectExpr(
        "listing.id AS listing_id",
        f"""struct({SNAPSHOT_COLUMN}, record_id, listing.address.city, listing.address.neighborhood,
                   listing.pricingInfos.businessType AS businesses) AS first""",
    )
    reduce_and_merge_batches(sightings_df, root, get_earliest_records, merge_batch)
    return alerts.read()


def _count_search_matches(new_ads_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Pre-aggregate ad counts for every matching criteria combination, then join to the searches."""
    aggregations = [
        F.sum("n_new").alias("n_new"),
        F.min("first_listing_id").alias("first_listing_id"),
    ]
    ad_counts_df = (
        new_ads_df.selectExpr("*", "1L AS n_new", "listing_id AS first_listing_id")
        .groupBy(SNAPSHOT_COLUMN, "city", "neighborhood", "businesses")
        .agg(*aggregations)
        .withColumn("business", explode_with_total("businesses"))
    )
    criteria_counts_df = (
        expand_wildcards(ad_counts_df, "city", "neighborhood")
        .groupBy(SNAPSHOT_COLUMN, *_SEARCH_CRITERIA)
        .agg(*aggregations)
        .groupBy(*_SEARCH_CRITERIA)
        .agg(
            F.collect_list(
                F.struct(SNAPSHOT_COLUMN, "n_new", "first_listing_id")
            ).alias("counts")
        )
    )
    criteria = [f"nullif({name}, '') AS {name}" for name in _SEARCH_CRITERIA]
    saved_searches_df = searches_df.selectExpr(
        "search_id", f"{SNAPSHOT_COLUMN} AS since", *criteria
    )
    return (
        join_null_safe(saved_searches_df, criteria_counts_df, _SEARCH_CRITERIA)
        .select("search_id", "since", F.inline("counts"))
        .filter(f"{SNAPSHOT_COLUMN} > since")
    )
