"""State tables that are updated incrementally, one batch at a time.

Merges use only max, min and set union, so they are idempotent and the result does not depend on
batch boundaries or batch order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.records import sale_price
from listing_lake.operators.sightings import (
    SIGHTINGS_DDL,
    merge_sightings,
    price_sightings,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.scratch import checkpoint
from listing_lake.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionedTable


class CurrentListings:
    """The latest state of every ad ever seen, and whether it is in the latest snapshot."""

    _STATE = ("record_id", "href", "neighborhood", "sale_price")

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = """
            listing_id string, record_id bigint, href string, neighborhood string,
            sale_price bigint, last_date date, dates array<date>
        """
        self._table = VersionedTable(
            spark, root, schema, ["listing_id"], buckets=buckets
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert only the ads in the batch.

        Every record also updates a sentinel row with a null id, which tracks the latest snapshot
        date. Advancing that date makes absent ads inactive without updating their rows.
        """
        updates = records.select(
            F.expr("explode(array_distinct(array(listing.id, NULL))) AS listing_id"),
            "record_id",
            "link.href",
            "listing.address.neighborhood",
            sale_price().alias("sale_price"),
            F.col(SNAPSHOT_COLUMN).alias("last_date"),
            F.array(SNAPSHOT_COLUMN).alias("dates"),
        )
        self._table.merge(checkpoint(self._per_ad(updates)), self._per_ad)

    def read(self) -> DataFrame:
        sentinel_key = self._table.spark.sql(
            "SELECT CAST(NULL AS string) AS listing_id"
        )
        latest_date = (
            self._table.read(keys_of=sentinel_key).agg(F.max("last_date")).scalar()
        )
        return (
            self._table.read()
            .filter("listing_id IS NOT NULL")
            .selectExpr(
                "listing_id",
                *self._STATE,
                "array_min(dates) AS first_date",
                "last_date",
                "size(dates) AS n_snapshots",
            )
            .withColumn("active", F.col("last_date") == latest_date)
        )

    def _per_ad(self, states: DataFrame) -> DataFrame:
        return (
            states.withColumn("day", F.explode("dates"))
            .groupBy("listing_id")
            .agg(
                F.max(F.struct("last_date", *self._STATE)).alias("state"),
                F.sort_array(F.collect_set("day")).alias("dates"),
            )
            .select("listing_id", "state.*", "dates")
        )


class PriceHistory:
    """SCD Type 2 sale price history per ad. A late-arriving snapshot may split or merge periods."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = f"""
            listing_id string, {SIGHTINGS_DDL},
            periods array<struct<version: int, sale_price: bigint, valid_from: date, valid_to: date,
                                 last_seen: date, n_snapshots: int>>
        """
        self._table = VersionedTable(
            spark, root, schema, ["listing_id"], buckets=buckets
        )

    def merge(self, records: DataFrame) -> None:
        """Recompute price periods for only the ads in the batch."""
        starts_expr = """
            filter(sequence(0, size(sightings) - 1),
                   i -> i = 0 OR NOT sightings[i].sale_price <=> get(sightings, i - 1).sale_price)
        """
        end_expr = "coalesce(get(starts, n + 1), size(sightings))"
        periods_expr = f"""
            transform(starts, (start, n) -> named_struct(
                'version', n + 1,
                'sale_price', sightings[start].sale_price,
                'valid_from', sightings[start].{SNAPSHOT_COLUMN},
                'valid_to', get(sightings, {end_expr}).{SNAPSHOT_COLUMN},
                'last_seen', sightings[{end_expr} - 1].{SNAPSHOT_COLUMN},
                'n_snapshots', {end_expr} - start))
        """
        updates = checkpoint(price_sightings(records))
        ads = merge_sightings(self._table.read(keys_of=updates), updates)
        self._table.upsert(
            ads.withColumn("starts", F.expr(starts_expr)).withColumn(
                "periods", F.expr(periods_expr)
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().select("listing_id", F.inline("periods"))


class AdvertiserDirectory:
    """One row per advertiser, built from the account details embedded in every record.

    Distinct counts are not additive, and one advertiser may own a large share of all ads. Each of
    its ads, cities, names and licenses is therefore stored as a row in a separate facts table, with
    first-seen and last-seen dates. Accounts in a batch are re-aggregated from it and upserted.
    Each account stores its ad count as of its own last-seen date. Those ads count as active only
    while that date is the latest snapshot date.
    """

    _FACT = ("account_id", "kind", "value")

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        facts_schema = """
            account_id string, kind string, value string, first_date date,
            last struct<day: date, record_id: bigint>
        """
        directory_schema = """
            account_id string, name string, license_number string, n_names bigint, first_date date,
            last_date date, n_ads bigint, n_latest bigint, n_cities bigint
        """
        make_table = partial(
            VersionedTable, spark, bucket_by=["account_id"], buckets=buckets
        )
        self._facts = make_table(join(root, "facts"), facts_schema, self._FACT)
        self._directory = make_table(
            join(root, "directory"), directory_schema, ["account_id"]
        )

    def merge(self, records: DataFrame) -> None:
        """Merge a batch. Nulls are stored as separate facts and never overwrite known values."""
        unpivot_expr = """
            stack(4, 'ad', listing.id,
                     'city', listing.address.city,
                     'name', nullif(account.name, ''),
                     'license', nullif(account.licenseNumber, ''))
            AS (kind, value)
        """
        observations = records.selectExpr(
            "account.id AS account_id",
            unpivot_expr,
            f"{SNAPSHOT_COLUMN} AS first_date",
            f"named_struct('day', {SNAPSHOT_COLUMN}, 'record_id', record_id) AS last",
        )
        updates = checkpoint(self._spans(observations))
        self._facts.merge(updates, self._spans)
        affected_account_facts = self._facts.read(keys_of=updates.select("account_id"))
        self._directory.upsert(self._summarize(affected_account_facts))

    def read(self) -> DataFrame:
        """Return one row per advertiser, with its active ad count.

        Records without an account can still advance the latest snapshot date, so they are tracked
        in a sentinel row that is excluded from the result.
        """
        accounts = self._directory.read()
        is_current = F.col("last_date") == accounts.agg(F.max("last_date")).scalar()
        return (
            accounts.filter("account_id IS NOT NULL")
            .withColumn("n_latest", F.when(is_current, F.col("n_latest")).otherwise(0))
            .withColumnRenamed("n_latest", "n_active")
        )

    def _spans(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self._FACT).agg(
            F.min("first_date").alias("first_date"), F.max("last").alias("last")
        )

    @staticmethod
    def _summarize(facts: DataFrame) -> DataFrame:
        def has_value(kind: str) -> str:
            return f"kind = '{kind}' AND value IS NOT NULL"

        def latest_value_expr(kind: str) -> str:
            return f"max(IF({has_value(kind)}, struct(last, value), NULL))"

        daily_stats = facts.groupBy("account_id", F.expr("last.day AS day")).agg(
            F.expr(f"{latest_value_expr('name')} AS name"),
            F.expr(f"{latest_value_expr('license')} AS license"),
            F.expr("min(first_date) AS first_date"),
            *(
                F.expr(f"count_if({has_value(kind)}) AS n_{kind}")
                for kind in ("name", "ad", "city")
            ),
        )
        return daily_stats.groupBy("account_id").agg(
            F.expr("max(name).value AS name"),
            F.expr("max(license).value AS license_number"),
            F.expr("sum(n_name) AS n_names"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr("sum(n_ad) AS n_ads"),
            F.expr("max_by(n_ad, day) AS n_latest"),
            F.expr("sum(n_city) AS n_cities"),
        )
