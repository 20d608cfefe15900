"""Track when ads are added, updated and removed across snapshots.

Rows are first reduced to one per ad and snapshot, so each ad's window partition is bounded by the
number of snapshot dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.records import sale_price
from listing_lake.operators.snapshots import (
    date_array,
    get_min_prices,
    get_snapshot_dates,
    snapshot_number,
)
from listing_lake.schemas import SNAPSHOT_COLUMN

_AD_WINDOW = "PARTITION BY href ORDER BY snapshot"


def deduplicate_snapshots(records: DataFrame) -> DataFrame:
    """Return the latest record per ad and snapshot, with counts of copies and distinct prices.

    Records with a null listing id are never treated as duplicates and are always kept.
    """
    dedup_keys = [SNAPSHOT_COLUMN, "listing_id", "loner"]
    return (
        records.select(
            "record_id",
            SNAPSHOT_COLUMN,
            F.expr("listing.id AS listing_id"),
            F.expr("IF(listing.id IS NULL, record_id, NULL) AS loner"),
            "link.href",
            sale_price().alias("sale_price"),
        )
        .groupBy(*dedup_keys, "sale_price")
        .agg(
            F.expr("max(struct(record_id, href, sale_price)) AS kept"),
            F.expr("count(1) AS n"),
        )
        .groupBy(*dedup_keys)
        .agg(
            F.expr("max(kept) AS kept"),
            F.expr("sum(n) AS n_copies"),
            F.expr("count(sale_price) AS n_prices"),
        )
        .select("kept.*", SNAPSHOT_COLUMN, "listing_id", "n_copies", "n_prices")
        .select(
            "record_id",
            SNAPSHOT_COLUMN,
            "listing_id",
            "href",
            "sale_price",
            "n_copies",
            "n_prices",
        )
    )


def snapshot_diff(listings: DataFrame) -> DataFrame:
    """Compare consecutive snapshots to find new, returned, repriced and removed ads."""
    dates = get_snapshot_dates(listings)
    change_type_expr = """
        CASE WHEN snapshot = 1 THEN NULL
             WHEN previous IS NULL THEN 'new'
             WHEN previous < snapshot - 1 THEN 'returned'
             WHEN NOT price <=> previous_price THEN 'repriced' END
    """
    removal_expr = f"IF(snapshot < {len(dates)} AND NOT following <=> snapshot + 1, 'removed', NULL)"
    changes_expr = f"""
        stack(2, snapshot, {change_type_expr}, IF(previous = snapshot - 1, previous_price, NULL), price,
                 snapshot + 1, {removal_expr}, price, NULL)
        AS (snapshot, change_type, old_price, new_price)
    """
    return (
        get_min_prices(listings)
        .withColumn("snapshot", snapshot_number(dates))
        .selectExpr(
            "*",
            f"lag(snapshot) OVER ({_AD_WINDOW}) AS previous",
            f"lag(price) OVER ({_AD_WINDOW}) AS previous_price",
            f"lead(snapshot) OVER ({_AD_WINDOW}) AS following",
        )
        .selectExpr("href", changes_expr)
        .filter("change_type IS NOT NULL")
        .withColumn(SNAPSHOT_COLUMN, F.try_element_at(date_array(dates), "snapshot"))
        .select("href", SNAPSHOT_COLUMN, "change_type", "old_price", "new_price")
    )


def compute_time_on_market(listings: DataFrame) -> DataFrame:
    """Return each ad's spells (runs of consecutive snapshots) with duration and price cuts."""
    dates = get_snapshot_dates(listings)
    spell_window = "PARTITION BY href, spell ORDER BY snapshot"
    priced_snapshot_expr = "IF(price IS NULL, NULL, snapshot)"
    return (
        get_min_prices(listings)
        .withColumn("snapshot", snapshot_number(dates))
        .selectExpr(
            "*", f"NOT lag(snapshot) OVER ({_AD_WINDOW}) <=> snapshot - 1 AS starts"
        )
        .selectExpr("*", f"int(count_if(starts) OVER ({_AD_WINDOW})) AS spell")
        .selectExpr(
            "*", f"price < lag(price) IGNORE NULLS OVER ({spell_window}) AS is_cut"
        )
        .groupBy("href", "spell")
        .agg(
            F.expr(f"min({SNAPSHOT_COLUMN}) AS first_date"),
            F.expr(f"max({SNAPSHOT_COLUMN}) AS last_date"),
            F.expr("int(count(1)) AS n_snapshots"),
            F.expr(
                f"datediff(max({SNAPSHOT_COLUMN}), min({SNAPSHOT_COLUMN})) AS n_days"
            ),
            F.expr(f"max(snapshot) = {len(dates)} AS still_listed"),
            F.expr(f"min_by(price, {priced_snapshot_expr}) AS first_price"),
            F.expr(f"max_by(price, {priced_snapshot_expr}) AS last_price"),
            F.expr("int(count_if(is_cut)) AS n_cuts"),
        )
    )


def listing_survival(listings: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per city for the number of snapshots a new ad stays listed.

    Ads in the first snapshot are excluded because their age is unknown. Ads in the last snapshot
    are right-censored: they count as at risk for their observed duration.
    """
    dates = get_snapshot_dates(listings)
    ads = (
        listings.filter("href IS NOT NULL")
        .groupBy("href")
        .agg(
            F.min("city").alias("city"),
            snapshot_number(dates, F.min(SNAPSHOT_COLUMN)).alias("first"),
            snapshot_number(dates, F.max(SNAPSHOT_COLUMN)).alias("last"),
        )
        .filter("first > 1")
    )
    at_risk_expr = (
        "sum(n_ended + n_censored) OVER (PARTITION BY city ORDER BY duration DESC)"
    )
    survival_prob = F.product(F.expr("1 - n_ended / n_at_risk"))
    return (
        ads.groupBy("city", F.expr("last - first + 1 AS duration"))
        .agg(
            F.expr(f"count_if(last < {len(dates)}) AS n_ended"),
            F.expr(f"count_if(last = {len(dates)}) AS n_censored"),
        )
        .selectExpr(
            "city", "duration", f"{at_risk_expr} AS n_at_risk", "n_ended", "n_censored"
        )
        .withColumn(
            "survival",
            survival_prob.over(Window.partitionBy("city").orderBy("duration")),
        )
    )
