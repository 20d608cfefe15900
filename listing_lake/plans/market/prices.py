"""Price statistics by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount, amount_or_zero, is_amount
from listing_lake.functions.records import first_area, monthly_rent, sale_price
from listing_lake.operators.grouping import join_null_safe, get_top_n_per_key
from listing_lake.operators.quantiles import median, compute_medians, compute_quantiles
from listing_lake.operators.snapshots import (
    get_latest_ads_per_snapshot,
    get_latest_ads,
    get_latest_snapshot_date,
    filter_valid_prices,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import broadcast_if_small, checkpoint

PLACE_KEYS = ("city", "neighborhood")
_SNAPSHOT_PLACE_KEYS = (SNAPSHOT_COLUMN, *PLACE_KEYS)
_RECORD_PLACE_PATHS = ("listing.address.city", "listing.address.neighborhood")


def compute_price_stats(listings: DataFrame) -> DataFrame:
    """Compute the rate's mean, standard deviation and quartiles per snapshot and neighborhood."""
    rates = listings.withColumn("rate", amount("price") / amount("area"))
    moments = rates.groupBy(*_SNAPSHOT_PLACE_KEYS).agg(
        F.expr("count(1) AS n_rows"),
        F.expr("count(rate) AS n_priced"),
        F.expr("avg(rate) AS mean_rate"),
        F.expr(
            "IF(count(rate) > 1 AND min(rate) = max(rate), 0D, stddev_samp(rate)) AS sd_rate"
        ),
    )
    probabilities = {"q1_rate": 0.25, "median_rate": 0.5, "q3_rate": 0.75}
    quartiles = compute_quantiles(
        filter_valid_prices(listings), _SNAPSHOT_PLACE_KEYS, "rate", probabilities
    ).drop("n")
    return join_null_safe(moments, quartiles, _SNAPSHOT_PLACE_KEYS, "left")


def compute_market_rollup(listings: DataFrame) -> DataFrame:
    """Roll up supply and prices per snapshot: overall and by state, city and neighborhood.

    ``depth`` is the rollup level, from 0 (overall) to 3 (neighborhood).
    """
    levels = ("state", "city", "neighborhood")
    depths = range(len(levels) + 1)
    group_keys = [SNAPSHOT_COLUMN, "depth", *levels]

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        level_cols = {
            name: F.expr(f"IF(depth > {i}, {name}, NULL)")
            for i, name in enumerate(levels)
        }
        return df.withColumn("depth", F.explode(F.lit(list(depths)))).withColumns(
            level_cols
        )

    # An ad can have several locations. Flag the first in each rollup group to count it only once.
    def first_occurrence_sql(depth: int) -> str:
        partition_keys = ", ".join([SNAPSHOT_COLUMN, "href", *levels[:depth]])
        is_first_sql = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {', '.join(levels)}) = 1"
        return f"href IS NOT NULL AND {is_first_sql} AS first_{depth}"

    sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_priced", "total")]
    ad_counts_sql = ", ".join(f"count_if(first_{depth})" for depth in depths)
    neighborhood_totals = (
        listings.withColumn("price", F.when(is_amount("area"), amount("price")))
        .groupBy(SNAPSHOT_COLUMN, *levels, "href")
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr("count(price) AS n_priced"),
            F.expr("sum(CAST(price AS DECIMAL(18, 0))) AS total"),
        )
        .selectExpr("*", *map(first_occurrence_sql, depths))
        .groupBy(SNAPSHOT_COLUMN, *levels)
        .agg(*sum_aggs, F.expr(f"array({ad_counts_sql}) AS n_ads"))
    )
    rollup_totals = (
        explode_rollup_levels(neighborhood_totals)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_ads[depth]) AS n_ads"),
            F.expr("sum(n_priced) AS n_priced"),
            F.expr("CAST(coalesce(sum(total), 0) AS DECIMAL(38, 0)) AS total_price"),
        )
    )
    medians = compute_quantiles(
        explode_rollup_levels(filter_valid_prices(listings)),
        group_keys,
        "rate",
        {"median_rate": 0.5},
    )
    return join_null_safe(rollup_totals, medians.drop("n"), group_keys, "left")


def find_price_outliers(
    listings: DataFrame, min_rows: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows whose rate is outside Tukey's fences for their neighborhood and snapshot."""
    rates = filter_valid_prices(listings).select("href", *_SNAPSHOT_PLACE_KEYS, "rate")
    quartiles = compute_quantiles(
        rates, _SNAPSHOT_PLACE_KEYS, "rate", {"q1": 0.25, "q3": 0.75}, interpolate=False
    )
    quartiles = broadcast_if_small(quartiles.filter(F.col("n") >= min_rows).drop("n"))
    side_sql = f"""
        CASE WHEN rate < q1 - {iqr_multiplier}D * (q3 - q1) THEN 'low'
             WHEN rate > q3 + {iqr_multiplier}D * (q3 - q1) THEN 'high' END
    """
    flagged_rates = join_null_safe(rates, quartiles, _SNAPSHOT_PLACE_KEYS).withColumn(
        "side", F.expr(side_sql)
    )
    return flagged_rates.filter("side IS NOT NULL")


def find_top_bargains(
    records: DataFrame, n: int = 5, min_ratio: float = 0.5
) -> DataFrame:
    """Return the ``n`` ads with the lowest rates per neighborhood in the latest snapshot.

    Rates below ``min_ratio`` times the neighborhood median are excluded as data errors.
    """
    latest_records = records.filter(
        F.col(SNAPSHOT_COLUMN) == F.lit(get_latest_snapshot_date(records))
    )
    offer_cols = (sale_price().alias("price"), first_area().alias("area"))
    ads = get_latest_ads_per_snapshot(
        latest_records, *_RECORD_PLACE_PATHS, *offer_cols
    ).selectExpr("*", "price / area AS rate")
    ads = checkpoint(ads)
    ads_with_median = join_null_safe(ads, median(ads, PLACE_KEYS, "rate"), PLACE_KEYS)
    plausible_ads = ads_with_median.filter(f"rate >= {min_ratio}D * median")
    return get_top_n_per_key(
        plausible_ads, PLACE_KEYS, ["rate", "listing_id"], n, "bargain_rank"
    ).selectExpr(
        *PLACE_KEYS,
        "bargain_rank",
        "listing_id",
        "price",
        "area",
        "rate / median AS ratio_to_median",
    )


def compute_ownership_cost(listings: DataFrame) -> DataFrame:
    """Compute the median yearly cost (condo fee plus property tax) per snapshot and neighborhood.

    Zero is a valid charge. A missing or malformed one makes the cost null, to avoid understating it.
    """
    yearly_cost = 12 * amount_or_zero("monthlyCondoFee") + amount_or_zero("yearlyIptu")
    costs = filter_valid_prices(listings).withColumn("cost", yearly_cost)
    counts = costs.groupBy(*_SNAPSHOT_PLACE_KEYS).agg(
        F.count("*").alias("n_priced"), F.count("cost").alias("n_known")
    )
    measures = {
        "median_cost": "cost",
        "median_cost_per_m2": F.expr("cost / area"),
        "median_cost_share": F.expr("cost / price"),
    }
    return join_null_safe(
        counts,
        compute_medians(costs, _SNAPSHOT_PLACE_KEYS, measures).drop("n"),
        _SNAPSHOT_PLACE_KEYS,
        "left",
    )


def compute_rental_yield(records: DataFrame) -> DataFrame:
    """Compute gross yield per neighborhood from current ads listed for both sale and rent."""
    price_cols = (sale_price().alias("sale"), monthly_rent().alias("rent"))
    ads = checkpoint(
        get_latest_ads(records, *_RECORD_PLACE_PATHS, *price_cols).filter(
            "sale > 0 AND rent > 0"
        )
    )
    measures = {
        "median_sale": "sale",
        "median_rent": "rent",
        "median_yield": F.expr("12 * rent / sale"),
    }
    return compute_medians(ads, PLACE_KEYS, measures).withColumnRenamed("n", "n_ads")


def compute_advertiser_concentration(records: DataFrame) -> DataFrame:
    """Compute advertiser concentration per snapshot and neighborhood.

    High concentration means a few advertisers dominate the neighborhood's price statistics.
    ``hhi`` is the Herfindahl-Hirschman index, the sum of the advertisers' squared shares.
    """
    sort_key_sql = "IF(own > 0, struct(-own, account_id), NULL)"
    return (
        get_latest_ads_per_snapshot(
            records, *_RECORD_PLACE_PATHS, F.expr("account.id AS account_id")
        )
        .groupBy(*_SNAPSHOT_PLACE_KEYS, "account_id")
        .agg(F.expr("count(1) AS n"), F.expr("nullif(count(account_id), 0) AS own"))
        .groupBy(*_SNAPSHOT_PLACE_KEYS)
        .agg(
            F.expr("sum(n) AS n_ads"),
            F.expr("sum(n) - coalesce(sum(own), 0) AS n_private"),
            F.expr("count(account_id) AS n_advertisers"),
            F.expr(f"min_by(account_id, {sort_key_sql}) AS top_account"),
            F.expr("max(own) / sum(own) AS top_share"),
            F.expr("sum(pow(own, 2)) / pow(sum(own), 2) AS hhi"),
        )
    )
