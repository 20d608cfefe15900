"""Price time series. Every window partition holds one row per month or snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe, fill_series_gaps
from listing_lake.operators.quantiles import median
from listing_lake.operators.snapshots import (
    date_array,
    get_min_prices,
    filter_plausible_prices,
    filter_valid_prices,
    get_snapshot_dates,
    snapshot_number,
)
from listing_lake.plans.market.prices import PLACE_KEYS
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import checkpoint

_BUILDING_KEYS = ("city", "street", "streetNumber")


def compute_monthly_trend(listings: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Compute each neighborhood's monthly median rate from first to last month, including gaps.

    ``filled_rate`` forward-fills months with no data. ``rolling_rate`` is the median of all
    rows in the trailing ``rolling_months`` months, not a mean of monthly medians.
    """
    rates = filter_valid_prices(listings).withColumn(
        "month_start", F.trunc(SNAPSHOT_COLUMN, "month")
    )
    month_offsets = [
        "0, false",
        *(f"{offset}, true" for offset in range(rolling_months)),
    ]
    expanded_rates = rates.selectExpr(
        "*",
        f"stack({len(month_offsets)}, {', '.join(month_offsets)}) AS (ahead, is_rolling)",
    ).withColumn("month_start", F.expr("add_months(month_start, ahead)"))
    monthly_rates = (
        median(expanded_rates, [*PLACE_KEYS, "month_start", "is_rolling"], "rate")
        .groupBy(*PLACE_KEYS, "month_start")
        .agg(
            F.expr("max(IF(is_rolling, NULL, n)) AS n_rows"),
            F.expr("max(IF(is_rolling, NULL, median)) AS median_rate"),
            F.expr("max(IF(is_rolling, median, NULL)) AS rolling_rate"),
        )
    )
    # Rolling medians extend past the last month with data, so trim the trailing months.
    last_month_sql = f"add_months(array_max(_steps), {1 - rolling_months})"
    date_spine = F.expr(
        f"sequence(array_min(_steps), {last_month_sql}, INTERVAL 1 MONTH)"
    )
    series_window = f"PARTITION BY {', '.join(PLACE_KEYS)} ORDER BY month_start"
    return (
        fill_series_gaps(monthly_rates, PLACE_KEYS, "month_start", date_spine)
        .selectExpr(
            "*", f"last(median_rate) IGNORE NULLS OVER ({series_window}) AS filled_rate"
        )
        .selectExpr(
            *PLACE_KEYS,
            "month_start",
            "coalesce(n_rows, 0) AS n_rows",
            "median_rate",
            "filled_rate",
            f"filled_rate / lag(filled_rate) OVER ({series_window}) AS change_ratio",
            "rolling_rate",
        )
    )


def compute_matched_price_index(
    listings: DataFrame, max_change_factor: float = 2.0
) -> DataFrame:
    """Compute a chained price index per city from ads priced in two consecutive snapshots.

    Comparing each ad only with itself controls for changes in the listing mix. Prices that rise
    or fall by more than ``max_change_factor`` are treated as data entry errors.
    """
    dates = get_snapshot_dates(listings)
    ad_window = "PARTITION BY href, city ORDER BY snapshot"
    ratio_sql = f"IF(lag(snapshot) OVER ({ad_window}) = snapshot - 1, price / lag(price) OVER ({ad_window}), NULL)"
    log_ratio_sql = f"IF(ratio BETWEEN {1 / max_change_factor}D AND {max_change_factor}D, ln(ratio), NULL)"
    period_changes = (
        get_min_prices(listings.filter("city IS NOT NULL"), "city")
        .filter("price IS NOT NULL")
        .withColumn("snapshot", snapshot_number(dates))
        .withColumn("ratio", F.expr(ratio_sql))
        .groupBy("city", SNAPSHOT_COLUMN)
        .agg(
            F.expr(f"count({log_ratio_sql}) AS n_pairs"),
            F.expr(f"avg({log_ratio_sql}) AS step"),
        )
    )
    cumulative_log_ratio_sql = (
        f"sum(coalesce(step, 0)) OVER (PARTITION BY city ORDER BY {SNAPSHOT_COLUMN})"
    )
    return fill_series_gaps(
        period_changes, ["city"], SNAPSHOT_COLUMN, date_array(dates)
    ).selectExpr(
        "city",
        SNAPSHOT_COLUMN,
        "coalesce(n_pairs, 0) AS n_pairs",
        "exp(coalesce(step, 0)) AS link_ratio",
        f"100 * exp({cumulative_log_ratio_sql}) AS price_index",
    )


def revalue_by_index(listings: DataFrame, min_rows: int = 5) -> DataFrame:
    """Scale each ad's last price by the subsequent change in its neighborhood's median rate.

    Each neighborhood's rate history fits in a small array, so the as-of lookup avoids a range join.
    """
    priced_listings = filter_valid_prices(
        listings.filter("city IS NOT NULL AND neighborhood IS NOT NULL")
    )
    rate_history = (
        median(priced_listings, [*PLACE_KEYS, SNAPSHOT_COLUMN], "rate")
        .filter(F.col("n") >= min_rows)
        .groupBy(*PLACE_KEYS)
        .agg(
            F.expr(
                f"collect_list(struct({SNAPSHOT_COLUMN} AS day, median AS rate)) AS levels"
            )
        )
    )
    recency_key_sql = f"-unix_date({SNAPSHOT_COLUMN}) AS age"
    latest_ads = (
        priced_listings.filter("href IS NOT NULL")
        .groupBy("href")
        .agg(
            F.expr(
                f"min(struct({recency_key_sql}, price, city, neighborhood, {SNAPSHOT_COLUMN})) AS seen"
            )
        )
        .select("href", "seen.*")
    )
    return (
        join_null_safe(latest_ads, rate_history, PLACE_KEYS, "left")
        .selectExpr(
            "*",
            f"array_max(filter(levels, level -> level.day <= {SNAPSHOT_COLUMN})) AS base",
            "array_max(levels) AS now",
        )
        .selectExpr(
            "href",
            f"{SNAPSHOT_COLUMN} AS seen_date",
            "price",
            "base.day AS base_date",
            "now.day AS level_date",
            "price * now.rate / base.rate AS value_now",
        )
    )


def estimate_building_rates(listings: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate each building's rate at the latest snapshot, controlling for the market trend.

    Fits a two-way fixed effects model (log rate = building effect + date effect) by alternating
    updates. Listings are read once and aggregated to one row per building with per-date sums.
    Each iteration scans those rows without shuffling them and collects one value per snapshot.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    keys_not_null_sql = " AND ".join(f"{key} IS NOT NULL" for key in _BUILDING_KEYS)
    buildings = checkpoint(
        filter_plausible_prices(listings.filter(keys_not_null_sql))
        .groupBy(*_BUILDING_KEYS, F.unix_date(SNAPSHOT_COLUMN).alias("day"))
        .agg(F.expr("count(1) AS n"), F.expr("sum(ln(rate)) AS y"))
        .groupBy(*_BUILDING_KEYS)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("collect_list(struct(day, n, y)) AS days"),
        )
    )
    date_effects: dict[int, float] = {}
    for _ in range(n_iterations):
        fitted = buildings.withColumn("effect", _building_effect(date_effects))
        by_date = fitted.selectExpr("effect", "inline(days)").groupBy("day")
        date_effects = dict(
            by_date.agg(F.expr("sum(y - n * effect) / sum(n)")).collect()
        )
    latest_date_effect = date_effects[max(date_effects)] if date_effects else 0.0
    return fitted.selectExpr(
        *_BUILDING_KEYS,
        "n_rows",
        "size(days) AS n_snapshots",
        f"exp(effect + {latest_date_effect!r}D) AS current_rate",
    )


def _building_effect(date_effects: dict[int, float]) -> Column:
    map_entries = ", ".join(
        f"{day}, {effect!r}D" for day, effect in date_effects.items()
    )
    date_effect_sql = f"coalesce(try_element_at(CAST(map({map_entries}) AS map<int, double>), d.day), 0)"
    return F.expr(
        f"aggregate(days, 0D, (total, d) -> total + d.y - d.n * {date_effect_sql}) / n_rows"
    )
