"""Analyze how apartment features affect listing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount
from listing_lake.functions.columns import distinct_elements, explode_with_total
from listing_lake.functions.geo import is_valid_point
from listing_lake.operators.flags import with_curated_flags
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.quantiles import median, compute_quantiles, compute_ranks
from listing_lake.operators.regression import fit_least_squares
from listing_lake.operators.snapshots import (
    get_latest_ads,
    filter_plausible_prices,
    filter_valid_prices,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import broadcast_if_small, checkpoint, materialize

# Apartments are only compared within a stratum, i.e. when they match on all of these keys.
STRATUM_KEYS = (SNAPSHOT_COLUMN, "city", "neighborhood", "bedrooms")

_AMOUNT_FEATURES = ("area", "monthlyCondoFee", "yearlyIptu")
_COUNT_FEATURES = ("bedrooms", "bathrooms", "suites", "parkingSpace")
_HEDONIC_TERMS = ("ln_area", "bedrooms", "ln_dist", "elevator", "oceanView")


def filter_known_strata(listings: DataFrame) -> DataFrame:
    """Return rows with a valid price and non-null stratum keys."""
    return filter_valid_prices(
        listings.filter(" AND ".join(f"{key} IS NOT NULL" for key in STRATUM_KEYS))
    )


def compute_ocean_view_premium(listings: DataFrame) -> DataFrame:
    """Compute each city's ocean view premium from within-stratum ratios of median rates."""
    rates = with_curated_flags(filter_known_strata(listings)).select(
        *STRATUM_KEYS, "oceanView", "rate"
    )
    strata = (
        median(materialize(rates), [*STRATUM_KEYS, "oceanView"], "rate")
        .groupBy(*STRATUM_KEYS)
        .agg(
            F.expr("sum(n * oceanView) AS n_view"),
            F.expr("sum(n * (1 - oceanView)) AS n_plain"),
            F.expr("sum(ln(median) * (2 * oceanView - 1)) AS ln_ratio"),
        )
        .filter("n_view > 0 AND n_plain > 0")
    )
    return strata.groupBy("city").agg(
        F.expr("count(1) AS n_strata"),
        F.expr("sum(n_view) AS n_view"),
        F.expr("sum(n_plain) AS n_plain"),
        F.expr("exp(sum(n_view * ln_ratio) / sum(n_view)) AS premium"),
    )


def compute_amenity_premiums(listings: DataFrame) -> DataFrame:
    """Compute each amenity's premium as the median per-stratum ratio of geometric mean rates.

    Rows without an amenity are never enumerated: their aggregates are the stratum totals minus
    those of the rows with it.
    """
    stratum_window = f"PARTITION BY {', '.join(STRATUM_KEYS)}"
    ratio_sql = "exp(y_with / n_with - y_without / n_without)"
    ratios = checkpoint(
        filter_known_strata(listings)
        .filter("amenities IS NOT NULL")
        .select(*STRATUM_KEYS, F.log("rate").alias("y"), "amenities")
        .withColumn("amenity", explode_with_total("amenities"))
        .groupBy(*STRATUM_KEYS, "amenity")
        .agg(F.expr("count(1) AS n_with"), F.expr("sum(y) AS y_with"))
        .selectExpr(
            "*",
            f"max(n_with) OVER ({stratum_window}) - n_with AS n_without",
            f"max(IF(amenity IS NULL, y_with, NULL)) OVER ({stratum_window}) - y_with AS y_without",
        )
        .filter("amenity IS NOT NULL AND n_without > 0")
        .selectExpr("amenity", "n_with", "n_without", f"{ratio_sql} AS ratio")
    )
    counts = ratios.groupBy("amenity").agg(
        F.expr("count(1) AS n_strata"),
        F.expr("sum(n_with) AS n_with"),
        F.expr("sum(n_without) AS n_without"),
    )
    premiums = compute_quantiles(ratios, ["amenity"], "ratio", {"premium": 0.5}).drop(
        "n"
    )
    return join_null_safe(counts, premiums, ["amenity"])


def feature_correlations(listings: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Spearman correlation of price with area, charges and room counts per city."""
    feature_cols = {
        **{name: amount(name) for name in _AMOUNT_FEATURES},
        **{name: F.expr(f"IF({name} >= 0, {name}, NULL)") for name in _COUNT_FEATURES},
    }
    stack_args = ", ".join(f"'{name}', {name}" for name in feature_cols)
    group_keys = ["city", "feature"]
    # Keep missing values as null pairs so a feature with no valid pairs still gets an output row.
    pairs = checkpoint(
        listings.withColumns({"price": amount("price"), **feature_cols})
        .filter("price IS NOT NULL")
        .selectExpr(
            "city", "price", f"stack({len(feature_cols)}, {stack_args}) AS (feature, x)"
        )
        .groupBy(*group_keys, "x", F.expr("IF(x IS NULL, NULL, price) AS y"))
        .agg(F.expr("count(x) AS copies"))
    )
    ranked_pairs = pairs
    for axis in "xy":
        # Assign ties their average rank, then center by subtracting the overall mean rank.
        centered_ranks = compute_ranks(
            pairs, group_keys, axis, weight="copies"
        ).selectExpr(*group_keys, axis, f"n_below + (n_equal - n) / 2 AS rank_{axis}")
        ranked_pairs = join_null_safe(
            ranked_pairs,
            broadcast_if_small(centered_ranks),
            [*group_keys, axis],
            "left",
        )
    denominator_sql = (
        "sqrt(sum(copies * rank_x * rank_x) * sum(copies * rank_y * rank_y))"
    )
    correlation_sql = f"try_divide(sum(copies * rank_x * rank_y), {denominator_sql})"
    return ranked_pairs.groupBy(*group_keys).agg(
        F.expr("sum(copies) AS n_pairs"),
        F.expr(f"IF(sum(copies) >= {min_pairs}, {correlation_sql}, NULL) AS spearman"),
    )


def compute_amenity_associations(records: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for amenity pairs that co-occur in current ads.

    Ads are pre-aggregated by amenity set, so each distinct set is exploded only once.
    """
    amenities = F.array_sort(distinct_elements("listing.amenities")).alias("amenities")
    amenity_sets = checkpoint(
        get_latest_ads(records, amenities)
        .filter("size(amenities) > 0")
        .groupBy("amenities")
        .agg(F.count("*").alias("n"))
    )
    exploded = amenity_sets.selectExpr(
        "*", "posexplode(amenities) AS (position, amenity_a)"
    )
    counts_a = exploded.groupBy("amenity_a").agg(F.sum("n").alias("n_a"))
    counts_b = counts_a.toDF("amenity_b", "n_b")
    paired_amenity = F.expr("explode(slice(amenities, position + 2, size(amenities)))")
    pair_counts = (
        exploded.withColumn("amenity_b", paired_amenity)
        .groupBy("amenity_a", "amenity_b")
        .agg(F.sum("n").alias("n_both"))
    )
    return (
        join_null_safe(
            join_null_safe(pair_counts, counts_a, ["amenity_a"]),
            counts_b,
            ["amenity_b"],
        )
        .withColumn("n", amenity_sets.agg(F.sum("n")).scalar())
        .selectExpr(
            "amenity_a",
            "amenity_b",
            "n_a",
            "n_b",
            "n_both",
            "n_both / n AS support",
            "n_both / n_a AS confidence",
            "double(n_both) * n / (double(n_a) * n_b) AS lift",
        )
    )


def fit_hedonic_model(
    listings: DataFrame,
    coast: Landmarks,
    min_rows: int = 100,
    max_distance_m: float = 20_000,
) -> DataFrame:
    """Fit a per-city regression of log price on area, bedrooms and the curated features."""
    eligible_listings = listings.filter(
        "city IS NOT NULL AND bedrooms BETWEEN 0 AND 10"
    )
    training_data = with_curated_flags(
        filter_plausible_prices(eligible_listings.filter(is_valid_point()))
    ).select("city", "lat", "lon", "price", "area", "bedrooms", "elevator", "oceanView")
    log_cols = {
        "ln_price": F.log("price"),
        "ln_area": F.log("area"),
        "ln_dist": F.log1p("distance_m"),
    }
    training_data = (
        coast.with_nearest(training_data)
        .filter(F.col("distance_m") <= max_distance_m)
        .withColumns(log_cols)
    )
    terms = F.lit(["intercept", *_HEDONIC_TERMS])
    return fit_least_squares(
        training_data, ["city"], "ln_price", _HEDONIC_TERMS, min_rows
    ).select(
        "city",
        F.explode(F.map_from_arrays(terms, "coefficients")).alias(
            "term", "coefficient"
        ),
        F.col("n").alias("n_rows"),
        "r_squared",
    )
