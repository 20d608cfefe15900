"""Sketch-based approximations that accept a known error in exchange for a single small shuffle."""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.operators.snapshots import filter_valid_prices, get_snapshot_dates
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.lake import Layer

# 2**15 registers: at most 32 kB per sketch, with a standard error of 0.6%.
_HLL_BITS = 15
# Rank error is at most 0.1%.
_QUANTILE_ACCURACY = 1_000
# Count error is at most 0.03% of the total record count.
_MAX_TRACKED_ACCOUNTS = 10_000


class DistinctAdSketches:
    """Persisted HyperLogLog sketches of distinct ads, one per city and snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(
            f"city string, n_rows bigint, sketch binary, {SNAPSHOT_COLUMN} date"
        )
        self._layer = Layer(spark, root, schema)

    def add(self, listings: DataFrame, dates: Iterable[date] | None = None) -> None:
        """Build and overwrite the sketches for ``dates`` (default: all snapshots in ``listings``)."""
        # Hash first: the sketch ignores empty strings, but an empty href must still be counted.
        sketch = F.hll_sketch_agg(F.xxhash64("href"), _HLL_BITS)
        sketches = (
            listings.filter("href IS NOT NULL")
            .groupBy("city", SNAPSHOT_COLUMN)
            .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        )
        self._layer.replace(
            sketches, get_snapshot_dates(listings) if dates is None else dates
        )

    def estimates(self) -> DataFrame:
        """Estimate per-snapshot and cumulative distinct ad counts using only the stored sketches."""
        cumulative_sketch_sql = (
            f"hll_union_agg(sketch) OVER (PARTITION BY city ORDER BY {SNAPSHOT_COLUMN})"
        )
        return self._layer.read().selectExpr(
            "city",
            SNAPSHOT_COLUMN,
            "n_rows",
            "hll_sketch_estimate(sketch) AS ads_in_snapshot",
            f"hll_sketch_estimate({cumulative_sketch_sql}) AS ads_to_date",
        )


def estimate_rate_percentiles(
    listings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate rate percentiles per city and bedroom count."""
    probabilities = [percentile / 100 for percentile in percentiles]
    rates = F.percentile_approx("rate", probabilities, _QUANTILE_ACCURACY)
    rate_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "rates")
    return (
        filter_valid_prices(listings)
        .groupBy("city", "bedrooms")
        .agg(F.count("*").alias("n_rows"), rates.alias("rates"))
        .select("*", F.explode(rate_by_percentile).alias("percentile", "rate"))
        .select("city", "bedrooms", "percentile", "n_rows", "rate")
    )


def find_heavy_hitter_advertisers(
    records: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return accounts whose estimated share of a snapshot's records is at least ``min_share``.

    The default leaves enough error margin to include every account above 1% and none below
    0.5%. A frequent-items sketch bounds memory use regardless of account cardinality.
    """
    top_k = math.ceil(1 / min_share) + 1
    return (
        records.filter("account.id IS NOT NULL")
        .groupBy(SNAPSHOT_COLUMN)
        .agg(
            F.count("*").alias("n_records"),
            F.expr(
                f"approx_top_k(account.id, {top_k}, {max(top_k, _MAX_TRACKED_ACCOUNTS)}) AS top"
            ),
        )
        .selectExpr("*", "inline(top) AS (account_id, est_records)")
        .filter(F.col("est_records") >= min_share * F.col("n_records"))
        .select(SNAPSHOT_COLUMN, "account_id", "n_records", "est_records")
    )
