"""Valuation of each flat against similar flats in the same neighborhood and snapshot.

Peers have a similar area, so each distinct area defines its own peer group and the groups overlap.
A self-join would be quadratic. Instead, each stratum is range-partitioned by rate into buckets of
bounded size (slabs). Cumulative sums over area give the peer count per slab, which identifies the
slab containing each median. Most slabs are small, so they are hashed into batches, and a task ranks
all offers in a batch with a few vectorized operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe, spread_by
from listing_lake.operators.quantiles import bucket_id, compute_bucket_offsets
from listing_lake.plans.market.features import STRATUM_KEYS, filter_known_strata
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import checkpoint

_CELLS_PER_BLOCK = 1 << 21
_OFFERS_PER_BATCH = 256
_SLAB_KEYS = ("_group", "slab")
_AREA_KEYS = ("_group", "area")


def peer_valuation(
    listings: DataFrame,
    tolerance_percent: int = 20,
    min_peers: int = 5,
    slab_size: int = 20_000,
) -> DataFrame:
    """Compute each priced row's ``fair_price`` as its peers' median rate times its own area.

    Peers are rows in the same stratum whose area is within ``tolerance_percent``, including the
    row itself. The metrics are null when there are fewer than ``min_peers``.
    """
    valid_df = filter_known_strata(listings).select(
        "href", "price", "area", "rate", *STRATUM_KEYS
    )
    valid_df = valid_df.withColumn("_group", F.struct(*STRATUM_KEYS))
    offers = checkpoint(_assign_offer_slabs(valid_df, slab_size))
    peer_counts = _count_peers(offers, tolerance_percent)
    group_ddl = f"_group {offers.schema['_group'].dataType.simpleString()}"
    n_batches = offers.count() // _OFFERS_PER_BATCH + 1
    ranked = checkpoint(
        _group_into_batches(offers.drop("last_slab"), n_batches)
        .cogroup(_group_into_batches(peer_counts, n_batches))
        .applyInArrow(
            lambda offer_batch, count_batch: _rank_batch(
                offer_batch, count_batch, tolerance_percent
            ),
            f"{group_ddl}, area bigint, rate double, n_peers bigint, n_cheaper bigint",
        )
    )
    medians = (
        ranked.filter("n_cheaper IS NULL")
        .groupBy(*_AREA_KEYS)
        .agg(F.avg("rate").alias("median"))
    )
    peer_stats = join_null_safe(
        ranked.filter("n_cheaper IS NOT NULL"), medians, _AREA_KEYS
    )
    if_enough_peers = f"IF(n_peers >= {min_peers}, {{}}, NULL) AS {{}}".format
    return join_null_safe(valid_df, peer_stats, [*_AREA_KEYS, "rate"]).selectExpr(
        "href",
        SNAPSHOT_COLUMN,
        "price",
        "area",
        "n_peers",
        if_enough_peers("median * area", "fair_price"),
        if_enough_peers("price / (median * area)", "price_ratio"),
        if_enough_peers("n_cheaper / n_peers", "cheaper_share"),
    )


def _assign_offer_slabs(df: DataFrame, slab_size: int) -> DataFrame:
    """Return distinct (area, rate) pairs per stratum with their count (``copies``) and ``slab``."""
    offers = (
        df.groupBy(*STRATUM_KEYS, "area", "rate")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"_group": F.struct(*STRATUM_KEYS), "_bucket": bucket_id("rate", 12)}
        )
        .drop(*STRATUM_KEYS)
    )
    slabs = compute_bucket_offsets(offers.withColumn("n_equal", F.lit(1))).selectExpr(
        "_group",
        "_bucket",
        f"_before div {slab_size} AS slab",
        f"(n - 1) div {slab_size} AS last_slab",
    )
    return offers.join(slabs, ["_group", "_bucket"]).drop("_bucket")


def _count_peers(offers: DataFrame, tolerance_percent: int) -> DataFrame:
    """Count total ``n_peers`` and lower-slab ``n_before`` per area and slab containing its peers."""
    area_counts = (
        offers.groupBy(*_SLAB_KEYS, "area")
        .agg(F.sum("copies").alias("copies"))
        .selectExpr("*", "100 * area AS upper", "100 * area AS lower")
    )
    range_queries = (
        offers.select(*_AREA_KEYS, "last_slab")
        .distinct()
        .selectExpr(
            "_group",
            "explode(sequence(0L, last_slab)) AS slab",
            "area",
            "0L AS copies",
            f"{100 + tolerance_percent} * area AS upper",
            f"{100 - tolerance_percent} * area - 1 AS lower",
        )
    )
    cumulative_count = "sum(copies) OVER (PARTITION BY _group, slab ORDER BY {})".format
    area_window = "PARTITION BY _group, area"
    return (
        area_counts.union(range_queries)
        .selectExpr(
            "*", f"{cumulative_count('upper')} - {cumulative_count('lower')} AS n"
        )
        .filter("copies = 0 AND n > 0")
        .selectExpr(
            *_SLAB_KEYS,
            "area",
            f"sum(n) OVER ({area_window} ORDER BY slab) - n AS n_before",
            f"sum(n) OVER ({area_window}) AS n_peers",
        )
    )


def _group_into_batches(df: DataFrame, n_batches: int) -> GroupedData:
    """Replace ``slab`` with a string key unique across strata and batch the rows by its hash."""
    keyed = df.withColumn("slab", F.to_json(F.struct(*_SLAB_KEYS)))
    batched = keyed.withColumn("_pack", F.pmod(F.xxhash64("slab"), F.lit(n_batches)))
    return spread_by(batched, "_pack").groupBy("_pack")


def _rank_batch(
    offers: pa.Table, peer_counts: pa.Table, tolerance_percent: int
) -> pa.Table:
    """Return each offer with its ``n_cheaper`` count.

    Lower and upper median rates found in this batch are extra rows with a null ``n_cheaper``.
    """
    order = np.argsort(offers["rate"].to_numpy())
    area, rate, row_counts = (
        offers[name].to_numpy()[order] for name in ("area", "rate", "copies")
    )
    query_area, n_before, n_peers = (
        peer_counts[name].to_numpy() for name in ("area", "n_before", "n_peers")
    )
    slab_keys = offers["slab"].unique()
    slab = pc.index_in(offers["slab"], slab_keys).to_numpy()[order]
    query_slab = pc.index_in(peer_counts["slab"], slab_keys).to_numpy()
    first_tie_idx = np.searchsorted(rate, rate)
    results = []
    block_size = max(1, _CELLS_PER_BLOCK // len(rate))
    for start in range(0, len(query_area), block_size):
        block = np.s_[start : start + block_size, None]
        in_slab = slab == query_slab[block]
        in_tolerance = (
            100 * np.abs(area - query_area[block])
            <= tolerance_percent * query_area[block]
        )
        peer_weights = row_counts * (in_slab & in_tolerance)
        rank_end = n_before[block] + peer_weights.cumsum(axis=1)
        rank_start = rank_end - peer_weights
        query_idx, offer_idx = np.nonzero(in_slab & (area == query_area[block]))
        results.append(
            (
                start + query_idx,
                offer_idx,
                rank_start[query_idx, first_tie_idx[offer_idx]],
            )
        )
        for median_rank in ((n_peers[block] - 1) // 2, n_peers[block] // 2):
            query_idx, offer_idx = np.nonzero(
                (rank_start <= median_rank) & (median_rank < rank_end)
            )
            results.append((start + query_idx, offer_idx, np.full(len(offer_idx), -1)))
    query_idx, offer_idx, n_cheaper = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "_group": peer_counts["_group"].take(query_idx),
            "area": query_area[query_idx],
            "rate": rate[offer_idx],
            "n_peers": n_peers[query_idx],
            "n_cheaper": pa.array(n_cheaper, mask=n_cheaper < 0),
        }
    )
