"""Aggregate price per square meter by grid cell and by distance from the beach."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import grid_cell, is_valid_point
from listing_lake.operators.components import with_component
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.quantiles import median
from listing_lake.operators.snapshots import filter_valid_prices
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import checkpoint, materialize

BAND_STARTS_M = (0, 100, 250, 500, 1_000, 2_000, 5_000)
UNKNOWN_BAND = -1

_CELL_KEYS = ("cell_y", "cell_x")


def build_price_grid(listings: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Compute the median rate of each grid cell and its surrounding 3x3 block per snapshot."""
    rates = filter_valid_prices(listings.filter(is_valid_point())).withColumns(
        grid_cell(cells_per_degree)
    )
    cell_offsets = [
        "0, 0, false",
        *(f"{dy}, {dx}, true" for dy in (-1, 0, 1) for dx in (-1, 0, 1)),
    ]
    expanded_rates = rates.selectExpr(
        "*",
        f"stack({len(cell_offsets)}, {', '.join(cell_offsets)}) AS (dy, dx, is_block)",
    ).withColumns({"cell_y": F.expr("cell_y + dy"), "cell_x": F.expr("cell_x + dx")})
    return (
        median(expanded_rates, [SNAPSHOT_COLUMN, *_CELL_KEYS, "is_block"], "rate")
        .groupBy(SNAPSHOT_COLUMN, *_CELL_KEYS)
        .agg(
            F.expr("max(IF(is_block, NULL, n)) AS n_rows"),
            F.expr("max(IF(is_block, NULL, median)) AS median_rate"),
            F.expr("max(IF(is_block, n, NULL)) AS block_rows"),
            F.expr("max(IF(is_block, median, NULL)) AS block_rate"),
        )
        .filter("n_rows IS NOT NULL")
    )


def compute_beach_distance_bands(
    listings: DataFrame, coast: Landmarks, band_starts_m: Sequence[int] = BAND_STARTS_M
) -> DataFrame:
    """Compute the median rate per beach distance band and its ratio to the city median.

    Rows without valid coordinates are assigned to band -1 so they are not counted as beachfront.
    """
    when_clauses = " ".join(
        f"WHEN metres >= {start_m} THEN {start_m}"
        for start_m in sorted(band_starts_m, reverse=True)
    )
    rates = materialize(
        coast.with_nearest(
            filter_valid_prices(listings).select(
                SNAPSHOT_COLUMN, "city", "lat", "lon", "rate"
            )
        )
        .withColumn("metres", F.when(is_valid_point(), F.round("distance_m", 2)))
        .selectExpr(
            SNAPSHOT_COLUMN,
            "city",
            "rate",
            f"CASE {when_clauses} ELSE {UNKNOWN_BAND} END AS band",
        )
    )
    # Emit each row twice: once for its band and once, with a null band, for the city aggregate.
    expanded_rates = rates.withColumn("band_from", F.expr("explode(array(band, NULL))"))
    city_median_sql = f"max(IF(band_from IS NULL, median, NULL)) OVER (PARTITION BY {SNAPSHOT_COLUMN}, city)"
    return (
        median(expanded_rates, [SNAPSHOT_COLUMN, "city", "band_from"], "rate")
        .selectExpr(
            SNAPSHOT_COLUMN,
            "city",
            "band_from",
            "n AS n_rows",
            "median AS median_rate",
            f"median / {city_median_sql} AS ratio_to_city",
        )
        .filter("band_from IS NOT NULL")
    )


def find_premium_zones(
    listings: DataFrame, cells_per_degree: int = 500, min_rows: int = 3
) -> DataFrame:
    """Group adjacent cells priced above their city's median into zones (connected components)."""
    geocoded_listings = filter_valid_prices(
        listings.filter(is_valid_point() & F.isnotnull("city"))
    )
    # Emit each row twice: once for its cell and once, with a null cell, for the city aggregate.
    expanded_rates = geocoded_listings.withColumns(
        grid_cell(cells_per_degree)
    ).selectExpr(
        "city", "rate", "stack(2, cell_y, cell_x, NULL, NULL) AS (cell_y, cell_x)"
    )
    medians = checkpoint(median(expanded_rates, ["city", *_CELL_KEYS], "rate"))
    city_medians = medians.filter("cell_y IS NULL").selectExpr(
        "city", "median AS city_rate"
    )
    # Fixed-width coordinates make IDs sort in grid order, so a zone's minimum ID is its first cell.
    cell_id_sql = (
        "concat(string(cell_y + 3000000000), string(cell_x + 3000000000), city)"
    )
    premium_cells = (
        join_null_safe(
            medians.filter(f"cell_y IS NOT NULL AND n >= {min_rows}"),
            city_medians,
            ["city"],
        )
        .filter("median > city_rate")
        .withColumn("cell", F.expr(cell_id_sql))
    )
    # Two cells are adjacent if and only if they share a corner.
    corners = premium_cells.selectExpr(
        "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (dy, dx)"
    ).selectExpr("cell", "struct(city, cell_y + dy AS y, cell_x + dx AS x) AS link")
    cells_with_zone = with_component(premium_cells, "cell", corners, "zone")
    zone_stats = cells_with_zone.groupBy("zone").agg(
        F.expr("min_by(cell_y, cell) AS zone_y"),
        F.expr("min_by(cell_x, cell) AS zone_x"),
        F.expr("count(1) AS zone_cells"),
        F.expr("sum(n) AS zone_rows"),
    )
    return join_null_safe(cells_with_zone, zone_stats, ["zone"]).selectExpr(
        "city",
        *_CELL_KEYS,
        "median AS median_rate",
        "zone_y",
        "zone_x",
        "zone_cells",
        "zone_rows",
    )
