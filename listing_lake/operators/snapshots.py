"""Helpers for working with snapshots and the state of each ad in them."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.amounts import amount, is_amount
from listing_lake.functions.columns import ColumnOrName, as_column
from listing_lake.operators.grouping import get_latest_per_key
from listing_lake.schemas import SNAPSHOT_COLUMN

# Prices per square metre outside this range are typos or rents, and are excluded from training.
PLAUSIBLE_RATE_RANGE = (1_000, 100_000)


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates. There is at most one per calendar day."""
    return sorted(row[0] for row in df.select(SNAPSHOT_COLUMN).distinct().collect())


def get_latest_snapshot_date(df: DataFrame) -> date | None:
    return df.agg(F.max(SNAPSHOT_COLUMN)).first()[0]


def date_array(dates: Sequence[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"CAST(array({date_literals}) AS array<date>)")


def snapshot_number(
    dates: Sequence[date], date_col: ColumnOrName = SNAPSHOT_COLUMN
) -> Column:
    """Return the 1-based index of a row's snapshot date in ``dates``."""
    return F.array_position(date_array(dates), as_column(date_col)).cast("int")


def split_by_arrival_time(df: DataFrame, count: int) -> list[DataFrame]:
    """Split the rows into ``count`` chronological batches covering equal ``landed_at`` ranges."""
    landed_micros = F.unix_micros("landed_at")
    min_ts, max_ts = df.agg(F.min(landed_micros), F.max(landed_micros)).first()
    if min_ts is None:
        return [df]
    bounds = [min_ts + (max_ts + 1 - min_ts) * i // count for i in range(count + 1)]
    range_filter = (
        "landed_at >= timestamp_micros({}) AND landed_at < timestamp_micros({})"
    )
    return [
        df.filter(range_filter.format(start, end)) for start, end in pairwise(bounds)
    ]


def _select_records_with_id(
    records: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    return records.filter("listing.id IS NOT NULL").select(
        F.col("listing.id").alias("listing_id"), SNAPSHOT_COLUMN, "record_id", *columns
    )


def get_latest_ads(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the latest record for each ``listing_id``, with the given columns."""
    return get_latest_per_key(
        _select_records_with_id(records, columns),
        ["listing_id"],
        [SNAPSHOT_COLUMN, "record_id"],
    )


def get_latest_ads_per_snapshot(
    records: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return the most recently ingested record for each ``listing_id`` and snapshot."""
    return get_latest_per_key(
        _select_records_with_id(records, columns),
        ["listing_id", SNAPSHOT_COLUMN],
        ["record_id"],
    )


def get_min_prices(listings: DataFrame, *keys: str) -> DataFrame:
    """Return the lowest valid ``price``, or null, for each ``href``, snapshot and ``keys``."""
    return (
        listings.filter("href IS NOT NULL")
        .groupBy("href", *keys, SNAPSHOT_COLUMN)
        .agg(F.min(amount("price")).alias("price"))
    )


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Keep rows with a valid price and area, cast both to bigint and add ``rate`` (price/area)."""
    return (
        listings.filter(is_amount("price") & is_amount("area"))
        .withColumns(
            {name: F.expr(f"try_cast({name} AS BIGINT)") for name in ("price", "area")}
        )
        .withColumn("rate", F.expr("try_divide(price, area)"))
    )


def filter_plausible_prices(listings: DataFrame) -> DataFrame:
    return filter_valid_prices(listings).filter(
        F.col("rate").between(*PLAUSIBLE_RATE_RANGE)
    )
