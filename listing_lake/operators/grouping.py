"""Per-key helpers for deduplication, ranking, null-safe joins, gap filling and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, for ``n`` up to 1,000.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    The join keys are wrapped in a new struct column. Besides matching nulls, this puts a shuffle
    directly under both sides of the join, the only plan shape in which adaptive query execution
    (AQE) splits a skewed key across tasks. Joining an aggregate on its grouping keys prevents this.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def semi_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``other_df``, using null-safe equality."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_semi")


def fill_series_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per key and element of ``periods``, with null values for missing periods.

    ``df`` must have at most one row per key and calendar period; a row with a null ``period_col``
    contributes only its key. ``periods`` is an array expression and may reference ``_steps``, the
    periods present for that key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    map_entry = F.when(
        F.col(period_col).isNotNull(), F.struct(period_col, F.struct(*value_cols))
    )
    return (
        df.groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_known"))
        .withColumn("_steps", F.map_keys("_known"))
        .withColumn(period_col, F.explode(periods))
        .withColumn("_row", F.try_element_at("_known", period_col))
        .select(*keys, period_col, "_row.*")
    )


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before work that is expensive relative to its input size.

    AQE sizes partitions by bytes and would otherwise coalesce these rows into a few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
