"""Distinct match counts for many queries, without joining queries to individual members.

Members that no query can distinguish share a profile. Queries are matched against the small set
of distinct profiles, and members are counted per profile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe, spread_by
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import checkpoint

PAIRS_PER_SLICE = 1_000_000


def expand_wildcards(df: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row with every combination of ``columns`` set to null.

    A query that uses null as a wildcard can then match the row by struct equality.
    """
    for name in columns:
        df = df.withColumn(
            name, F.expr(f"explode(array_distinct(array({name}, NULL)))")
        )
    return df


def join_in_slices(
    left: DataFrame, right: DataFrame, key: str, pairs_per_slice: int = PAIRS_PER_SLICE
) -> DataFrame:
    """Run a salted inner join for keys whose output may be far larger than their input.

    Adaptive query execution detects skew from input bytes and would not split such keys. Count the
    output pairs per key, hash the left rows into slices and replicate the right rows to each slice.
    """
    left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
    key_counts = left_counts.toDF(key, "a").join(right_counts.toDF(key, "b"), key)
    slice_count_sql = f"least(a, ceil(double(a) * b / {pairs_per_slice})) AS _slices"
    slice_counts = checkpoint(key_counts.selectExpr(key, slice_count_sql))
    salted = join_null_safe(left, slice_counts, [key]).withColumn(
        "_slice", F.pmod(F.xxhash64(*left.columns), "_slices")
    )
    replicated = join_null_safe(right, slice_counts, [key]).withColumn(
        "_slice", F.expr("explode(sequence(0L, _slices - 1))")
    )
    salted, replicated = (
        spread_by(df.drop("_slices"), key, "_slice") for df in (salted, replicated)
    )
    return salted.join(replicated, [key, "_slice"]).drop("_slice")


def build_cohorts(members: DataFrame) -> DataFrame:
    """Return rows of ``profile``, ``measure``, ``cohort`` and the cohort size ``n``.

    Members with the same set of profiles match the same queries, so they form one cohort. Each set
    is identified by a 128-bit checksum, which is aggregated without collecting its profiles.
    """
    member_keys = [SNAPSHOT_COLUMN, "measure", "member"]
    members = members.withColumn(SNAPSHOT_COLUMN, F.col(f"profile.{SNAPSHOT_COLUMN}"))
    checksum_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), F.to_json("profile"))) for seed in range(2)
    )
    representatives = (
        members.groupBy(*member_keys)
        .agg(F.array(*checksum_parts).alias("cohort"))
        .groupBy(SNAPSHOT_COLUMN, "measure", "cohort")
        .agg(F.min("member").alias("member"), F.count("*").alias("n"))
    )
    return join_null_safe(members, representatives, member_keys).select(
        "profile", "measure", "cohort", "n"
    )


def count_distinct_matches(
    matches: DataFrame, members: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per ``query`` with matches, counting its distinct members per measure.

    ``matches`` pairs each ``query`` with its matching ``profile`` values, all from one snapshot.
    ``members`` contains the distinct rows of ``profile``, ``measure`` and ``member``.
    """
    return (
        join_in_slices(
            checkpoint(matches), checkpoint(build_cohorts(members)), "profile"
        )
        .select("query", "measure", "cohort", "n")
        .distinct()
        .groupBy("query")
        .agg(*(F.expr(f"sum(IF(measure = '{m}', n, 0)) AS {m}") for m in measures))
    )
