"""Exact ranks and quantiles of finite values, in groups of any size.

Spark's ``percentile`` and ``rank`` process an entire group in one task. Here values are first
counted in buckets with fixed bounds, so a window over a group reads only one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, as_column
from listing_lake.operators.grouping import join_null_safe
from listing_lake.sources.scratch import broadcast_if_small, checkpoint, hint_for_size

# Buckets start at a relative width of 3% and get about 1,000 times narrower with each pass.
_BITS_PER_PASS = (5, 15, 25, 35, 45)
_RUNNING_BITS = 10

MAX_SORTED = 1_000_000


def bucket_id(value_col: str, bits: int) -> Column:
    """Return a monotonic, non-null id for log-scale buckets of relative width ``2**-bits``."""
    magnitude = f"floor(ln(abs(double({value_col}))) * {2**bits}D) + {1024 << bits}L"
    return F.expr(f"coalesce(int(sign({value_col})) * ({magnitude}), 0)")


def compute_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
    max_sorted: int = MAX_SORTED,
) -> DataFrame:
    """Return one row per key with non-null values: their count ``n`` and a column per quantile.

    Quantile p is at index p * (n - 1) of the sorted values, linearly interpolated if needed.
    Without ``interpolate``, it is the value at one-based rank ceil(p * n).

    The first pass finds the buckets containing a quantile index, and only their values are
    shuffled. Further passes refine the buckets while any has more than ``max_sorted`` values.
    ``rows`` is therefore read at least twice; materialize it first if it is expensive to compute.
    """
    values = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, f"{value_col} AS _value", "0L AS _before", "bigint(NULL) AS n"
    )
    return _select_values_at_indices(
        values,
        keys,
        _quantile_index_exprs(probabilities, interpolate),
        _BITS_PER_PASS,
        max_sorted,
    )


def compute_cumulative_quantiles(
    rows: DataFrame,
    period_col: str,
    n_periods: int,
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Like ``compute_quantiles``, but over each zero-based period and all earlier periods.

    Only bucket counts are carried forward between periods. A value is replicated only to the
    periods that have a quantile within about 0.1% of it.
    """
    indices = _quantile_index_exprs(probabilities, interpolate=True)
    values = (
        rows.filter(f"{value_col} IS NOT NULL AND {period_col} < {n_periods}")
        .selectExpr(f"{period_col} AS _since", f"{value_col} AS _value")
        .withColumn("_bucket", bucket_id("_value", _RUNNING_BITS))
    )
    counts = values.groupBy("_since", "_bucket").agg(F.count("*").alias("n_equal"))
    expanded_counts = counts.selectExpr(
        "*", f"explode(sequence(_since, {n_periods - 1})) AS _group"
    )
    buckets = broadcast_if_small(
        compute_bucket_offsets(expanded_counts).filter(
            _bucket_contains_index_sql(indices)
        )
    )
    candidates = values.join(buckets, "_bucket").filter("_since <= _group")
    candidates = candidates.selectExpr(
        f"_group AS {period_col}", "_value", "_before", "n"
    )
    return _select_values_at_indices(
        candidates, [period_col], indices, _BITS_PER_PASS[1:], MAX_SORTED
    )


def _quantile_index_exprs(
    probabilities: Mapping[str, float], interpolate: bool
) -> dict[str, str]:
    return {
        name: f"({p}D * (n - 1))" if interpolate else f"greatest(ceil({p}D * n) - 1, 0)"
        for name, p in probabilities.items()
    }


def _bucket_contains_index_sql(indices: Mapping[str, str]) -> str:
    return " OR ".join(
        f"(ceil({index}) >= _before AND floor({index}) < _before + _size)"
        for index in indices.values()
    )


def _select_values_at_indices(
    values: DataFrame,
    keys: Sequence[str],
    indices: Mapping[str, str],
    bits_per_pass: Sequence[int],
    max_sorted: int,
) -> DataFrame:
    """Select the values at ``indices``, sorting only the buckets that contain them."""
    for bits in bits_per_pass:
        values = values.withColumn("_bucket", bucket_id("_value", bits))
        buckets = checkpoint(
            _build_histogram(values, keys).filter(_bucket_contains_index_sql(indices))
        )
        n_buckets, max_size = buckets.selectExpr(
            "count(1)", "max(IF(_varies, _size, 0))"
        ).first()
        buckets = hint_for_size(buckets.drop("_varies", "_size"), n_buckets)
        values = join_null_safe(
            values.drop("_before", "n"), buckets, [*keys, "_bucket"]
        )
        if not n_buckets or max_size <= max_sorted:
            break

    def quantile_sql(index: str) -> str:
        low = f"max(IF(_before <= floor({index}), _bucket, NULL))"
        high = f"max(IF(_before <= ceil({index}), _bucket, NULL))"
        fraction = f"({index} - floor({index}))"
        return f"IF({low} = {high}, double({low}), {low} * (1 - {fraction}) + {high} * {fraction})"

    histogram = _build_histogram(values.withColumn("_bucket", F.col("_value")), keys)
    aggregations = [
        F.expr(f"{quantile_sql(index)} AS {name}") for name, index in indices.items()
    ]
    return histogram.groupBy(*keys, "n").agg(*aggregations)


def median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and the ``median`` for each key that has non-null values."""
    return compute_quantiles(rows, keys, value_col, {"median": 0.5})


def compute_medians(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return each measure's median per key, and ``n``, the largest of their non-null counts."""
    values = F.array(
        *(as_column(measure).cast("double") for measure in measures.values())
    )
    unpivoted = rows.select(*keys, F.posexplode(values).alias("_measure", "_number"))
    return (
        median(unpivoted, [*keys, "_measure"], "_number")
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            *(
                F.expr(f"max(IF(_measure = {index}, median, NULL)) AS {name}")
                for index, name in enumerate(measures)
            ),
        )
    )


def compute_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return ``n_below``, ``n_equal`` and ``n`` for each key and distinct non-null value.

    These count the group's smaller values, equal values and all values. Each row counts ``weight``
    times. Values are sorted within each bucket.
    """
    # Struct equality matches null fields, and a bucket is never null. Joining on these keys
    # therefore adds no filter to either branch, so both reuse the same scan and shuffle.
    counts = (
        rows.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr(f"sum({weight}) AS n_equal"))
        .withColumns({"_group": F.struct(*keys), "_bucket": bucket_id(value_col, 12)})
    )
    running_count = (
        f"sum(n_equal) OVER (PARTITION BY _group, _bucket ORDER BY {value_col})"
    )
    return counts.join(
        compute_bucket_offsets(counts), ["_group", "_bucket"]
    ).selectExpr(
        *keys,
        value_col,
        f"_before + {running_count} - n_equal AS n_below",
        "n_equal",
        "n",
    )


def compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Sum ``n_equal`` into a size, start offset and group total per ``_group`` and ``_bucket``."""
    return (
        counts.groupBy("_group", "_bucket")
        .agg(F.expr("sum(n_equal) AS _size"))
        .selectExpr(
            "*",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _bucket) - _size AS _before",
            "sum(_size) OVER (PARTITION BY _group) AS n",
        )
    )


def _build_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_bucket`` with its ``_size``, start offset ``_before`` and group total ``n``.

    ``values`` holds the ``_before`` and ``n`` of each value's parent bucket from the previous pass.
    """
    parent_window = f"PARTITION BY {', '.join(keys)}, _before"
    return (
        values.groupBy(*keys, "_before", "n", "_bucket")
        .agg(
            F.expr("count(1) AS _size"), F.expr("min(_value) < max(_value) AS _varies")
        )
        .repartition(*keys)
        .selectExpr(
            *keys,
            "_bucket",
            "_size",
            "_varies",
            f"_before + sum(_size) OVER ({parent_window} ORDER BY _bucket) - _size AS _before",
            f"coalesce(n, sum(_size) OVER ({parent_window})) AS n",
        )
    )
