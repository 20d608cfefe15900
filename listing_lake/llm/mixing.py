"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), entirely in the JVM.

Each document gets a sampling rate (a fractional number of copies) such that every source supplies
its target token count, while minimizing the relative entropy to a uniform rate of 1. The solution
is an exponential tilt, ``rate = min(cap, exp(dual * size))``, with one dual variable per source.
Newton's method solves for the duals of all sources at once from a histogram of document sizes.

To handle high-cardinality and heavily skewed sources, no per-source data is collected to the
driver, and no window spans more than about the square root of a source's document count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.llm.batches import uniform, unique_column_name
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.numbering import add_row_index
from listing_lake.sources.scratch import checkpoint, hint_for_size, materialize

# Relative convergence tolerance. It need not be tighter, as rounding corrects the remaining error.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100

_MAX_BROADCAST_SOURCES = 100_000

Weights = Sequence[float] | Mapping[str | None, float]
_JoinHint = Callable[[DataFrame], DataFrame]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_copies: int = 2,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    ``budget`` times the total token count is allocated to the sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the other
    sources. ``weights`` is either a mapping from source to weight (0 for missing sources) or a
    sequence that is cycled over the sources in code point order, nulls last. A source's sampled
    token count differs from its target by at most half a document.

    ``length_tilt`` is the power of the size in the exponent. At 1, entropy is measured per document
    and the rates of long documents change the most; at 0 it is measured per token and the rate is
    constant within a source.

    Null is treated as a regular source. A null or negative size counts as 0, and such a document
    gets one copy unless its source has zero weight. There is one output row per input row. Sampling
    depends only on id, size and ``seed``, so it is deterministic and duplicate rows get the same
    number of copies.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or max_copies < 1
        or length_tilt < 0
    ):
        raise ValueError(
            "weights, budget and tilt must not be negative, and max_copies at least 1"
        )
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    draw = uniform(id_column, size, F.lit(seed))
    source = F.col(source_column).cast("string")
    doc_sizes = materialize(
        docs.select(source, size, draw).toDF("source", "size", "draw"), "sizes"
    )
    histogram = materialize(doc_sizes.groupBy("source", "size").count(), "histogram")

    sources, n_sources = _weighted_sources(histogram, weights)
    join_hint = partial(hint_for_size, count=n_sources, max_rows=_MAX_BROADCAST_SOURCES)
    tilt = _Tilt(max_copies, length_tilt)
    sources = _with_duals(
        histogram, _with_targets(sources, budget, max_copies), tilt, join_hint
    )
    sources = _with_cutoffs(doc_sizes, sources, tilt, join_hint)

    join_key = unique_column_name(docs, "source")
    plan_column = unique_column_name(docs, "plan")
    plans = sources.select(
        F.struct("source").alias(join_key), F.struct("*").alias(plan_column)
    )
    plan = F.col(plan_column)
    rate = tilt.rate(size, plan["dual"], plan["weight"])
    rounded_up = F.coalesce(
        _rounding_priority(rate, draw) <= plan["cutoff"], F.lit(False)
    )
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
        "copies": (F.floor(rate) + rounded_up.cast("int")).cast("int"),
    }
    joined = docs.withColumn(join_key, F.struct(source.alias("source"))).join(
        join_hint(plans), join_key
    )
    return joined.withColumns(new_columns).drop(join_key, plan_column)


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row by the count in ``copies_column``, dropping rows where it is null or 0."""
    temp_column = unique_column_name(df, "copy")
    return df.withColumn(
        temp_column, F.explode(F.array_repeat(F.lit(0), F.col(copies_column)))
    ).drop(temp_column)


class _Tilt:
    """Exponential tilt that maps a document's size and its source's dual variable to a rate."""

    def __init__(self, cap: int, power: float):
        self.cap, self._power = cap, power

    def feature(self, size: Column) -> Column:
        return F.pow(size, self._power)

    def rate(self, size: Column, dual: Column, weight: Column) -> Column:
        capped_rate = F.least(F.exp(dual * self.feature(size)), F.lit(float(self.cap)))
        return F.when(size > 0, capped_rate).otherwise((weight > 0).cast("double"))


def _weighted_sources(histogram: DataFrame, weights: Weights) -> tuple[DataFrame, int]:
    totals = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"), F.expr("sum(count) AS n_docs")
    )
    totals = totals.withColumn("unnamed", F.col("source").isNull())
    sources, n_sources = add_row_index(totals, ["unnamed", "source"], "number")
    if isinstance(weights, Mapping):
        names = F.array(
            *(F.struct(F.lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = F.array_position(names, F.struct("source")) - 1
        weights = list(weights.values())
    else:
        weight_index = F.col("number") % len(weights)
    weight = F.get(F.lit([float(value) for value in weights]), weight_index.cast("int"))
    sources = sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    return sources.drop("unnamed", "number"), n_sources


def _with_targets(sources: DataFrame, budget: float, cap: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    max_tokens = F.col("source_size") * float(cap)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_tokens <= weight * level)
        n_capped, total, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(max_tokens, weight * level))
        level = max(level, (budget * total - capped_tokens) / uncapped_weight)
        prev_n_capped = n_capped


def _with_duals(
    histogram: DataFrame, sources: DataFrame, tilt: _Tilt, join_hint: _JoinHint
) -> DataFrame:
    """Add ``dual`` by Newton's method. The gradient is a source's token count minus its target.

    The root is bracketed by ``low`` and ``high``; a step outside them falls back to bisection.
    """
    size = F.col("size")
    dual = F.col("dual")
    target = F.col("target")
    ratio = F.try_divide(target, "source_size")
    initial_dual = (
        F.when(ratio >= tilt.cap, math.inf).when(ratio == 0, -math.inf).otherwise(0.0)
    )
    low = F.least(F.log(ratio), F.lit(0.0))
    high = F.log(F.lit(float(tilt.cap)))
    sources = sources.withColumns({"dual": initial_dual, "low": low, "high": high})
    rate = tilt.rate(size, dual, F.col("weight"))
    tokens = F.col("count") * size * rate
    curvature = F.when(rate < tilt.cap, tokens * tilt.feature(size))
    gradient = F.col("gradient")
    not_converged = F.abs(gradient) > TOLERANCE * target
    newton_dual = dual - F.try_divide(gradient, "hessian")
    in_bracket = (newton_dual > F.col("low")) & (newton_dual < F.col("high"))
    next_dual = F.when(in_bracket, newton_dual).otherwise(
        (F.col("low") + F.col("high")) / 2
    )
    for _ in range(MAX_NEWTON_STEPS):
        evaluated = checkpoint(
            join_null_safe(histogram, join_hint(sources), ["source"])
            .groupBy(*sources.columns)
            .agg(
                (F.sum(tokens) - target).alias("gradient"),
                F.sum(curvature).alias("hessian"),
            )
        )
        if not evaluated.filter(not_converged).count():
            break
        sources = (
            evaluated.withColumn(
                "low", F.when(gradient < 0, dual).otherwise(F.col("low"))
            )
            .withColumn("high", F.when(gradient > 0, dual).otherwise(F.col("high")))
            .withColumn("dual", F.when(not_converged, next_dual).otherwise(dual))
            .drop("gradient", "hessian")
        )
    else:
        raise ArithmeticError(
            f"the rates miss their targets after {MAX_NEWTON_STEPS} Newton steps"
        )
    return evaluated.drop("low", "high", "gradient", "hessian")


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority for rounding up, or null for an integer rate.

    It lies between 0 and 1, and is below 0.5 with probability equal to the rate's fractional part.
    """
    fraction = rate - F.floor(rate)
    numerator = draw * (1 - fraction)
    return F.when(fraction > 0, numerator / (numerator + fraction * (1 - draw)))


def _with_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, tilt: _Tilt, join_hint: _JoinHint
) -> DataFrame:
    """Add ``cutoff``, the priority threshold for rounding up that best matches the target.

    Sizes are first aggregated by priority band, so only the band containing the cutoff is sorted.
    """
    rate = tilt.rate(F.col("size"), F.col("dual"), F.col("weight"))
    docs = (
        join_null_safe(doc_sizes, join_hint(sources), ["source"])
        .withColumns(
            {
                "whole": F.floor(rate),
                "priority": _rounding_priority(rate, F.col("draw")),
            }
        )
        .withColumn("n_bands", F.ceil(F.sqrt("n_docs")))
        .withColumn("band", F.floor(F.col("priority") * F.col("n_bands")))
    )
    preceding = "PARTITION BY source ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cutoff_bands = checkpoint(
        docs.groupBy("source", "target", "n_bands", "band")
        .agg(
            F.expr("sum(size * whole) AS sure"),
            F.expr("sum(IF(band IS NULL, 0, size)) AS open"),
        )
        .withColumn(
            "missing",
            F.expr("greatest(target - sum(sure) OVER (PARTITION BY source), 0)"),
        )
        .withColumn(
            "missing", F.expr(f"missing - coalesce(sum(open) OVER ({preceding}), 0)")
        )
        .filter("band IS NOT NULL AND missing >= 0")
        .groupBy("source")
        .agg(F.expr("max(struct(band, missing, band / n_bands AS edge)) AS last"))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("priority")
    )
    cutoffs = (
        join_null_safe(docs, join_hint(cutoff_bands), ["source"])
        .filter("band = last.band")
        .groupBy("source", "last", "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "nearer", cumulative_size - F.col("size") / 2 <= F.col("last.missing")
        )
        .groupBy("source")
        .agg(F.expr("max(IF(nearer, priority, last.edge)) AS cutoff"))
    )
    return checkpoint(join_null_safe(sources, cutoffs, ["source"], "left"))
