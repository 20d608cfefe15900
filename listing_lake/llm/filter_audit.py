"""Audit how many documents each cleaning filter removes, under every possible filter order.

A filter that runs late only sees documents that passed the earlier ones. To avoid that bias, every
filter is evaluated once on every document, and documents are counted by their combination of
failures. The metrics for all orders are then derived from this small aggregate.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, flag
from listing_lake.llm.batches import text_or_empty
from listing_lake.sources.scratch import broadcast_if_small, materialize

# Six filters have 720 permutations, which produce 4,320 rows per part.
MAX_FILTERS = 6

# Target number of duplicates per salt bucket. Very large groups hit the bucket cap and exceed it.
COPIES_PER_SLICE = 256
_MAX_SLICES = 2**16


def text_filters(
    text: ColumnOrName,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 3,
    symbols: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Return common failure conditions: ``short``, ``repetitive``, ``shouting`` and ``symbols``.

    Words are split on ASCII whitespace and are case-sensitive. Null is treated as empty text, which
    fails only ``short``. Capitals are A-Z, measured as a percentage of all code points.
    """
    text = text_or_empty(text)
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")
    n_words, n_distinct, n_capitals, n_chars = (
        count.cast("long")
        for count in (
            F.size(words),
            F.size(F.array_distinct(words)),
            F.regexp_count(text, F.lit("[A-Z]")),
            F.length(text),
        )
    )
    return {
        "short": n_words < min_words,
        "repetitive": 100 * n_distinct < min_distinct_percent * n_words,
        "shouting": 100 * n_capitals > max_capital_percent * n_chars,
        "symbols": text.rlike(symbols),
    }


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: str | None = None,
    labels: DataFrame | None = None,
    part: ColumnOrName | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps names to failure conditions on ``docs``; a null result passes. ``copy_filter``
    names an additional exact-duplicate filter, which fails a document if a smaller id has the same
    text, regardless of that id's part or filter results. ``filter_order`` joins the filter names
    with ">", or with no separator if all are single letters.

    ``kept``          remaining after this step
    ``removed``       removed at this step, by its ``filter``
    ``redundant``     fail this filter, but were removed earlier
    ``unique_fails``  fail only this filter
    ``<label>_lost``  removed at this step, for each boolean non-id column in ``labels``
    ``shapley``       this filter's ``removed`` summed over all orders

    A null text or part is treated as empty, and text length is unlimited. Every row is counted, and
    rows sharing an id are not duplicates of each other. Rows with a null id are excluded from
    duplicate detection and have no labels. An id has a label if any of its rows in ``labels`` does.
    Other columns are ignored, and empty input returns no rows.
    """
    filter_names = [*filters, *([copy_filter] if copy_filter else [])]
    if not 1 <= len(set(filter_names)) == len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"need from 1 to {MAX_FILTERS} filters, with different names")
    text = text_or_empty(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("hash"),
        text_or_empty(F.lit(None) if part is None else part).alias("part"),
        _to_bitmask(list(filters.values())).alias("fails"),
        text.alias("text"),
    )
    filter_results = materialize(rows.drop("text"), "failures")
    failures = filter_results.withColumn("n", F.lit(1))
    if copy_filter:
        duplicates = _find_exact_duplicates(rows.drop("fails"), filter_results)
        failure_columns = {"fails": F.lit(1 << len(filters)), "n": F.lit(0)}
        failures = failures.unionByName(duplicates.withColumns(failure_columns))
    per_document = failures.groupBy("id", "hash", "part").agg(
        F.bit_or("fails").alias("fails"), F.sum("n").alias("n")
    )

    labels = docs.select(id_column).limit(0) if labels is None else labels
    label_names = [name for name in labels.columns if name != id_column]
    label_mask = _to_bitmask([labels[name] for name in label_names])
    labels_by_id = (
        labels.groupBy(id_column).agg(F.bit_or(label_mask)).toDF("id", "labels")
    )
    mask_counts = (
        per_document.join(labels_by_id, "id", "left")
        .groupBy("part", "fails", "labels")
        .agg(F.sum("n").alias("n"))
    )
    return _build_permutation_report(mask_counts, filter_names, label_names)


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    return sum(
        (flag(cond) * (1 << bit) for bit, cond in enumerate(conditions)), F.lit(0)
    )


def _find_exact_duplicates(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return ``id``, ``hash`` and ``part`` for rows whose text also appears under a smaller id.

    Only texts with a repeated hash enter the semi join. The right side is reduced to the minimum id
    per text and replicated to every salt bucket, so no single task handles all of a large group.
    """
    n_slices = F.least(F.ceil(F.col("count") / COPIES_PER_SLICE), F.lit(_MAX_SLICES))
    repeated = hashes.groupBy("hash").count().filter("count > 1")
    repeated = broadcast_if_small(repeated.select("hash", n_slices.alias("slices")))
    # Include id in the join key to avoid skew if the texts have to be shuffled.
    keys = broadcast_if_small(
        hashes.select("id", "hash").join(repeated, "hash").distinct()
    )
    candidates = materialize(
        rows.dropna(subset="id").join(keys, ["id", "hash"]), "suspects"
    )

    salted = candidates.withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
    min_ids = candidates.groupBy("hash", "text", "slices").agg(F.min("id").alias("id"))
    min_ids = min_ids.withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
    join_condition = """later.hash = first.hash AND later.slice = first.slice
        AND later.text = first.text AND first.id < later.id"""
    duplicates = salted.alias("later").join(
        min_ids.alias("first").hint("merge"), F.expr(join_condition), "left_semi"
    )
    return duplicates.select("id", "hash", "part")


def _build_permutation_report(
    mask_counts: DataFrame, filter_names: Sequence[str], label_names: Sequence[str]
) -> DataFrame:
    """Build the report from the document count ``n`` per part, failure mask and label mask."""
    orders_sql = ", ".join(
        f"array({', '.join(map(str, order))})"
        for order in permutations(range(len(filter_names)))
    )
    prior_mask = "aggregate(slice(order, 1, position), 0, (bits, one) -> bits | shiftleft(1, one))"
    ordered_names = F.transform(
        "order", lambda index: F.get(F.lit(list(filter_names)), index)
    )
    separator = "" if max(map(len, filter_names)) == 1 else ">"
    steps = (
        mask_counts.withColumn("order", F.expr(f"explode(array({orders_sql}))"))
        .select("*", F.posexplode("order").alias("position", "number"))
        .withColumns(
            {
                "filter_order": F.array_join(ordered_names, separator),
                "step": F.col("position") + 1,
                "arrives": F.expr(f"(fails & {prior_mask}) = 0"),
                "is_failing": F.expr("getbit(fails, number) = 1"),
            }
        )
    )

    def count_if(condition: str, name: str, weight: str = "1") -> Column:
        weighted_count = F.when(F.expr(condition), F.expr(f"n * ({weight})")).otherwise(
            0
        )
        return F.sum(weighted_count).alias(name)

    return (
        steps.groupBy("part", "filter_order", "step")
        .agg(
            count_if("arrives AND NOT is_failing", "kept"),
            count_if("arrives AND is_failing", "removed"),
            count_if("NOT arrives AND is_failing", "redundant"),
            count_if("is_failing AND bit_count(fails) = 1", "unique_fails"),
            *(
                count_if(
                    f"arrives AND is_failing AND getbit(labels, {bit}) = 1",
                    f"{name}_lost",
                )
                for bit, name in enumerate(label_names)
            ),
            # Among the filters a document fails, each runs first in the same number of orders.
            count_if(
                "is_failing",
                "shapley",
                f"{factorial(len(filter_names))} div bit_count(fails)",
            ),
            F.first("number").alias("filter"),
        )
        .withColumn("filter", F.get(F.lit(list(filter_names)), "filter"))
    )
