"""Tests for mixing sources according to target weights."""

import math
import random

import pytest
from pyspark.sql import functions as F

from listing_lake.llm.batches import word_count
from listing_lake.llm.mixing import mix_sources, repeat_rows
from tests.llm.corpus import create_documents_df, get_physical_plan
from tests.support import assert_same_rows, create_df, values

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(
    sizes: dict[str, int], weights: dict[str, int], total: float
) -> dict[str, float]:
    """Allocate the total by weight, cap each source at twice its size and redistribute the excess."""
    targets = {
        source: total * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    for source, size in sizes.items():
        if targets[source] > 2 * size:
            remaining = {other: sizes[other] for other in sizes if other != source}
            return {source: 2.0 * size} | reference_targets(
                remaining, weights, total - 2 * size
            )
    return targets


def reference_rates(sizes: list[int], target: float) -> list[float]:
    """Find exponentially tilted rates that meet the target by bisection on the dual variable."""
    low, high = -50.0, 1.0
    for _ in range(100):
        dual = (low + high) / 2
        rates = [math.exp(min(dual * size, math.log(2))) for size in sizes]
        expected_size = sum(rate * size for rate, size in zip(rates, sizes))
        low, high = (dual, high) if expected_size < target else (low, dual)
    return rates


def test_targets_and_rates_match_reference_solver(spark):
    rng = random.Random(2)
    weights = dict(zip("abcde", [5, 2, 1, 5, 2]))
    rows = [(n, rng.choice("aaaabbbcccdee"), rng.randint(1, 400)) for n in range(500)]
    docs_by_source = {
        name: {n: size for n, source, size in rows if source == name}
        for name in weights
    }
    sizes = {
        name: sum(doc_sizes.values()) for name, doc_sizes in docs_by_source.items()
    }
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()))
    rates = {}
    for name, doc_sizes in docs_by_source.items():
        rates |= zip(
            doc_sizes, reference_rates(list(doc_sizes.values()), targets[name])
        )
    mixed = mix_sources(create_df(spark, SIZES_SCHEMA, rows), [5, 2, 1])
    assert dict(values(mixed, "source", "target")) == pytest.approx(targets)
    assert dict(values(mixed, "doc_id", "rate")) == pytest.approx(rates, abs=2e-3)
    assert min(rates.values()) < 1 and max(rates.values()) == 2


def test_targets_follow_weights_and_redistribute_excess(spark):
    # In code point order the weights are 5, 2, 1, 5. Of 2,400 words, B is capped at 200, then
    # the null source is capped at 1,000, and the remaining 1,200 are split 2:1.
    sizes = {"B": 100, "a": 500, "é": 500, None: 500}
    rows = [
        (n, source, 10) for source, size in sizes.items() for n in range(size // 10)
    ]
    mixed = mix_sources(create_df(spark, SIZES_SCHEMA, rows), [5, 2, 1])
    sampled_sizes = mixed.groupBy("source", "source_size", "target").agg(
        F.sum(F.expr("size * copies"))
    )
    expected = [
        ("B", 100, 200.0),
        ("a", 500, 800.0),
        ("é", 500, 400.0),
        (None, 500, 1_000.0),
    ]
    assert_same_rows(sampled_sizes, [(*row, row[2]) for row in expected])
    assert "Python" not in get_physical_plan(mixed)


def test_rates_are_exponentially_tilted_and_meet_targets(spark):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["up", "down", "nearly full"]
    rows = [
        (n, sources[n % 8], math.ceil(rng.lognormvariate(5, 1.3))) for n in range(4_000)
    ]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in sources
    }
    target_rates = {"hot": 0.9, "up": 1.5, "down": 0.02, "nearly full": 1.99}
    weights = {source: rate * sizes[source] for source, rate in target_rates.items()}
    budget = sum(weights.values()) / sum(sizes.values())
    docs = create_df(spark, SIZES_SCHEMA, rows)
    mixed = mix_sources(docs, weights, budget).toPandas()
    for source, group in mixed.groupby("source"):
        assert (group.rate * group["size"]).sum() == pytest.approx(
            weights[source], rel=2e-4
        )
        rounding_error = abs((group.copies * group["size"]).sum() - weights[source])
        assert rounding_error <= group["size"].max() / 2
        unclipped = group[group.rate.between(1e-100, 1.999)]
        duals = unclipped.rate.map(math.log) / unclipped["size"]
        assert duals.max() == pytest.approx(duals.min())
    assert ((mixed.copies - mixed.rate).abs() < 1).all() and mixed.copies.max() == 2
    repartitioned_mix = mix_sources(docs.repartition(5), weights, budget)
    assert values(repartitioned_mix, "doc_id", "copies") == sorted(
        zip(mixed.doc_id, mixed.copies)
    )


def test_rate_is_uniform_within_source_without_length_tilt(spark):
    docs = create_df(spark, SIZES_SCHEMA, [(n, "a", 1 + n) for n in range(50)])
    rates = values(mix_sources(docs, [1], budget=0.5, length_tilt=0), "rate")
    assert rates == pytest.approx([0.5] * 50, rel=2e-4)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", -3),
        (None, "a", 7),
        (3, "a", 10**9),
        (3, "a", 10**9),
    ]
    rows += [(4, "wordless", 0), (5, "unwanted", 9), (6, "unwanted", 0)]
    docs = create_df(spark, SIZES_SCHEMA, rows).withColumns(
        dict.fromkeys(["rate", "_plan"], F.lit("mine"))
    )
    mixed = mix_sources(docs, {"a": 1, "wordless": 1, None: 1}, budget=3)
    copies = [1, 1, 2, 2, 2, 1, 0, 0]
    expected = [(row[0], n, "mine") for row, n in zip(rows, copies)]
    assert_same_rows(mixed.select("doc_id", "copies", "_plan"), expected)
    assert values(repeat_rows(mixed), "doc_id") == [None, None, 1, 2, 3, 3, 3, 3, 4]
    assert mix_sources(docs.limit(0), [1]).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, [1, -1])


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = {
        0: None,
        1: "",
        2: " a\tb\nc\vd\fe\rf ",
        3: "a\u00a0b\x1cc",
        4: "w " * 500_000,
    }
    word_counts = create_documents_df(spark, texts).select("doc_id", word_count("text"))
    assert values(word_counts) == [(0, 0), (1, 0), (2, 6), (3, 1), (4, 500_000)]
