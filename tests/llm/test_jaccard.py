"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_lake.llm import jaccard
from listing_lake.llm.blocks import FAN_IN
from listing_lake.llm.jaccard import JaccardJoin, Threshold, _similarity
from listing_lake.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    reference_connected_components,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, values


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def reference_similar_pairs(
    sets: dict[int, set], threshold: str
) -> dict[tuple[int, int], float]:
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if not sets[left].isdisjoint(sets[right])
        and len(sets[left] & sets[right])
        >= Fraction(threshold) * len(sets[left] | sets[right])
    }


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicates above and below each threshold, a long chain and edge cases."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\ntwo ",
        "two one",
        "É",
        "é",
    ]
    texts += ["a\u00a0b c d", "a b c d", "x " * 50, "x " * 9, generate_text(9, 20_000)]
    for cluster in range(4):
        original = generate_text(cluster, 60 + 40 * cluster)
        texts += [replace_random_words(original, seed % 7, seed) for seed in range(25)]
        texts += [
            original + " " + generate_text(50 + n_extra, n_extra)
            for n_extra in range(0, 30, 4)
        ]
    chain_words = generate_text(7, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 5)]
    texts += [
        " ".join(random.Random(n).choices("abc", k=3 + n % 30)) for n in range(60)
    ]
    return dict(zip(random.Random(0).sample(range(-500, 10**6), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "threshold", "fan_in"),
    [(3, "0.9", FAN_IN), (5, "0.8", FAN_IN), (2, "0.5", FAN_IN), (5, "0.8", 8)],
)
def test_components_and_pairs_match_brute_force(spark, n, threshold, fan_in):
    texts = make_edge_case_corpus()
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    edges = reference_similar_pairs(sets, threshold)
    components = reference_connected_components(sets, edges)
    docs = create_documents_df(spark, texts)
    join = JaccardJoin(docs, n, float(threshold), block_bytes=4_000, fan_in=fan_in)
    actual = join.classes().select("doc_id", "n_shingles", "component_id")
    assert_same_rows(
        actual, [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]
    )
    representatives = set(values(join.membership(), "representative"))
    assert_same_rows(
        join.pairs(),
        [(*pair, edges[pair]) for pair in edges if set(pair) <= representatives],
    )
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert values(join.link_counts()) == sorted(
        (doc_id, degrees[doc_id]) for doc_id in sets
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs = create_documents_df(
        spark, {1: " ".join(words), 2: " ".join(words[:11]), 3: " ".join(words[2:])}
    )
    assert values(JaccardJoin(docs, 3, 0.9).pairs()) == [(1, 2, 0.9)]


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    counts, verify = [], JaccardJoin._verified

    def count_and_verify(join, candidates):
        counts.append(candidates.count())
        return verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return counts


def test_templated_pages_produce_few_candidate_pairs(spark, verified):
    rng = random.Random(1)
    words = generate_text(1, 300).split()
    texts = {}
    for doc_id in range(600):
        words[12::25] = [f"slot{slot}-{rng.randrange(10)}" for slot in range(12)]
        texts[doc_id] = " ".join(words)
    sets = {doc_id: set(map(hash, shingles(text, 3))) for doc_id, text in texts.items()}
    edges = reference_similar_pairs(sets, "0.9")
    components = JaccardJoin(create_documents_df(spark, texts), 3, 0.9).classes()
    assert dict(
        values(components, "doc_id", "component_id")
    ) == reference_connected_components(sets, edges)
    assert 0 < len(edges) <= sum(verified) < len(texts)


def test_compares_set_summaries_of_different_lengths(spark):
    words = [f"w{i}" for i in range(2_160)]
    docs = create_documents_df(
        spark, {size: " ".join(words[:size]) for size in (1_943, 1_944, 2_160)}
    )
    pairs = JaccardJoin(docs, 1, 0.9).pairs()
    assert values(pairs, "one", "other") == [(1_943, 1_944), (1_944, 2_160)]


def test_near_duplicate_classes_query_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    sets = {
        doc_id: set(map(hash, shingles(text, 3)))
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    components = reference_connected_components(
        sets, reference_similar_pairs(sets, "0.9")
    )
    expected = [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]
    assert_same_rows(near_duplicate_classes(spark, sample_dir), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    original = generate_text(1, 300)
    texts = {doc_id: replace_random_words(original, 1, doc_id) for doc_id in range(600)}
    components = JaccardJoin(create_documents_df(spark, texts)).classes()
    assert set(values(components, "component_id")) == {0}
    assert sum(verified) < 20 * len(texts)


def test_block_size_is_bounded_for_heavily_duplicated_input(spark, monkeypatch):
    count_documents = jaccard._count_documents

    def count_with_size_check(block, n):
        assert block["text"].nbytes < 20_000
        return count_documents(block, n)

    monkeypatch.setattr(jaccard, "_count_documents", count_with_size_check)
    docs = create_documents_df(spark, dict.fromkeys(range(400), generate_text(1, 200)))
    members = JaccardJoin(docs, block_bytes=5_000).membership()
    assert set(values(members, "representative")) == {0}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "A B"), (3, "c"), (3, "d")]
    )
    docs = docs.withColumns(
        dict.fromkeys(["id", "digest", "component_id", "node"], F.lit(0))
    )
    assert values(JaccardJoin(docs).classes(), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert JaccardJoin(docs.limit(0)).classes().collect() == []


@settings(deadline=None, max_examples=300)
@given(*[st.sets(st.integers(0, 24), min_size=1)] * 2, st.integers(1, 10))
def test_suffix_filter_has_no_false_negatives(left, right, tenths):
    actual = _similarity(
        np.array(sorted(left)), np.array(sorted(right)), Threshold(tenths, 10)
    )
    meets_threshold = 10 * len(left & right) >= tenths * len(left | right)
    assert actual == (
        len(left & right) / len(left | right) if meets_threshold else None
    )
