"""Tests for targeted resampling against a reference that builds and hashes each n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_lake.llm.prefix_crc import substring_crcs, running_crcs
from listing_lake.llm.queries import benchmark_like_draw
from listing_lake.llm.targeting import Features, TargetModel, importance_sample
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, values

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n",
        "?!",
        "one",
        "One, TWO;three\x00four",
        "ÉCOLE école İ 海 🌊\xa0x",
    ),
    *(
        "a_b-c`d{e@f[g/h:i\x7fj 09",
        "x" * 300_000 + " y " + "é" * 2_100,
        generate_text(1, 300_000),
    ),
]


def reference_sample(docs, target, features, percent, min_words, seed) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(features.shortest, features.longest + 1)
        ngrams = (words[i : i + n] for n in sizes for i in range(len(words) - n + 1))
        return [zlib.crc32(b" ".join(ngram)) % features.n_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    n_raw, n_target = (
        counts.total() + features.n_buckets for counts in (raw_counts, target_counts)
    )
    rows = []
    for doc_id, text in docs:
        ratios = [
            (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            [doc_id, len(ratios), weight, weight + noise, None, len(tokenize(text))]
        )
    eligible = [row for row in rows if row[5] >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


def test_substring_crcs_from_prefix_crcs_match_zlib():
    rng = random.Random(1)
    data = rng.randbytes(2 * 2**20 + 77)
    boundaries = [0, 1, 63, 64, 65, 128, 4096, 2**20 - 1, 2**20, 2**20 + 1, len(data)]
    offsets = np.array(sorted({*boundaries, *rng.sample(range(len(data)), 20)}))
    prefix_crcs = running_crcs(np.frombuffer(data, np.uint8), offsets)
    starts, stops = np.triu_indices(len(offsets))
    actual = substring_crcs(
        prefix_crcs[starts], prefix_crcs[stops], offsets[stops] - offsets[starts]
    )
    assert actual.tolist() == [
        zlib.crc32(data[a:b]) for a, b in zip(offsets[starts], offsets[stops])
    ]


@pytest.mark.parametrize(
    "features", [Features(1, 1), Features(1, 3, 97), Features(4, 4)]
)
def test_sample_matches_reference_on_edge_case_rows(spark, features):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n % 40)) for n in range(20, 200)),
    ]
    rows += [
        rows[-1],
        rows[-1],
        (None, generate_text(2, 30)),
        (None, None),
        (-5, generate_text(3, 30)),
    ]
    target = [generate_text(n, 30) for n in range(20, 40)] + [None, ""]
    conflicting_columns = dict.fromkeys(
        ["id", "score", "rank", "found", "weight"], F.lit("clash")
    )
    docs = (
        create_documents_df(spark, rows).withColumns(conflicting_columns).repartition(3)
    )
    model = TargetModel.fit(
        docs, create_documents_df(spark, enumerate(target)), features
    )
    actual = importance_sample(docs, model, share=0.29, min_words=5, seed=7)
    assert_same_rows(actual, reference_sample(rows, target, features, 29, 5, 7))


def test_gains_are_correct_when_count_products_exceed_64_bits(spark, monkeypatch):
    original_count, scale = Features.count, 10**13
    monkeypatch.setattr(Features, "count", lambda *args: original_count(*args) * scale)
    docs, target = (
        create_documents_df(spark, [(1, text)]) for text in ("a b b b", "a a a b")
    )
    gains = TargetModel.fit(docs, target, Features(1, 1)).gains
    assert [gains[zlib.crc32(word) % 10_000] for word in (b"a", b"b")] == [1098, -1099]


def test_ties_at_cutoff_prefer_smaller_id(spark):
    rows = [(doc_id, "same") for doc_id in range(20_000)]
    features = Features(1, 1)
    expected = reference_sample(rows, [], features, 50, 0, 0)
    cutoff_score = min(row[3] for row in expected if row[4])
    assert any(row[3] == cutoff_score and row[4] is None for row in expected)
    docs = create_documents_df(spark, rows)
    model = TargetModel.fit(docs, create_documents_df(spark, []), features)
    assert_same_rows(importance_sample(docs, model, share=0.5), expected)


def test_selects_nothing_from_too_few_documents(spark):
    empty_docs = create_documents_df(spark, [])
    single_doc = create_documents_df(spark, {1: "a b"})
    model = TargetModel.fit(empty_docs, empty_docs)
    assert importance_sample(empty_docs, model, 0.5).count() == 0
    assert values(importance_sample(single_doc, model, 0.5), "weight", "rank") == [
        (0, None)
    ]
    assert values(importance_sample(single_doc, model, 1, min_words=3), "rank") == [
        None
    ]
    with pytest.raises(ValueError):
        importance_sample(single_doc, model, 10)


def test_benchmark_like_draw_matches_reference_for_every_document(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    target = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    rows = list(zip(docs["doc_id"], docs["text"]))
    expected = reference_sample(rows, target, Features(1, 1, 10_000), 10, 20, 2024)
    actual = benchmark_like_draw(spark, sample_dir)
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert_same_rows(actual, expected)
