"""Tests for document selection by importance resampling."""

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from listing_lake.llm.batches import uniform
from listing_lake.llm.quality import ImportanceModel, resample, resample_from_labels
from listing_lake.sources.tables import read_table
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import create_df, values

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_feature_counts(text: str) -> np.ndarray:
    """Count word and word-shape unigrams and bigrams, hashing them one at a time into 256 buckets."""

    def classify_byte(byte: int) -> int:
        byte_ranges = (b"az", b"AZ", b"09", b"\x80\xff")
        return next((low for low, high in byte_ranges if low <= byte <= high), byte)

    def hash_bigram(first: int, second: int) -> int:
        mixed = first * 0x9E3779B97F4A7C15 % 2**64
        return (mixed ^ mixed >> 32) + second

    counts = np.zeros(256, int)
    prev_hash = 1
    prev_shape = 1
    for word in text.encode().split():
        word_hash = xxhash.xxh3_64_intdigest(word.decode().lower().encode())
        first, middle, last = (classify_byte(word[i]) for i in (0, len(word) // 2, -1))
        shape = first << 17 | middle << 9 | last << 1 | (word_hash == prev_hash)
        for ngram in (
            word_hash,
            hash_bigram(prev_hash, word_hash),
            shape,
            hash_bigram(prev_shape, shape),
        ):
            counts[ngram * 0xD6E8FEB86659FD93 % 2**64 >> 56] += 1
        prev_hash, prev_shape = word_hash, shape
    return counts


def test_selection_generalizes_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 3 > 0
    held_out = resample_from_labels(docs, labels.filter(is_train)).join(
        labels.filter(~is_train), "doc_id"
    )
    keep_rates = dict(
        values(held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_log_weight_matches_reference_log_likelihood_ratio(spark):
    texts = {
        n: generate_text(n, 5 + 9 * n) + " BUY!! now\tNow 24/7 Été" * (n % 3)
        for n in range(30)
    }
    counts = {doc_id: reference_feature_counts(text) for doc_id, text in texts.items()}
    raw_counts = sum(counts.values()) + 1
    target_counts = sum(counts[doc_id] for doc_id in range(0, 30, 3))
    raw_probs = raw_counts / raw_counts.sum()
    log_ratios = np.log(
        (target_counts + 256 * raw_probs) / (target_counts.sum() + 256) / raw_probs
    )
    docs = create_documents_df(spark, texts)
    model = ImportanceModel.fit(docs, docs.filter("doc_id % 3 = 0"), bucket_bits=8)
    actual = [
        weight for _, weight in values(docs.select("doc_id", model.log_weight("text")))
    ]
    assert actual == pytest.approx([counts[doc_id] @ log_ratios for doc_id in texts])


def test_ranks_match_sorted_gumbel_perturbed_weights(spark):
    texts = {n: generate_text(n, 1 + n % 7) for n in range(200)}
    docs = create_documents_df(spark, texts)
    log_ratios = np.random.default_rng(0).normal(0, 0.3, 256)
    scores = {
        doc_id: reference_feature_counts(texts[doc_id]) @ log_ratios
        - math.log(-math.log(draw))
        for doc_id, draw in values(docs.select("doc_id", uniform("doc_id", F.lit(0))))
    }
    ranking = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    actual = resample(docs, ImportanceModel(log_ratios), 0.3)
    assert values(actual, "rank", "doc_id", "kept") == [
        (rank, doc_id, rank <= 60) for rank, doc_id in ranking
    ]


def test_samples_documents_in_proportion_to_weights(spark):
    # Each word yields four n-grams, so a two-word text has three times the weight of a one-word text.
    model = ImportanceModel(np.full(16, math.log(3) / 4))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 2) AS text"
    )
    sampled_ids = values(resample(docs, model, 0.05).filter("kept"), "doc_id")
    assert len(sampled_ids) == 1_000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=50)
    assert (
        values(resample(docs.repartition(3), model, 0.05).filter("kept"), "doc_id")
        == sampled_ids
    )
    assert (
        values(resample(docs, model, 0.05, seed=1).filter("kept"), "doc_id")
        != sampled_ids
    )


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, generate_text(1, 400_000)),
        (4, "same"),
        (4, "same"),
        (None, "é"),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["id", "trusted", "rank"], F.lit("x"))
    )
    scored = resample_from_labels(
        docs, create_df(spark, LABELS_SCHEMA, [(3, None), (None, None)])
    )
    assert values(scored, "doc_id", "log_weight", "kept") == [
        (None, pytest.approx(0), True),
        (1, None, False),
        (2, None, False),
        (3, pytest.approx(0), True),
        *[(4, pytest.approx(0), True)] * 2,
    ]
    assert values(scored, "rank") == [1, 2, 3, 4, 5, 6]
    assert (
        resample_from_labels(
            docs.limit(0), create_df(spark, LABELS_SCHEMA, [(3, 1)])
        ).collect()
        == []
    )
