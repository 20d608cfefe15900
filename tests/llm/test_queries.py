"""Tests for the predefined queries' settings against full-table reference implementations."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from listing_lake.llm import queries
from tests.llm.corpus import reference_connected_components
from tests.support import assert_same_rows, create_df, values


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_clusters_same_label_embeddings_that_meet_threshold(spark, tmp_path):
    angles = np.cumsum(np.arccos([1, 0.98001, 0.97999, 0.98001, 0.999, 0.98001]))
    labels = [1, 1, 1, 1, 2, 2]
    rows = [
        (n, [np.cos(angle), np.sin(angle)], labels[n]) for n, angle in enumerate(angles)
    ]
    schema = "vec_id bigint, embedding array<double>, label int"
    create_df(spark, schema, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    components = reference_connected_components(range(6), [(0, 1), (2, 3), (4, 5)])
    actual = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_same_rows(
        actual,
        [(vec_id, 1, root, vec_id == root) for vec_id, root in components.items()],
    )


def test_removes_words_iff_document_repeats_long_passage(spark, sample_dir):
    def find_docs_with_repeats(length: int) -> set[int]:
        first_seen, doc_ids = {}, set()
        for doc in sorted(
            read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        ):
            words = split_on_whitespace(doc["text"])
            ngrams = (
                hash(tuple(words[i : i + length]))
                for i in range(len(words) - length + 1)
            )
            if {first_seen.setdefault(ngram, doc["doc_id"]) for ngram in ngrams} - {
                doc["doc_id"]
            }:
                doc_ids.add(doc["doc_id"])
        return doc_ids

    modified = queries.deduplicated_passages(spark, sample_dir).filter(
        "n_removed_words > 0"
    )
    assert (
        set()
        < find_docs_with_repeats(60)
        <= set(values(modified, "doc_id"))
        <= find_docs_with_repeats(30)
    )


def test_source_mix_targets_match_water_filling_reference(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    sources = sorted(
        {doc["source"] for doc in docs}, key=lambda name: (name is None, name)
    )
    sizes = np.zeros(len(sources))
    for doc in docs:
        sizes[sources.index(doc["source"])] += len(split_on_whitespace(doc["text"]))
    weights = np.resize([5, 2, 1], len(sources))
    low = 0
    high = 2 * sizes.sum()
    for _ in range(99):
        targets = np.minimum(weights * (level := (low + high) / 2), 2 * sizes)
        low, high = (level, high) if targets.sum() < 1.5 * sizes.sum() else (low, level)
    mixed = (
        queries.source_mix(spark, sample_dir).groupBy("source", "target").sum("taken")
    )
    for source, target, sampled_size in mixed.collect():
        assert target == pytest.approx(targets[sources.index(source)])
        assert sampled_size == pytest.approx(target, rel=0.1)


def test_quality_selection_matches_positive_rate_and_agrees_with_labels(
    spark, sample_dir
):
    is_kept = dict(
        values(queries.quality_selection(spark, sample_dir), "doc_id", "kept")
    )
    is_positive = {
        row["doc_id"]: row["quality"] == 1 for row in read_rows(sample_dir, "labels")
    }
    assert sum(is_kept.values()) == round(
        len(is_kept) * np.mean(list(is_positive.values()))
    )
    assert (
        np.mean([is_kept[doc_id] == label for doc_id, label in is_positive.items()])
        > 0.9
    )
