"""Tests for passage-level deduplication."""

import random
from collections.abc import Iterator

import pytest
import xxhash
from pyspark.sql import functions as F

from listing_lake.llm.blocks import FAN_IN
from listing_lake.llm.passages import (
    _GEAR,
    chunk_bounds,
    gear_hash,
    remove_repeated_passages,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, values


def chunks(text: str) -> list[bytes]:
    padded = f"{text} ".encode()
    _, bounds = chunk_bounds(padded)
    return [padded[start:stop] for start, stop in zip(bounds, bounds[1:])]


def test_gear_hash_matches_rolling_reference():
    data = generate_text(1, 40).encode()
    expected = []
    state = 0
    for byte in data:
        state = ((state << 1) + int(_GEAR[byte])) % 2**16
        expected.append(state)
    assert gear_hash(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    original = chunks(f"{prefix} {suffix}")
    edited = chunks(f"{prefix} one more {suffix}")
    assert b"".join(original).decode() == f"{prefix} {suffix} "
    assert 150 < len(original) < 250
    assert len(set(edited) - set(original)) <= 3


@pytest.mark.parametrize("fan_in", [FAN_IN, 9])
def test_removes_only_duplicate_passages_and_keeps_first_occurrence(spark, fan_in):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(300)}
    injected = {}
    for doc_id in range(50, 250):
        passage = generate_text(1_000 + doc_id % 50, 55)
        words = texts[doc_id].split()
        position = random.Random(doc_id).randrange(200)
        passage = passage.replace(" ", "\n ", doc_id % 3)
        texts[doc_id] = " ".join([*words[:position], passage, *words[position:]])
        injected[doc_id] = passage
    texts[299] = f"{texts[299]} {generate_text(1_000, 29)} {generate_text(5_000, 9)}"
    docs = create_documents_df(spark, texts)
    rows = remove_repeated_passages(docs, block_bytes=5_000, fan_in=fan_in).collect()
    assert {row.doc_id for row in rows if row.n_removed_words} == set(range(100, 250))
    for row in rows:
        original = remaining = texts[row.doc_id]
        for start, stop in reversed(row.removed_spans):
            assert original[start:stop].strip() in injected[row.doc_id]
            remaining = remaining[:start] + remaining[stop:]
        assert (row.text, row.n_words) == (remaining, len(original.split()))
        assert row.n_words - row.n_removed_words == len(remaining.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    doubled_text = f"{generate_text(2, 80)} {generate_text(2, 80)}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "short"),
        (5, "short"),
        (6, long_text),
        (8, doubled_text),
    ]
    docs = create_documents_df(
        spark, [*rows, (8, doubled_text), (7, long_text), (None, long_text)]
    )
    docs = docs.withColumns(dict.fromkeys(["id", "node", "n_words"], F.lit("mine")))
    deduplicated = remove_repeated_passages(docs).select("doc_id", "text")
    assert_same_rows(deduplicated, [*rows, (8, doubled_text), (7, ""), (None, "")])
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def reference_chunk_runs(words: list[str], min_words: int) -> Iterator[range]:
    """Yield the shortest run of at least `min_words` words from each chunk, hashing byte by byte."""
    hashes, rolling_hash = [], 0
    for word in words:
        for byte in f"{word} ".encode():
            rolling_hash = (
                2 * rolling_hash + (xxhash.xxh3_64_intdigest(bytes([byte])) >> 48)
            ) % 2**16
        hashes.append(rolling_hash)
    boundaries = [0]
    for i, hash_value in enumerate(hashes):
        before = hashes[max(i - 2, 0) : i]
        after = hashes[i + 1 : i + 3]
        if not after or max(before, default=-1) < hash_value >= max(after):
            boundaries.append(i + 1)
    for start in boundaries:
        if stops := [stop for stop in boundaries if stop - start >= min_words]:
            yield range(start, stops[0])


def test_remaining_words_match_sequential_reference_in_id_order(spark):
    rng = random.Random(3)
    passages = [generate_text(1_000 + n, 20 + 9 * n) for n in range(10)]
    texts = {
        n: " ".join(
            [
                rng.choice(passages),
                generate_text(n, n % 40),
                *rng.choices(passages, k=n % 3),
            ]
        )
        for n in range(80)
    }
    seen, expected = set(), []
    for doc_id, text in texts.items():
        words = text.split()
        runs = {
            run: tuple(words[i] for i in run) for run in reference_chunk_runs(words, 30)
        }
        removed = {i for run, passage in runs.items() if passage in seen for i in run}
        seen.update(runs.values())
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(removed),
            )
        )
    deduplicated = remove_repeated_passages(
        create_documents_df(spark, texts), block_bytes=8_000
    )
    actual = values(deduplicated, "doc_id", "text", "n_removed_words")
    assert [
        (doc_id, text.split(), n_removed) for doc_id, text, n_removed in actual
    ] == expected
    assert 30 < sum(n_removed > 0 for *_, n_removed in actual) < 80
