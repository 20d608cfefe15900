"""Tests for piecewise hash fingerprints and their similarity scores."""

import random
import string
import zlib
from itertools import pairwise

from pyspark.sql import functions as F

from listing_lake.llm.fingerprints import (
    WINDOW,
    _rolling_hash,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, values


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    df = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    result_df = df.select(
        "n", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    return [score for _, score in values(result_df)]


def reference_rolling_hashes(data: bytes) -> list[int]:
    hashes = []
    window_sum = 0
    weighted_sum = 0
    shift_hash = 0
    for i, byte in enumerate(data):
        weighted_sum += WINDOW * byte - window_sum
        window_sum += byte - (data[i - WINDOW] if i >= WINDOW else 0)
        shift_hash = (shift_hash << 5 ^ byte) % 2**32
        hashes.append((window_sum + weighted_sum + shift_hash) % 2**32)
    return hashes


def reference_fingerprint(data: bytes) -> str:
    alphabet = string.ascii_letters.swapcase() + string.digits + "+/"
    hashes = reference_rolling_hashes(data)

    def find_boundaries(block_size: int) -> list[int]:
        return [
            i + 1
            for i, value in enumerate(hashes)
            if value % block_size == block_size - 1
        ]

    def build_signature(block_size: int) -> str:
        chunks = dict.fromkeys(
            data[a:b] for a, b in pairwise([0, *find_boundaries(block_size), len(data)])
        )
        return "".join(alphabet[zlib.crc32(chunk) % 64] for chunk in chunks if chunk)

    block_size = 3
    while block_size * 64 < len(data):
        block_size *= 2
    while block_size > 3 and len(find_boundaries(block_size)) < 32:
        block_size //= 2
    while len(build_signature(block_size)) > (
        128 if len(build_signature(2 * block_size)) > 32 else 2_048
    ):
        block_size *= 2
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def test_rolling_hash_matches_bytewise_reference():
    data = generate_text(1, 30).encode()
    assert _rolling_hash(data).tolist() == reference_rolling_hashes(data)


def test_fingerprints_match_bytewise_reference(spark):
    texts = [generate_text(n, n * n) for n in range(40)] + [
        (generate_text(n, 6) + "\n") * 90 for n in range(20)
    ]
    texts += [
        "".join(f"{generate_text(n, 4)} {line}\n" for line in range(200))
        for n in range(60)
    ]
    result_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    assert_same_rows(
        result_df, enumerate(reference_fingerprint(text.encode()) for text in texts)
    )


def test_shared_repetitive_prefix_does_not_create_near_duplicates(spark):
    def make_pair(seed: int) -> tuple[str, str]:
        line = generate_text(seed, random.Random(seed).randint(2, 25)) + "\n"
        prefix = line * (4_400 // len(line))
        return prefix + generate_text(1_000 + seed, 3_900), prefix + generate_text(
            2_000 + seed, 3_900
        )

    assert max(compute_similarities(spark, list(map(make_pair, range(400))))) < 0.3


def test_similarity_decreases_with_edit_size(spark):
    pairs = []
    for seed, n_words in enumerate([80, 700, 9_000]):
        text, other_text = generate_text(seed, n_words), generate_text(
            seed + 10, n_words
        )
        third = len(text) // 3
        edits = [
            text,
            f"{text[:third]} x {text[third:]}",
            text[:-third] + other_text[:third],
            other_text,
        ]
        pairs += [(text, edited) for edited in edits]
    scores = compute_similarities(spark, pairs)
    for identical, inserted, rewritten, unrelated in zip(*[iter(scores)] * 4):
        assert (
            identical == 1
            and inserted > 0.85
            and 0.4 < rewritten < 0.85
            and unrelated == 0
        )


def test_suffix_of_very_long_text_affects_similarity(spark):
    text = generate_text(1, 500_000)
    assert 0.9 < compute_similarities(spark, [(text, text + " end")])[0] < 1


def test_only_equal_block_sizes_are_compared(spark):
    cases = [
        ("6:abcdefghij:klmn", "6:abcdefghXY:KLMN", 0.8),
        ("6:ABCDEFGH:abcdefgh", "12:abcdefXY:klmn", 0.75),
        ("12:abcdefXY:klmn", "6:ABCDEFGH:abcdefgh", 0.75),
        ("6:abcdefgh:abcd", "24:abcdefgh:abcd", 0.0),
        ("6:abcXefgX:k", "6:abcYefgY:k", 0.0),
        ("3:ab:a", "3:ab:a", 1.0),
        ("3::", "3:abcde:ab", 0.0),
        ("nonsense", "3:abcde:ab", 0.0),
        (None, "3::", None),
    ]
    df = create_df(spark, "a string, b string", [case[:2] for case in cases])
    assert_same_rows(df.withColumn("likeness", fingerprint_similarity("a", "b")), cases)


def test_fingerprint_handles_edge_case_rows(spark):
    df = create_documents_df(
        spark, [(1, None), (2, ""), (3, "a" * 9_999), (3, "a" * 9_999), (None, "é")]
    )
    df = df.withColumn("fingerprint", F.lit(0)).withColumn(
        "fingerprint", fingerprint("text")
    )
    accented, null, empty, original, duplicate = (
        value for _, value in values(df, "doc_id", "fingerprint")
    )
    assert (
        null == empty == "3::"
        and original == duplicate
        and len({accented, null, original}) == 3
    )
    assert df.limit(0).collect() == []
