"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over a seven-byte window splits the text into chunks of roughly the block size, and
each chunk adds one character to a signature. An edit changes only the characters of the affected
chunks. Duplicate chunks are skipped, so a repeated line cannot dominate the signature.
A fingerprint has the format ``size:signature:signature``, with signatures at the block size and at
twice that size, so texts of somewhat different lengths still have a block size in common.

Chunks are hashed with CRC-32, so the fingerprints are not compatible with those of other tools.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName
from listing_lake.llm.batches import as_bytes, make_text_udf

# The block size targets between SIGNATURE_LENGTH / 2 and SIGNATURE_LENGTH chunks.
SIGNATURE_LENGTH = 64
MIN_BLOCK_SIZE = 3
WINDOW = 7

# Double the block size for signatures longer than _LONG if enough chunks remain, and always above
# _LONGEST, since the cost of comparing two signatures is the product of their lengths.
_FEWEST = SIGNATURE_LENGTH // 2 + 1
_LONG = 2 * SIGNATURE_LENGTH
_LONGEST = 32 * SIGNATURE_LENGTH
_MAX_DOUBLINGS = 29
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of the full text, regardless of length, without truncation.

    Null and empty text both return ``3::``. An empty table produces no rows.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_fingerprint, as_bytes(texts)), pa.string())

    return make_text_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, common_run: int = 4
) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, based on signature edit distance.

    Identical fingerprints score 1. Otherwise the best pair of signatures with the same block size
    is used, provided they share a substring of length ``common_run``, which is rare for unrelated
    texts. Malformed fingerprints and block sizes more than a factor of two apart score 0. Null
    input returns null.
    """

    def score(sig_a: Column, sig_b: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(sig_a) - common_run + 1)
        has_overlap = F.exists(
            starts, lambda i: sig_b.contains(F.substring(sig_a, i, common_run))
        )
        distance = F.levenshtein(sig_a, sig_b) / F.greatest(
            F.length(sig_a), F.length(sig_b)
        )
        return F.when(F.length(sig_a) >= common_run, F.when(has_overlap, 1 - distance))

    def compare(fp_a: Column, fp_b: Column) -> Column:
        (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = _parse_fingerprint(
            fp_a
        ), _parse_fingerprint(fp_b)
        same_size_score = F.greatest(score(fine_a, fine_b), score(coarse_a, coarse_b))
        best_score = (
            F.when(fp_a == fp_b, 1.0)
            .when(size_a == size_b, same_size_score)
            .when(size_a * 2 == size_b, score(coarse_a, fine_b))
            .when(size_a == size_b * 2, score(fine_a, coarse_b))
        )
        return F.when(
            fp_a.isNotNull() & fp_b.isNotNull(), F.coalesce(best_score, F.lit(0.0))
        )

    # Bind the fingerprints as lambda arguments so each is evaluated once and can be a UDF result.
    return F.zip_with(F.array(left), F.array(right), compare)[0]


def _parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring_index(value, ":", 1).try_cast("int").cast("long"),
        F.substring_index(F.substring_index(value, ":", 2), ":", -1),
        F.substring_index(value, ":", -1),
    )


def _fingerprint(data: bytes) -> str:
    hashes = _rolling_hash(data) + np.uint32(1)
    # Every block size is three times a power of two, so the smallest yields all possible boundaries.
    candidate_ends = np.flatnonzero(hashes % np.uint32(MIN_BLOCK_SIZE) == 0)
    candidate_hashes = hashes[candidate_ends]

    def find_boundaries(level: int) -> list[int]:
        return (
            candidate_ends[candidate_hashes & np.uint32(2**level - 1) == 0] + 1
        ).tolist()

    def build_signature(level: int) -> str:
        chunks = (
            data[start:stop]
            for start, stop in pairwise([0, *find_boundaries(level), len(data)])
        )
        distinct_crcs = dict.fromkeys([zlib.crc32(chunk) for chunk in chunks if chunk])
        return "".join([_ALPHABET[crc % 64] for crc in distinct_crcs])

    level = 0
    while (MIN_BLOCK_SIZE << level) * SIGNATURE_LENGTH < len(data):
        level += 1
    while len(find_boundaries(level)) + 1 < _FEWEST and level:
        level -= 1
    fine = build_signature(level)
    coarse = build_signature(level + 1)
    while (
        len(fine) > (_LONGEST if len(coarse) < _FEWEST else _LONG)
        and level < _MAX_DOUBLINGS
    ):
        level, fine, coarse = level + 1, coarse, build_signature(level + 2)
    return f"{MIN_BLOCK_SIZE << level}:{fine}:{coarse}"


def _rolling_hash(data: bytes) -> np.ndarray:
    """Hash the window ending at each byte as its sum + recency-weighted sum + shifted XOR."""
    padded = np.frombuffer(bytes(WINDOW) + data, np.uint8).astype(np.uint32)
    window_sum, weighted_sum, shifted_xor = np.zeros((3, len(data)), np.uint32)
    for lag in range(WINDOW):
        lagged = padded[WINDOW - lag : len(padded) - lag]
        window_sum += lagged
        weighted_sum += window_sum
        shifted_xor ^= lagged << np.uint32(5 * lag)
    return window_sum + weighted_sum + shifted_xor
