"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at every word whose hash is a local
maximum within two words on either side. Chunk boundaries therefore depend only on nearby text: a
passage splits into the same chunks of about five words regardless of its position in a document.

Chunks this short also match by chance, so each digest covers a run of consecutive chunks that
reaches ``min_words`` words. A run is removed if a document with a smaller id has the same digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.batches import as_bytes, lengths_to_offsets, text_or_empty
from listing_lake.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    CorpusLookup,
    run_corpus_lookup,
    block_count,
)

# About twelve words at the two ends of a passage fall in chunks shared with the surrounding text,
# so this threshold detects passages of over 50 words with very high probability.
MIN_WORDS = 30

# The hash shifts by one bit per byte, so it depends only on this many trailing bytes.
_WINDOW = 16
_GEAR = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_PEAK_RADIUS = 2

_MAX_ID = np.iinfo(np.int64).max
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_OUTPUT_SCHEMA = (
    "id long, text string, n_words long, n_removed_words long, "
    "removed_spans array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's id and text, removing passages that occur in a document with a smaller id.

    ``n_words`` is the original word count and ``n_removed_words`` the number removed.
    ``removed_spans`` holds half-open code point ranges in the original text, including trailing
    whitespace. Other columns are ignored. Only exact duplicates of at least ``min_words`` words are
    removed, ignoring differences in whitespace; the false match probability is 2^-64 per pair.

    The document with the smallest integer id keeps a passage, and null ids sort last. Duplicates
    within one id are kept, even across duplicate rows. Null, empty and short texts are unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = F.make_valid_utf8(F.col(text_column).cast("string"))
    df = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    total_bytes = df.agg(F.sum(F.octet_length(text_or_empty("text")) + 16)).first()[0]
    lookup = CorpusLookup(
        partial(_get_digest_owners, min_words=min_words),
        _min_owner_per_digest,
        _has_earlier_owner,
        partial(_deduplicate_block, min_words=min_words),
        key_type=np.uint64,
        value_type=np.int64,
    )
    partition_key = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("id")
    )
    n_blocks = block_count(docs, total_bytes, block_bytes)
    deduplicated = run_corpus_lookup(
        df, partition_key, n_blocks, lookup, _OUTPUT_SCHEMA, fan_in
    )
    return deduplicated.toDF(id_column, text_column, *deduplicated.columns[2:])


def gear_hash(data: bytes) -> np.ndarray:
    """Compute ``h = (h << 1) + gear[byte]`` at every byte by doubling the window four times."""
    hashes = _GEAR.take(np.frombuffer(data, np.uint8))
    width = 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << np.uint16(width)
        width *= 2
    return hashes


def chunk_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunk boundaries as word and byte offsets. Each word must end with a space."""
    word_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    hashes = gear_hash(text)[word_ends]
    is_peak = np.ones(len(word_ends), bool)
    for distance in range(1, _PEAK_RADIUS + 1):
        is_peak[distance:] &= hashes[distance:] > hashes[:-distance]
        is_peak[:-distance] &= hashes[:-distance] >= hashes[distance:]
    is_peak[-1:] = True
    last_words = np.flatnonzero(is_peak)
    return np.append(0, last_words + 1), np.append(0, word_ends[last_words] + 1)


class _ChunkRuns:
    """The shortest run of at least ``min_words`` words starting at each chunk of a block."""

    def __init__(self, block: pa.Table, min_words: int):
        self.texts = as_bytes(block["text"].fill_null(""))
        self.n_words, self.spans, digests = [], [], []
        for text in self.texts:
            words = text.split()
            normalized = b" ".join([*words, b""])
            word_bounds, byte_bounds = chunk_bounds(normalized)
            stops = np.searchsorted(word_bounds, word_bounds + min_words)
            stops = stops[stops < len(word_bounds)]
            run_slices = map(slice, byte_bounds.tolist(), byte_bounds[stops].tolist())
            digests.extend(
                map(xxhash.xxh3_64_intdigest, map(normalized.__getitem__, run_slices))
            )
            self.n_words.append(len(words))
            self.spans.append((word_bounds[: len(stops)], word_bounds[stops]))
        run_counts = [len(starts) for starts, _ in self.spans]
        self.offsets = lengths_to_offsets(run_counts)
        self.ids = np.repeat(block["id"].fill_null(_MAX_ID).to_numpy(), run_counts)
        self.digests, self.places = np.unique(
            np.array(digests, np.uint64), return_inverse=True
        )
        self.owners = np.full(len(self.digests), _MAX_ID)
        np.minimum.at(self.owners, self.places, self.ids)


def _get_digest_owners(
    block: pa.Table, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    runs = _ChunkRuns(block, min_words)
    return runs.digests, runs.owners


def _min_owner_per_digest(owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(owners, starts)


def _has_earlier_owner(owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return owners > np.repeat(
        _min_owner_per_digest(owners, starts), np.diff(starts, append=len(owners))
    )


def _deduplicate_block(
    block: pa.Table, elsewhere: np.ndarray, min_words: int
) -> pa.Table:
    runs = _ChunkRuns(block, min_words)
    is_duplicate = (elsewhere[runs.places] > 0) | (runs.ids > runs.owners[runs.places])
    texts = block["text"].to_numpy(zero_copy_only=False).copy()
    n_removed = np.zeros(len(texts), np.int64)
    removed_spans = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(lengths_to_offsets(is_duplicate)[runs.offsets])):
        run_mask = is_duplicate[runs.offsets[row] : runs.offsets[row + 1]]
        starts, stops = (bound[run_mask] for bound in runs.spans[row])
        has_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, has_gap)]
        stops = stops[np.append(has_gap, True)]
        offsets = _word_offsets(texts[row])
        removed_spans[row] = list(
            zip(offsets[starts].tolist(), offsets[stops].tolist())
        )
        n_removed[row] = (stops - starts).sum()
        texts[row] = "".join(_text_outside_spans(texts[row], removed_spans[row]))
    return pa.table(
        {
            "id": block["id"],
            "text": pa.array(texts, pa.string()),
            "n_words": pa.array(runs.n_words, pa.int64()),
            "n_removed_words": n_removed,
            "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
        }
    )


def _word_offsets(text: str) -> np.ndarray:
    """Return the code point offset of each word, followed by the length of the text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = (code_points != 32) & (code_points - np.uint32(9) > 4)
    return np.append(
        np.flatnonzero(in_word & np.append(True, ~in_word[:-1])), len(code_points)
    )


def _text_outside_spans(text: str, spans: list[tuple[int, int]]) -> Iterator[str]:
    offset = 0
    for start, stop in spans:
        yield text[offset:start]
        offset = stop
    yield text[offset:]
