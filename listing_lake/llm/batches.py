"""Helpers for processing Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, as_column

# The intermediate arrays built from a slice take roughly 30 times its size.
SLICE_BYTES = 2**20

# By default Spark sends up to 64 MB per batch, and the JVM and the worker each hold two copies.
BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PARTIAL_SUMS = 16


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, for small executors and long texts.

    Operators never modify the session config; the jobs that run them call this first.
    """
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def text_or_empty(text: ColumnOrName) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace. Null has zero words."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices of roughly ``target_size``. Rows are never split."""
    bins = (np.cumsum(sizes + 16, dtype=np.int64) - 1) // target_size
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy())


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to slices of texts, treating null as empty."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield func(texts[row_slice])

    return lambda text: F.arrow_udf(apply_to_slices, return_type)(text_or_empty(text))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous UTF-8 buffer, along with their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 buffer and offsets; the inverse of ``flatten_texts``."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


class Words(NamedTuple):
    """Dictionary-encoded words. Text i has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_texts(texts)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        is_start[text_starts] = in_word[text_starts]
        packed = data[in_word]
        words = unflatten_texts(
            packed, np.append(np.flatnonzero(is_start[in_word]), len(packed))
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        distinct_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct))
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def extend_hash(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining each prefix hash with the hash of the next element."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    return mixed


def sum_over_batches(
    df: DataFrame,
    length: int,
    compute_terms: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``compute_terms`` yields for each batch of rows.

    Each task emits one vector, and the driver collects a fixed number of partial sums.
    """

    def make_reducer(get_vectors: Callable[[pa.RecordBatch], Iterator[np.ndarray]]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(length)
            for batch in batches:
                for vector in get_vectors(batch):
                    total += vector
            yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def unpack(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(total.as_buffer()) for total in batch["total"])

    task_sums = df.mapInArrow(make_reducer(compute_terms), "total binary")
    partials = task_sums.repartition(_PARTIAL_SUMS).mapInArrow(
        make_reducer(unpack), "total binary"
    )
    return sum(
        (np.frombuffer(row.total) for row in partials.collect()), np.zeros(length)
    )
