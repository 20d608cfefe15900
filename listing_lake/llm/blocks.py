"""Distributed lookup of corpus-wide information about each document's hashes.

One row per word n-gram would be several times the size of the text, and a common n-gram would be a
hot key. Instead, documents are partitioned into blocks of a few megabytes. Each block sends its
distinct hashes as packed arrays to the buckets that own them, and each bucket responds with one
byte per hash. The block is then reread from the same shuffle to apply the responses.

A bucket receives requests from at most ``FAN_IN`` requesters. With more blocks than that, each
group of blocks gets its own buckets, which merge equal hashes and in turn query the buckets of a
larger group (a nested butterfly; Zhao and Canny, 2014). Regardless of corpus size or key skew, a
bucket therefore holds about as much data as a block sends, and messages stay packed.

Block and bucket assignments depend only on the rows, so any task can be retried safely.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.batches import as_bytes, lengths_to_offsets

BLOCK_BYTES = 4 * 2**20

# At this block size, one tier of buckets handles 32 GB of text and two tiers handle 256 TB.
FAN_IN = 8_192

_REQUEST_SCHEMA = "asker int, node int, keys binary, values binary"
_RESPONSE_SCHEMA = "asker int, node int, answers binary"


class CorpusLookup(NamedTuple):
    """Callbacks that build lookup requests, compute the responses and apply them to a block.

    ``ask`` returns a block's distinct 64-bit hashes in ascending order, with a value for each.
    ``answer`` takes those values from many blocks, grouped into runs of equal hashes, and the start
    index of each run; it returns one byte per value. ``use`` takes the block and the response bytes
    for the hashes it requested. ``merge`` takes the same arguments as ``answer`` and reduces each
    run to one value for the next tier. A value's final response is the maximum across tiers.

    Within a bucket, the last tier compares only the low bits of each hash that fit ``key_type``.
    """

    ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    use: Callable[[pa.Table, np.ndarray], pa.Table]
    key_type: type
    value_type: type


def block_count(df: DataFrame, text_bytes: int | None, block_bytes: int) -> int:
    """Return the number of blocks needed for ``text_bytes``, at least one per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, -(-(text_bytes or 0) // block_bytes))


def tier_group_sizes(n_blocks: int, fan_in: int) -> list[int]:
    """Return how many blocks share buckets in each tier. The last group covers all blocks."""
    if fan_in < 2:
        raise ValueError("a bucket must hear from at least two askers")
    n_tiers = 1
    while fan_in**n_tiers < n_blocks:
        n_tiers += 1
    min_fan_in = next(
        count for count in range(1, fan_in + 1) if count**n_tiers >= n_blocks
    )
    return [min_fan_in**tier for tier in range(1, n_tiers + 1)]


def run_corpus_lookup(
    df: DataFrame,
    partition_key: Column,
    n_blocks: int,
    question: CorpusLookup,
    schema: str,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Split rows into blocks by ``partition_key`` and return the ``question.use`` output of all."""
    blocks = df.withColumn("node", F.pmod(partition_key, F.lit(n_blocks)).cast("int"))
    return _run_tiered_lookup(
        blocks, tier_group_sizes(n_blocks, fan_in), question, schema
    )


def _run_tiered_lookup(
    nodes: DataFrame, group_sizes: list[int], question: CorpusLookup, schema: str
) -> DataFrame:
    """Run the lookup for each ``node`` (a block or a bucket) against its group's buckets.

    A group has one bucket per block.
    """
    group_size, *remaining_sizes = group_sizes
    key_type = np.uint64 if remaining_sizes else question.key_type

    def build_requests(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        requester_id = key[0].as_py()
        hashes, values = question.ask(table)
        bucket_ids = (hashes >> np.uint64(32)) * np.uint64(group_size) >> np.uint64(32)
        target_buckets, starts = np.unique(bucket_ids, return_index=True)
        offsets = np.append(starts, len(hashes))
        return pa.table(
            {
                "asker": np.full(len(target_buckets), requester_id, np.int32),
                "node": target_buckets.astype(np.int32)
                + requester_id // group_size * group_size,
                "keys": _pack_arrays(hashes.astype(key_type), offsets),
                "values": _pack_arrays(values.astype(question.value_type), offsets),
            }
        )

    def handle_requests(bucket: pa.Table) -> pa.Table:
        return _build_responses(bucket, None, question, key_type)

    def apply_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
        return question.use(
            table, _unpack_arrays(responses.sort_by("node")["answers"], np.uint8)[0]
        )

    requests = nodes.groupBy("node").applyInArrow(build_requests, _REQUEST_SCHEMA)
    if remaining_sizes:
        next_lookup = question._replace(
            ask=partial(_merged, question=question),
            use=partial(_build_responses, question=question, key_type=key_type),
        )
        responses = _run_tiered_lookup(
            requests, remaining_sizes, next_lookup, _RESPONSE_SCHEMA
        )
    else:
        responses = requests.groupBy("node").applyInArrow(
            handle_requests, _RESPONSE_SCHEMA
        )
    return (
        nodes.groupBy("node")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(apply_responses, schema)
    )


class _BucketRequests:
    """A bucket's distinct ``keys`` and the ``values`` it received, sorted into one run per key."""

    def __init__(self, bucket: pa.Table, key_type: type, value_type: type):
        keys, self.bounds = _unpack_arrays(bucket["keys"], key_type)
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self.starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys = keys[self.starts]
        self.values = _unpack_arrays(bucket["values"], value_type)[0][self.order]


def _merged(bucket: pa.Table, question: CorpusLookup) -> tuple[np.ndarray, np.ndarray]:
    requests = _BucketRequests(bucket, np.uint64, question.value_type)
    return requests.keys, question.merge(requests.values, requests.starts)


def _build_responses(
    bucket: pa.Table,
    from_above: np.ndarray | None,
    question: CorpusLookup,
    key_type: type,
) -> pa.Table:
    requests = _BucketRequests(bucket, key_type, question.value_type)
    results = question.answer(requests.values, requests.starts)
    if from_above is not None:
        results = np.maximum(
            results,
            np.repeat(from_above, np.diff(requests.starts, append=len(results))),
        )
    responses = np.empty(len(results), np.uint8)
    responses[requests.order] = results
    return bucket.select(["asker", "node"]).append_column(
        "answers", _pack_arrays(responses, requests.bounds)
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    packed = as_bytes(column)
    lengths = (
        np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(packed), dtype), lengths_to_offsets(lengths)
