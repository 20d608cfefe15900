"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A CRC is linear over GF(2): ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``, where the shift
multiplies by x to the power of eight times the length. A prefix can therefore be cancelled out of a
longer one, so after one scan of the text, a substring of any length costs a few table lookups.
"""

import zlib
from itertools import accumulate

import numpy as np

# Each window is split into lanes that are scanned in parallel, one byte per vectorized step.
_WINDOW_BYTES = 2**20
_LANE_BYTES = 128

# A shift is applied one digit of the length at a time, with a table for each value of each digit.
_DIGIT_BITS = 6

# The contribution of each possible low byte to the rest of the CRC when it is shifted out.
_CRC_TABLE = np.array(
    [zlib.crc32(b"\0", low) ^ zlib.crc32(b"\0") for low in range(256)], np.uint32
)
_SINGLE_BYTE_CRCS = _CRC_TABLE ^ np.uint32(zlib.crc32(b"\0"))

# A linear map is stored as its outputs for these inputs: every value of each of a CRC's four bytes.
_IDENTITY = np.array(
    [value << shift for shift in (0, 8, 16, 24) for value in range(256)], np.uint32
)
_ONE_BYTE_SHIFT = _CRC_TABLE[_IDENTITY & 255] ^ (_IDENTITY >> 8)


def running_crcs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of ``data[:n]`` for each ``n`` in ``lengths``, which must be ascending."""
    crcs = np.zeros(len(lengths), np.uint32)
    running_crc = 0
    for start in range(0, len(data), _WINDOW_BYTES):
        window_crcs = _crcs_per_byte(data[start : start + _WINDOW_BYTES], running_crc)
        in_window = slice(
            *np.searchsorted(lengths, [start, start + len(window_crcs)], side="right")
        )
        crcs[in_window], running_crc = window_crcs[lengths[in_window] - start - 1], int(
            window_crcs[-1]
        )
    return crcs


def substring_crcs(
    start_crcs: np.ndarray, stop_crcs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each substring, given the prefix CRCs at its two ends and its length."""
    return stop_crcs ^ _shift_crcs(start_crcs, lengths, _ONE_BYTE_SHIFT)


def _crcs_per_byte(window: np.ndarray, initial_crc: int) -> np.ndarray:
    lanes = np.pad(window, (0, -len(window) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
    seeds = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=initial_crc
    )
    crcs = np.fromiter(seeds, np.uint32, len(lanes))
    result = np.empty(lanes.T.shape, np.uint32)
    for step, column in enumerate(np.ascontiguousarray(lanes.T)):
        result[step] = crcs = _SINGLE_BYTE_CRCS.take(crcs.astype(np.uint8) ^ column) ^ (
            crcs >> 8
        )
    return result.T.ravel()[: len(window)]


def _shift_crcs(
    crcs: np.ndarray, counts: np.ndarray, unit_shift: np.ndarray
) -> np.ndarray:
    """Apply ``unit_shift`` to each CRC the number of times given in ``counts``."""
    tables = [_IDENTITY]
    for _ in range(min(counts.max(initial=0), 2**_DIGIT_BITS)):
        tables.append(_apply_tables(unit_shift, tables[-1]))
    shifted = _apply_tables(np.stack(tables), crcs, counts & (2**_DIGIT_BITS - 1))
    if (pending := np.flatnonzero(counts >> _DIGIT_BITS)).size:
        shifted[pending] = _shift_crcs(
            shifted[pending], counts[pending] >> _DIGIT_BITS, tables[-1]
        )
    return shifted


def _apply_tables(
    tables: np.ndarray, crcs: np.ndarray, table_index: np.ndarray | int = 0
) -> np.ndarray:
    mapped = np.zeros(len(crcs), np.uint32)
    table_offset = table_index * len(_IDENTITY)
    for byte in range(4):
        mapped ^= tables.take(table_offset + 256 * byte + ((crcs >> 8 * byte) & 255))
    return mapped
