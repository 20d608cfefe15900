"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word is split into characters. Every adjacent pair that forms a piece is a merge candidate, and
the highest-scoring pair (leftmost on ties) is merged until no candidates remain. Out-of-vocabulary
characters use byte fallback.

Pieces never span word boundaries, so only the distinct words in each slice of an Arrow batch are
encoded and then validated against the sentencepiece library. Each task keeps a bounded cache of
validated words for later slices. No shuffle is needed.
"""

import os
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName
from listing_lake.llm.batches import (
    flatten_texts,
    lengths_to_offsets,
    slice_by_size,
    unflatten_texts,
    make_text_udf,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Words up to this length are merged in vectorized steps. Longer words each use their own heap.
_SHORT_WORD_LENGTH = 32
_NO_PAIR = np.iinfo(np.int64).max

# Sentinel for a character that occurs only inside longer pieces and needs the heap-based merge.
_ONLY_WITHIN = -2

# A task stops caching short words once its cache reaches this size.
_WORD_CACHE_SIZE = 2**16

_SPACE_SYMBOL = "▁"

# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)

# Protobuf field numbers and enum values of the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class PieceTokenizer:
    """Column functions for a SentencePiece model file, by default the one in ``$TOKENIZER_DIR``.

    The model must use the configuration of most open language models: BPE with byte fallback, a
    dummy space prefix and no other normalization. Other models raise a ``ValueError``.

    With ``check``, a task fails if any word's ids differ from the sentencepiece library's, or if
    the library decodes the first text of a slice differently.
    """

    def __init__(self, model_file: str | None = None, check: bool = True):
        self._codec = PieceCodec(_read_model_bytes(model_file), check)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text has no ids."""
        return make_text_udf(self._codec.encode, "array<int>")(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to text, treating null lists as empty and null or invalid ids as unknown."""
        codec = self._codec

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(4 * _lengths(id_lists)):
                    yield codec.decode(id_lists[row_slice])

        return F.arrow_udf(decode, "string")(ids)

    def encode_and_decode(self, text: ColumnOrName) -> Column:
        """Return a struct of ``ids`` and their ``decoded`` text, computed in a single UDF pass."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)


def vocabulary_words(model_file: str | None = None) -> list[str]:
    """Return the model's word-initial pieces made up of three or more lowercase ASCII letters."""
    entries, _ = _parse_model(_read_model_bytes(model_file))
    word_pattern = re.compile(_SPACE_SYMBOL + "[a-z]{3,}")
    return [piece[1:] for piece, _, _ in entries if word_pattern.fullmatch(piece)]


class PieceCodec:
    """Executor-side codec that converts between Arrow arrays of texts and lists of token ids."""

    def __init__(self, model: bytes, check: bool):
        entries, unknown_surface = _parse_model(model)
        self._ids: dict[str, int] = {}
        self._byte_ids = [0] * 256
        surfaces = []
        for piece_id, (piece, _, kind) in enumerate(entries):
            if kind == _NORMAL:
                self._ids[piece.replace(_SPACE_SYMBOL, " ")] = piece_id
                surfaces.append(piece.replace(_SPACE_SYMBOL, " ").encode())
            elif kind == _BYTE:
                self._byte_ids[int(piece[3:5], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:5]))
            else:
                surfaces.append(unknown_surface if kind == _UNKNOWN else b"")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array([kind for _, _, kind in entries], np.int8)
        self._unknown = int(np.argmax(self._kinds == _UNKNOWN))
        self._ranks = np.unique(
            [-score for _, score, _ in entries], return_inverse=True
        )[1]
        char_ids = {
            ord(char): self._ids.get(char, _ONLY_WITHIN)
            for char in set("".join(self._ids))
        }
        pair_ids = {
            self._ids[piece[:split]] << 32 | self._ids[piece[split:]]: piece_id
            for piece, piece_id in self._ids.items()
            for split in range(1, len(piece))
            if piece[:split] in self._ids and piece[split:] in self._ids
        }
        self._letters = _IdTable(char_ids)
        self._pairs = _IdTable(pair_ids)
        self._library = (
            sentencepiece.SentencePieceProcessor(model_proto=model) if check else None
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_texts(pc.replace_substring(texts, _SPACE_SYMBOL, " "))
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], 32)
        bounds = bounds + lengths_to_offsets(non_empty)
        is_word_start = data == 32
        is_word_start[1:] &= data[:-1] != 32
        is_word_start[bounds[:-1][non_empty]] = True
        word_starts = np.flatnonzero(is_word_start)
        words = unflatten_texts(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        ids_per_word = self._recall_or_encode(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.take(np.searchsorted(word_starts, bounds))
        return pa.ListArray.from_arrays(offsets, ids_per_word.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        bounds = lengths_to_offsets(_lengths(id_lists)).tolist()
        data, offsets = flatten_texts(self._surfaces.take(ids))
        controls = np.flatnonzero(self._kinds[ids] == _CONTROL).tolist()
        texts = []
        for start, stop in pairwise(bounds):
            while start < stop and self._kinds[ids[start]] == _CONTROL:
                start += 1
            # Bytes on opposite sides of a control token never combine into one character.
            splits = controls[
                bisect_left(controls, start) : bisect_left(controls, stop)
            ]
            runs = (
                data[offsets[i] : offsets[j]]
                for i, j in pairwise([start, *splits, stop])
            )
            text = "".join(_decode_utf8_lossy(run.tobytes()) for run in runs)
            begins_with_piece = start < stop and self._kinds[ids[start]] == _NORMAL
            texts.append(text.removeprefix(" ") if begins_with_piece else text)
        if self._library is not None and texts:
            if self._library.decode(ids[: bounds[1]].tolist()) != texts[0]:
                raise ValueError(
                    "a decoded text differs from the sentencepiece library's"
                )
        return pa.array(texts, pa.string())

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return a list of ids per distinct word, encoding and validating only the cache misses."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode_words(new_words)
        if self._library is not None:
            self._compare(new_words, new_ids)
        indices = np.where(
            is_cache_miss, len(self._known_ids) + np.cumsum(is_cache_miss) - 1, indices
        )
        ids_per_word = pa.concat_arrays([self._known_ids, new_ids]).take(indices)
        if len(self._known_words) < _WORD_CACHE_SIZE:
            is_short = pc.less_equal(pc.utf8_length(new_words), _SHORT_WORD_LENGTH)
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)]
            )
        return ids_per_word

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        strings = words.to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(words).to_numpy()
        bounds = lengths_to_offsets(lengths + 1)
        # A separator follows each word. Separators, merged-away symbols and unknown characters are -1.
        code_points = np.frombuffer(
            (" ".join(strings) + " ").encode("utf-32-le"), np.uint32
        )
        symbols = self._letters.find(code_points.astype(np.int64))
        min_symbols = np.minimum.reduceat(symbols, bounds[:-1])
        needs_heap = (lengths > _SHORT_WORD_LENGTH) | (min_symbols == _ONLY_WITHIN)
        skipped = np.repeat(needs_heap, lengths + 1)
        skipped[bounds[1:] - 1] = True
        is_oov = (symbols < 0) & ~skipped
        symbols[skipped] = -1
        self._merge_together(symbols, bounds[:-1])
        counts = (symbols >= 0).astype(np.int64)
        counts[is_oov] = np.searchsorted(_UTF8_STEPS, code_points[is_oov], "right")
        ids = np.repeat(symbols, counts).astype(np.int32)
        fallback_bytes = code_points[is_oov].tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = np.take(self._byte_ids, np.frombuffer(fallback_bytes, np.uint8))
        batch_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[bounds].astype(np.int32), ids
        )
        heap_ids = pa.array(
            [self._merge_alone(word) for word in strings[needs_heap]], batch_ids.type
        )
        indices = np.where(
            needs_heap, len(words) + np.cumsum(needs_heap) - 1, np.arange(len(words))
        )
        return pa.concat_arrays([batch_ids, heap_ids]).take(indices)

    def _merge_together(self, symbols: np.ndarray, word_starts: np.ndarray) -> None:
        """Apply BPE merges to all words in place, prioritizing pairs by rank and then position."""
        next_pos = np.roll(np.arange(len(symbols)), -1)
        prev_pos = np.arange(len(symbols)) - 1
        merged_ids, priorities = np.empty((2, len(symbols)), np.int64)

        def update_candidates(pos: np.ndarray) -> None:
            merged_ids[pos] = pair_ids = self._pairs.find(
                symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            priorities[pos] = np.where(
                pair_ids < 0, _NO_PAIR, self._ranks[pair_ids] << 32 | pos
            )

        update_candidates(np.arange(len(symbols)))
        while (best := np.minimum.reduceat(priorities, word_starts)).min() != _NO_PAIR:
            left = best[best != _NO_PAIR] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                merged_ids[left],
                -1,
                _NO_PAIR,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(np.concatenate([left, prev_pos[left]]))

    def _merge_alone(self, word: str) -> list[int]:
        """Encode a single word using a heap of merge candidates.

        The symbol starting at ``i`` ends at ``ends[i]``, which is 0 once it has been merged into
        the preceding symbol.
        """
        size = len(word)
        ends = [*range(1, size + 1), 0]
        prev_pos = list(range(-1, size))

        def iter_candidates(*spans: tuple[int, int]) -> Iterator[tuple[int, int, int]]:
            for start, stop in spans:
                if (
                    0 <= start < stop
                    and (piece_id := self._ids.get(word[start:stop])) is not None
                ):
                    yield int(self._ranks[piece_id]), start, stop

        heap = list(iter_candidates(*((start, start + 2) for start in range(size - 1))))
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == stop:
                ends[start], ends[middle], prev_pos[stop] = stop, 0, start
                for candidate in iter_candidates(
                    (prev_pos[start], stop), (start, ends[stop])
                ):
                    heappush(heap, candidate)
        ids = []
        for symbol in (word[start:stop] for start, stop in enumerate(ends) if stop):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _compare(self, words: pa.Array, encoded: pa.ListArray) -> None:
        # The library adds each word's leading space back, unless the rest of the word is empty.
        mask = pc.not_equal(words, " ")
        stripped = pc.utf8_slice_codeunits(words.filter(mask), 1).to_numpy(
            zero_copy_only=False
        )
        expected = (
            self._library.encode(stripped.tolist(), num_threads=1)
            if len(stripped)
            else []
        )
        actual = encoded.filter(mask).flatten().to_numpy()
        if not np.array_equal(
            actual, np.fromiter(chain.from_iterable(expected), np.int32)
        ):
            raise ValueError("a word's ids differ from the sentencepiece library's")


class _IdTable:
    """Vectorized lookup table from integer keys to ids, returning -1 for missing keys."""

    def __init__(self, ids: dict[int, int]):
        self._keys = pd.Index(list(ids), dtype=np.int64)
        self._ids = np.array([*ids.values(), -1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._ids[self._keys.get_indexer(keys)]


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _decode_utf8_lossy(surface: bytes) -> str:
    """Decode UTF-8 as sentencepiece does, replacing each invalid byte with one U+FFFD."""
    try:
        return surface.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", surface.decode(errors="surrogateescape"))


def _read_model_bytes(model_file: str | None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _parse_model(model: bytes) -> tuple[list[tuple[str, float, int]], bytes]:
    """Return each piece's text, score and type, along with the unknown token's surface form."""
    entries = []
    settings = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _iter_protobuf_fields(model):
        if field_number == _PIECES:
            entry = dict(_iter_protobuf_fields(value))
            (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
            entries.append((entry[_TEXT].decode(), score, entry.get(_KIND, _NORMAL)))
        elif field_number in settings:
            settings[field_number].update(_iter_protobuf_fields(value))
    trainer = settings[_TRAINER]
    normalizer = settings[_NORMALIZER]
    requirements = {
        "merges with byte fallback": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
        and trainer.get(_BYTE_FALLBACK),
        "no normalization": not normalizer.get(_CHARACTER_MAP)
        and not normalizer.get(_SQUEEZE_SPACES, True),
        "a space symbol before each word": normalizer.get(_DUMMY_PREFIX, True)
        and normalizer.get(_ESCAPE_SPACES, True)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no pieces that span words": not any(
            _SPACE_SYMBOL in piece.lstrip(_SPACE_SYMBOL) for piece, _, _ in entries
        ),
        "no user-defined or unused pieces": all(
            kind in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for _, _, kind in entries
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {' and '.join(unmet)}")
    return entries, trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
