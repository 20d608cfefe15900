"""Byte-pair encoding and decoding for vocabulary files from the tokenizers library.

Texts are split into chunks at guaranteed word boundaries. Only the distinct chunks of a slice that
are missing from the task's cache are encoded: their words are flattened into one array of symbols,
which ``MergeTable`` merges in rounds. No shuffle is needed.

Normalization and pre-tokenization use the library's own objects, because their Unicode table
versions differ from Python's. Special tokens, merging and decoding are implemented here.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName
from listing_lake.llm.batches import (
    as_bytes,
    flatten_texts,
    lengths_to_offsets,
    slice_by_size,
    unflatten_texts,
    make_text_udf,
)
from listing_lake.llm.merge_rounds import MergeTable

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A task clears its cache once the cached chunks and their token ids exceed this many bytes.
_MEMORY_BYTES = 8 * 2**20

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)))
}

# Lookup table of byte pairs with a guaranteed word boundary between them: before whitespace, unless
# the first byte could end a whitespace character, and between a letter and sentence punctuation.
_ENDS_WORD = np.zeros((256, 256), bool)
_ENDS_WORD[:, list(b" \n")] = True
_ENDS_WORD[
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
] = False
_ENDS_WORD[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True

# The Latin, Greek and Cyrillic letters, none of which combines with the preceding letter.
_LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]

# Pre-tokenization pattern used by vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class BpeTokenizer:
    """Column functions for one ``tokenizer.json``, by default the one in ``$TOKENIZER_DIR``.

    The file must define a byte-level BPE without dropout, with an optional end-of-word suffix;
    anything else raises a ``ValueError``. Texts are never truncated or padded and no ids are added,
    but a special token that appears literally in a text is encoded as its id. A task needs memory
    of roughly 30 times the size of its longest text, and several times that for a text without
    spaces. Empty input produces empty output.

    With ``special_as_text``, special tokens are encoded as ordinary text, so that a crawled page
    cannot inject an end-of-document token.
    """

    def __init__(
        self, vocabulary_file: str | None = None, special_as_text: bool = False
    ):
        path = vocabulary_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        self._codec = BpeCodec(Path(path).read_text("utf-8"), special_as_text)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. Null or empty text produces an empty array."""
        return make_text_udf(self._codec.encode, "array<int>")(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        A null array is treated as empty. If the file has no decoder, tokens are joined by spaces.
        """
        codec = self._codec

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(4 * _lengths(id_lists)):
                    yield codec.decode(id_lists[row_slice])

        return F.arrow_udf(decode, "string")(ids)

    def encode_and_decode(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, in a single UDF pass."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)


class BpeCodec:
    """Executor-side codec that converts between Arrow arrays of texts and of token id lists."""

    def __init__(self, description: str, special_as_text: bool = False):
        settings = json.loads(description)
        _validate_tokenizer_config(settings)
        model = settings["model"]
        tokenizer = tokenizers.Tokenizer.from_str(description)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        # Fast path: most chunks are one alphabetic word, which needs no call to the library.
        letters = "".join(
            char for char in _LETTERS if len(self._words(f" {char}a{char}")) == 1
        )
        self._one_word = re.compile(f" ?[{letters}]+")
        self._spellings = {
            ord(char): "".join(self._words(char)) for char in f" {letters}"
        }

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, reach=max(map(len, vocab)))
        self._inner_ids, self._last_ids = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)] = vocab[char]
            self._last_ids[ord(char)] = vocab[char + suffix]

        added_vocab = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._special = {
            token["content"]: token["id"]
            for token in settings["added_tokens"]
            if not (special_as_text and token["special"])
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._to_bytes = settings["decoder"] is not None
        tokens = {token_id: token for token, token_id in (vocab | added_vocab).items()}
        to_bytes = _token_to_bytes if self._to_bytes else str.encode
        token_bytes = [
            to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 1)
        ]
        self._surfaces = pa.array(token_bytes, pa.binary())
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_texts(texts)
        is_chunk_start = _word_ends(data)
        is_chunk_start[text_offsets[:-1][np.diff(text_offsets) > 0]] = True
        starts = np.flatnonzero(is_chunk_start)
        chunks = unflatten_texts(data, np.append(starts, len(data))).dictionary_encode()
        encoded_chunks = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        offsets = encoded_chunks.offsets.take(np.searchsorted(starts, text_offsets))
        return pa.ListArray.from_arrays(offsets, encoded_chunks.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        )
        offsets = lengths_to_offsets(_lengths(id_lists))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._to_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = as_bytes(pc.binary_join(token_lists, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _forget(self) -> None:
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        if self._known_chunks.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        indices = pc.index_in(chunks, self._known_chunks).fill_null(-1).to_numpy()
        is_new = indices < 0
        indices = np.where(
            is_new, len(self._known_chunks) + np.cumsum(is_new) - 1, indices
        )
        new_chunks = chunks.filter(is_new)
        self._known_chunks = pa.concat_arrays([self._known_chunks, new_chunks])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(new_chunks)]
        )
        return self._known_ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, special_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for piece in self._special_pattern.split(chunk):
                if piece in self._special:
                    # Use a single-character word as a placeholder, since it is never merged.
                    special_ids[len(words)] = self._special[piece]
                    words.append("!")
                elif self._one_word.fullmatch(piece):
                    words.append(piece.translate(self._spellings))
                else:
                    words += self._words(piece)
            chunk_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._last_ids[code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ids, word_indices = self._merges.apply(symbols, word_indices)
        return pa.ListArray.from_arrays(
            np.searchsorted(word_indices, chunk_offsets), ids
        )

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into byte-level words, with one character per byte."""
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that directly follow a guaranteed word boundary."""
    return np.append(False, _ENDS_WORD[data[:-1], data[1:]])[: len(data)]


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = _CHAR_TO_BYTE.keys() >= set(token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _validate_tokenizer_config(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported)),
        "a token for every byte": all(
            char + suffix in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "a byte-level decoder or none": decoder is None
        or decoder["type"] == "ByteLevel",
        "a normalizer that works word by word": _is_chunk_safe(settings["normalizer"]),
        "byte-level words that end at white space": _splits_at_spaces(
            settings["pre_tokenizer"]
        ),
        "special tokens that are matched as written and are one chunk": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and settings["normalizer"])
            or _word_ends(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in settings["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the vocabulary file must have {', and '.join(unmet)}")


def _is_chunk_safe(normalizer: dict | None) -> bool:
    match normalizer:
        case {"type": "Sequence", "normalizers": steps}:
            return all(map(_is_chunk_safe, steps))
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
    return normalizer is None or normalizer["type"] in ("NFC", "NFD", "Lowercase")


def _splits_at_spaces(pre_tokenizer: dict | None) -> bool:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False}:
            return pre_tokenizer.get("use_regex", True)
        case {
            "pretokenizers": [
                word_splitter,
                {"type": "ByteLevel", "add_prefix_space": False},
            ]
        }:
            split_config = {"type": "Split", "behavior": "Removed", "invert": True}
            return word_splitter == {
                **split_config,
                "pattern": {"Regex": _WORD_PATTERN},
            }
    return False
