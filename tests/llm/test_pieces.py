"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_lake.llm.pieces import DEFAULT_MODEL, PieceCodec, PieceTokenizer
from listing_lake.llm.queries import token_digests
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import assert_same_rows, create_df, values

MODEL_PROTO = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_PROTO)
CODEC = PieceCodec(MODEL_PROTO, check=False)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   ",
    " " * 70 + "indented",
    "tab\tline\r\nnull\0",
    "▁the ▁ symbol▁",
    "<s> </s> <unk> <0x41>",
    "emoji 😀 and 𒀀, é and e\u0301",
    "aaaaaaa" * 999,
    generate_text(1, 30_000),
]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" ▁atehn\né", max_size=60), max_size=5))
def test_encode_matches_sentencepiece(texts):
    encoded = CODEC.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(REFERENCE_TOKENIZER.encode, texts))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=5
    )
)
def test_decode_matches_sentencepiece(id_sequences):
    decoded = CODEC.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(REFERENCE_TOKENIZER.decode, id_sequences))


def test_control_token_terminates_byte_sequence():
    ids = [
        REFERENCE_TOKENIZER.piece_to_id(piece) for piece in ("<0xC3>", "</s>", "<0xA9>")
    ]
    assert CODEC.decode(pa.array([ids])).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_token_digests_handles_edge_case_and_duplicate_texts(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])]
    docs = create_documents_df(spark, rows).withColumn("ids", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def compute_digests(ids: list[int]) -> tuple:
        texts = (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    actual = token_digests(spark, str(tmp_path))
    assert_same_rows(
        actual,
        [
            (n, *compute_digests(REFERENCE_TOKENIZER.encode(text or "")))
            for n, text in rows
        ],
    )
    assert get_physical_plan(actual).count("ArrowEvalPython") == 1


def test_decode_round_trips_and_tolerates_invalid_ids(spark):
    tokenizer = PieceTokenizer()
    docs = create_documents_df(spark, {1: " héllo  wörld ", 2: None})
    assert values(docs.select(tokenizer.decode(tokenizer.encode("text")))) == [
        ("",),
        (" héllo  wörld ",),
    ]
    invalid_ids = create_df(spark, "ids array<int>", [(None,), ([None, -1, 99_999],)])
    assert values(invalid_ids.select(tokenizer.decode("ids"))) == [("",), (" ⁇ " * 3,)]
    assert docs.limit(0).select(tokenizer.encode("text")).collect() == []


def test_check_detects_incorrect_merge_order():
    codec = PieceCodec(MODEL_PROTO, check=True)
    codec._ranks = codec._ranks.max() - codec._ranks
    with pytest.raises(ValueError, match="differ"):
        codec.encode(pa.array([generate_text(2, 200)]))


def test_rejects_model_with_normalization():
    # Append a second, synthetic normalizer spec that enables whitespace collapsing.
    with pytest.raises(ValueError, match="no normalization"):
        PieceCodec(MODEL_PROTO + b"\x1a\x02\x20\x01", check=False)
