"""Tests comparing byte-pair encoding with the tokenizers library and a sequential merge reference."""

import json
import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listing_lake.llm import bpe
from listing_lake.llm.bpe import BpeCodec, BpeTokenizer
from listing_lake.llm.merge_rounds import MergeTable
from listing_lake.llm.queries import bpe_digests
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import assert_same_rows, create_df

TEXT_FRAGMENTS = [
    *(
        "the",
        "The",
        "sea",
        "aaa",
        "'s",
        "'LL",
        "'",
        "!",
        "...",
        "12",
        "½",
        "</w>",
        "\x00",
        "\x1f",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", " ", "　", "​"),
    *("é", "é", "̈", "à", "İ", "ΟΔΟΣ", "ß", "海", "한", "하", "🌊", "Ᲊ"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end"),
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request) -> Path:
    return get_tokenizer_path(request.param)


def round_trip_with_library(
    tokenizer_path: Path, texts: list
) -> list[tuple[list[int], str]]:
    reference = Tokenizer.from_file(str(tokenizer_path))
    sequences = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]


def reference_bpe_merge(word: list[int], merges: list[tuple]) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], merges[rank][2], *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(40))
def test_merge_rounds_match_sequential_merges_including_long_words(seed):
    rng = random.Random(seed)
    token_lengths = [1, 1, 1]
    merges = []
    max_length = 2 + seed % 4
    for _ in range(60):
        pair = rng.randrange(len(token_lengths)), rng.randrange(len(token_lengths))
        if token_lengths[pair[0]] + token_lengths[
            pair[1]
        ] <= max_length and pair not in [m[:2] for m in merges]:
            merges.append((*pair, len(token_lengths)))
            token_lengths.append(token_lengths[pair[0]] + token_lengths[pair[1]])
    words = [rng.choices(range(3), [1, 1, 1 + n % 9], k=1 + n) for n in range(100)]
    word_ids = np.repeat(np.arange(len(words)), list(map(len, words)))
    token_ids, word_ids = MergeTable(merges, max_length).apply(
        np.concatenate(words), word_ids
    )
    actual = [token_ids[word_ids == word_id].tolist() for word_id in range(len(words))]
    assert actual == [reference_bpe_merge(word, merges) for word in words]


def test_mixed_text_encoding_matches_library_on_cache_hits_and_misses(
    file, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 50_000)
    rng = random.Random(1)
    codec = BpeCodec(file.read_text("utf-8"))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6_000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += [
        " a".join(map(chr, code_points[i : i + 50]))
        for i in range(0, len(code_points), 50)
    ]
    actual = []
    for start in range(0, len(texts), 500):
        ids = codec.encode(pa.array(texts[start : start + 500]))
        actual += zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert actual == round_trip_with_library(file, texts)


def test_special_tokens_can_be_encoded_as_plain_text(spark, file):
    rng = random.Random(2)
    reference = Tokenizer.from_file(str(file))
    reference.encode_special_tokens = True
    texts = ["<|endoftext|>".join(rng.choices(TEXT_FRAGMENTS, k=3)) for _ in range(500)]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert not any(reference.token_to_id("<|endoftext|>") in ids for ids in expected)
    ids = BpeTokenizer(str(file), special_as_text=True).encode("text")
    assert_same_rows(
        create_documents_df(spark, enumerate(texts)).select("doc_id", ids),
        enumerate(expected),
    )


def test_encodes_edge_case_rows_without_truncation_or_shuffle(spark, file):
    long_word = "".join(random.Random(2).choices("etaoinshrdlu", k=200_000))
    texts = [
        None,
        "",
        " ",
        "a",
        "a",
        "a" * 100_001,
        long_word,
        "<|endoftext|>",
        generate_text(1, 300_000),
    ]
    df = create_documents_df(spark, enumerate(texts)).withColumn("ids", F.lit("clash"))
    tokenizer = BpeTokenizer(str(file))
    result_df = df.select("doc_id", tokenizer.encode_and_decode("text").alias("both"))
    expected = [
        (n, *round_trip)
        for n, round_trip in enumerate(round_trip_with_library(file, texts))
    ]
    assert_same_rows(result_df.select("doc_id", "both.*"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
    assert df.limit(0).select(tokenizer.encode("text")).count() == 0


def test_decoding_arbitrary_ids_matches_library(spark, file):
    rng = random.Random(3)
    reference = Tokenizer.from_file(str(file))
    sequences = [
        rng.choices(range(id_limit), k=n % 9)
        for n in range(300)
        for id_limit in (256, 51_000)
    ]
    expected = [
        reference.decode(ids, skip_special_tokens=False)
        for ids in [*sequences, [], [70]]
    ]
    df = create_df(
        spark, "n int, ids array<int>", enumerate([*sequences, None, [None, -1, 70]])
    )
    assert_same_rows(
        df.select("n", BpeTokenizer(str(file)).decode("ids")), enumerate(expected)
    )


def test_byte_level_round_trip_is_lossless(spark):
    texts = ["".join(TEXT_FRAGMENTS), *TEXT_FRAGMENTS]
    tokenizer = BpeTokenizer(str(get_tokenizer_path("byte_bpe_50k.json")))
    decoded = tokenizer.decode(tokenizer.encode("text"))
    assert_same_rows(
        create_documents_df(spark, enumerate(texts)).select("doc_id", decoded),
        enumerate(texts),
    )


@pytest.mark.parametrize(
    ("part", "key", "value"),
    [
        ("model", "dropout", 0.1),
        ("model", "merges", [["Ġt", "he"], ["h", "e"], ["Ġ", "t"]]),
        ("pre_tokenizer", "add_prefix_space", True),
        ("pre_tokenizer", "use_regex", False),
    ],
)
def test_rejects_unsupported_tokenizer_config(part, key, value):
    config = json.loads(get_tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))
    config[part][key] = value
    with pytest.raises(ValueError):
        BpeCodec(json.dumps(config))


def test_bpe_digests_query_matches_library(spark, sample_dir):
    def compute_digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    round_trips = round_trip_with_library(
        get_tokenizer_path("word_bpe_49k.json"), docs["text"]
    )
    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(decoded),
        )
        for doc_id, (ids, decoded) in zip(docs["doc_id"], round_trips)
    ]
    assert_same_rows(bpe_digests(spark, sample_dir), expected)
