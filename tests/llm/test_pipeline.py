"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listing_lake.llm.pieces import PieceTokenizer
from listing_lake.sources.scratch import materialize
from tests.llm.corpus import generate_text, replace_random_words
from tests.support import create_df, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Fake credential used only for testing.
LEAKED_SECRET = ' token = "9b1e47c0d2a8f356e7b09c41d5a3f8261c7e0b94"'

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(100, 112)
}
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_random_words(CLEAN_TEXTS[2], 1, seed=0),
}
TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | DUPLICATE_TEXTS
    | {3: CLEAN_TEXTS[3] + LEAKED_SECRET}
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", "abc"[doc_id % 3], len(text))
        for doc_id, text in TEXTS.items()
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_TEXTS))
        for doc_id in TEXTS
        if doc_id % 2 == 0
    ]
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_tokenized_output_reflects_every_stage(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir)
    decoded = values(encoded.select("doc_id", PieceTokenizer().decode("ids")))
    expected = CLEAN_TEXTS | {3: CLEAN_TEXTS[3] + ' token = "[SECRET]"'}
    assert all(text == expected[doc_id] for doc_id, text in decoded)
    # Source a has weight 5 and is capped at twice its size; b and c split the other 50 documents 2:1.
    assert values(encoded.groupBy("source").count()) == [
        ("a", 40),
        ("b", 33),
        ("c", 17),
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality", [1, 1, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("secrets", [None, 1, 1, 2, 3, 4]),
        ("mixing", [None, None, 1, 1, 1, 1, 2, 3, 4]),
        ("tokens", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, ids):
    duplicate_row = (1, generate_text(1, 10_000) + LEAKED_SECRET, "xx", "a", 1)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, None, None, None, None),
        (3, "", "", "a", 0),
    ]
    rows += [
        (4, generate_text(4, 100_000), "xx", None, None),
        (None, "c", "xx", "a", 1),
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "size", "kept", "copies", "secrets", "ids"], F.lit("mine")
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_columns)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialize(stage(spark, docs, corpus_dir))
    assert values(result, "doc_id") == ids
    if name != "tokens":
        assert result.columns == docs.columns
        assert set(values(result, *conflicting_columns)) == {
            ("mine",) * len(conflicting_columns)
        }
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_deduplication_keeps_compared_text_for_duplicate_ids(spark, corpus_dir):
    texts = [
        (doc_id, generate_text(2 * doc_id + variant, 30))
        for doc_id in range(12)
        for variant in (0, 1)
    ]
    texts += [(100 + i, text) for i, (_, text) in enumerate(texts)]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "xx", "a", 0) for doc_id, text in texts],
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, corpus_dir)
    assert values(deduplicated, "text") == sorted({text for _, text in texts})
