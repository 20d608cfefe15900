"""Tests comparing the filter audit with a reference that applies every filter order to each document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from listing_lake.catalog import get_query_sql
from listing_lake.llm import filter_audit
from listing_lake.llm.filter_audit import audit_filters, text_filters
from listing_lake.llm.queries import filter_interactions
from tests.llm.corpus import create_documents_df, get_physical_plan
from tests.support import assert_same_rows, run_sql, create_df, values

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, good boolean, toxic boolean"


def get_failed_filters(doc_id, text, docs) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    outcomes = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in outcomes.items() if failed}


def reference_audit(docs, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] and row[0] is not None} for i in (1, 2)
    )
    evaluated = [
        (lang or "", doc_id, get_failed_filters(doc_id, text, docs))
        for doc_id, text, lang in docs
    ]
    rows, shapley_totals = [], Counter()
    for partition in {partition for partition, _, _ in evaluated}:
        partition_docs = [
            (doc_id, failures)
            for lang, doc_id, failures in evaluated
            if lang == partition
        ]
        for order in permutations("ABCDE"):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                failing = [
                    failures for _, failures in partition_docs if name in failures
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failing) - len(removed_ids),
                    failing.count({name}),
                )
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (partition, "".join(order), step, *counts, *removed_by_label, name)
                )
                shapley_totals[partition, name] += len(removed_ids)
    return [(*row[:-1], shapley_totals[row[0], row[-1]], row[-1]) for row in rows]


def make_edge_case_documents() -> list[tuple]:
    def make_text(n_words: int, n_distinct: int, suffix: str = "") -> str:
        return "\t".join(f"w{n % n_distinct}" for n in range(n_words)) + suffix

    texts = [
        None,
        "",
        " ",
        "é" * 97 + "ABC",
        "🌊" * 96 + "ABC",
        "a\xa0a a\x0ba A",
        "a|b",
        "x x x",
    ]
    texts += [
        make_text(199, 199),
        make_text(200, 100),
        make_text(200, 99),
        make_text(200, 200, "Q" * 99),
    ]
    texts += [
        make_text(200, 200, " #"),
        make_text(300, 9, "*" + "Q" * 99),
        make_text(200, 200, "\n"),
    ]
    rng = random.Random(1)
    langs = ["en", "de", "", None]
    docs = [(n, rng.choice(texts), rng.choice(langs)) for n in range(60)]
    docs += [(n, make_text(201, 150), rng.choice(langs)) for n in range(60, 100)]
    docs += [
        (-1, make_text(200_000, 150_000), "fr"),
        (None, texts[9], "en"),
        (None, "own", None),
    ]
    return [
        *docs,
        docs[3],
        docs[60],
        docs[70],
        (70, "another text", "en"),
        (71, docs[71][1], "fr"),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_audit_matches_reference_for_all_filter_orders(
    spark, monkeypatch, hashes_collide
):
    monkeypatch.setattr(filter_audit, "COPIES_PER_SLICE", 4)
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda column: F.pmod(F.hash(column), F.lit(3))
        )
        monkeypatch.setattr(
            filter_audit, "broadcast_if_small", lambda df: df.hint("merge")
        )
    docs = make_edge_case_documents()
    rng = random.Random(2)
    labels = [
        (n % 80, *rng.choices([True, False, None], k=2)) for n in range(0, 120, 2)
    ]
    labels += [(None, True, True), (999, True, True)]
    conflicting_columns = dict.fromkeys(
        ["id", "hash", "part", "fails", "n", "slices"], F.lit("clash")
    )
    result_df = audit_filters(
        create_df(spark, DOCS_SCHEMA, docs).withColumns(conflicting_columns),
        dict(zip("ABCD", text_filters("text").values())),
        copy_filter="E",
        labels=create_df(spark, LABELS_SCHEMA, labels),
        part="lang",
    )
    assert_same_rows(result_df, reference_audit(docs, labels))
    assert "LeftSemi" in get_physical_plan(result_df)
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


def test_supports_custom_filters_and_keeps_rows_with_null_conditions(spark):
    df = create_documents_df(spark, {1: "ab", 2: "b", 3: None, 4: "a"})
    filters = {
        "has a": F.col("text").contains("a"),
        "has b": F.col("text").contains("b"),
    }
    columns = ("part", "filter_order", "step", "filter", "kept", "removed", "shapley")
    assert values(audit_filters(df, filters), *columns) == [
        ("", "has a>has b", 1, "has a", 2, 2, 3),
        ("", "has a>has b", 2, "has b", 1, 1, 3),
        ("", "has b>has a", 1, "has b", 2, 2, 3),
        ("", "has b>has a", 2, "has a", 1, 1, 3),
    ]
    assert audit_filters(df.limit(0), filters, "copy").count() == 0
    with pytest.raises(ValueError):
        audit_filters(df, filters, "has a")


def test_filter_interactions_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, get_query_sql(filter_interactions))
    assert_same_rows(filter_interactions(spark, sample_dir), expected)
