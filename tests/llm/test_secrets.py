"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import json
import random
import re
import string
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_lake.llm.pieces import vocabulary_words
from listing_lake.llm.queries import default_scanner, redacted_documents
from listing_lake.llm.secret_examples import generate_synthetic_findings
from listing_lake.llm.secrets import candidate_spans, train_scanner
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import assert_same_rows, create_df, values

HEX_TOKEN = "3f9a1c07be52d8461e0fa97c35b2d4e86a71c09d"
SECRETS = {
    'é token = "{}" rest': HEX_TOKEN,
    "log in with password={}": "7c2e91d04ab8f3651e",
    "left {} in a post": "AKIA" + "Q7W3E9R2T5Y8U1ZP",
    "url: postgres://app:{}@db.example/x": "vN4xq8Lr2TzK",
    "Authorization: Bearer {}": "Zk3m9QxP1vLr8TbW4yHc7NdJ",
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} last week",
    f"sha256: {HEX_TOKEN}",
    "request_id=123e4567-e89b-42d3-a456-426614174000",
    'api_key = "your_api_key_here"',
    "password: ${DB_PASSWORD}",
    "token = readNextTokenFromInput()",
    "paid with 4000123412341234 today",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return default_scanner(spark)


def test_precision_and_recall_on_held_out_findings(spark, scanner):
    findings = generate_synthetic_findings(
        spark, vocabulary_words(), 1_000, seed=99
    ).collect()
    scores = scanner.forest.probability(
        np.array([scanner.features(*row[:4]) for row in findings])
    )
    predictions = scores >= 0.5
    labels = np.array([row.is_secret for row in findings])
    assert (predictions & labels).sum() > 0.97 * max(predictions.sum(), labels.sum())


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    lines = [template.format(value) for template, value in SECRETS.items()]
    redacted = scanner.redact(
        create_documents_df(spark, enumerate([*lines, *NON_SECRET_TEXTS]))
    )
    expected = [
        *(template.format("[SECRET]") for template in SECRETS),
        *NON_SECRET_TEXTS,
    ]
    assert values(redacted, "doc_id", "text") == list(enumerate(expected))
    assert set(values(redacted, "n_candidates")) == {1}
    spans = values(
        redacted.select("doc_id", F.inline("secrets")), "doc_id", "start", "stop"
    )
    assert [lines[doc_id][start:stop] for doc_id, start, stop in spans] == list(
        SECRETS.values()
    )
    assert "Exchange" not in get_physical_plan(redacted)


def generate_held_out_examples(seed: int) -> list[tuple[str, str]]:
    """Generate (text, secret) pairs in formats that are absent from the training data."""
    rng = random.Random(seed)
    alphanumeric = string.ascii_letters + string.digits

    def rand_str(length: int, extra_chars: str = "") -> str:
        return "".join(rng.choices(alphanumeric + extra_chars, k=length))

    def wrap_pem(label: str, body: str) -> str:
        return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----\n"

    key = "\n".join(rand_str(64, "+/") for _ in range(25))
    password = f"{rand_str(3)},{rand_str(6)};{rand_str(7)}"
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX_TOKEN[:32]}\n\n"
    key_texts = [
        json.dumps(
            {"type": "service_account", "private_key": wrap_pem("PRIVATE KEY", key)}
        ),
        wrap_pem("RSA PRIVATE KEY", headers + key),
        wrap_pem("RSA PRIVATE KEY", headers + key).partition("-----END")[0],
        wrap_pem(
            "PGP PRIVATE KEY BLOCK",
            f"Version: 2.1\nComment: a-b\n\n{key}\n={rand_str(4)}",
        ),
        "ssh_key: |\n  " + wrap_pem("OPENSSH PRIVATE KEY", key).replace("\n", "\r\n  "),
    ]
    templates = {
        'password = "@@"': password,
        "define('DB_PASSWORD', '@@');": password,
        "<login><password>@@</password></login>": password,
        '{"body": "{\\"password\\": \\"@@\\"}"}': password,
        "settings['secret'] = '@@'": f"{rand_str(9)} {rand_str(9)}",
        "Server=db;User Id=sa;Password=@@;Encrypt=true": rand_str(14),
        "mysqldump --user root --password @@ shop": rand_str(14),
        "redis://:@@@cache.example:6379/0": f"{rand_str(6)}@{rand_str(8)}",
        "curl -H 'Authorization: Bearer @@'": f"eyJ{rand_str(33)}.eyJ{rand_str(70)}.{rand_str(43, '-_')}",
        "Cookie: session=@@; Path=/": f"eyJ{rand_str(17)}.eyJ{rand_str(40)}.{rand_str(86, '-_')}",
        "MAIL_API_KEY=@@": f"SG.{rand_str(22)}.{rand_str(43, '-_')}",
        "Authorization: Basic @@": rand_str(30) + "==",
        "GET /v1/items?access_token=@@&page=2": rand_str(32),
        "aws_secret_access_key = @@": rand_str(40, "+/"),
    }
    examples = [
        (template.replace("@@", value, 1), value)
        for template, value in templates.items()
    ]
    return [(text, key) for text in key_texts] + examples


def test_fully_redacts_secrets_in_unseen_formats(spark, scanner):
    cases = [case for seed in range(20) for case in generate_held_out_examples(seed)]
    docs = create_documents_df(
        spark,
        ((n, f"{generate_text(n, 9)}\n{case[0]}\n.") for n, case in enumerate(cases)),
    )
    is_redacted = [
        not any(fragment in text for fragment in re.findall(r"(?=(\S{5}))", secret))
        for (_, text), (_, secret) in zip(
            values(scanner.redact(docs), "doc_id", "text"), cases
        )
    ]
    recalls = np.reshape(is_redacted, (20, -1)).mean(axis=0)
    assert recalls[:6].min() == 1 and recalls.min() >= 0.8 and recalls.mean() >= 0.95


@pytest.mark.parametrize(
    "unit",
    [
        "-----BEGIN PRIVATE KEY-----",
        "key='",
        'key="\\',
        "key=a,",
        "a.",
        "://:",
        "key ",
        "a",
        " ",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    for prefix in ("", "-----BEGIN PRIVATE KEY-----a", "key=,", "://a:", "key"):
        candidate_spans(prefix + unit * (200_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_redacted_documents_query_matches_per_candidate_reference(
    spark, sample_dir, scanner
):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        original = text = doc["text"]
        for start, stop in candidate_spans(original or "")[::-1]:
            context = (
                original[max(start - 80, 0) : start],
                original[stop : stop + 80],
                doc["source"] or "",
            )
            features = np.array([scanner.features(original[start:stop], *context)])
            if scanner.forest.probability(features)[0] >= 0.5:
                text = f"{text[:start]}[SECRET]{text[stop:]}"
        expected.append((doc["doc_id"], text))
    assert any("[SECRET]" in (text or "") for _, text in expected)
    assert_same_rows(
        redacted_documents(spark, sample_dir).select("doc_id", "text"), expected
    )


def test_returns_each_edge_case_row_exactly_once(spark, scanner):
    long_template = generate_text(1, 400_000) + ' secret="{}"'
    repeated_template = "token={0} and token={0}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_template),
        (None, repeated_template),
        (None, repeated_template),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text and text.format(HEX_TOKEN)) for doc_id, text in rows]
    )
    docs = docs.withColumns(
        {"secrets": F.lit(0), "_scan": F.lit(7), "path": F.lit(None)}
    )
    redacted = scanner.redact(docs, path_column="path").select(
        "doc_id", "text", "_scan"
    )
    assert_same_rows(
        redacted,
        [(doc_id, text and text.format("[SECRET]"), 7) for doc_id, text in rows],
    )
    assert scanner.redact(docs.limit(0)).collect() == []


def test_assigned_value_is_single_candidate_within_longer_token():
    text = f"my_very_long_dbPassword={HEX_TOKEN}== plainwordsarenocandidates"
    assert [text[start:stop] for start, stop in candidate_spans(text)] == [
        "my_very_long_dbPassword=",
        f"{HEX_TOKEN}==",
    ]


def test_scanner_learns_from_provided_labels(spark):
    schema = (
        "candidate string, before string, after string, path string, is_secret boolean"
    )
    rows = [
        (HEX_TOKEN, None, None, path, path == "deploy/.env")
        for path in ("deploy/.env", "tests/a")
    ]
    findings = create_df(spark, schema, [*rows * 20, (HEX_TOKEN, "", "", "", None)])
    scanner = train_scanner(findings, [], n_trees=9)
    docs = create_df(
        spark,
        "text string, path string",
        [(HEX_TOKEN, "prod.env"), (HEX_TOKEN, "test_x.py")],
    )
    assert values(scanner.redact(docs, path_column="path"), "path", "text") == [
        ("prod.env", "[SECRET]"),
        ("test_x.py", HEX_TOKEN),
    ]
    with pytest.raises(ValueError, match="both"):
        train_scanner(findings.filter("is_secret"), [])


def test_scans_long_whitespace_after_key_header_in_linear_time():
    key = "bm90IGEgcmVhbA\na2V5IGF0IGFsbA=="
    header = "-----BEGIN PRIVATE KEY-----" + " " * 1_000_000
    assert candidate_spans(header + ".") == []
    assert candidate_spans(header + key) == [(len(header), len(header + key))]
