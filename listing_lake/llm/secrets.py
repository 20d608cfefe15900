"""Find and redact credentials in text.

High-recall regexes generate candidates: values assigned to names like "password", passwords in
URLs, private keys, and long tokens with digits or mixed case. Most of these are hashes, ids, names
and placeholders. A random forest, trained on labelled findings, filters out the false positives
using length, character transitions, dictionary coverage, path and context words.

The model is serialized with the tasks, so a scan is a single pass with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once
from listing_lake.llm.batches import text_or_empty, slice_texts, unique_column_name
from listing_lake.llm.forest import Forest, train_forest
from listing_lake.sources.scratch import materialize

# Maximum number of labelled findings used to train the random forest.
MAX_FINDINGS = 200_000

CONTEXT_CHARACTERS = 80
REDACTED = "[SECRET]"

_KEY_HEADER = "-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_URL_PASSWORD = r"://[^\s:/@]*:([^\s/]{4,})@"
_NAME = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?)"
_ASSIGNMENT = r"""(?:\\?["'])?\]?[ \t]*(?:=>|:=|[:=])[ \t]*|["'],[ \t]*(?=["'])|>"""
_OPTION = r"--(?i:pass(?:word)?|secret|token|api-key) +"
_NAMED_SECRET_PREFIX = f"(?:{_NAME}(?:{_ASSIGNMENT})|{_OPTION})"
_TOKEN, _PART = "[A-Za-z0-9_+/-]", "[A-Za-z0-9_-]"
_MIXED = "(?:[0-9]|[a-z][A-Z])"

# Each pattern's capture group is the candidate. Earlier patterns take precedence on overlap.
# Secrets are captured in full: keys through their last line, quoted values up to the closing
# quote, and tokens with all their dot-separated segments.
_PATTERNS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        rf"{_KEY_HEADER}\s*+((?:[^-]|-(?!----)){{16,}}+)-----END",
        rf"{_KEY_HEADER}\s*+((?:[\w-]{{1,20}}: [^\n\\]*+|\s*+[A-Za-z0-9+/=\\]){{16,}}+)",
        _URL_PASSWORD,
        rf'{_NAMED_SECRET_PREFIX}"((?:[^"\\\n]|\\.){{6,}}+)"',
        rf"{_NAMED_SECRET_PREFIX}'((?:[^'\\\n]|\\.){{6,}}+)'",
        rf'{_NAMED_SECRET_PREFIX}\\"([^"\\\n]{{6,}}+)\\"',
        rf"""{_NAMED_SECRET_PREFIX}["']?((?:(?!</|[,;&](?:[\s"']|$|\w++ ?\w*+[=:]))[^\s"']){{6,}}+)""",
        rf"(?<![\w.-])(?=[\w.-]*?\.{_PART}{{16}})(?=[\w.-]*?{_MIXED})({_PART}++(?:\.{_PART}++)++)",
        f"(?<!{_TOKEN})(?={_TOKEN}*?{_MIXED})({_TOKEN}{{16,}}={{0,2}})",
    )
]
# Matches every text that contains a candidate, and is cheap enough to run on all rows.
_PREFILTER_PATTERN = "|".join(
    [
        *(
            _KEY_HEADER,
            _URL_PASSWORD,
            _OPTION,
            rf"""{_NAME}(?:[\\"'\] \t]*[:=>]|["'],)""",
        ),
        *(rf"\.{_PART}{{16}}", f"{_TOKEN}{{7}}{_MIXED}", f"{_MIXED}{_TOKEN}{{7}}"),
    ]
)

# Key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xox",
)

_CREDENTIAL_WORDS = frozenset(
    "password passwd passphrase pass pwd secret token key apikey credential credentials bearer "
    "authorization auth private".split()
)
_NON_SECRET_WORDS = frozenset(
    "commit revision sha md checksum digest hash etag integrity id uuid guid order card public "
    "version build base image file cache sort primary".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|your|change_?me|x{4}|\*{4}|^[<$%{]|environ"
)
_SAMPLE_PATH = re.compile(r"(?i)test|spec|example|sample|fixture|mock|readme|docs?/")
_SETTINGS_PATH = re.compile(r"(?i)\.env|conf|settings|secret|credential|deploy")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_CONTEXT_WORDS = 6
_SHORTEST_WORD, _LONGEST_WORD = 3, 14

_FINDING_TYPE = pa.struct(
    [("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]
)
_SCAN_SCHEMA = (
    "struct<n_candidates: long, redacted: string, "
    "secrets: array<struct<start: long, stop: long, score: double>>>"
)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted, non-overlapping, half-open code point ranges of candidate secrets."""
    covered, spans = bytearray(len(text)), []
    for pattern in _PATTERNS:
        for match in pattern.finditer(text):
            start, stop = match.span(1)
            if 1 not in covered[start:stop]:
                covered[start:stop] = b"\1" * (stop - start)
                spans.append((start, stop))
    return sorted(spans)


class FindingFeatures:
    """Extracts numeric features from a candidate and its context, given a word dictionary."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = frozenset(word.lower() for word in dictionary)
        bigrams = Counter(pair for word in self._words for pair in pairwise(word))
        total = bigrams.total() + 1
        self._surprise = {
            pair: math.log(total / (count + 1)) for pair, count in bigrams.items()
        }
        self._unseen = math.log(total)

    def __call__(
        self, candidate: str, before: str, after: str, path: str
    ) -> list[float]:
        size = max(len(candidate), 1)
        char_classes = [_character_class(character) for character in candidate]
        surprisals = (
            self._surprise.get(pair, self._unseen)
            for pair in pairwise(candidate.lower())
        )
        words_before = [
            word.lower() for word in _WORD.findall(before[-CONTEXT_CHARACTERS:])
        ][::-1]
        words_after = [
            word.lower() for word in _WORD.findall(after[:CONTEXT_CHARACTERS])
        ]
        return [
            len(candidate),
            sum(
                count / size * math.log2(size / count)
                for count in Counter(candidate).values()
            ),
            sum(prev != curr for prev, curr in pairwise(char_classes)) / size,
            *(
                char_classes.count(char_class) / size
                for char_class in ("digit", "upper", "sign")
            ),
            sum(surprisals) / size,
            self._covered(candidate.lower()) / size,
            bool(_PLACEHOLDER.search(candidate)),
            candidate.startswith(_KEY_PREFIXES),
            bool(_SAMPLE_PATH.search(path)),
            bool(_SETTINGS_PATH.search(path)),
            _keyword_distance(words_before, _CREDENTIAL_WORDS),
            _keyword_distance(words_before, _NON_SECRET_WORDS),
            _keyword_distance(words_after, _CREDENTIAL_WORDS),
            bool(re.search(rf"{_KEY_HEADER}\s*$", before)),
            before.rstrip(" \t\"'\\").endswith(("=", ":", ">")),
            after.startswith("@"),
        ]

    def _covered(self, text: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest matching."""
        covered = 0
        for run in re.findall(f"[a-z]{{{_SHORTEST_WORD},}}", text):
            pos = 0
            while pos < len(run):
                lengths = range(
                    min(_LONGEST_WORD, len(run) - pos), _SHORTEST_WORD - 1, -1
                )
                match_len = next(
                    (n for n in lengths if run[pos : pos + n] in self._words), 0
                )
                covered, pos = covered + match_len, pos + max(match_len, 1)
        return covered


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and its feature extractor. Create one with ``train_scanner``."""

    features: FindingFeatures
    forest: Forest

    def redact(
        self,
        docs: DataFrame,
        text_column: str = "text",
        path_column: str | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Scan the full text and replace every secret with ``REDACTED``.

        Adds or overwrites the ``n_candidates`` and ``secrets`` columns. Each secret holds the
        model's ``score`` and its code point range in the original text, but not its value. Texts
        without secrets, including null and empty ones, are unchanged. Returns exactly one row per
        input row, so empty input gives empty output. Runtime is linear in the text length.
        """

        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, paths in batches:
                for rows in slice_texts(texts):
                    yield self._scan(texts[rows], paths[rows], min_score)

        tmp_col = unique_column_name(docs, "scan")
        path = text_or_empty(path_column or F.lit(None))
        scanned = F.arrow_udf(scan, _SCAN_SCHEMA)(text_or_empty(text_column), path)
        outputs = {
            text_column: F.coalesce(F.col(tmp_col)["redacted"], text_column),
            "n_candidates": F.col(tmp_col)["n_candidates"],
            "secrets": F.col(tmp_col)["secrets"],
        }
        return (
            docs.withColumn(tmp_col, evaluate_once(scanned))
            .withColumns(outputs)
            .drop(tmp_col)
        )

    def _scan(self, texts: pa.Array, paths: pa.Array, min_score: float) -> pa.Array:
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist()
        decoded = {row: texts[row].as_py() for row in matched_rows}
        candidates = [
            (row, *span)
            for row, text in decoded.items()
            for span in candidate_spans(text)
        ]
        vectors = [
            self.features(
                decoded[row][start:stop],
                decoded[row][max(start - CONTEXT_CHARACTERS, 0) : start],
                decoded[row][stop : stop + CONTEXT_CHARACTERS],
                paths[row].as_py() or "",
            )
            for row, start, stop in candidates
        ]
        counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        for (row, start, stop), score in zip(
            candidates, self.forest.probability(np.array(vectors))
        ):
            counts[row] += 1
            if score >= min_score:
                secrets[row].append((start, stop, score))
        redacted = [
            _redact(decoded[row], spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        return pa.StructArray.from_arrays(
            [
                counts,
                pa.array(redacted, pa.string()),
                pa.array(secrets, pa.list_(_FINDING_TYPE)),
            ],
            ["n_candidates", "redacted", "secrets"],
        )


def train_scanner(
    findings: DataFrame,
    dictionary: Iterable[str],
    n_trees: int = 30,
    max_depth: int = 10,
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretScanner:
    """Train a secret scanner on labelled findings.

    ``findings`` has the string columns ``candidate``, ``before``, ``after`` and ``path`` (nulls are
    treated as empty) and the boolean label ``is_secret``. Unlabelled rows are ignored. Raises
    ``ValueError`` unless both classes are present.
    """
    extractor = FindingFeatures(dictionary)

    def extract_features(batch: pa.Array) -> pa.Array:
        vectors = [
            list(map(float, extractor(*finding))) for finding in batch.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    parts = F.array(*map(text_or_empty, ("candidate", "before", "after", "path")))
    sample = (
        findings.select(parts.alias("parts"), F.col("is_secret").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("parts"), "label")
        .limit(max_findings)
        .repartition(findings.sparkSession.sparkContext.defaultParallelism)
    )
    features = F.arrow_udf(extract_features, "array<double>")("parts").alias("features")
    examples = materialize(sample.select(features, "label"), "findings")
    if examples.agg(F.min("label") < F.max("label")).first()[0] is not True:
        raise ValueError("the findings must include both secrets and false alarms")
    return SecretScanner(extractor, train_forest(examples, n_trees, max_depth, seed))


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "sign"


def _keyword_distance(words: list[str], keywords: frozenset[str]) -> int:
    """Return the number of words before the nearest keyword, capped at ``_CONTEXT_WORDS``."""
    context = enumerate(words[:_CONTEXT_WORDS])
    return next(
        (distance for distance, word in context if word in keywords), _CONTEXT_WORDS
    )


def _redact(text: str, secrets: list[tuple[int, int, float]]) -> str:
    starts, stops, _ = zip(*secrets)
    return REDACTED.join(
        text[start:stop] for start, stop in zip([0, *stops], [*starts, None])
    )
