"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
WORDS = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in ("a", "e", "í", "o", "u")
    for c in "lmnrst"
]


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return create_df(
        spark, DOCS_SCHEMA, texts.items() if isinstance(texts, Mapping) else texts
    )


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text: str, count: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(4)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
