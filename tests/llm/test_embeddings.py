"""Tests for near-duplicate vector detection, validated against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.llm import embeddings
from listing_lake.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpus import reference_connected_components
from tests.support import assert_same_rows, create_df, values

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(("width", "block_numbers"), [(3, 30), (40, 2**19)])
def test_links_and_components_match_brute_force(spark, width, block_numbers):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(60, width))
    matrix = (
        centroids[rng.integers(60, size=900)] + rng.normal(size=(900, width)) * 0.14
    )
    matrix[800:] = matrix[rng.integers(8, size=100)]
    labels = rng.integers(3, size=900) // 2
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    components = reference_connected_components(
        range(900), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = create_df(
        spark, VECTORS_SCHEMA, zip(range(900), matrix.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        df, group_column="label", block_numbers=block_numbers
    )
    assert_same_rows(
        result_df,
        [
            (n, adjacency[n].sum(), components[n], components[n] == n)
            for n in components
        ],
    )


def test_prunes_distant_block_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_close_blocks = embeddings._close_blocks

    def spy_close_blocks(*args):
        candidate_dfs.append(original_close_blocks(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(embeddings, "_close_blocks", spy_close_blocks)
    circle_df = spark.range(1_000).selectExpr(
        "id AS vec_id", "array(sin(id * pi() / 500), cos(id * pi() / 500)) AS embedding"
    )
    result_df = find_near_duplicate_vectors(
        circle_df, math.cos(2.5 * math.pi / 500), block_numbers=20
    )
    assert set(values(result_df, "n_links", "component_id")) == {(4, 0)}
    assert candidate_dfs[0].count() < 100 * 101 / 2 / 5


def test_replicates_blocks_once_per_tile_and_preserves_all_pairs(spark):
    pairs = [(left, right) for left in range(32) for right in range(left, 32)]
    blocks_df = spark.range(32).selectExpr(
        "id AS block", "0 AS group", "array(id) AS members"
    )
    replicated_df = embeddings._replicate_to_squares(
        blocks_df, create_df(spark, "one long, other long", pairs)
    )
    assert replicated_df.count() == 32 * 4
    assert values(replicated_df.select("block", F.explode("partners"))) == pairs


def test_similarity_threshold_is_inclusive(spark):
    # The cosine similarity is exactly 0.5, with no floating-point rounding.
    pair_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(1, [3.0, 0.0, 0.0, 0.0], 0), (2, [5.0, 5.0, 5.0, 5.0], 0)],
    )
    for threshold, n_links in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        result_df = find_near_duplicate_vectors(pair_df, threshold, block_numbers=4)
        assert values(result_df, "n_links") == [n_links] * 2


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1)]
    similar_rows = [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*rows, *similar_rows, similar_rows[0], (None, [1.0, 1.0], 1)],
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "row", "kept", "group"], F.lit("mine"))
    )
    expected = [(row[0], 0, row[0], True) for row in rows]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, group_column="label"), expected
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []
