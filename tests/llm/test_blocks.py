"""Tests for corpus-wide hash lookups with single-tier and multi-tier bucketing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listing_lake.llm.blocks import (
    FAN_IN,
    CorpusLookup,
    run_corpus_lookup,
    tier_group_sizes,
)
from tests.support import create_df, values

N_BLOCKS = 25


def make_count_query(max_fan_in: int) -> CorpusLookup:
    """Build a lookup that counts rows per number. A task fails if a hash exceeds ``max_fan_in`` requests."""

    def compute_hashes(block: pa.Table) -> np.ndarray:
        return block["number"].to_numpy().astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )

    def compute_totals(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lengths = np.diff(starts, append=len(counts))
        assert lengths.max() <= max_fan_in
        return np.repeat(np.add.reduceat(counts, starts), lengths)

    def attach_totals(block: pa.Table, totals: np.ndarray) -> pa.Table:
        inverse_indices = np.unique(compute_hashes(block), return_inverse=True)[1]
        return pa.table(
            {
                "number": block["number"],
                "total": totals[inverse_indices].astype(np.int64),
            }
        )

    return CorpusLookup(
        lambda block: np.unique(compute_hashes(block), return_counts=True),
        lambda counts, starts: np.add.reduceat(counts, starts),
        compute_totals,
        attach_totals,
        key_type=np.uint32,
        value_type=np.uint32,
    )


@pytest.mark.parametrize("fan_in", [N_BLOCKS, 5, 3])
def test_tiered_lookup_preserves_totals_and_limits_hot_key_fan_in(spark, fan_in):
    numbers = [7 if row % 3 == 0 else row * row % 211 for row in range(600)]
    df = create_df(spark, "row long, number long", enumerate(numbers))
    output_schema = "number long, total long"
    result_df = run_corpus_lookup(
        df, F.col("row"), N_BLOCKS, make_count_query(fan_in), output_schema, fan_in
    )
    totals = Counter(numbers)
    assert values(result_df) == sorted((number, totals[number]) for number in numbers)


def test_tier_group_sizes_grow_geometrically_to_cover_all_blocks():
    assert tier_group_sizes(1, FAN_IN) == [1]
    assert tier_group_sizes(FAN_IN, FAN_IN) == [FAN_IN]
    assert tier_group_sizes(25_000_000, FAN_IN) == [5_000, 25_000_000]
    assert tier_group_sizes(25, 3) == [3, 9, 27]
    with pytest.raises(ValueError):
        tier_group_sizes(2, 1)
