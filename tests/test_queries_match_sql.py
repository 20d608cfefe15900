"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from listing_lake.catalog import QUERIES, get_query_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    expected = run_sql(data_dir, get_query_sql(query))
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)
