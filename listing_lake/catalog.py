"""Registry of built-in queries by name, with their reference SQL where available."""

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from listing_lake.plans.history import queries as history
from listing_lake.plans.layers import queries as layers
from listing_lake.plans.market import queries as market
from listing_lake.plans.places import queries as places
from listing_lake.plans.quality import queries as quality
from listing_lake.plans.search import queries as search
from listing_lake.plans.valuation import queries as valuation
from listing_lake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        layers,
        quality,
        places,
        history,
        search,
        market,
        valuation,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
}


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, if any. It reads views named after the tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def with_shared_views(sql: str) -> str:
    """Prepend the CTEs in ``shared_views.sql`` to make the query a self-contained statement."""
    views_file = resources.files("listing_lake.plans") / "shared_views.sql"
    return f"WITH {views_file.read_text('utf-8')}SELECT * FROM (\n{sql})"
