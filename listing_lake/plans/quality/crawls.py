"""Data quality checks for crawl completeness and for results matching their search criteria."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import is_true
from listing_lake.operators.criteria import (
    build_match_conditions,
    build_profile_struct,
    build_query_struct,
)
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.pages import (
    get_latest_pages,
    parse_responses,
    explode_pages,
)
from listing_lake.schemas import IDS_ONLY_SCHEMA, SEARCH_FIELDS_SCHEMA
from listing_lake.sources.scratch import materialize

_SEARCH_KEYS = ["search_id"]


def crawl_coverage(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count unusable responses, pages, records, distinct ads and missing positions per search.

    Coverage uses a distinct count of result positions, so no task has to sort a search's pages.
    """
    parsed = materialize(
        parse_responses(responses, IDS_ONLY_SCHEMA).drop("body"), "responses"
    )
    pages = get_latest_pages(parsed)
    unusable_counts = (
        parsed.filter("reason IS NOT NULL")
        .groupBy(*_SEARCH_KEYS)
        .agg(F.count_distinct("response_id").alias("n_unusable"))
    )
    totals = pages.groupBy(*_SEARCH_KEYS).agg(
        F.expr("count(1) AS n_pages"),
        F.expr("sum(size(listings)) AS n_records"),
        F.expr("max(total_count) AS total_count"),
    )
    position_sql = "try_add(page_offset, position)"
    is_in_range = f"{position_sql} >= 0 AND {position_sql} < total_count"
    distinct_counts = (
        explode_pages(join_null_safe(pages.drop("total_count"), totals, _SEARCH_KEYS))
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.expr("count(DISTINCT element.listing.id) AS n_ids"),
            F.expr(f"count(DISTINCT IF({is_in_range}, {position_sql}, NULL)) AS n"),
        )
    )
    coverage = searches.select(*_SEARCH_KEYS)
    for metrics in (unusable_counts, totals, distinct_counts):
        coverage = coverage.join(metrics, _SEARCH_KEYS, "left")
    count_columns = ("n_unusable", "n_pages", "n_records", "n_ids")
    return coverage.selectExpr(
        *_SEARCH_KEYS,
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "total_count",
        "IF(total_count < 0, 0, total_count) - coalesce(n, 0) AS n_missing",
    )


def search_result_audit(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count total and non-matching results per search and active criterion.

    Filtering happens in the upstream service. If it started ignoring a parameter, no other check
    would detect houses, rentals or listings from other cities being ingested into the lake.
    """
    profiles = (
        explode_pages(
            get_latest_pages(parse_responses(responses, SEARCH_FIELDS_SCHEMA))
        )
        .filter("element IS NOT NULL")
        .select(*_SEARCH_KEYS, "element.listing")
        .groupBy(*_SEARCH_KEYS, build_profile_struct())
        .agg(F.count("*").alias("n"))
    )
    criterion_checks = [
        F.when(F.isnotnull(f"query.{name}"), F.struct(F.lit(name), is_true(is_met)))
        for name, is_met in build_match_conditions().items()
    ]
    return (
        join_null_safe(
            profiles, searches.select(*_SEARCH_KEYS, build_query_struct()), _SEARCH_KEYS
        )
        .select(
            *_SEARCH_KEYS,
            "n",
            F.inline(F.array(*criterion_checks)).alias("criterion", "is_met"),
        )
        .filter("criterion IS NOT NULL")
        .groupBy(*_SEARCH_KEYS, "criterion")
        .agg(F.expr("sum(n) AS n_results"), F.expr("sum(IF(is_met, 0, n)) AS n_missed"))
    )
