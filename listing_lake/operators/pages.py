"""Parse, validate and deduplicate search service responses, and extract their listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from listing_lake.functions.documents import with_document
from listing_lake.operators.grouping import get_latest_per_key
from listing_lake.schemas import SNAPSHOT_COLUMN, build_response_schema


def parse_responses(responses: DataFrame, result_type: DataType) -> DataFrame:
    """Add ``listings``, ``total_count`` and, for invalid responses, a rejection ``reason``.

    A response is valid if its status is 200 and its body is JSON with an array of results;
    otherwise ``listings`` is null. The rest of the body, such as nearby offers, is ignored. If an
    ``n_records`` column exists, results beyond that count are dropped, as another page has them.
    """
    reason_sql = """
        CASE WHEN listings IS NOT NULL THEN NULL
             WHEN status IS NULL THEN 'timeout'
             WHEN status != 200 THEN 'bad_status'
             WHEN NOT is_json THEN 'malformed'
             ELSE 'no_results' END
    """
    total_count = F.col("document.search.totalCount").try_cast("bigint")
    results = F.col("document.search.result.listings")
    if "n_records" in responses.columns:
        results = F.coalesce(
            F.slice(results, 1, F.col("n_records").cast("int")), results
        )
    return (
        with_document(
            responses,
            F.expr("IF(status = 200, body, NULL)"),
            build_response_schema(result_type),
        )
        .withColumn("listings", results)
        .withColumns({"total_count": total_count, "reason": F.expr(reason_sql)})
        .drop("is_json", "document")
    )


def get_latest_pages(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each search and page offset, dropping duplicates."""
    pages = parsed_responses.filter("listings IS NOT NULL").select(
        "search_id",
        "page_offset",
        "response_id",
        SNAPSHOT_COLUMN,
        "total_count",
        "listings",
    )
    return get_latest_per_key(pages, ["search_id", "page_offset"], ["response_id"])


def limit_pages(responses: DataFrame, max_offset: int) -> DataFrame:
    """Keep pages that start at or before record ``max_offset``, without truncating them."""
    return responses.filter(F.col("page_offset") <= max_offset)


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode ``listings`` into one row per ``element``, with its zero-based ``position``."""
    return pages.selectExpr("*", "posexplode(listings) AS (position, element)").drop(
        "listings"
    )
