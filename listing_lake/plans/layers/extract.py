"""Extract job: write the listings from search responses to the raw layer as JSON lines."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake import schemas
from listing_lake.functions import json_values
from listing_lake.functions.columns import bind_once
from listing_lake.functions.documents import parse_json_object, with_document
from listing_lake.operators.pages import (
    get_latest_pages,
    limit_pages,
    parse_responses,
    explode_pages,
)
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.lake import Lake
from listing_lake.sources.scratch import broadcast_if_small

_SURROGATE_PAIR = r"\\u(D[89AB]..)\\u(D[C-F]..)"


class ExtractionResult(NamedTuple):
    """Each extracted ``record`` with its page and position, and the unusable responses."""

    records: DataFrame
    unusable: DataFrame


def extract(
    responses: DataFrame, lake_root: str, dates: Iterable[date] | None = None
) -> ExtractionResult:
    """Overwrite the raw snapshots for ``dates``, by default all dates in ``responses``.

    Records keep all keys, including unknown ones, and listings are not deduplicated across pages.
    Each body is parsed once into the lake's ``pages`` layer, which records each line's source page
    and why a response was unusable. Superseded responses are then filtered out by id, so records
    are only shuffled if there are too many superseded ids to broadcast.
    """
    lake = Lake(responses.sparkSession, lake_root)
    dates = get_snapshot_dates(responses) if dates is None else list(dates)
    parsed = parse_response_lines(responses).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    lake.pages.replace(parsed, dates)

    pages = lake.pages.read(dates)
    valid_pages = pages.filter("reason IS NULL")
    records = (
        explode_pages(
            valid_pages.join(
                broadcast_if_small(_find_superseded_responses(valid_pages)),
                "row_id",
                "left_anti",
            )
        )
        .filter("element IS NOT NULL")
        .selectExpr(
            "search_id", "page_offset", "position", SNAPSHOT_COLUMN, "element AS record"
        )
    )
    lake.raw.replace(records.withColumnRenamed("record", "line"), dates)
    records_with_ids = with_document(
        records, F.col("record"), schemas.IDS_ONLY_SCHEMA
    ).selectExpr(*records.columns[:-1], "document.listing.id AS listing_id", "record")
    invalid_pages = pages.filter("reason IS NOT NULL").drop(
        "row_id", "total_count", "listings"
    )
    return ExtractionResult(records_with_ids, invalid_pages.distinct())


def parse_response_lines(responses: DataFrame) -> DataFrame:
    """Apply ``parse_responses`` and convert each result to a JSON line, or null for non-objects."""
    return parse_responses(responses, schemas.JSON_STRING_TYPE).withColumn(
        "listings", _results_to_json_lines()
    )


def get_results_up_to_offset(responses: DataFrame, max_offset: int = 100) -> DataFrame:
    """Return the listings and their positions on pages starting at or before ``max_offset``.

    The offset counts records and the last page is not truncated, so full pages of 20 give 120
    results by default.
    """
    pages = get_latest_pages(
        parse_responses(limit_pages(responses, max_offset), schemas.IDS_ONLY_SCHEMA)
    )
    return (
        explode_pages(pages)
        .filter("element IS NOT NULL")
        .selectExpr(
            "search_id",
            "page_offset",
            "position",
            "page_offset + position AS result_offset",
            "element.listing.id AS listing_id",
            "element.link.href AS href",
        )
    )


def _find_superseded_responses(valid_pages: DataFrame) -> DataFrame:
    """Return the ``row_id`` of all but the latest response for each search and offset."""
    page_keys = ["search_id", "page_offset"]
    latest = valid_pages.groupBy(*page_keys).agg(
        F.expr("max(struct(response_id, row_id)).row_id AS row_id")
    )
    return valid_pages.select("row_id").join(latest, "row_id", "left_anti")


def _results_to_json_lines() -> Column:
    """Convert the results of a parsed response to JSON lines, with null for non-objects."""

    def to_json_line(text: Column) -> Column:
        record = F.when(text.contains("\\uD"), _decode_surrogate_pairs(text)).otherwise(
            text
        )
        return F.when(text.startswith("{"), record)

    def extract_results(root: Column) -> Column:
        extracted = json_values.values_at(
            root, {"results": ["search", "result", "listings"]}
        )
        return bind_once(extracted["results"], json_values.elements)

    # A parsed string that starts with a brace looks like an object, so reparse ambiguous bodies.
    body = F.col("body")
    lines = F.transform("listings", to_json_line)
    is_ambiguous = body.contains('"{') | body.contains('"\\u007')
    values = bind_once(parse_json_object(body), extract_results)
    object_lines = F.zip_with(
        lines, values, lambda text, value: F.when(value.startswith("{"), text)
    )
    return F.coalesce(F.when(is_ambiguous, object_lines), lines)


def _decode_surrogate_pairs(json: Column) -> Column:
    """Unescape the characters beyond U+FFFF, such as emoji, which Spark's parser escapes."""

    def decode_leading_pair(segment: Column) -> Column:
        code_units = F.unhex(F.replace(F.substring(segment, 1, 12), F.lit("\\u")))
        decoded = F.concat(
            F.decode(code_units, "UTF-16BE"), F.substr(segment, F.lit(13))
        )
        return F.when(segment.rlike(rf"\A{_SURROGATE_PAIR}"), decoded).otherwise(
            segment
        )

    # JSON never contains a raw U+0001, so it is a safe placeholder for escaped backslashes.
    backslash = F.lit("\\\\")
    placeholder = F.lit("\x01")
    segments = F.split(
        F.replace(json, backslash, placeholder), f"(?={_SURROGATE_PAIR})"
    )
    return F.replace(
        F.array_join(F.transform(segments, decode_leading_pair), ""),
        placeholder,
        backslash,
    )
