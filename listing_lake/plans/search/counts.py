"""Counts of matching ads per search. Identical searches are deduplicated before evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import all_of, explode_with_total
from listing_lake.functions.text import words
from listing_lake.operators.criteria import (
    build_match_conditions,
    build_profile_struct,
    build_query_struct,
)
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.matching import (
    count_distinct_matches,
    join_in_slices,
    expand_wildcards,
)
from listing_lake.operators.snapshots import get_latest_ads_per_snapshot
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.scratch import broadcast_if_small, checkpoint


def count_matches(
    searches: DataFrame, records: DataFrame, page_size: int = 20
) -> DataFrame:
    """Count the ads and advertisers that match each search's criteria within its snapshot.

    Point, radius and free-text criteria are ignored.
    """
    search_queries = searches.select("search_id", build_query_struct(SNAPSHOT_COLUMN))
    unpivot_sql = "stack(2, 'n_ads', listing.id, 'n_advertisers', account.id) AS (measure, member)"
    members = checkpoint(
        records.filter("listing.id IS NOT NULL")
        .select(build_profile_struct(SNAPSHOT_COLUMN), F.expr(unpivot_sql))
        .filter("member IS NOT NULL")
        .distinct()
    )
    join_keys = [SNAPSHOT_COLUMN, "city", "neighborhood"]
    profiles = expand_wildcards(
        _distinct_with_join_keys(members, "profile", join_keys), "city", "neighborhood"
    )
    candidates = _join_profiles_to_queries(
        profiles,
        _distinct_with_join_keys(search_queries, "query", join_keys),
        join_keys,
    )
    matches = candidates.filter(all_of(build_match_conditions().values()))
    match_counts = count_distinct_matches(matches, members, ["n_ads", "n_advertisers"])
    return join_null_safe(search_queries, match_counts, ["query"], "left").selectExpr(
        "search_id",
        "coalesce(n_ads, 0) AS n_ads",
        "coalesce(n_advertisers, 0) AS n_advertisers",
        f"(coalesce(n_ads, 0) + {page_size - 1}) div {page_size} AS n_pages",
    )


def count_text_matches(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Count the ads that contain all terms of each free-text search, within its snapshot and city.

    ``n_title_ads`` counts the ads with all terms in the title. Each record is first reduced to the
    terms that appear in any search. Each search is then joined on its rarest term, the one found
    in the fewest profiles of its snapshot.
    """
    search_queries = checkpoint(
        searches.filter("q != ''")
        .withColumn("terms", F.array_sort(words("q")))
        .filter("size(terms) > 0")
        .selectExpr(
            "search_id",
            f"struct({SNAPSHOT_COLUMN}, nullif(city, '') AS city, terms) AS query",
        )
    )
    vocabulary = search_queries.select(
        f"query.{SNAPSHOT_COLUMN}", F.explode("query.terms").alias("word")
    )
    members = checkpoint(_extract_search_terms(records, vocabulary.distinct()))
    profiles = _distinct_with_join_keys(members, "profile", [SNAPSHOT_COLUMN, "city"])
    profiles = profiles.withColumn("word", F.explode("profile.terms"))
    distinct_queries = _with_rarest_word(
        _distinct_with_join_keys(search_queries, "query", [SNAPSHOT_COLUMN, "city"]),
        profiles,
    )
    matches = _join_profiles_to_queries(
        expand_wildcards(profiles, "city"),
        distinct_queries,
        [SNAPSHOT_COLUMN, "city", "word"],
    ).filter("size(array_except(query.terms, profile.terms)) = 0")
    match_counts = count_distinct_matches(matches, members, ["n_ads", "n_title_ads"])
    return join_null_safe(search_queries, match_counts, ["query"], "left").selectExpr(
        "search_id",
        "size(query.terms) AS n_terms",
        "coalesce(n_ads, 0) AS n_ads",
        "coalesce(n_title_ads, 0) AS n_title_ads",
    )


def compute_amenity_facets(records: DataFrame) -> DataFrame:
    """Compute each amenity's ad count, share and rank per snapshot and city."""
    market_window = f"PARTITION BY {SNAPSHOT_COLUMN}, city"
    return (
        get_latest_ads_per_snapshot(
            records, "listing.address.city", "listing.amenities"
        )
        .withColumn("amenity", explode_with_total("amenities"))
        .groupBy(SNAPSHOT_COLUMN, "city", "amenity")
        .agg(F.count("*").alias("n_ads"))
        .selectExpr("*", f"n_ads / max(n_ads) OVER ({market_window}) AS share")
        .filter("amenity IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER ({market_window} ORDER BY n_ads DESC, amenity) AS facet_rank",
        )
    )


def _extract_search_terms(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract the vocabulary terms in each ad's records, for the full text and for the title alone."""
    record_keys = ["record_id", SNAPSHOT_COLUMN, "city", "member"]
    return (
        records.filter("listing.id IS NOT NULL")
        .select(
            "record_id",
            SNAPSHOT_COLUMN,
            "listing.address.city",
            F.expr("listing.id AS member"),
            words("listing.title").alias("title"),
            words("listing.description").alias("description"),
        )
        # Title words come first in the array, so they can be identified by position.
        .selectExpr(
            *record_keys,
            "size(title) AS n_title",
            "array_union(title, description) AS words",
        )
        .selectExpr(*record_keys, "n_title", "posexplode(words) AS (n, word)")
        .join(broadcast_if_small(vocabulary), [SNAPSHOT_COLUMN, "word"], "left_semi")
        .groupBy(*record_keys)
        .agg(
            F.expr("sort_array(collect_list(word)) AS anywhere"),
            F.expr("sort_array(collect_list(IF(n < n_title, word, NULL))) AS in_title"),
        )
        .selectExpr(
            "*",
            "stack(2, 'n_ads', anywhere, 'n_title_ads', in_title) AS (measure, terms)",
        )
        .filter("size(terms) > 0")
        .selectExpr(
            f"struct({SNAPSHOT_COLUMN}, city, terms) AS profile", "measure", "member"
        )
        .distinct()
    )


def _distinct_with_join_keys(
    df: DataFrame, column: str, join_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate a struct column and add its join key fields as top-level columns."""
    return (
        df.select(column)
        .distinct()
        .select("*", *(f"{column}.{key}" for key in join_keys))
    )


def _with_rarest_word(queries: DataFrame, profiles: DataFrame) -> DataFrame:
    frequencies = profiles.groupBy(SNAPSHOT_COLUMN, "word").count()
    terms = queries.withColumn("word", F.explode("query.terms"))
    return (
        join_null_safe(terms, frequencies, [SNAPSHOT_COLUMN, "word"], "left")
        .groupBy(*queries.columns)
        .agg(F.expr("min(struct(coalesce(count, 0), word)).word AS word"))
    )


def _join_profiles_to_queries(
    profiles: DataFrame, queries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join profiles to queries on ``join_keys`` using null-safe equality."""
    composite_key = F.struct(*join_keys).alias("key")
    join_inputs = (
        checkpoint(profiles.select("profile", composite_key)),
        checkpoint(queries.select("query", composite_key)),
    )
    return join_in_slices(*join_inputs, "key").drop("key")
