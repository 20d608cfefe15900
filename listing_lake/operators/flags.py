"""Non-null 0/1 flag columns derived from a listing's amenities and description."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import flag
from listing_lake.functions.text import (
    contains_any,
    contains_any_whole,
    fold,
    fold_phrase,
)

ELEVATOR = "ELEVATOR"

# Portuguese for "facing the sea" and "sea view".
SEA_VIEW_PHRASES = (
    "frente para o mar",
    "frente pro mar",
    "vista para o mar",
    "vista pro mar",
    "vista ao mar",
)
# The curated `oceanView` column also matches the word "mar" ("sea") surrounded by spaces.
OCEAN_VIEW_PHRASES = (*SEA_VIEW_PHRASES, " mar ")


def with_amenity_flags(
    listings_df: DataFrame, code_by_flag: Mapping[str, str]
) -> DataFrame:
    """Add one column per flag, set to 1 if ``amenities`` contains its exact code."""
    return listings_df.withColumns(
        {
            name: flag(F.array_contains("amenities", code))
            for name, code in code_by_flag.items()
        }
    )


def with_literal_flags(
    listings_df: DataFrame, phrases_by_flag: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one column per flag, set to 1 if ``description`` contains any of its phrases verbatim."""
    return listings_df.withColumns(
        {
            name: flag(contains_any("description", phrases))
            for name, phrases in phrases_by_flag.items()
        }
    )


def with_keyword_flags(
    listings_df: DataFrame, phrases_by_flag: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one column per flag, set to 1 if ``description`` has any of its phrases as whole words.

    Matching ignores differences in case, accents and whitespace. Negations are not detected.
    """
    flags = {
        name: flag(contains_any_whole("_folded", map(fold_phrase, phrases)))
        for name, phrases in phrases_by_flag.items()
    }
    return (
        listings_df.withColumn("_folded", fold("description"))
        .withColumns(flags)
        .drop("_folded")
    )


def with_curated_flags(listings_df: DataFrame) -> DataFrame:
    """Add the curated layer's ``elevator`` and ``oceanView`` flags."""
    flagged_df = with_amenity_flags(listings_df, {"elevator": ELEVATOR})
    return with_literal_flags(flagged_df, {"oceanView": OCEAN_VIEW_PHRASES})
