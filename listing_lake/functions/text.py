"""Text normalization for case-, accent- and whitespace-insensitive matching."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, any_of, as_column

_WORD_CHARACTERS = r"\p{L}\p{Nd}"
# Matches any whitespace run except a single plain space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}+|(?<! ))"

# A Hangul syllable's code point encodes the lead, vowel and tail jamo that it decomposes into.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)


def fold(text: ColumnOrName) -> Column:
    """Normalize text: lowercase, strip accents, collapse whitespace and trim."""
    return F.trim(
        F.regexp_replace(_fold_case_and_accents(text), _IRREGULAR_WHITESPACE, " ")
    )


def fold_phrase(phrase: str) -> str:
    """Apply the same normalization as ``fold`` to a Python string."""
    return " ".join(_strip_accents(phrase.lower()).split())


def word_sequence(text: ColumnOrName) -> Column:
    """Split the normalized text into alphanumeric tokens, in order. Null gives an empty array."""
    tokens = F.split(_fold_case_and_accents(text), f"[^{_WORD_CHARACTERS}]+")
    return F.coalesce(F.array_remove(tokens, ""), F.array())


def words(text: ColumnOrName) -> Column:
    return F.array_distinct(word_sequence(text))


def contains_any(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as an exact substring."""
    text = as_column(text)
    return any_of(text.contains(phrase) for phrase in phrases)


def contains_any_whole(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Match like ``contains_any``, but only at word boundaries (no adjacent letter or digit)."""
    phrases = list(phrases)
    alternation = "|".join(map(re.escape, phrases))
    pattern = f"(?<![{_WORD_CHARACTERS}])(?:{alternation})(?![{_WORD_CHARACTERS}])"
    # The substring check filters out most rows before the much slower regex runs.
    return contains_any(text, phrases) & as_column(text).rlike(pattern)


def unescape_folder_name(name: ColumnOrName) -> Column:
    """Unescape a partition directory name, decoding each ``%XX`` to the character of that code."""
    escape_pattern = "%[0-9A-Fa-f]{2}"

    def unescape_prefix(segment: Column) -> Column:
        character = F.char(F.conv(F.substring(segment, 2, 2), 16, 10).cast("int"))
        unescaped = F.concat(character, F.substr(segment, F.lit(4)))
        return F.when(segment.rlike(rf"\A{escape_pattern}"), unescaped).otherwise(
            segment
        )

    return F.array_join(
        F.transform(F.split(name, f"(?={escape_pattern})"), unescape_prefix), ""
    )


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(char for char in decomposed if unicodedata.category(char)[0] != "M")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build the ``translate`` strings that map decomposable characters to their base characters."""
    composed = (
        char for char in map(chr, range(0x30000)) if unicodedata.decomposition(char)
    )
    mapping = {
        char: base
        for char in composed
        if len(base := _strip_accents(char)) == 1 and base != char
    }
    return "".join(mapping), "".join(mapping.values())


def _fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase and strip accents, emulating the Unicode normalization that Spark SQL lacks."""
    text = as_column(text)
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_mapping()), r"\p{M}+", ""
    )
    has_hangul = text.rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    )
    return (
        F.when(F.length(text) == F.octet_length(text), F.lower(text))
        .when(
            has_hangul,
            F.array_join(F.transform(F.split(unaccented, ""), _decompose_hangul), ""),
        )
        .otherwise(unaccented)
    )


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into jamo. Other characters are returned unchanged."""

    def get_jamo(code_points: range, index: Column) -> Column:
        return F.when(
            index >= 0, F.substring(F.lit("".join(map(chr, code_points))), index + 1, 1)
        )

    syllable_index = F.ascii(char) - _HANGUL_SYLLABLES[0]
    n_tails = len(_TAILS) + 1
    lead_vowel_index = (syllable_index / n_tails).cast("int")
    jamo = (
        get_jamo(_LEADS, (lead_vowel_index / len(_VOWELS)).cast("int")),
        get_jamo(_VOWELS, lead_vowel_index % len(_VOWELS)),
        get_jamo(_TAILS, syllable_index % n_tails - 1),
    )
    return F.when(
        syllable_index.between(0, len(_HANGUL_SYLLABLES) - 1), F.concat_ws("", *jamo)
    ).otherwise(char)
