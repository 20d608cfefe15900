"""Allow or block URLs using a small set of host rules and a large blocklist of individual URLs.

The blocklist may hold billions of URLs, but few pages match it. A blocked Bloom filter of the list
is therefore broadcast, and only possible matches are shuffled into an exact hash join with the
list. Everything runs in the JVM.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, all_of, bind_once, is_true
from listing_lake.llm.batches import unique_column_name
from listing_lake.sources.scratch import materialize

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
_WORDS_PER_BLOCK = 8
BITS_PER_URL = 16

# Caps the broadcast Bloom filter at 64 MiB. Longer lists produce more false positives for the
# join to remove, but the result is unchanged.
MAX_BLOCKS = 2**20

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|mc_[ce]id)(=|$)"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def extract_host(url: ColumnOrName) -> Column:
    """Extract the authority after the first ``://``, with A-Z lowercased; empty if absent."""
    return _lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query and fragment; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if the URL is null or has no host.

    Strips the optional scheme, user info, ``www.``, ports 80 and 443, the fragment, tracking
    parameters, ``index.html``, and duplicate or trailing slashes. Lowercases the host and sorts
    the query parameters. Decodes unnecessary percent-encoding before resolving ``.`` and ``..``
    path segments.
    """
    trimmed = F.btrim(url, F.lit(" \t\r\n"))
    rest = F.regexp_replace(trimmed, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//|#.*", "")
    return bind_once(_normalize_percent_encoding(rest), _canonical_parts)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters (letters, digits, ``-._~``) and uppercase all other escapes."""
    escape = "%[0-9A-Fa-f]{2}"

    def normalize_escape(chunk: Column) -> Column:
        character = F.char(F.conv(F.substring(chunk, 2, 2), 16, 10).cast("int"))
        unreserved = F.when(character.rlike("[A-Za-z0-9._~-]"), character)
        prefix = F.coalesce(unreserved, F.upper(F.substring(chunk, 1, 3)))
        normalized = F.concat(prefix, F.substr(chunk, F.lit(4)))
        return F.when(chunk.rlike(f"^{escape}"), normalized).otherwise(chunk)

    return F.array_join(
        F.transform(F.split(text, f"(?={escape})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        last_segment_len = F.length(F.substring_index(acc, "/", -1)) + 1
        return (
            F.when(segment == "..", F.left(acc, F.length(acc) - last_segment_len))
            .when(segment.isin("", "."), acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    resolved = F.aggregate(F.split(path, "/"), F.lit(""), apply_segment)
    return F.when(path.contains("/."), resolved).otherwise(
        F.regexp_replace(path, "//+", "/")
    )


def _canonical_parts(rest: Column) -> Column:
    authority = _lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(authority, r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?$", "")
    path = _remove_dot_segments(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1))
    parameters = F.filter(
        F.split(F.regexp_extract(rest, r"(?s)\?(.*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(host, F.regexp_replace(path, r"/(?:index\.html?)?$", ""))
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, query))


class UrlList:
    """A set of canonical URLs built from one column, with a Bloom filter for membership tests.

    Nulls, duplicates and entries without a host are ignored. An empty list matches no URL.
    """

    def __init__(
        self,
        entries: DataFrame,
        url: str = "url",
        bits_per_url: int = BITS_PER_URL,
        max_blocks: int = MAX_BLOCKS,
    ):
        canonical_urls = entries.select(canonical_url(url).alias("url")).distinct()
        self._urls = materialize(canonical_urls, "url-list").dropna()
        required_blocks = -(
            -self._urls.count() * bits_per_url // (64 * _WORDS_PER_BLOCK)
        )
        self._n_blocks = min(max(required_blocks, 1), max_blocks)
        hashes = self._urls.select(F.xxhash64("url").alias("hash"))
        words = F.array(*map(F.bit_or, _bloom_masks(F.col("hash")))).alias("words")
        self._blocks = materialize(
            hashes.groupBy(self._block(F.col("hash")).alias("block")).agg(words),
            "url-filter",
        )

    def with_possible_hit(
        self, df: DataFrame, canonical_column: str, name: str
    ) -> DataFrame:
        """Add the Bloom filter result as ``name``: true for listed URLs and false positives."""
        hash_col, block_col, words_col = (
            unique_column_name(df, base) for base in ("hash", "block", "words")
        )
        bit_checks = (
            F.col(words_col)[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bloom_masks(F.col(hash_col)))
        )
        blocks = F.broadcast(self._blocks.toDF(block_col, words_col))
        return (
            df.withColumn(hash_col, F.xxhash64(canonical_column))
            .join(blocks, self._block(F.col(hash_col)) == F.col(block_col), "left")
            .withColumn(name, is_true(all_of(bit_checks)))
            .drop(hash_col, block_col, words_col)
        )

    def with_listed(self, df: DataFrame, url: str, name: str = "listed") -> DataFrame:
        """Flag listed URLs in column ``name``. Adaptive query execution handles join skew."""
        key_col, hit_col, entry_col = (
            unique_column_name(df, base) for base in ("spelled", "hit", "entry")
        )
        probed = self.with_possible_hit(
            df.withColumn(key_col, canonical_url(url)), key_col, hit_col
        )
        entries = self._urls.toDF(entry_col).hint("shuffle_hash")
        checked_hits = (
            probed.filter(hit_col)
            .join(entries, F.col(key_col) == F.col(entry_col), "left")
            .withColumn(name, F.col(entry_col).isNotNull())
            .drop(entry_col)
        )
        misses = probed.filter(~F.col(hit_col)).withColumn(name, F.lit(False))
        return misses.unionByName(checked_hits).drop(key_col, hit_col)

    def _block(self, url_hash: Column) -> Column:
        return F.pmod(F.xxhash64(url_hash), F.lit(self._n_blocks))


def classify_urls(
    df: DataFrame, blocklist: UrlList, rules: Sequence[Rule] = (), url: str = "url"
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns.

    The longest matching rule takes precedence, with ties going to the longer host and then to
    block rules. If no rule matches, a URL is blocked if it is on the blocklist. Null, empty and
    malformed URLs have an empty host and path and match no rule. Returns exactly one row per input
    row, preserving duplicates.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    host, path = F.col("host"), F.col("path")
    matched = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=_precedence, reverse=True):
        domain = _lower(F.lit(rule.host))
        host_matches = (host == domain) | host.endswith(F.concat(F.lit("."), domain))
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        matched = matched.when(
            host_matches & path.startswith(rule.path), F.struct(*fields)
        )
    fallback = F.when(F.col("listed"), "block").otherwise("allow")
    return (
        blocklist.with_listed(df, url)
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumns(
            {
                "rule": matched["rule"],
                "verdict": F.coalesce(matched["verdict"], fallback),
            }
        )
    )


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"


def _bloom_masks(url_hash: Column) -> list[Column]:
    """Return a single-bit mask per word in the block, each selected by six bits of the URL hash."""
    shifts = (
        F.shiftright(url_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
        for shift in shifts
    ]


def _lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
