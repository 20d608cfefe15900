"""Near-duplicate detection by an exact Jaccard join on word n-grams (PPJoin+, Xiao et al., 2008).

All n-gram sets are sorted in the same global order, rarest first. Two sufficiently similar sets
must share an n-gram within short prefixes, so only prefixes are joined. A candidate pair is then
pruned if its sizes differ too much (length filter), if too few n-grams follow the shared one
(positional filter), or if its suffixes split too unevenly around a few pivots (suffix filter).
Each remaining pair is verified once.

Three optimizations avoid a cost quadratic in the size of a duplicate group:

- Identical texts are joined once, and texts whose prefix n-grams are all unique are skipped.
- Prefix entries with the same n-gram, position and set size are filtered together.
- For clustering, each set is first compared with just one centre set per n-gram. Sets connected
  this way are not compared again, because more edges between them cannot change a component.

Pages built from one template share even their rarest n-grams with many others. To handle this skew,
an n-gram's pairs are distributed across tasks according to their count, and the suffix filter's
bound is first computed inside the join from compact parity bitmaps (summaries). As a result, few
pairs are shuffled, and fewer still are joined to their full token sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName
from listing_lake.llm.batches import (
    Words,
    as_bytes,
    extend_hash,
    lengths_to_offsets,
    text_or_empty,
)
from listing_lake.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    CorpusLookup,
    run_corpus_lookup,
    block_count,
)
from listing_lake.operators.components import with_component
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.matching import join_in_slices
from listing_lake.sources.scratch import materialize

# A token is an n-gram's global sort key: its frequency class followed by 56 bits of its hash.
_HASH_BITS = 56
_EXACT_CLASSES = 32
_SUFFIX_PIVOTS = 3

# A summary splits the hashes into fixed buckets, one or two per n-gram, and stores the parity of
# each bucket's count as a bit. Inside the join it is XOR-folded to this many 64-bit words.
_SUMMARY_WORDS = 16

_SETS_SCHEMA = "id long, size long, n_unique long, prefix array<long>, summary array<long>, tokens binary"
_PROFILE = ["token", "position", "size", "label"]


class Threshold(NamedTuple):
    """A similarity threshold as the integer ratio ``part / whole``, so boundary cases match."""

    part: int
    whole: int

    def overlap_needed(self, total_size: int) -> int:
        """Return the minimum overlap for two sets whose sizes sum to ``total_size``."""
        return -(-self.part * total_size // (self.part + self.whole))

    def allows(self, overlap: Column, total_size: Column) -> Column:
        return overlap * (self.part + self.whole) >= total_size * self.part

    def allows_distance(self, distance: Column, total_size: Column) -> Column:
        """Check whether two sets can match with a symmetric difference of size ``distance``."""
        return distance * (self.whole + self.part) <= total_size * (
            self.whole - self.part
        )

    def prefix_length(self, size: int) -> int:
        return size - -(-self.part * size // self.whole) + 1


def text_digest(text: ColumnOrName) -> Column:
    """Return the 128-bit digest used to identify exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


class JaccardJoin:
    """A similarity self-join of ``docs``.

    The constructor reads the texts; the methods read only materialized tables.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of ``n`` words, or its whole text if that is shorter. Null or blank text has an empty
    set and matches nothing. N-grams are compared by 56-bit hashes.

    Ids are integers. Rows with a null id are ignored, and rows sharing an id are deduplicated to
    the text with the smallest ``text_digest``. Other columns are ignored. Empty input returns no
    rows. A text is never split across tasks, and needs about thirty times its size in memory.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
        fan_in: int = FAN_IN,
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._id_column = id_column
        ratio = Fraction(threshold).limit_denominator(10**6)
        self._threshold = Threshold(ratio.numerator, ratio.denominator)
        texts = (
            docs.select(
                F.col(id_column).cast("long").alias("id"),
                text_or_empty(text_column).alias("text"),
            )
            .dropna(subset="id")
            .withColumn("digest", text_digest("text"))
        )
        self._members = materialize(_with_representative(texts), "members")
        # Include duplicates: their texts take up space in a block, though they are not shingled.
        total_bytes = self._members.agg(F.sum(F.col("bytes") + 16)).first()[0]
        representatives = self._members.filter("id = representative")
        # Marker rows with null text tell each block which row represents a duplicate group.
        rows = texts.unionByName(
            representatives.select("id", "digest"), allowMissingColumns=True
        )
        lookup = CorpusLookup(
            partial(_count_documents, n=n),
            _total_counts,
            _frequency_classes,
            partial(_build_ordered_sets, n=n, threshold=self._threshold),
            key_type=np.uint32,
            value_type=np.uint32,
        )
        n_blocks = block_count(docs, total_bytes, block_bytes)
        sets = run_corpus_lookup(
            rows, F.xxhash64("id"), n_blocks, lookup, _SETS_SCHEMA, fan_in
        )
        self._sets = materialize(sets, "sets")

    def membership(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative``.

        The representative is the smallest id with the same text. Documents without words represent
        themselves.
        """
        sizes = self._sets.selectExpr("id AS representative", "size AS n_shingles")
        return join_null_safe(self._members, sizes, ["representative"]).select(
            F.col("id").alias(self._id_column),
            "n_shingles",
            F.expr("IF(n_shingles = 0, id, representative) AS representative"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs (``one`` < ``other``) with their ``jaccard``."""
        candidates = self._candidates(self._prefixes().withColumn("label", F.col("id")))
        return self._verified(self._with_close_summaries(candidates))

    def link_counts(self) -> DataFrame:
        """Count each document's direct matches as ``n_links``, including exact duplicates.

        Unlike ``classes``, this has to verify every pair within a group of near-duplicates.
        """
        members = self.membership()
        group_sizes = members.groupBy("representative").count()
        edges = self.pairs().selectExpr(
            "stack(2, one, other, other, one) AS (end, representative)"
        )
        neighbour_sizes = join_null_safe(edges, group_sizes, ["representative"]).select(
            "end", "count"
        )
        totals = (
            group_sizes.union(neighbour_sizes)
            .groupBy("representative")
            .agg(F.sum("count").alias("n"))
        )
        n_links = (F.col("n") - 1).alias("n_links")
        return join_null_safe(members, totals, ["representative"]).select(
            self._id_column, n_links
        )

    def classes(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the connected component's smallest id."""
        prefixes = self._prefixes()
        centre_pairs = materialize(self._pairs_with_centres(prefixes), "tried")
        centre_edges = materialize(
            self._verified(self._with_close_summaries(centre_pairs)), "links"
        )
        labelled = with_component(
            prefixes, "id", _explode_endpoints(centre_edges), "label"
        )
        remaining = self._candidates(labelled).join(
            centre_pairs, ["one", "other"], "left_anti"
        )
        edges = centre_edges.union(
            materialize(self._verified(self._with_close_summaries(remaining)), "links")
        )
        endpoints = _explode_endpoints(edges).withColumnRenamed("id", "representative")
        return with_component(
            self.membership(), "representative", endpoints, "component_id"
        ).select(self._id_column, "n_shingles", "component_id", "representative")

    def _prefixes(self) -> DataFrame:
        return self._sets.filter("prefix IS NOT NULL").drop("summary", "tokens")

    def _may_be_smaller(self) -> Column:
        """Check whether an entry is in the shorter prefix used for the smaller set of a pair."""
        return self._threshold.allows(
            F.col("size") - F.col("position"), 2 * F.col("size")
        )

    def _may_link(self) -> Column:
        """Build the length and positional filter predicate for two entries with the same token."""
        size = F.col("size")
        other_size = F.col("other_size")
        min_size = F.least(size, other_size)
        max_size = F.greatest(size, other_size)
        max_overlap = F.least(
            size - F.col("position"), other_size - F.col("other_position")
        )
        passes_length_filter = (
            min_size * self._threshold.whole >= max_size * self._threshold.part
        )
        return passes_length_filter & self._threshold.allows(
            max_overlap, size + other_size
        )

    def _pairs_with_centres(self, prefixes: DataFrame) -> DataFrame:
        """Pair each entry's set with its token's centre, the set where it appears earliest."""
        entries = _build_prefix_index(prefixes)
        centres = (
            entries.filter(self._may_be_smaller())
            .groupBy("token")
            .agg(F.min(F.struct("position", "size", "id")).alias("centre"))
            .select("token", "centre.*")
            .toDF("token", "other_position", "other_size", "other_id")
        )
        joined = join_null_safe(entries, centres, ["token"]).filter("id != other_id")
        return _distinct_pairs(joined.filter(self._may_link()))

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Return pairs with different labels passing the prefix, length and positional filters."""
        entries = _build_prefix_index(prefixes)
        token_flags = entries.groupBy("token").agg(
            F.expr("min(label) < max(label) AS contested")
        )
        postings = join_null_safe(
            entries, token_flags.filter("contested"), ["token"]
        ).select(*_PROFILE, "id")
        postings = materialize(postings, "entries")
        profile_pairs = materialize(self._matching_profiles(postings), "profiles")
        postings = postings.select(F.struct(*_PROFILE).alias("profile"), "id")
        probes = join_in_slices(postings, profile_pairs, "profile").selectExpr(
            "other AS profile", "id"
        )
        probes = materialize(probes.distinct(), "halves")
        other_postings = postings.toDF("profile", "other_id")
        return _distinct_pairs(join_in_slices(probes, other_postings, "profile"))

    def _matching_profiles(self, postings: DataFrame) -> DataFrame:
        """Return candidate (``profile``, ``other``) pairs.

        The summary filter applies only when each of the two profiles belongs to a single set.
        """
        folded = self._summaries().select(
            "id", _folded("summary", _SUMMARY_WORDS).alias("summary")
        )
        profiles = (
            postings.groupBy(*_PROFILE)
            .agg(F.min("id").alias("id"), F.count("*").alias("n_owners"))
            .join(folded, "id")
            .select(*_PROFILE, F.expr("IF(n_owners = 1, summary, NULL) AS summary"))
        )
        profiles = materialize(profiles, "profiles")
        other_cols = ["token", "other_position", "other_size", "other_label"]
        smaller = profiles.filter(self._may_be_smaller()).toDF(
            *other_cols, "other_summary"
        )
        bit_diffs = (
            f"bit_count(summary[{i}] ^ other_summary[{i}])"
            for i in range(_SUMMARY_WORDS)
        )
        distance = F.expr(f"coalesce({' + '.join(bit_diffs)}, 0L)")
        return (
            join_in_slices(profiles, smaller, "token")
            .filter("label != other_label AND other_size <= size")
            .filter(self._may_link())
            .filter(
                self._threshold.allows_distance(distance, F.expr("size + other_size"))
            )
            .select(
                F.struct(*_PROFILE).alias("profile"),
                F.struct(
                    *(F.col(a).alias(b) for a, b in zip(other_cols, _PROFILE))
                ).alias("other"),
            )
        )

    def _summaries(self) -> DataFrame:
        return (
            self._sets.filter("summary IS NOT NULL")
            .select("id", "summary", "size")
            .hint("merge")
        )

    def _with_close_summaries(self, pairs: DataFrame) -> DataFrame:
        """Prune pairs by summary Hamming distance, a lower bound on their symmetric difference."""
        n_words = "least(size(ours), size(theirs))"
        left = _folded("ours", n_words)
        right = _folded("theirs", n_words)
        bit_diffs = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        distance = F.aggregate(bit_diffs, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            pairs.join(self._summaries().toDF("one", "ours", "size"), "one")
            .join(self._summaries().toDF("other", "theirs", "other_size"), "other")
            .filter(
                self._threshold.allows_distance(distance, F.expr("size + other_size"))
            )
            .select("one", "other")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        tokens = self._sets.filter("tokens IS NOT NULL").select("id", "tokens")
        # Use sort-merge joins, since a partition's tokens may not fit in memory.
        joined = candidates.join(
            tokens.toDF("other", "theirs").hint("merge"), "other"
        ).join(tokens.toDF("one", "ours").hint("merge"), "one")
        verify = partial(_verify_candidates, threshold=self._threshold)
        return joined.mapInArrow(verify, "one long, other long, jaccard double")


def _with_representative(texts: DataFrame) -> DataFrame:
    documents = texts.groupBy("id").agg(
        F.min("digest").alias("digest"), F.max(F.octet_length("text")).alias("bytes")
    )
    documents = materialize(documents, "digests")
    representatives = documents.groupBy("digest").agg(
        F.min("id").alias("representative")
    )
    return join_null_safe(documents, representatives, ["digest"])


def _build_prefix_index(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix token shared with another set, with its index in the full set."""
    return (
        prefixes.select("*", F.posexplode("prefix").alias("position", "token"))
        .withColumn("position", F.col("position") + F.col("n_unique"))
        .drop("prefix", "n_unique")
    )


def _folded(summary: str, n_words: int | str) -> Column:
    """XOR-fold the summary bitmap down to ``n_words`` words."""
    indices_sql = f"sequence(first, size({summary}) - 1, {n_words})"
    xor_sql = f"aggregate({indices_sql}, 0L, (bits, at) -> bits ^ {summary}[at])"
    return F.expr(f"transform(sequence(0, {n_words} - 1), first -> {xor_sql})")


def _parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    n_buckets = max(64 * _SUMMARY_WORDS, 2 ** len(tokens).bit_length())
    return np.packbits(np.bincount(tokens % n_buckets, minlength=n_buckets) & 1).view(
        np.int64
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(id, other_id) AS one", "greatest(id, other_id) AS other"
    )
    return ordered.distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(one, other)) AS id", "one AS link")


def _shingle_sets(block: pa.Table, n: int) -> tuple[list[int], list[np.ndarray]]:
    """Return the block's representative ids and the sorted hashes of their distinct n-grams."""
    keys = list(zip(block["id"].to_numpy().tolist(), as_bytes(block["digest"])))
    has_text = block["text"].is_valid().to_numpy(zero_copy_only=False)
    row_by_key = {keys[row]: row for row in np.flatnonzero(has_text).tolist()}
    marker_keys = [keys[row] for row in np.flatnonzero(~has_text).tolist()]
    texts = block["text"].take(
        pa.array([row_by_key[key] for key in marker_keys], pa.int64())
    )
    words = Words.of(pc.ascii_lower(texts.combine_chunks()))
    word_hashes = words.hashes()
    ngram_hashes = word_hashes
    for length in range(1, n):
        ngram_hashes = extend_hash(ngram_hashes[:-1], word_hashes[length:])
    sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= n:
            sets.append(
                _deduplicate_sorted(np.sort(ngram_hashes[start : stop - n + 1]))
            )
        else:
            text_hash = word_hashes[start:stop][:1]
            for word_hash in word_hashes[start + 1 : stop]:
                text_hash = extend_hash(text_hash, word_hash)
            sets.append(text_hash)
    return [doc_id for doc_id, _ in marker_keys], sets


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return values[np.append(True, values[1:] != values[:-1])]


def _concat_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *sets])


def _count_documents(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_concat_sets(_shingle_sets(block, n)[1]), return_counts=True)


def _total_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of counts, saturating at the uint32 maximum so all aggregation tiers agree."""
    return np.minimum(np.add.reduceat(counts.astype(np.int64), starts), 2**32 - 1)


def _frequency_classes(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket each n-gram's document frequency: exact when small, then in steps of about 25%."""
    totals = _total_counts(counts, starts)
    is_frequent = totals > _EXACT_CLASSES
    totals[is_frequent] = _EXACT_CLASSES + np.ceil(
        3 * np.log2(totals[is_frequent] / _EXACT_CLASSES)
    )
    return np.repeat(totals, np.diff(starts, append=len(counts)))


def _build_ordered_sets(
    block: pa.Table, classes: np.ndarray, n: int, threshold: Threshold
) -> pa.Table:
    """Return each set's size, plus its tokens, shared prefix and summary if it can have a match."""
    ids, sets = _shingle_sets(block, n)
    hashes = _concat_sets(sets)
    classes = classes[np.unique(hashes, return_inverse=True)[1]]
    tokens = (classes.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS).view(
        np.int64
    )
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    sizes = np.diff(offsets)
    n_unique = np.diff(lengths_to_offsets(classes == 1)[offsets])
    prefix_lengths = np.minimum(threshold.prefix_length(sizes), sizes)
    prefixes, summaries, packed = ([None] * len(ids) for _ in range(3))
    for row in np.flatnonzero(n_unique < prefix_lengths):
        ordered = np.sort(tokens[offsets[row] : offsets[row + 1]])
        prefixes[row], packed[row] = (
            ordered[n_unique[row] : prefix_lengths[row]],
            ordered.tobytes(),
        )
        summaries[row] = _parity_bitmap(ordered)
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()),
            "size": sizes,
            "n_unique": n_unique,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "summary": pa.array(summaries, pa.list_(pa.int64())),
            "tokens": pa.array(packed, pa.binary()),
        }
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarities = []
        for left_bytes, right_bytes in zip(batch["ours"], batch["theirs"]):
            left, right = (
                np.frombuffer(side.as_buffer(), np.int64)
                for side in (left_bytes, right_bytes)
            )
            similarities.append(_similarity(left, right, threshold))
        pairs = batch.select(["one", "other"])
        yield pairs.append_column(
            "jaccard", pa.array(similarities, pa.float64())
        ).drop_null()


def _similarity(
    left: np.ndarray, right: np.ndarray, threshold: Threshold
) -> float | None:
    """Return the Jaccard similarity of two sorted sets, or None if it is below the threshold."""
    min_overlap = threshold.overlap_needed(len(left) + len(right))
    pivot = min(side[threshold.prefix_length(len(side)) - 1] for side in (left, right))
    (left_prefix, left_suffix), (right_prefix, right_suffix) = (
        np.split(side, [side.searchsorted(pivot, "right")]) for side in (left, right)
    )
    overlap = _overlap(left_prefix, right_prefix)
    if overlap + _suffix_bound(left_suffix, right_suffix) < min_overlap:
        return None
    overlap += _overlap(left_suffix, right_suffix)
    return (
        overlap / (len(left) + len(right) - overlap) if overlap >= min_overlap else None
    )


def _suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Upper-bound the overlap for the suffix filter by summing the smaller count between pivots."""
    if not len(left):
        return 0
    pivot_indices = np.arange(1, _SUFFIX_PIVOTS + 1) * len(left) // (_SUFFIX_PIVOTS + 1)
    left_offsets = [0, *pivot_indices.tolist(), len(left)]
    right_offsets = [0, *right.searchsorted(left[pivot_indices]).tolist(), len(right)]
    return sum(
        min(
            left_offsets[i + 1] - left_offsets[i],
            right_offsets[i + 1] - right_offsets[i],
        )
        for i in range(_SUFFIX_PIVOTS + 1)
    )


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    if not len(right):
        return 0
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
