"""Select the subset of a corpus that resembles a target dataset, using importance resampling.

The corpus and target are each modelled as a bag of word n-grams, hashed into buckets with CRC-32.
A bucket's gain is the log ratio of its target frequency to its corpus frequency, and a document's
weight is the mean gain of its n-grams. Adding Gumbel noise and taking the top scores gives a
weighted sample without replacement (Xie et al., 2023). Gains and noise are fixed-point integers
(thousandths), so results don't depend on summation order and are reproducible on other engines.

N-gram strings are never materialized. Each text is normalized to words separated by single spaces,
one scan records the prefix CRC at each word boundary, and any n-gram's CRC is derived from two of
those values.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName
from listing_lake.llm.batches import (
    flatten_texts,
    lengths_to_offsets,
    sum_over_batches,
    make_text_udf,
    text_or_empty,
    slice_texts,
)
from listing_lake.llm.prefix_crc import substring_crcs, running_crcs
from listing_lake.operators.numbering import add_row_index
from listing_lake.sources.scratch import materialize

# Fixed-point scale: gains, weights and scores are natural logarithms multiplied by this factor.
UNITS = 1000

_SPACE = ord(" ")

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_NORMALIZED = np.arange(256, dtype=np.uint8)
_NORMALIZED[:128] = [
    ord(char.lower()) if char in string.ascii_letters + string.digits else _SPACE
    for char in map(chr, range(128))
]


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of ``shortest`` to ``longest`` words, hashed into ``n_buckets`` buckets.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= 2**22):
            raise ValueError(
                "need 1 <= shortest <= longest, and from 1 to 2**22 buckets"
            )

    def count(self, df: DataFrame, text_column: str = "text") -> np.ndarray:
        """Count the n-grams in each bucket across all texts. Null texts contribute nothing."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for rows in slice_texts(batch["text"]):
                for buckets, _ in self.of(_ScannedWords(batch["text"][rows])):
                    yield np.bincount(buckets, minlength=self.n_buckets)

        texts = df.select(text_or_empty(text_column).alias("text"))
        return sum_over_batches(texts, self.n_buckets, count_batch)

    def of(self, words: "_ScannedWords") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield bucket ids in text order and the n-gram count per text."""
        for n in range(self.shortest, self.longest + 1):
            yield words.ngram_crcs(n) % self.n_buckets, np.maximum(
                words.counts - n + 1, 0
            )


@dataclass(frozen=True)
class TargetModel:
    """The gain (target-to-corpus log frequency ratio) of each bucket in ``features``."""

    features: Features
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: Features = Features(),
        text_column: str = "text",
    ) -> "TargetModel":
        """Fit on all texts in both tables, including duplicates, with add-one smoothing.

        An empty table therefore gives a uniform distribution. Tasks emit only per-bucket totals.
        """
        corpus_counts, target_counts = (
            features.count(df, text_column) + 1 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            features,
            np.array([math.floor(UNITS * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, text: ColumnOrName) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` for the full text.

        The weight is the mean gain, rounded down. All three are 0 for a null text or one without
        words. A task needs roughly 20 times the size of its longest text in memory.
        """
        features, gains = self.features, self.gains

        def compute_weights(texts: pa.Array) -> pa.Array:
            words = _ScannedWords(texts)
            totals, n_features = np.zeros((2, len(texts)), np.int64)
            for buckets, counts in features.of(words):
                totals += np.diff(
                    lengths_to_offsets(gains[buckets])[lengths_to_offsets(counts)]
                )
                n_features += counts
            columns = words.counts, n_features, totals // np.maximum(n_features, 1)
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

        return make_text_udf(
            compute_weights, "struct<n_words: long, n_features: long, weight: long>"
        )(text)


def importance_sample(
    docs: DataFrame,
    model: TargetModel,
    share: float,
    min_words: int = 0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    Samples the fraction ``share`` (rounded down) of rows with at least ``min_words`` words and
    ranks them from 1 by descending score, then ascending id. Unsampled rows have a null rank. The
    noise depends only on ``seed`` and the id, so results are deterministic and duplicate rows get
    consecutive ranks. A null id gets the same noise as an empty id and sorts first in ties. Other
    columns are ignored, and empty input gives empty output.

    Texts are never shuffled, and only rows at or above the cutoff score are sorted.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must be between 0 and 1")
    weighted = docs.select(id_column, model.weigh(text_column)).toDF("id", "found")
    score = F.col("found.weight") + _gumbel_noise(F.col("id"), seed)
    scored = materialize(
        weighted.select("id", "found.*", score.alias("score")), "scores"
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size, cutoff = _find_sample_cutoff(
        scored.filter(is_eligible), Fraction(str(share))
    )
    is_candidate = (
        is_eligible & (F.col("score") >= cutoff) if sample_size else F.lit(False)
    )
    candidates = scored.filter(is_candidate).withColumn("falling", -F.col("score"))
    ranked, _ = add_row_index(candidates, ["falling", "id"], "position")
    rank = F.when(F.col("position") < sample_size, F.col("position") + 1)
    return ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_column),
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
        "n_words",
    )


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-UNITS * F.log(-F.log(uniform)))


def _find_sample_cutoff(eligible: DataFrame, share: Fraction) -> tuple[int, int | None]:
    """Return the sample size and the lowest score in the sample.

    Collecting the score histogram is safe: scores are logs of 64-bit counts in integer thousandths,
    so there are fewer than 120,000 distinct values.
    """
    histogram = sorted(eligible.groupBy("score").count().collect(), reverse=True)
    sample_size = remaining = math.floor(share * sum(count for _, count in histogram))
    for score, count in histogram:
        if (remaining := remaining - count) <= 0:
            return sample_size, score
    return 0, None


class _ScannedWords:
    """Word boundary offsets in a batch of normalized texts, and the prefix CRC at each offset.

    The CRC is not reset between texts, since everything before an n-gram cancels out.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_texts(texts)
        normalized = np.insert(_NORMALIZED[data], text_offsets[1:], _SPACE)
        in_word = normalized != _SPACE
        is_boundary = np.diff(in_word, prepend=False)
        text_ends = text_offsets + np.arange(len(text_offsets))
        self.counts = (
            np.diff(np.searchsorted(np.flatnonzero(is_boundary), text_ends)) // 2
        )
        keep_mask = in_word | is_boundary
        offsets = np.flatnonzero(is_boundary[keep_mask])
        self._starts, self._stops = offsets.reshape(-1, 2).T
        self._at_start, self._at_stop = (
            running_crcs(normalized[keep_mask], offsets).reshape(-1, 2).T
        )

    def ngram_crcs(self, n: int) -> np.ndarray:
        """Return the CRC-32 of every word n-gram that does not cross a text boundary."""
        text_index = np.repeat(np.arange(len(self.counts)), self.counts)
        first = slice(max(len(text_index) - n + 1, 0))
        last = slice(n - 1, None)
        lengths = self._stops[last] - self._starts[first]
        crcs = substring_crcs(self._at_start[first], self._at_stop[last], lengths)
        return crcs[text_index[first] == text_index[last]]
