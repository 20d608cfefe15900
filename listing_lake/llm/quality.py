"""Select documents that resemble a trusted sample, by importance resampling (Xie et al., 2023).

Two generative models estimate a text's probability as a bag of hashed n-grams: the target model is
fitted on the trusted documents and the raw model on the whole corpus. Their ratio is the document's
importance weight. Adding Gumbel noise to the log weights and keeping the top k samples k documents
without replacement, in proportion to their weights.

The features are unigrams and bigrams of both lowercased words and word shapes. A shape encodes the
classes of a word's first, middle and last characters, and whether it repeats the previous word.
Shapes generalize to words absent from the trusted documents, and capture all-caps text, navigation
menus and keyword stuffing.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, is_true
from listing_lake.llm.batches import (
    Words,
    extend_hash,
    flatten_texts,
    sum_over_batches,
    make_text_udf,
    text_or_empty,
    slice_texts,
    uniform,
)
from listing_lake.operators.numbering import add_row_index
from listing_lake.sources.scratch import materialize

BUCKET_BITS = 14

# The target model is fitted on at most this many trusted documents, whose ids are broadcast.
MAX_TARGET_DOCS = 1_000_000

# Letters, digits and non-ASCII bytes map to their character class; other bytes map to themselves.
_BYTE_CLASSES = np.minimum(np.arange(256), 128).astype(np.uint64)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_members.encode())] = ord(_members[0])


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each bucket of hashed n-grams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        bucket_bits: int = BUCKET_BITS,
        max_target_docs: int = MAX_TARGET_DOCS,
    ) -> "ImportanceModel":
        """Fit both models in one pass over ``docs``. ``trusted`` holds the target document ids.

        Null and duplicate ids in ``trusted`` are ignored. The target is smoothed towards the raw
        model, so without any trusted text all weights are 1.
        """
        target_ids = trusted.select(F.col(id_column).alias("id")).dropna().distinct()
        target_ids = target_ids.orderBy(F.xxhash64("id"), "id").limit(max_target_docs)
        flagged = (
            docs.select(
                F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
            )
            .join(
                F.broadcast(target_ids.withColumn("trusted", F.lit(True))), "id", "left"
            )
            .select("text", is_true(F.col("trusted")).alias("trusted"))
        )
        n_buckets = 2**bucket_bits

        def count_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for row_slice in slice_texts(batch["text"]):
                buckets, offsets = _hashed_ngrams(batch["text"][row_slice], bucket_bits)
                is_trusted = batch["trusted"][row_slice].to_numpy(zero_copy_only=False)
                buckets += n_buckets * np.repeat(is_trusted, np.diff(offsets))
                yield np.bincount(buckets.ravel(), minlength=2 * n_buckets)

        other_counts, target_counts = sum_over_batches(
            flagged, 2 * n_buckets, count_ngrams
        ).reshape(2, -1)
        raw_probs = (other_counts + target_counts + 1) / (
            other_counts + target_counts + 1
        ).sum()
        target_probs = (target_counts + n_buckets * raw_probs) / (
            target_counts.sum() + n_buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def log_weight(self, text: ColumnOrName) -> Column:
        """Return the full text's log importance weight, or null if it is null or has no words."""
        log_ratios = self.log_ratios

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            buckets, offsets = _hashed_ngrams(texts, len(log_ratios).bit_length() - 1)
            sums = np.zeros(len(texts))
            has_words = np.diff(offsets) > 0
            sums[has_words] = np.add.reduceat(
                log_ratios[buckets].sum(axis=0), offsets[:-1][has_words]
            )
            return pa.array(sums, mask=~has_words)

        return make_text_udf(compute_log_weights, "double")(text)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return the id, ``log_weight``, 1-based ``rank`` and ``kept`` flag for each row of ``docs``.

    The top ``fraction`` of rows by rank is kept. The noise depends only on id and ``seed``, so
    results are deterministic; duplicate rows get consecutive ranks. Documents without words rank
    last and are never kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to keep must be between 0 and 1")
    weighted = docs.select(id_column, model.log_weight(text_column)).toDF(
        "id", "log_weight"
    )
    gumbel = -F.log(-F.log(uniform("id", F.lit(seed))))
    sort_key = F.coalesce(-(F.col("log_weight") + gumbel), F.lit(float("inf")))
    keyed = materialize(weighted, "weights").withColumn("key", sort_key)
    ranked, n_docs = add_row_index(keyed, ["key", "id"], "rank")
    is_selected = (F.col("rank") < round(fraction * n_docs)) & F.col(
        "log_weight"
    ).isNotNull()
    return ranked.select(
        F.col("id").alias(id_column),
        "log_weight",
        (F.col("rank") + 1).alias("rank"),
        is_selected.alias("kept"),
    )


def resample_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Resample towards the documents labelled 1, keeping a fraction equal to the positive rate.

    The labels should be a random sample. Null labels are ignored; with no labels, all texts are kept.
    """
    is_positive = F.col(label_column) == 1
    positive_rate = labels.agg(F.avg(is_positive.cast("int"))).first()[0]
    model = ImportanceModel.fit(docs, labels.filter(is_positive), id_column)
    return resample(
        docs, model, 1.0 if positive_rate is None else positive_rate, id_column
    )


def _hashed_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram bucket indices of shape ``(4, n_words)`` and each text's word offsets."""
    words = Words.of(texts)
    text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[text_starts] = 1
        return shifted

    word_hashes = words._replace(distinct=pc.utf8_lower(words.distinct)).hashes()
    prev_hashes = lag(word_hashes)
    data, bounds = flatten_texts(words.distinct)
    first, middle, last = (
        _BYTE_CLASSES[data[pos]]
        for pos in (bounds[:-1], (bounds[:-1] + bounds[1:]) // 2, bounds[1:] - 1)
    )
    shapes = (first << 17 | middle << 9 | last << 1)[words.codes] | (
        word_hashes == prev_hashes
    )
    ngrams = np.stack(
        [
            word_hashes,
            extend_hash(prev_hashes, word_hashes),
            shapes,
            extend_hash(lag(shapes), shapes),
        ]
    )
    ngrams *= np.uint64(0xD6E8FEB86659FD93)
    ngrams >>= np.uint64(64 - bucket_bits)
    return ngrams.view(np.int64), words.offsets
