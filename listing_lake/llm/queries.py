"""Corpus operators applied to a directory of tables, using the production settings."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.archive import archive_pages, read_archived_pages
from listing_lake.llm.batches import as_bytes, use_small_batches, word_count
from listing_lake.llm.bpe import BpeTokenizer
from listing_lake.llm.embeddings import find_near_duplicate_vectors
from listing_lake.llm.filter_audit import audit_filters, text_filters
from listing_lake.llm.jaccard import JaccardJoin
from listing_lake.llm.mixing import mix_sources
from listing_lake.llm.passages import remove_repeated_passages
from listing_lake.llm.pieces import PieceTokenizer, vocabulary_words
from listing_lake.llm.quality import resample_from_labels
from listing_lake.llm.secret_examples import generate_synthetic_findings
from listing_lake.llm.secrets import SecretScanner, train_scanner
from listing_lake.llm.targeting import Features, TargetModel, importance_sample
from listing_lake.llm.warc import PUSHDOWN_SETTING
from listing_lake.sources.scratch import materialize, make_scratch_path
from listing_lake.sources.tables import read_table

# Assigned cyclically to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

_DIGESTS_SCHEMA = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"


def default_scanner(spark: SparkSession) -> SecretScanner:
    """Train a secret scanner on synthetic findings, using the tokenizer's words as a dictionary."""
    dictionary = vocabulary_words()
    return train_scanner(generate_synthetic_findings(spark, dictionary), dictionary)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return _compute_round_trip_digests(
        docs, PieceTokenizer().encode_and_decode("text"), ","
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``token_digests``, but using BPE with end-of-word markers and space-separated ids."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return _compute_round_trip_digests(
        docs, BpeTokenizer().encode_and_decode("text"), " "
    )


def _compute_round_trip_digests(
    docs: DataFrame, round_trip: Column, separator: str
) -> DataFrame:
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = batch.field("ids")
            joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), separator)
            hashes = (
                pa.array(
                    [sha256(text).hexdigest() for text in as_bytes(texts)], pa.string()
                )
                for texts in (joined_ids, batch.field("decoded"))
            )
            yield pa.StructArray.from_arrays(
                [ids.value_lengths().cast(pa.int64()), *hashes],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    # Spark runs both chained UDFs in one Python worker, so the ids never return to the JVM.
    digests = F.arrow_udf(compute_digests, _DIGESTS_SCHEMA)(round_trip).alias("digests")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with credentials redacted, along with their original offsets."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    scanned = default_scanner(spark).redact(docs, path_column="source")
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scanned.select("doc_id", n_secrets, "n_candidates", "secrets", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, n=3, threshold=0.9).classes().drop("representative")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and its cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, threshold=0.98, group_column="label")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages and list the archive contents. Enables Python data source pushdown."""
    spark.conf.set(PUSHDOWN_SETTING, "true")
    archive_dir = make_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus (max 2 copies each)."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(sizes, SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and keep flag, targeting those labelled good."""
    use_small_batches(spark)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_from_labels(docs, labels)


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of documents with 20+ words, targeting the word distribution of ``benchmark``."""
    use_small_batches(spark)
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    model = TargetModel.fit(
        docs, target, Features(shortest=1, longest=1, n_buckets=10_000)
    )
    return importance_sample(docs, model, share=0.1, min_words=20, seed=2024)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of five filters removes at each step of every ordering.

    The filters are A: short texts, B: repetitive texts, C: uppercase, D: symbols, E: duplicates.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filters = dict(zip("ABCD", text_filters("text").values()))
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        docs, filters, copy_filter="E", labels=label_flags, part="lang"
    )
