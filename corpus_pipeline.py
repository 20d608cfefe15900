"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the directory of input tables. All
but the last preserve their input columns. Every result is materialized as Parquet in the shared
directory before the next stage reads it, so losing an executor never recomputes a whole stage.

In every stage, texts may be of any length and are never truncated, extra columns may have any names
and pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.batches import use_small_batches, word_count
from listing_lake.llm.jaccard import JaccardJoin, text_digest
from listing_lake.llm.mixing import mix_sources, repeat_rows
from listing_lake.llm.pieces import PieceTokenizer
from listing_lake.llm.quality import resample_from_labels
from listing_lake.llm.queries import SOURCE_WEIGHTS, default_scanner
from listing_lake.sources.scratch import broadcast_if_small, materialize
from listing_lake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by resampling towards those labelled good in ``labels``.

    Documents with no words or a null id are also dropped. Rows that share an id are all kept if
    any of them passes.
    """
    use_small_batches(spark)
    resampled = resample_from_labels(docs, read_table(spark, data_dir, "labels"))
    keep_flags = resampled.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return _exclude_documents(docs, keep_flags.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Documents with no words are kept, and those with a null id are dropped. Rows that share an id
    are deduplicated to one row with the text that was compared.
    """
    use_small_batches(spark)
    clusters = JaccardJoin(docs, n=5, threshold=0.8).classes()
    deduplicated = _exclude_documents(docs, clusters.filter("doc_id != component_id"))
    # Avoid shuffling the texts by id unless there are duplicate ids.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    packed = deduplicated.select(
        "doc_id", text_digest("text").alias("digest"), F.struct("*").alias("row")
    )
    canonical_row = F.min_by(
        "row", F.struct("digest", F.xxhash64(F.to_json("row")))
    ).alias("row")
    return packed.groupBy("doc_id").agg(canonical_row).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and null texts stay null."""
    use_small_batches(spark)
    packed = docs.select(
        "text", "source", F.struct("*").dropFields("text").alias("row")
    )
    redacted = default_scanner(spark).redact(packed, path_column="source")
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source to 150% of the word count, emitting each document at most twice.

    Copies keep their id. A null source is its own group, and a document with no words appears once.
    """
    size = word_count("text").alias("size")
    sized = docs.select("doc_id", "source", size, F.struct("*").alias("row"))
    return repeat_rows(mix_sources(sized, SOURCE_WEIGHTS)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return id, language, source, token ``ids`` and ``n_tokens``. A null text has no tokens."""
    use_small_batches(spark)
    token_ids = PieceTokenizer().encode("text").alias("ids")
    encoded = docs.select("doc_id", "lang", "source", token_ids)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces an empty result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return (
        docs.dropna(subset="doc_id")
        .join(ids, "doc_id", "left_anti")
        .select(*docs.columns)
    )
