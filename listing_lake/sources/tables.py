"""Readers for plain Parquet tables stored in one directory as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from listing_lake.operators.reshape import select_fields
from listing_lake.sources.files import join

# Limits the data reprocessed when a micro-batch fails.
BYTES_PER_BATCH = 256 * 2**30

# By default a stream silently skips a file that is a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def read_fields(
    spark: SparkSession, data_dir: str, name: str, field_paths: Iterable[str]
) -> DataFrame:
    """Read a table with ``select_fields`` pushed down to the scan, pruning all other columns.

    Without an explicit read schema, Spark would read every array along a field path in full.
    """
    pruned_schema = select_fields(read_table(spark, data_dir, name), field_paths).schema
    return spark.read.schema(pruned_schema).parquet(join(data_dir, f"{name}.parquet"))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but for long text, which compresses well and is expensive to process.

    A table with too few input splits to use every core is repartitioned across all cores.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the table's files, oldest first. Late-arriving files are never skipped."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        # Use a glob because a plain path would have to be a directory.
        .parquet(join(data_dir, f"{{{name}.parquet}}"))
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    array_type = (
        ArrayType(schema)
        if isinstance(schema, StructType)
        else f"array<struct<{schema}>>"
    )
    return spark.range(0).select(F.inline(F.array().cast(array_type))).limit(0)
