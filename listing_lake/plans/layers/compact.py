"""Compaction job: merge small Parquet files in each partition of a layer without changing rows."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.operators.grouping import spread_by
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import FileSystemClient, join, literal
from listing_lake.sources.lake import Layer
from listing_lake.sources.scratch import hint_for_size, materialize
from listing_lake.sources.swaps import DirectorySwapper
from listing_lake.sources.tables import empty_table

TARGET_BYTES = 128 * 2**20

# Partition paths are collected to the driver, so a large backlog is processed in batches.
FOLDERS_PER_BATCH = 10_000


def compact(
    spark: SparkSession,
    root: str,
    dates: Iterable[date] | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact partitions that have too many files in the given snapshots (default: all).

    The target is one file per ``target_bytes``, with a minimum of one per partition. New files
    replace the old ones only after row counts and checksums are verified, and an interrupted run
    is safe to retry. Snapshots with incomplete writes are skipped.

    Returns one row per ``folder`` (the partition path relative to the root) with ``files_before``,
    ``bytes_before``, ``files_after`` and whether it was ``rewritten``.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    fs = FileSystemClient(spark, root)
    layer = Layer(spark, root, StructType())
    swapper = DirectorySwapper(fs, root)
    layer.finish_deliveries()
    dates = layer.dates() if dates is None else dates
    snapshots = [layer.folder(day) for day in dates if layer.is_finished(day)]
    stats_before = materialize(
        _list_file_sizes(spark, snapshots)
        .groupBy("encoded")
        .agg(F.count("*").alias("files_before"), F.sum("length").alias("bytes_before"))
        .withColumn(
            "target", F.expr(f"greatest(ceil(bytes_before / {target_bytes}), 1)")
        )
        .withColumn("rewritten", F.expr("files_before > target"))
    )
    n_batches = -(-stats_before.filter("rewritten").count() // FOLDERS_PER_BATCH)
    for batch in range(n_batches):
        pending = stats_before.filter(
            f"rewritten AND pmod(xxhash64(encoded), {n_batches}) = {batch}"
        )
        if targets := dict(pending.select("encoded", "target").collect()):
            with fs.own_folder(root) as staging_dir:
                swapper.swap(
                    _compact_partitions(
                        spark, root, targets, join(staging_dir, "merged")
                    )
                )
    stats_after = (
        _list_file_sizes(spark, snapshots)
        .groupBy("encoded")
        .agg(F.count("*").alias("files_after"))
    )
    partition_path = F.url_decode(F.replace("encoded", F.lit("+"), F.lit("%2B"))).alias(
        "folder"
    )
    report = stats_before.join(stats_after, "encoded", "left").fillna(
        0, ["files_after"]
    )
    return materialize(
        report.select(
            partition_path, "files_before", "bytes_before", "files_after", "rewritten"
        )
    )


def _encoded_folder() -> Column:
    """Return a row's URL-encoded partition path, starting at the snapshot directory."""
    return F.regexp_extract(
        "_metadata.file_path", f"^.*/({SNAPSHOT_COLUMN}=.*)/[^/]*$", 1
    )


def _list_file_sizes(spark: SparkSession, snapshots: list[str]) -> DataFrame:
    if not snapshots:
        return empty_table(spark, "encoded string, length bigint")
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    files_df = reader.format("binaryFile").load(list(map(literal, snapshots)))
    return files_df.select(_encoded_folder().alias("encoded"), "length")


def _compact_partitions(
    spark: SparkSession, root: str, targets: dict[str, int], merged: str
) -> dict[str, str]:
    """Rewrite each partition into at most its target file count and return the staging paths.

    Columns are copied from the files unchanged, so the layer's schema is not required.
    """
    plan = [
        (encoded_path, folder_id, n_files)
        for folder_id, (encoded_path, n_files) in enumerate(targets.items())
    ]
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    source_df = reader.option("mergeSchema", True).parquet(
        *(literal(join(root, unquote(encoded_path))) for encoded_path in targets)
    )
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    plan_df = spark.createDataFrame(plan, "_encoded string, _folder int, _target long")
    assigned_df = (
        source_df.select(
            "*", _encoded_folder().alias("_encoded"), position_hash.alias("_origin")
        )
        .join(hint_for_size(plan_df, len(plan)), "_encoded")
        .withColumn("_file", F.pmod("_origin", "_target"))
    )
    writer = (
        spread_by(assigned_df, "_folder", "_file")
        .select(*source_df.columns, "_folder")
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy("_folder").parquet(merged)

    def compute_checksums(df: DataFrame) -> dict[int, tuple]:
        row_hash = F.xxhash64(F.struct(*source_df.columns).cast("string")).cast(
            "decimal(38, 0)"
        )
        totals = df.groupBy("_folder").agg(F.count("*"), F.sum(row_hash)).collect()
        return {folder_id: tuple(metrics) for folder_id, *metrics in totals}

    expected = compute_checksums(assigned_df)
    schema = StructType([*source_df.schema, plan_df.schema["_folder"]])
    if compute_checksums(spark.read.schema(schema).parquet(merged)) != expected:
        raise RuntimeError(
            f"the merged files of {root} differ from the old ones, which stay"
        )
    return {
        unquote(encoded_path): join(merged, f"_folder={folder_id}")
        for encoded_path, folder_id, _ in plan
        if folder_id in expected
    }
