"""Distributed file listing that builds the object inventory for storage audits.

Spark's file sources skip markers, checksums and empty files, which the audits need to see.
Directories are therefore represented as rows and expanded breadth-first, with a repartition
between levels so that a very large market or month is listed by many tasks.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.grouping import spread_by
from listing_lake.sources.files import CONCURRENT_CALLS, FileSystemClient, join
from listing_lake.sources.scratch import make_scratch_path

# Roots, layers and snapshots are expanded level by level. Anything deeper is listed recursively.
_LISTING_DEPTH = 3

_ENTRIES_PER_BATCH = 100_000

_ENTRY_SCHEMA = (
    "key string, uri string, is_folder boolean, size bigint, modified_at bigint"
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "uri": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.int64(),
    }
)


def index_roots_by_name(uris: Iterable[str]) -> dict[str, str]:
    """Map each root's directory name to its URI. Directory names must be unique."""
    uris = [str(uri).rstrip("/") for uri in uris]
    roots = {uri.rpartition("/")[2]: uri for uri in uris}
    if len(roots) < len(set(uris)):
        raise ValueError("two roots have the same folder name")
    return roots


def list_objects(
    spark: SparkSession, roots: Mapping[str, str], destination: str
) -> DataFrame:
    """Write ``object_key``, ``size_bytes`` and ``modified_at`` of all files to a new Parquet table.

    ``roots`` maps names to URIs. An object key is the root name followed by the relative path.
    Missing roots are treated as empty. No file under the roots is opened or modified.

    Executors list files with PyArrow. Roots accessible only through Hadoop are listed by a thread
    pool on the driver instead, and the results are spooled to scratch storage in batches.
    """
    arrow_roots, hadoop_roots = [], []
    for name, root in roots.items():
        if (fs_client := FileSystemClient(spark, root)).exists(root):
            entry = name, fs_client.qualified(root), True, None, None
            (
                arrow_roots
                if _arrow_matches_hadoop(fs_client, entry[1])
                else hadoop_roots
            ).append(entry)

    entries_df = spark.createDataFrame(
        pa.Table.from_batches(_to_record_batches(arrow_roots), _ARROW_ENTRY_SCHEMA)
    )
    for level in range(_LISTING_DEPTH + 1):
        entries_df = spread_by(entries_df, "key").mapInArrow(
            partial(_expand_directories, level == _LISTING_DEPTH), _ENTRY_SCHEMA
        )
    if hadoop_roots:
        spool_path = make_scratch_path(spark, "objects")
        for batch in _to_record_batches(_list_with_hadoop(spark, hadoop_roots)):
            spark.createDataFrame(pa.table(batch)).write.mode("append").parquet(
                spool_path
            )
        entries_df = entries_df.union(
            spark.read.schema(_ENTRY_SCHEMA).parquet(spool_path)
        )
    objects_df = entries_df.filter("NOT is_folder").select(
        F.col("key").alias("object_key"),
        F.col("size").alias("size_bytes"),
        F.timestamp_millis("modified_at").alias("modified_at"),
    )
    objects_df.write.parquet(destination)
    return spark.read.schema(objects_df.schema).parquet(destination)


def _expand_directories(
    to_the_bottom: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace directory entries with their contents."""
    fs_cache = {}

    def list_directory(directory: dict) -> Iterator[tuple]:
        filesystem, path = _resolve_arrow_path(directory["uri"], fs_cache)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=to_the_bottom)
        for info in filesystem.get_file_info(selector):
            subpath = info.path.removeprefix(path)
            is_dir = info.type == fs.FileType.Directory
            mtime_ms = info.mtime_ns and info.mtime_ns // 10**6
            yield directory["key"] + subpath, directory[
                "uri"
            ] + subpath, is_dir, info.size, mtime_ms

    for batch in batches:
        is_dir = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_dir).cast(_ARROW_ENTRY_SCHEMA)
        directories = batch.filter(is_dir).to_pylist()
        yield from _to_record_batches(
            entry for directory in directories for entry in list_directory(directory)
        )


def _list_with_hadoop(spark: SparkSession, roots: Iterable[tuple]) -> Iterator[tuple]:
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        for root in roots:
            yield root
            fs_client, pending = FileSystemClient(spark, root[1]), [root[:2]]
            while pending:
                directories, pending[-CONCURRENT_CALLS:] = (
                    pending[-CONCURRENT_CALLS:],
                    [],
                )
                listings = pool.map(fs_client.entries, [uri for _, uri in directories])
                for (key, uri), entries in zip(directories, listings):
                    for name, is_dir, *stats in entries:
                        yield join(key, name), join(uri, name), is_dir, *stats
                        pending += (
                            [(join(key, name), join(uri, name))] if is_dir else []
                        )


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), _ARROW_ENTRY_SCHEMA)


def _arrow_matches_hadoop(fs_client: FileSystemClient, root: str) -> bool:
    """Return whether PyArrow sees the same directory without Hadoop's mounts and credentials."""
    try:
        filesystem, path = _resolve_arrow_path(root, {})
        arrow_names = {
            info.base_name for info in filesystem.get_file_info(fs.FileSelector(path))
        }
    except (OSError, pa.ArrowException):
        return False
    return arrow_names.issuperset(fs_client.names(root))


def _resolve_arrow_path(uri: str, fs_cache: dict) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not URL-encoded) to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    fs_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if fs_uri not in fs_cache:
        fs_cache[fs_uri] = fs.FileSystem.from_uri(fs_uri)
    filesystem, base_path = fs_cache[fs_uri]
    return filesystem, base_path.rstrip("/") + path.rstrip("/")
