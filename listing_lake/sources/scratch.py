"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive the executors that computed them, so a lost executor never costs more than a stage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.files import FileSystemClient, join

# Assumes narrow rows: one million of them produce a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100 * 2**20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="listing-lake-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join(_scope.get() or _get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and tables that this thread created in the block.

    Write or collect the results inside the block, since they may still read from those tables.
    """
    scratch_root = _get_scratch_root(spark)
    with FileSystemClient(spark, scratch_root).own_folder(
        scratch_root, "run"
    ) as run_dir:
        token = _scope.set(run_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning and size estimates."""
    path = make_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Checkpoint a lookup table and broadcast it only if it is within the row and byte limits.

    Adaptive query execution would also detect this, but only after shuffling the large side.
    """
    rows = checkpoint(rows)
    row_string = F.struct("*").cast("string")
    count, size_bytes = rows.agg(
        F.count("*"), F.sum(F.octet_length(row_string))
    ).first()
    return (
        hint_for_size(rows, count, max_rows)
        if (size_bytes or 0) <= max_bytes
        else rows.hint("merge")
    )


def hint_for_size(
    rows: DataFrame, count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast or sort-merge join based on ``count``, an upper bound on the row count."""
    return F.broadcast(rows) if count <= max_rows else rows.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse until the context exits. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
