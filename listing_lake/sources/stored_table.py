"""A keyed Parquet table that supports upserts without requiring a table format on the cluster."""

import re
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.columns import all_of, any_of
from listing_lake.operators.grouping import join_null_safe, get_latest_per_key
from listing_lake.sources.files import SUCCESS_MARKER, FileSystemClient, join
from listing_lake.sources.scratch import broadcast_if_small
from listing_lake.sources.tables import empty_table

DEFAULT_NUM_BUCKETS = 8

_FULL = "full"
_CHANGES = "changes"
_VERSION_DIR_PATTERN = re.compile(rf"({_FULL}|{_CHANGES})-([0-9]+)")
_BUCKET_COLUMN = "bucket"
_BUCKET_COUNT = "_buckets"


class VersionedTable:
    """A table stored as numbered version directories. Only committed versions are visible.

    A version holds either the full table or just the changed rows, so a small upsert is a small
    write. Versions are immutable: an interrupted write leaves the previous table readable, and
    rewriting a committed version is a no-op. This makes micro-batch replays idempotent. Only one
    writer at a time is supported.

    Within a version, rows are partitioned by hash bucket of ``bucket_by``, which defaults to the
    keys. A merge reads only the buckets containing its keys. ``buckets`` is fixed at the first
    write; choose it so that one bucket is a reasonable amount for a small batch to read.
    Files are sorted by key, so the scan also skips data outside a merge's key range. Non-matching
    stored rows are shuffled only if the merge has too many keys to broadcast.

    A large batch touches every bucket. List low-cardinality keys, such as the snapshot, in
    ``partition_by``: each value gets a partition, and a merge reads only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        *,
        bucket_by: Sequence[str] | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
        partition_by: Sequence[str] = (),
    ):
        if not set(partition_by) <= set(keys):
            raise ValueError("a stored table can only be partitioned by its keys")
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._files = FileSystemClient(spark, self.root)
        self._partition_by = list(partition_by)
        self._bucket_by = list(bucket_by or keys)
        self._buckets = int(
            self._files.read_note(join(self.root, _BUCKET_COUNT)) or buckets
        )

    def read(
        self, *, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before a given version, optionally filtered by key.

        ``keys_of`` must contain the ``bucket_by`` columns and may contain the other key columns.
        """
        versions = self._live_versions(before)
        if not versions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, {_BUCKET_COLUMN} int")
        df = reduce(
            DataFrame.union,
            (
                reader.parquet(self._folder(kind, version)).withColumn(
                    "_version", F.lit(version)
                )
                for version, kind in versions
            ),
        )
        if keys_of is not None:
            df = self._with_keys_of(df, keys_of)
        if len(versions) > 1:
            df = get_latest_per_key(df, self.keys, ["_version"])
        return df.select(self._columns())

    def next_version(self) -> int:
        return max((version + 1 for version, _ in self._live_versions()), default=0)

    def superseded(self) -> list[str]:
        """Return directories no longer needed to read the table or replay the last merge."""
        live = self._live_versions()
        required = {*live, *self._live_versions(before=live[-1][0])} if live else set()
        return [
            self._folder(kind, version)
            for version, kind in self._versions()
            if live and version <= live[-1][0] and (version, kind) not in required
        ]

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, _FULL, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._write(df, _CHANGES, version)
        versions = self._live_versions()
        if len(versions) > self.compact_after:
            self._save(self.read(), _FULL, versions[-1][0])

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union the changes with the stored rows for their keys, apply ``combine`` and upsert.

        ``changes_df`` must have the table's columns and is read twice. ``combine`` must return one
        row per key.
        """
        existing_df = self.read(before=version, keys_of=changes_df)
        self.upsert(combine(existing_df.unionByName(changes_df)), version)

    def _with_keys_of(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        keys_df = broadcast_if_small(lookup_df.select(join_keys).distinct())
        key_stats = (
            F.struct(F.min(key), F.max(key), F.bool_or(F.isnull(key)))
            for key in join_keys
        )
        bucket_ids, *key_ranges = keys_df.agg(
            F.collect_set(self._bucket()), *key_stats
        ).first()
        range_filters = (
            F.col(key).between(low, high) | (F.isnull(key) & F.lit(has_null))
            for key, (low, high, has_null) in zip(join_keys, key_ranges)
            # Skip timestamps: an ambiguous local time (DST) would not round-trip through Python.
            if not isinstance(low, datetime)
        )
        pruned_df = df.filter(
            F.col(_BUCKET_COLUMN).isin(bucket_ids) & all_of(range_filters)
        )
        for key in set(self._partition_by) & set(join_keys):
            partition_values = keys_df.select(key).distinct().collect()
            pruned_df = pruned_df.filter(
                any_of(F.col(key).eqNullSafe(value) for (value,) in partition_values)
            )
        return join_null_safe(pruned_df, keys_df, join_keys, "left_semi")

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._save(df, kind, next_version if version is None else version)

    def _save(self, df: DataFrame, kind: str, version: int) -> None:
        version_dir = self._folder(kind, version)
        if not self._files.exists(join(self.root, _BUCKET_COUNT)):
            self._files.write_note(join(self.root, _BUCKET_COUNT), str(self._buckets))
        partition_columns = [*self._partition_by, _BUCKET_COLUMN]
        bucketed_df = df.select(*self._columns(), self._bucket()).hint(
            "rebalance", *partition_columns
        )
        bucketed_df = bucketed_df.sortWithinPartitions(*partition_columns, *self.keys)
        writer = bucketed_df.write.option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*partition_columns)
        writer.mode("overwrite").parquet(version_dir)
        if not self._files.exists(join(version_dir, SUCCESS_MARKER)):
            self._files.touch(join(version_dir, SUCCESS_MARKER))

    def _live_versions(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return the latest committed full version and later committed changes, oldest first."""
        live = []
        for version, kind in self._versions():
            if before is not None and version >= before:
                continue
            if self._files.exists(join(self._folder(kind, version), SUCCESS_MARKER)):
                live.append((version, kind))
                if kind == _FULL:
                    break
        return live[::-1]

    def _versions(self) -> list[tuple[int, str]]:
        """List versions newest first, with a compacted version just before the changes it replaces."""
        matches = filter(
            None, map(_VERSION_DIR_PATTERN.fullmatch, self._files.names(self.root))
        )
        return sorted(((int(match[2]), match[1]) for match in matches), reverse=True)

    def _bucket(self) -> Column:
        """Build the bucket column. Keys are cast to declared types so integer width is irrelevant."""
        table_schema = empty_table(self.spark, self.schema).schema
        key_hash = F.xxhash64(
            *(F.col(key).cast(table_schema[key].dataType) for key in self._bucket_by)
        )
        return F.pmod(key_hash, F.lit(self._buckets)).cast("int").alias(_BUCKET_COLUMN)

    def _folder(self, kind: str, version: int) -> str:
        return join(self.root, f"{kind}-{version:08d}")

    def _columns(self) -> list[str]:
        return empty_table(self.spark, self.schema).columns
