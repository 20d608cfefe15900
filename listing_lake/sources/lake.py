"""The lake: layers that hold one folder per snapshot, ``<layer>/extracted_date=YYYY-MM-DD``."""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake import schemas
from listing_lake.functions.columns import named
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import (
    STAGING_DIR,
    SUCCESS_MARKER,
    FileEntry,
    FileSystemClient,
    run_concurrently,
    is_hidden,
    join,
    literal,
)
from listing_lake.sources.further_columns import ExtraColumnRegistry
from listing_lake.sources.swaps import SUPERSEDED_DIR, DirectorySwapper
from listing_lake.sources.tables import UNLIMITED_FILE_AGE, empty_table

# Appended batches are staged in the first directory. Their commit markers go in the second.
_WAITING, _DELIVERED = "_waiting", "_delivered"

# Snapshot subdirectory with one manifest for each write that contributed to the snapshot.
_MANIFEST_DIR = "_notes"

# Partition column that separates a write's valid rows from its rejected rows.
REJECTED_DIR = "_rejected"


@dataclass(frozen=True)
class SnapshotChange:
    """Snapshots to overwrite (or append to, if ``adds``) and manifests to commit with the data."""

    dates: Sequence[date]
    adds: bool = False
    notes: Mapping[date, str] = field(default_factory=dict)


class SnapshotNotReady(RuntimeError):
    """A job's input is missing or still being written."""


class Layer:
    """A Parquet table whose snapshot partitions are read and overwritten independently.

    A snapshot is complete once its directory has a ``_SUCCESS`` marker. ``partition_by`` adds
    partition columns within each snapshot; null and empty values share one partition and are
    both read back as null.

    New snapshots are staged and then swapped in, so a failed write leaves every date readable,
    with either its old or its new rows. Concurrent writers are not supported.
    """

    file_format = "parquet"
    file_ending = ".parquet"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._files = FileSystemClient(spark, self.root)
        self._swaps = DirectorySwapper(self._files, self.root)

    def folder(self, day: date) -> str:
        return join(self.root, _format_partition_dir(day))

    def dates(self) -> list[date]:
        """Return the dates of all snapshot partitions, including incomplete ones."""
        names = [*self._files.names(self.root), *self._swaps.unsettled()]
        return sorted({day for day in map(_parse_partition_date, names) if day})

    def completed_at(self, day: date) -> int | None:
        """Return the snapshot's last completion time in epoch milliseconds, if any."""
        return self._files.completed_at(self.folder(day))

    def changed_at(self, day: date) -> int | None:
        """Return the snapshot's latest modification time, including late-arriving files."""
        return self._files.last_change(self.folder(day))

    def has_files(self, day: date) -> bool:
        """Return whether there is a data file directly under the snapshot directory."""
        return self._files.holds_file(self.folder(day), self.file_ending)

    def data_files(self, day: date) -> list[FileEntry]:
        """List the data files directly under the snapshot directory."""
        entries = self._files.entries(self.folder(day))
        return [
            file for file in entries if not file.is_folder and self._is_data(file.name)
        ]

    def notes(self, day: date) -> list[str]:
        """Read the manifests of the writes that produced the snapshot's current rows."""
        manifest_dir = join(self.folder(day), _MANIFEST_DIR)
        return [
            self._files.read_note(join(manifest_dir, name))
            for name in self._files.names(manifest_dir)
        ]

    def is_finished(self, day: date) -> bool:
        return self.completed_at(day) is not None

    def unread_folders(self) -> list[str]:
        """List superseded and orphaned staging directories. Call only when no writer is active."""
        names = sorted(self._files.names(self.root))
        return [
            join(self.root, name)
            for name in names
            if name.startswith((SUPERSEDED_DIR, STAGING_DIR))
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given snapshots (all by default) without listing other partitions.

        Schema columns that are missing from a snapshot are read as null.
        """
        requested_dates = set(self.dates() if dates is None else dates)
        pending_swaps = self._swaps.unsettled()
        # One scan can't mix partition layouts, which differ while a layer is being repartitioned.
        scans = defaultdict(list)
        for name in sorted({*self._files.names(self.root), *pending_swaps}):
            if _parse_partition_date(name) not in requested_dates:
                continue
            if name in pending_swaps:
                for base_path, path in pending_swaps[name]:
                    if self._is_data(path):
                        partition_col = (
                            path.split("/")[1].partition("=")[0]
                            if self.partition_by
                            else None
                        )
                        scans[base_path, partition_col].append(
                            literal(join(base_path, path))
                        )
            else:
                snapshot_dir = join(self.root, name)
                partition_col = (
                    self._files.partition_column(snapshot_dir)
                    if self.partition_by
                    else None
                )
                scans[self.root, partition_col].append(
                    literal(snapshot_dir)
                    + (f"/{partition_col}=*" if partition_col else "")
                )
        dfs = [
            self.reader(base_path)
            .schema(self.schema)
            .load(paths)
            .select(self._columns())
            for (base_path, _), paths in scans.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self.spark, self.schema)
        )

    def reader(self, base_path: str | None = None) -> DataFrameReader:
        """Return a reader for the layer's directories or individual files, with no schema set."""
        reader = self.spark.read.format(self.file_format)
        return reader.options(
            pathGlobFilter=f"*{self.file_ending}", basePath=base_path or self.root
        )

    def finished(self, dates: Iterable[date] | None = None) -> list[date]:
        """Return the dates (all by default). Raise ``SnapshotNotReady`` if any is incomplete."""
        dates, interrupted = (
            self.dates() if dates is None else list(dates)
        ), self._swaps.stopped()
        incomplete = [
            str(d)
            for d in dates
            if _format_partition_dir(d) in interrupted or not self.is_finished(d)
        ]
        if incomplete:
            raise SnapshotNotReady(
                f"missing or unfinished in {self.root}: {', '.join(incomplete)}"
            )
        return dates

    def read_finished(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self.read(self.finished(dates))

    def replace(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given snapshots with ``df``, leaving all others unchanged.

        A snapshot with no rows in ``df`` becomes empty. Rows for other dates are ignored.
        """
        self.write(df, SnapshotChange(sorted(set(dates))))

    def write(
        self,
        df: DataFrame,
        change: SnapshotChange,
        on_rejected: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write ``df`` to the snapshots in ``change``, overwriting or appending as it specifies.

        If ``on_rejected`` is given, rows whose ``REJECTED_DIR`` column is true are split out in
        the same pass and passed to the callback before the valid rows are published.
        """
        if not change.dates:
            return
        self.finish_deliveries()
        outer_partition_cols = [REJECTED_DIR] if on_rejected else []
        df = self._of_dates(
            df.select(*self._columns(), *outer_partition_cols), change.dates
        )
        append_staging = nullcontext(join(self.root, _WAITING, "files"))
        with (
            append_staging if change.adds else self._files.own_folder(self.root)
        ) as staging_dir:
            self._save(df, staging_dir, *outer_partition_cols)
            if on_rejected:
                rejected_dir, staging_dir = (
                    join(staging_dir, f"{REJECTED_DIR}={v}") for v in ("true", "false")
                )
                on_rejected(
                    Layer(
                        self.spark, rejected_dir, self.schema, self.partition_by
                    ).read()
                )
            run_concurrently(
                lambda day: self._complete(staging_dir, day, change), change.dates
            )
            if change.adds:
                self._deliver(staging_dir, None)
                self.mark_finished(change.dates)
            else:
                names = map(_format_partition_dir, change.dates)
                self._swaps.swap(
                    {name: join(staging_dir, name) for name in names}, mark=True
                )

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Idempotently append ``df`` as new files.

        Each file appears atomically, and a batch is committed once however often it is retried.
        If ``batch_id`` is omitted, it is derived from a row checksum, which costs an extra pass.
        """
        df = df.select(self._columns())
        if batch_id is None:
            checksum = F.sum(
                F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
            )
            batch_id = "rows-{}-{}".format(*df.agg(F.count("*"), checksum).first())
        commit_marker = join(_DELIVERED, quote(batch_id, safe=""))
        self.finish_deliveries()
        if not self._files.exists(join(self.root, commit_marker)):
            self._save(df, staging_dir := join(self.root, _WAITING, "files"))
            self._deliver(staging_dir, commit_marker)

    def finish_deliveries(self) -> None:
        """Recover interrupted writes: publish a batch with a commit record, discard any other."""
        self._swaps.settle()
        pending_dir = join(self.root, _WAITING)
        if commit_record := self._files.read_note(join(pending_dir, "accepted")):
            staging_subdir, commit_marker = json.loads(commit_record)
            for name in filter(
                _parse_partition_date,
                self._files.names(join(pending_dir, staging_subdir)),
            ):
                self._files.move_into(
                    join(pending_dir, staging_subdir, name), join(self.root, name)
                )
            if commit_marker:
                self._files.touch(join(self.root, commit_marker))
        self._swaps.retire(pending_dir, first="accepted")

    def mark_finished(self, dates: Iterable[date]) -> None:
        """Write ``_SUCCESS`` markers for snapshots populated by ``append``."""
        run_concurrently(
            self._files.touch, (join(self.folder(day), SUCCESS_MARKER) for day in dates)
        )

    def _columns(self) -> list[Column]:
        return list(map(named, self.schema.names))

    def _is_data(self, path: str) -> bool:
        return path.endswith(self.file_ending) and not any(
            map(is_hidden, path.split("/"))
        )

    def _of_dates(self, df: DataFrame, dates: Sequence[date]) -> DataFrame:
        df = df.filter(F.col(SNAPSHOT_COLUMN).isin(dates))
        # Rebalance to write each small partition as one file and split large ones across tasks.
        return (
            df.hint("rebalance", SNAPSHOT_COLUMN, *self.partition_by)
            if self.partition_by
            else df
        )

    def _save(
        self, df: DataFrame, staging_dir: str, *outer_partition_cols: str
    ) -> None:
        self._writer(df).partitionBy(
            *outer_partition_cols, SNAPSHOT_COLUMN, *self.partition_by
        ).save(staging_dir)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).mode("append")

    def _complete(self, staging_dir: str, day: date, change: SnapshotChange) -> None:
        """Write a staged snapshot's manifest, and an empty data file if it would have none."""
        snapshot_dir = join(staging_dir, _format_partition_dir(day))
        has_files = self._files.exists(snapshot_dir) or (
            change.adds and self.has_files(day)
        )
        if not has_files and not self.partition_by:
            self._writer(
                empty_table(self.spark, self.schema).drop(SNAPSHOT_COLUMN)
            ).save(snapshot_dir)
        if day in change.notes:
            self._files.write_note(
                join(snapshot_dir, _MANIFEST_DIR, uuid.uuid4().hex), change.notes[day]
            )

    def _deliver(self, staging_dir: str, commit_marker: str | None) -> None:
        """Publish a batch via a commit record, as directory moves aren't atomic on every store."""
        pending_dir = join(self.root, _WAITING)
        commit_record = json.dumps(
            [staging_dir.removeprefix(f"{pending_dir}/"), commit_marker]
        )
        self._files.write_note(join(pending_dir, "accepted"), commit_record)
        self.finish_deliveries()


class RawLayer(Layer):
    """A layer of JSON Lines files (``*.json``), read and written as plain text."""

    file_format = "text"
    file_ending = ".json"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.RAW_SCHEMA)

    def is_finished(self, day: date) -> bool:
        """Treat any snapshot with data as complete, since external producers write no marker."""
        return self.has_files(day)

    def stream_files(self) -> DataFrame:
        """Stream the ``path`` and snapshot date of each arriving file, without opening it."""
        file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            self.spark.readStream.format("binaryFile")
            .schema(f"{file_schema}, {SNAPSHOT_COLUMN} date")
            .options(
                basePath=self.root,
                pathGlobFilter="*.json",
                maxFileAge=UNLIMITED_FILE_AGE,
            )
            .load(join(self.root, f"{SNAPSHOT_COLUMN}=*"))
            .select("path", SNAPSHOT_COLUMN)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a CSV writer, the only Spark writer that supports a custom file extension.

        Its special characters are all set to CR, which no line contains, so lines stay unchanged.
        Empty lines are written as a space, since the writer would otherwise drop them.
        """
        special_chars = dict.fromkeys(("sep", "quote", "escape", "comment"), "\r")
        disabled_options = (
            "escapeQuotes",
            "ignoreLeadingWhiteSpace",
            "ignoreTrailingWhiteSpace",
        )
        options = {
            **special_chars,
            **dict.fromkeys(disabled_options, False),
            "emptyValue": " ",
        }
        return (
            df.write.format("csv").mode("append").options(**options, extension="json")
        )


def get_processed_layer(
    spark: SparkSession, root: str, extra_fields: Sequence[schemas.ExtraField] = ()
) -> Layer:
    """Return the processed layer with its registered extra columns and any ``extra_fields``."""
    extra_columns = [extra.as_column() for extra in extra_fields]
    return Layer(
        spark,
        root,
        schemas.processed(ExtraColumnRegistry(spark, root).including(extra_columns)),
    )


def get_curated_layer(spark: SparkSession, root: str) -> Layer:
    """Return the curated layer with the default flags and its registered extra columns."""
    schema = schemas.curated(
        schemas.DEFAULT_FLAG_COLUMNS, ExtraColumnRegistry(spark, root).read()
    )
    return Layer(spark, root, schema, partition_by=["neighborhood"])


def get_quarantine_layer(spark: SparkSession, root: str) -> Layer:
    return Layer(spark, root, schemas.QUARANTINE_SCHEMA)


class Lake:
    """The standard layers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.responses = Layer(spark, join(root, "responses"), schemas.RESPONSES_SCHEMA)
        self.pages = Layer(spark, join(root, "pages"), schemas.PAGES_SCHEMA)
        self.raw = RawLayer(spark, join(root, "raw"))
        self.quarantine = get_quarantine_layer(spark, join(root, "quarantine"))

    @property
    def processed(self) -> Layer:
        return get_processed_layer(self.spark, join(self.root, "processed"))

    @property
    def curated(self) -> Layer:
        return get_curated_layer(self.spark, join(self.root, "curated"))


def _format_partition_dir(day: date) -> str:
    return f"{SNAPSHOT_COLUMN}={day.isoformat()}"


def _parse_partition_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name.removeprefix(f"{SNAPSHOT_COLUMN}="))
    except ValueError:
        return None
    return day if name == _format_partition_dir(day) else None
