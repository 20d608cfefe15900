"""Spark data source for web archives, registered as the ``warc`` format.

Each row is one WARC record. ``file`` and ``offset`` give its location, ``http_headers`` and
``payload`` hold its content block, and every other column maps to the header field of the same
name, such as ``warc_target_uri``.

The reader parses a record's header first. It skips the block if a pushed-down predicate rejects the
record, or if the schema has no block columns. Paths can be anything that PyArrow can open: local or
shared directories, ``s3://``, ``gs://`` and ``hdfs://``.
"""

import operator
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listing_lake.llm.batches import as_bytes, slice_texts
from listing_lake.llm.warc_records import (
    RecordReader,
    field_name,
    gzip_member,
    http_block,
    serialize_record,
    split_block,
)
from listing_lake.sources.files import FileSystemClient

COLUMNS = (
    "file offset warc_type warc_record_id warc_date warc_target_uri warc_refers_to "
    "warc_payload_digest content_type content_length http_headers payload"
).split()

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_COLUMN_TYPES = {"offset": "long", "content_length": "long", "payload": "binary"}
_BLOCK_COLUMNS = {"http_headers", "payload"}
_REQUIRED_COLUMNS = ("warc_type", "warc_record_id", "warc_date")

_BATCH_BYTES, _BATCH_ROWS = 8 * 2**20, 10_000
_FILE_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 2**20

# Task output files become visible only once a commit manifest lists them, so output from failed or
# duplicate task attempts is never read.
_TASK_FILE_PATTERN = re.compile(r"task-\d+-[0-9a-f]{32}\.warc(\.gz)?")
_MANIFEST_PREFIX = "_committed-"

_FILTER_OPERATORS: dict[type, Callable[[object, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | str | None = None,
    **options: object,
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates on header fields in ``where`` are pushed down if ``PUSHDOWN_SETTING`` is enabled.
    Whole files are packed into partitions, with the ``partition_bytes`` option as the target size.
    Missing fields are null, and an empty directory returns no rows. A corrupt file or a missing
    committed file fails the read. Paths without a scheme use Hadoop's default file system.
    """
    path = _qualify_path(spark, path)
    spark.dataSource.register(WarcSource)
    options["pushdown"] = where is not None and spark.conf.get(PUSHDOWN_SETTING)
    options.setdefault("min_partitions", spark.sparkContext.defaultParallelism)
    records_df = (
        spark.read.format("warc")
        .schema(_build_schema(columns))
        .options(**options)
        .load(path)
    )
    if where is None:
        return records_df
    # Spark 4.1 keeps one set of pushed predicates per loaded source, so they would leak from one
    # query into the next. A nondeterministic filter blocks pushdown of any later predicates.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Atomically append records to a directory of WARC files.

    ``warc_type``, ``warc_record_id`` and ``warc_date`` are required. Null payloads are written as
    empty, and other null fields are omitted. Supported options are ``gzip_level`` (0 disables
    compression) and ``file_bytes``.
    """
    path = _qualify_path(records_df.sparkSession, path)
    records_df.sparkSession.dataSource.register(WarcSource)
    records_df.write.format("warc").options(**options).mode("append").save(path)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        # Spark rejects a reader that implements pushFilters when filter pushdown is disabled.
        pushdown_enabled = self.options.get("pushdown", "false").lower() == "true"
        return (FilteringWarcReader if pushdown_enabled else WarcReader)(
            schema, self.options
        )

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives can only be appended to")
        if missing_cols := [
            name for name in _REQUIRED_COLUMNS if name not in schema.names
        ]:
            raise ValueError(f"every WARC record needs {', '.join(missing_cols)}")
        return WarcWriter(self.options)


@dataclass
class _FilePartition(datasource.InputPartition):
    paths: list[str]


@dataclass
class _CommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._options = dict(options)
        self._predicates: list[datasource.Filter] = []

    def partitions(self) -> list[_FilePartition]:
        files = sorted(
            _list_archives(*_resolve_filesystem(self._options["path"])),
            key=lambda file: file.path,
        )
        total_bytes = sum(file.size + _OPEN_COST_BYTES for file in files)
        bytes_per_core = total_bytes / int(self._options.get("min_partitions", 1))
        target_bytes = min(
            int(self._options.get("partition_bytes", _FILE_BYTES)), bytes_per_core
        )
        partitions = [_FilePartition([])]
        current_bytes = 0
        for file in files:
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(_FilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in self._records(partition.paths):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(self, paths: list[str]) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        needs_block = bool(_BLOCK_COLUMNS & set(self._schema.names))
        for path in paths:
            with filesystem.open_input_file(path) as file:
                reader = RecordReader(file, path)
                for fields in reader:
                    if all(
                        _evaluate_predicate(fields, predicate)
                        for predicate in self._predicates
                    ):
                        if needs_block:
                            parts = split_block(
                                fields.get("content_type"), reader.block()
                            )
                            fields["http_headers"], fields["payload"] = parts
                        yield fields


class FilteringWarcReader(WarcReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            if _is_header_predicate(predicate):
                self._predicates.append(predicate)
            else:
                yield predicate


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._level = int(options.get("gzip_level", 3))
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        filesystem, directory = _resolve_filesystem(self._path)
        filesystem.create_dir(directory)
        records = (record for batch in iterator for record in self._records(batch))
        attempt_id, file_names = uuid.uuid4().hex, []
        for file_index, first_record in zip(count(), records):
            file_names.append(
                f"task-{file_index}-{attempt_id}.warc{'.gz' if self._level else ''}"
            )
            with filesystem.open_output_stream(
                f"{directory}/{file_names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _CommitMessage(file_names)

    def commit(self, messages: list[_CommitMessage]) -> None:
        filesystem, directory = _resolve_filesystem(self._path)
        filesystem.create_dir(directory)
        commit_id = uuid.uuid4().hex
        with filesystem.open_output_stream(
            f"{directory}/_unfinished-{commit_id}"
        ) as file:
            file.write(
                "\n".join(
                    name for message in messages for name in message.names
                ).encode()
            )
        filesystem.move(
            f"{directory}/_unfinished-{commit_id}",
            f"{directory}/{_MANIFEST_PREFIX}{commit_id}",
        )

    def _records(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        columns = batch.schema.names
        header_cols = [
            name
            for name in columns
            if name not in {"file", *_COLUMN_TYPES, *_BLOCK_COLUMNS}
        ]
        field_names = [field_name(name) for name in header_cols]
        null_array = pa.nulls(len(batch), pa.string())
        payloads = (batch["payload"] if "payload" in columns else null_array).fill_null(
            ""
        )
        http_headers_array = (
            batch["http_headers"] if "http_headers" in columns else null_array
        )
        for row_slice in slice_texts(payloads):
            arrays = [
                http_headers_array,
                *(batch[name].cast(pa.string()) for name in header_cols),
            ]
            values = (
                array[row_slice].to_numpy(zero_copy_only=False) for array in arrays
            )
            for payload, http_headers, *field_values in zip(
                as_bytes(payloads[row_slice]), *values
            ):
                record = serialize_record(
                    dict(zip(field_names, field_values)),
                    http_block(http_headers, payload),
                )
                yield gzip_member(record, self._level) if self._level else record


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    return (
        path
        if re.match("[a-z0-9]+:/", path)
        else FileSystemClient(spark, path).qualified(path)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. Hadoop-style URIs are also accepted."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?((?![a-z0-9]+:/).*)", path):
        return fs.LocalFileSystem(), local_match[1].rstrip("/")
    uri = re.sub("^s3[an]://", "s3://", path).rstrip("/")
    return fs.FileSystem.from_uri(quote(unquote(uri), safe=":/@?=&"))


def _list_archives(filesystem: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    files = [
        f
        for f in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if f.is_file
    ]
    committed_paths = set()
    for file in files:
        if file.base_name.startswith(_MANIFEST_PREFIX):
            with filesystem.open_input_stream(file.path) as manifest:
                directory = file.path.removesuffix(file.base_name)
                committed_paths.update(
                    directory + name for name in manifest.read().decode().split()
                )
    if missing_paths := committed_paths - {file.path for file in files}:
        raise FileNotFoundError(
            f"{len(missing_paths)} committed archives are missing, such as {min(missing_paths)}"
        )
    return [
        file
        for file in files
        if file.base_name.endswith((".warc", ".warc.gz"))
        and (
            file.path in committed_paths
            or not _TASK_FILE_PATTERN.fullmatch(file.base_name)
        )
    ]


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    supported_types = (
        *_FILTER_OPERATORS,
        datasource.In,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return (
        isinstance(predicate, supported_types)
        and predicate.attribute[0] not in _BLOCK_COLUMNS
    )


def _evaluate_predicate(fields: dict, predicate: datasource.Filter) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic: comparisons with null return ``None``."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(fields, predicate.child)
        return None if child_result is None else not child_result
    value = fields.get(predicate.attribute[0])
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if value is None:
        return None
    if isinstance(predicate, datasource.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _FILTER_OPERATORS[type(predicate)](value, predicate.value)
