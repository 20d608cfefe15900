"""Tests for the WARC file format, data source and page archive. All pages are synthetic."""

import gzip
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.catalog import get_query_sql
from listing_lake.llm import queries, warc
from listing_lake.llm.archive import archive_pages, read_archived_pages
from listing_lake.llm.warc import FilteringWarcReader, WarcReader, read_warc
from listing_lake.llm.warc_records import (
    RecordReader,
    gzip_member,
    serialize_record,
    split_block,
)
from tests.llm.corpus import get_physical_plan
from tests.support import assert_same_rows, run_sql, create_df, values

BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b",
    os.urandom(3_000_000),
    b"x" * 5_000_000,
    b"last",
]
RECORDS = [
    serialize_record({"WARC-Type": "resource", "WARC-Target-URI": f"u{index}"}, block)
    for index, block in enumerate(BLOCKS)
]
ARCHIVES_BY_FORMAT = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(gzip.compress(record, 1) for record in RECORDS),
    "one member": gzip.compress(b"".join(RECORDS), 1),
}


def read(data: bytes, should_read_block=lambda index: True) -> list[tuple]:
    reader = RecordReader(pa.BufferReader(data), "file")
    return [
        (
            headers["warc_target_uri"],
            reader.block() if should_read_block(index) else None,
        )
        for index, headers in enumerate(reader)
    ]


@pytest.mark.parametrize("packing", ARCHIVES_BY_FORMAT)
@pytest.mark.parametrize("parity", [0, 1])
def test_reads_or_skips_blocks_in_every_archive_format(packing, parity):
    actual = read(ARCHIVES_BY_FORMAT[packing], lambda index: index % 2 == parity)
    expected_blocks = [
        block if index % 2 == parity else None for index, block in enumerate(BLOCKS)
    ]
    assert actual == [
        (f"u{index}", block) for index, block in enumerate(expected_blocks)
    ]


def test_written_members_are_valid_gzip():
    assert (
        gzip.decompress(ARCHIVES_BY_FORMAT["members with lengths"])
        == ARCHIVES_BY_FORMAT["plain"]
    )


def test_skipped_payload_is_not_decompressed():
    # Deliberately corrupt the middle of a large gzip member.
    data = bytearray(ARCHIVES_BY_FORMAT["members with lengths"])
    data[1_000_000:1_100_000] = bytes(100_000)
    assert read(bytes(data), lambda index: index != 2)[-1] == ("u4", b"last")
    with pytest.raises(ValueError, match="broken compression"):
        read(bytes(data))


@pytest.mark.parametrize("packing", ARCHIVES_BY_FORMAT)
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_file_raises(packing, wanted):
    with pytest.raises(ValueError, match="cut-off"):
        read(ARCHIVES_BY_FORMAT[packing][:2_000_000], lambda _: wanted)


def test_parses_third_party_headers_and_chunked_bodies():
    record = b"\r\nWARC/1.0\r\nwarc-target-uri: a\r\n\tb\r\nContent-Length:  2\r\n\r\nhi\r\n\r\n"
    assert read(record) == [("a b", b"hi")]
    assert read(b"") == []
    headers = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    block = f"{headers}\r\n\r\n2\r\nab\r\n3;x\r\n\r\nc\r\n0\r\n\r\n".encode()
    assert split_block("application/http", block) == ("HTTP/1.1 200 OK", b"ab\r\nc")
    gzip_block = block.replace(b"chunked", b"gzip, chunked\r\nAge: 1")
    assert split_block("application/http", gzip_block)[0].endswith(
        "Encoding: gzip\r\nAge: 1"
    )
    assert split_block("text/plain", block) == (None, block)


def test_oversized_header_raises_before_yielding_records():
    reader = RecordReader(
        pa.BufferReader(serialize_record({"WARC-Type": "x" * 2**25}, b"")), "file"
    )
    with pytest.raises(ValueError, match="header without end"):
        next(iter(reader))


def test_header_predicate_pushdown_decodes_only_matching_payloads(
    tmp_path, monkeypatch
):
    (tmp_path / "a.warc").write_bytes(ARCHIVES_BY_FORMAT["plain"])
    schema = StructType().add("warc_target_uri", "string").add("payload", "binary")
    reader = FilteringWarcReader(schema, {"path": str(tmp_path)})
    payload_predicate = datasource.IsNotNull(("payload",))
    header_predicates = [
        datasource.In(("warc_target_uri",), ("u1", "u2", "u4")),
        datasource.Not(datasource.GreaterThan(("content_length",), 1_000)),
        datasource.IsNull(("warc_refers_to",)),
    ]
    assert list(reader.pushFilters([*header_predicates, payload_predicate])) == [
        payload_predicate
    ]
    decoded = []
    monkeypatch.setattr(
        warc, "split_block", lambda _, data: decoded.append(data) or (None, data)
    )
    (batch,) = reader.read(*reader.partitions())
    assert batch["payload"].to_pylist() == decoded == [BLOCKS[1], BLOCKS[4]]


def test_partitions_include_each_committed_file_once(tmp_path):
    filenames = [f"{index}.warc.gz" for index in range(9)]
    for filename in (*filenames, "notes.txt", f"task-0-{'0' * 32}.warc.gz"):
        (tmp_path / filename).write_bytes(b"x" * 100)
    options = {"path": tmp_path.as_uri(), "min_partitions": "3"}
    partitions = WarcReader(StructType(), options).partitions()
    assert [len(partition.paths) for partition in partitions] == [3, 3, 3]
    assert [
        Path(path).name for partition in partitions for path in partition.paths
    ] == filenames


def test_missing_committed_file_raises(tmp_path):
    (tmp_path / "_committed-1").write_text(f"task-0-{'0' * 32}.warc.gz")
    with pytest.raises(FileNotFoundError, match="task-0"):
        WarcReader(StructType(), {"path": str(tmp_path)}).partitions()


def test_path_without_scheme_uses_default_filesystem_not_local_disk(spark, tmp_path):
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", [(1, "u", "x")]
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    records_df = pages_df.selectExpr(
        "url AS warc_type", "url AS warc_record_id", "url AS warc_date"
    )
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./other", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        # Tasks try to write to the default filesystem, which is unreachable in tests.
        with pytest.raises(PythonException, match="(?i)hdfs"):
            warc.write_warc(records_df, str(tmp_path / "archives"))
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert not list(tmp_path.iterdir())


def test_archive_round_trips_edge_case_pages(spark, tmp_path):
    shared_html = "é" * 50
    small_html = "s" * 99
    large_html = "<p>\r\n\r\nWARC/1.1" * 200_000
    pages = [
        (5, "http://a/\r\nWARC-Type: x", shared_html),
        (3, None, shared_html),
        (3, None, shared_html),
    ]
    pages += [
        (1, "u", None),
        (2, "u", ""),
        (6, "u", small_html),
        (7, "u", small_html),
        (None, "u", shared_html),
    ]
    pages += [(8, "u", large_html), (9, "u", large_html)]
    pages_df = create_df(spark, "page_id bigint, url string, html string", pages)
    archive_dir = str(tmp_path / "an archive")
    archive_pages(pages_df.withColumn("payload", F.lit(0)), archive_dir, file_bytes=500)
    original_ids = {5: 3, 9: 8}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            warc_type,
            original_ids.get(page_id),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in pages
        )
        for warc_type in ["revisit" if page_id in original_ids else "response"]
    ]
    assert_same_rows(read_archived_pages(spark, archive_dir), expected)

    revisits_df = read_warc(spark, archive_dir, where="warc_type = 'revisit'")
    assert "(warc_type" not in get_physical_plan(revisits_df)
    escaped_uri_rows = values(
        revisits_df.filter("warc_target_uri != 'u'"), "warc_target_uri", "payload"
    )
    assert escaped_uri_rows == [("http://a/%0D%0AWARC-Type: x", b"")]
    assert revisits_df.count() == 2
    all_records_df = read_warc(spark, archive_dir, ["warc_type"])
    assert all_records_df.filter("warc_type = 'revisit'").count() == 2
    assert all_records_df.count() == len(pages)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        create_df(spark, "page_id bigint, url string, html string", []),
        str(tmp_path / "a"),
    )
    assert read_archived_pages(spark, str(tmp_path / "a")).collect() == []


def test_page_archive_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, get_query_sql(queries.page_archive))
    assert_same_rows(queries.page_archive(spark, sample_dir), expected)
