"""Test date-partitioned layers, versioned tables and scratch data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from listing_lake import schemas
from listing_lake.sources.files import FileSystemClient
from listing_lake.sources.lake import Layer, RawLayer, SnapshotNotReady
from listing_lake.sources.scratch import (
    broadcast_if_small,
    materialize,
    make_scratch_path,
    scratch_scope,
)
from listing_lake.sources.stored_table import VersionedTable
from tests.support import APR, FEB, JAN, MAR, listings, create_df, values

PAIRS_SCHEMA = "key string, n bigint"


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(
        spark,
        (tmp_path / "a layer").as_posix(),
        schemas.PROCESSED_SCHEMA,
        ["neighborhood"],
    )
    rows = [
        {"extracted_date": day, "neighborhood": name, "href": "old"}
        for day in (JAN, FEB, MAR)
        for name in ("Orla", "Vila")
    ]
    layer.replace(listings(spark, *rows), [JAN, FEB, MAR])
    return layer


def files(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.mark.parametrize("dates", [[JAN], [JAN, FEB]])
def test_replace_drops_stale_partitions_and_preserves_other_dates(spark, layer, dates):
    march_mtimes = files(layer.folder(MAR))
    new_rows = [
        {"neighborhood": "Orla", "href": "new"},
        {"extracted_date": MAR, "href": "ignored"},
    ]
    for _ in range(2):
        layer.replace(listings(spark, *new_rows), dates)
    assert values(layer.read(dates), "extracted_date", "neighborhood", "href") == [
        (JAN, "Orla", "new")
    ]
    assert all(layer.completed_at(day) for day in dates)
    assert files(layer.folder(MAR)) == march_mtimes


def test_partition_values_round_trip_as_strings(spark, layer):
    names = [
        "007",
        "Beira/Cais",
        "Boqueirão",
        "a%20b=c:*",
        " Orla ",
        "2023-01-01",
        "_x",
        "null",
    ]
    rows = [{"neighborhood": name} for name in [*names, "", None]]
    layer.replace(listings(spark, *rows), [JAN])
    assert values(layer.read([JAN]), "neighborhood") == [None, None, *sorted(names)]


def test_read_scans_only_requested_date_partition(layer):
    assert {file.split("/")[-3] for file in layer.read([FEB]).inputFiles()} == {
        "extracted_date=2023-02-01"
    }


@pytest.mark.parametrize("dates", [[JAN], [JAN, FEB]])
def test_failed_write_preserves_existing_rows(spark, layer, dates):
    error = F.raise_error("href").cast("string")
    failing_df = listings(spark, {"href": "x"}).withColumn("title", error)
    with pytest.raises(PySparkException):
        layer.replace(failing_df, [*dates, APR])
    assert values(layer.read_finished(), "href") == ["old"] * 6
    with pytest.raises(SnapshotNotReady, match="2023-04-01"):
        layer.read_finished([APR])


def test_interrupted_partition_swap_leaves_all_dates_readable(
    spark, layer, monkeypatch
):
    city_layer = Layer(spark, layer.root, schemas.PROCESSED_SCHEMA, ["city"])
    new_df = listings(
        spark, *({"extracted_date": d, "href": "new", "city": "A"} for d in (JAN, FEB))
    )

    def failing_rename(fs, source, target, original_rename=FileSystemClient.rename):
        if target == layer.folder(FEB):
            raise InterruptedError
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "rename", failing_rename)
        city_layer.replace(new_df, [JAN, FEB])
    assert not Path(layer.folder(FEB)).exists()
    expected = [(JAN, "new"), *[(FEB, "old")] * 2, *[(MAR, "old")] * 2]
    assert values(city_layer.read(), "extracted_date", "href") == expected
    city_layer.replace(new_df, [JAN])
    assert values(city_layer.read_finished(), "extracted_date", "href") == expected


def test_missing_layer_reads_as_empty(spark, tmp_path):
    missing_layer = Layer(
        spark, (tmp_path / "nothing").as_uri(), schemas.CURATED_SCHEMA
    )
    assert missing_layer.dates() == []
    assert missing_layer.read().count() == 0
    assert missing_layer.read().columns == schemas.CURATED_SCHEMA.names


def test_raw_lines_are_written_verbatim(spark, tmp_path):
    lines = ["", " ", '"quoted", \\ ', "#x", "\0\x01\t", ",", '{"a": "é😀"},']
    raw = RawLayer(spark, str(tmp_path))
    raw.replace(
        create_df(spark, schemas.RAW_SCHEMA, [(line, JAN) for line in lines]),
        [JAN, FEB],
    )
    assert values(raw.read_finished([JAN, FEB]), "line") == sorted(
        line or " " for line in lines
    )
    assert {path.suffix for path in tmp_path.glob("*/part-*")} == {".json"}


@pytest.mark.parametrize("delivery", [None, "2023/late"])
def test_late_batch_append_is_idempotent_across_retries(
    spark, tmp_path, monkeypatch, delivery
):
    raw = RawLayer(spark, tmp_path.as_uri())
    raw.replace(create_df(spark, schemas.RAW_SCHEMA, [("é", JAN)]), [JAN])
    late_df = create_df(
        spark, schemas.RAW_SCHEMA, [("late", JAN), ("late", JAN), ("next", FEB)]
    )

    def failing_rename(fs, source, target, original_rename=FileSystemClient.rename):
        if target.startswith(raw.folder(FEB)):
            raise InterruptedError
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "rename", failing_rename)
        raw.append(late_df, delivery)
    for num_partitions in (1, 3):
        raw.append(late_df.repartition(num_partitions), delivery)
    assert values(raw.read()) == [
        ("late", JAN),
        ("late", JAN),
        ("next", FEB),
        ("é", JAN),
    ]
    assert not list(tmp_path.glob("_incoming*"))


def test_upserts_overwrite_existing_rows_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=2)
    assert values(table.read()) == []
    for n, keys in enumerate([["a", "b", None], ["b"], ["c", None], ["a"]]):
        table.upsert(create_df(spark, PAIRS_SCHEMA, [(key, n) for key in keys]))
    assert values(table.read()) == [(None, 2), ("a", 3), ("b", 1), ("c", 2)]
    assert values(table.read(before=2)) == [(None, 0), ("a", 0), ("b", 1)]
    assert [Path(folder).name for folder in table.superseded()] == [
        f"changes-0000000{version}" for version in (2, 1, 0)
    ]
    reopened = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"], buckets=101)
    assert values(reopened.read(keys_of=create_df(spark, "key string", [("b",)]))) == [
        ("b", 1)
    ]


def test_duplicate_and_failed_versions_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    batch_df = create_df(spark, PAIRS_SCHEMA, [("a", 1)])
    for version in (0, 1, 1):
        table.merge(
            batch_df, lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), version
        )
    with pytest.raises(PySparkException):
        table.replace(batch_df.withColumn("n", F.raise_error("key").cast("bigint")))
    assert values(table.read()) == [("a", 2)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = make_scratch_path(spark, "x")
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert path.startswith(configured_dir or spark.sparkContext.getCheckpointDir())
    assert path != make_scratch_path(spark, "x")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
        assert FileSystemClient(spark, scoped_file).exists(scoped_file)
    assert not FileSystemClient(spark, scoped_file).exists(scoped_file)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    ("limits", "join"),
    [
        ((10, 99), "BroadcastHashJoin"),
        ((9, 99), "SortMergeJoin"),
        ((10, 9), "SortMergeJoin"),
    ],
)
def test_broadcasts_only_within_size_limits(spark, capsys, limits, join):
    spark.range(100).join(broadcast_if_small(spark.range(10), *limits), "id").explain()
    assert join in capsys.readouterr().out
