"""Test file listing on real lake directories and the storage audits that use it."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listing_lake import cli
from listing_lake.plans.layers.curate import curate
from listing_lake.plans.layers.process import process
from listing_lake.plans.quality import storage
from listing_lake.sources.files import FileSystemClient
from listing_lake.sources.lake import Lake
from listing_lake.sources.listing import list_objects
from listing_lake.sources.tables import read_table
from tests.support import FEB, JAN, MAR, make_ad_record, coast, write_raw_file, values


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    """Build a lake with January curated, February processed, March raw and leftover temp files."""
    root = tmp_path_factory.mktemp("lakes") / "São Vicente+1"
    lake = Lake(spark, str(root))
    for day in (JAN, FEB, MAR):
        addresses = (
            {"neighborhood": name} for name in ("Beira/Cais", "Beira/Cais", None)
        )
        write_raw_file(
            lake,
            day,
            "a.json",
            *(make_ad_record("x", address=address) for address in addresses),
        )
    process(spark, lake.raw.root, lake.processed.root, [JAN, FEB])
    curate(spark, lake.processed.root, lake.curated.root, coast(spark, (0, 0)), [JAN])
    for temp_dir in (
        f"{lake.curated.folder(FEB)}/_temporary",
        f"{lake.processed.folder(FEB)}/.x",
    ):
        shutil.copytree(lake.processed.folder(JAN), temp_dir)
    return root


def list_local_files(root: Path) -> list[tuple]:
    file_stats = (
        (file.relative_to(root), file.stat())
        for file in root.rglob("*")
        if file.is_file()
    )
    return sorted(
        (f"a/{path}", stat.st_size, stat.st_mtime_ns // 10**6)
        for path, stat in file_stats
    )


def collect_objects(objects) -> list[tuple]:
    return values(objects.withColumn("modified_at", F.unix_millis("modified_at")))


def test_distributed_listing_is_complete_and_read_only(
    spark, root, tmp_path, sample_dir, monkeypatch
):
    original_files = list_local_files(root)
    monkeypatch.delattr(FileSystemClient, "entries")
    objects = list_objects(spark, {"a": str(root)}, str(tmp_path / "objects"))
    assert collect_objects(objects) == original_files == list_local_files(root)
    assert any(
        key.endswith("/_SUCCESS") and size == 0 for key, size, _ in original_files
    )
    assert objects.dtypes == read_table(spark, sample_dir, "lake_objects").dtypes


def test_listing_supports_hadoop_only_filesystems(spark, root, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.listed.link./lakes", root.parent.as_uri())
    roots = {"a": f"viewfs://listed/lakes/{root.name}"}
    objects = list_objects(spark, roots, str(tmp_path / "objects"))
    assert collect_objects(objects) == [
        file for file in list_local_files(root) if not file[0].endswith(".crc")
    ]
    assert values(storage.build_snapshot_inventory(objects, roots), "n_rows") == [
        0,
        3,
        3,
        3,
    ]


def test_audits_use_listing_and_report_missing_root_as_not_ready(spark, root, tmp_path):
    roots = {"a": str(root), "gone": str(tmp_path / "gone")}
    months = [JAN, FEB, MAR]
    objects = list_objects(spark, roots, str(tmp_path / "objects"))

    def collect_by_month(df, column: str) -> list:
        return [row[-1] for row in values(df, "root", "extracted_date", column)]

    ready = collect_by_month(
        storage.check_snapshot_readiness(objects, months, roots), "ready"
    )
    assert ready == [True, True, *[False] * 4]
    stages = collect_by_month(
        storage.find_resume_points(objects, months, roots), "resume_from"
    )
    assert stages == ["done", "curate", "transform", *["extract"] * 3]
    file_counts = values(
        storage.audit_curated_files(objects), "neighborhood", "n_files"
    )
    assert file_counts == [(None, 1), ("Beira/Cais", 1)]
    assert values(
        storage.build_snapshot_inventory(objects, roots, [JAN]).drop("total_bytes")
    ) == [
        ("a", "curated", JAN, 2, 2, 3, True, True),
        ("a", "curated", FEB, 0, 0, 0, False, False),
        ("a", "processed", JAN, 1, 1, 3, True, True),
        ("a", "processed", FEB, 1, 1, 3, True, True),
        ("gone", "curated", JAN, 0, 0, 0, False, False),
        ("gone", "processed", JAN, 0, 0, 0, False, False),
    ]


def test_cli_reports_missing_lake(spark, tmp_path, capsys):
    paths = str(tmp_path / "objects"), (tmp_path / "nowhere").as_uri()
    cli.main(["inventory", *paths, "--dates", "2023-01-01"], spark)
    assert capsys.readouterr().out.count("false") == 4
