"""Late raw files are processed incrementally, and the resulting layers match a batch run."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from listing_lake.plans.layers.curate import curate
from listing_lake.plans.layers.process import process
from listing_lake.schemas import ExtraField
from listing_lake.sources.files import FileSystemClient
from listing_lake.sources.lake import Lake, Layer
from listing_lake.streaming.layers import stream_raw_layer
from tests.support import JAN, make_ad_record, coast, write_raw_file, values


@pytest.fixture
def shore(spark):
    return coast(spark, (0, 0))


@pytest.fixture
def lake(spark, tmp_path, shore) -> Lake:
    """Return a lake with the January snapshot built by a batch run."""
    lake = Lake(spark, str(tmp_path))
    write_sample_file(lake, "early")
    run_batch(lake, shore)
    return lake


def write_sample_file(lake: Lake, name: str) -> Path:
    """Write two ads, in a shared and a file-specific neighborhood, plus one malformed line."""
    addresses = (
        {"neighborhood": neighborhood, "point": {"lat": 0, "lon": 1}}
        for neighborhood in ("Orla", name)
    )
    return write_raw_file(
        lake,
        JAN,
        f"{name}.json",
        *(make_ad_record(name, address=address) for address in addresses),
        name,
    )


def run_batch(lake: Lake, shore) -> None:
    process(
        lake.spark, lake.raw.root, lake.processed.root, quarantine=lake.quarantine.root
    )
    curate(lake.spark, lake.processed.root, lake.curated.root, shore)


def assert_files_ingested(lake: Lake, *names: str) -> None:
    expected = sorted(
        (name, neighborhood) for name in names for neighborhood in ("Orla", name)
    )
    for layer in (lake.processed, lake.curated):
        assert values(layer.read_finished(), "href", "neighborhood") == expected
    assert values(lake.quarantine.read(), "line") == sorted(names)


def test_reads_only_late_file_and_preserves_existing_files(
    spark, lake, shore, monkeypatch
):
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(lake.root).glob("*/ex*/**/*.parquet")
    }
    files_read, original_save = [], Layer._save

    def spy_save(layer, df, *args):
        files_read.extend(Path(file).name for file in df.inputFiles())
        original_save(layer, df, *args)

    monkeypatch.setattr(Layer, "_save", spy_save)
    write_sample_file(lake, "late")
    stream_raw_layer(spark, lake.root, shore)
    processed_files = {
        file.name
        for file in original_mtimes
        if file.is_relative_to(lake.processed.root)
    }
    assert "late.json" in files_read and not {"early.json", *processed_files} & set(
        files_read
    )
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert_files_ingested(lake, "early", "late")


def test_recovers_from_failure_at_each_stage_as_new_files_arrive(
    spark, lake, shore, monkeypatch
):
    names = ["early"]
    for layer, prefix in itertools.product(
        ["processed", "curated"], ["_waiting/accepted", "ex"]
    ):

        def failing_rename(fs, source, target, original_rename=FileSystemClient.rename):
            if (
                target.startswith(f"{lake.root}/{layer}/{prefix}")
                and "_notes" not in target
            ):
                raise InterruptedError
            original_rename(fs, source, target)

        names.append(f"late{len(names)}")
        write_sample_file(lake, names[-1])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(FileSystemClient, "rename", failing_rename)
            stream_raw_layer(spark, lake.root, shore)
    stream_raw_layer(spark, lake.root, shore)
    assert_files_ingested(lake, *names)


def test_batch_run_ahead_of_stream_creates_no_duplicates(spark, lake, shore):
    write_sample_file(lake, "late")
    run_batch(lake, shore)
    stream_raw_layer(spark, lake.root, shore)
    assert_files_ingested(lake, "early", "late")


def test_snapshot_is_rebuilt_when_files_or_settings_change(spark, lake, shore):
    Path(lake.raw.folder(JAN), "early.json").write_text("")
    write_sample_file(lake, "second")
    stream_raw_layer(spark, lake.root, shore)
    assert_files_ingested(lake, "second")

    curate(
        spark,
        lake.processed.root,
        lake.curated.root,
        coast(spark, (0, 1)),
        incremental=True,
    )
    assert values(lake.curated.read(), "dist_from_beach") == [0, 0]
    extra_fields = [ExtraField("areas", "listing.usableAreas", "array<bigint>")]
    process(
        spark,
        lake.raw.root,
        lake.processed.root,
        extra_fields=extra_fields,
        incremental=True,
    )
    assert values(lake.processed.read(), "areas") == [[1], [1]]
