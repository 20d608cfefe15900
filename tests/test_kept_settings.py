"""Snapshots persist their build settings so that routine jobs can reuse them."""

from pathlib import Path

import pytest

from listing_lake import cli
from listing_lake.plans.layers.curate import Curation, curate, publish_curated
from listing_lake.plans.layers.erasure import erase_accounts
from listing_lake.plans.layers.process import process
from listing_lake.sources.lake import Lake
from tests.support import (
    FEB,
    JAN,
    MAR,
    make_ad_record,
    coast,
    write_raw_file,
    create_df,
    values,
)

CURATION_BY_CITY = Curation({"pool": "POOL"}, {"pets": ("aceita pet",)}, "city", None)


def flat(href: str, **listing) -> dict:
    return make_ad_record(
        href, amenities=["POOL"], address={"city": "C", "neighborhood": "N"}, **listing
    )


def data_files(lake: Lake, day) -> set[Path]:
    return set(Path(lake.curated.folder(day)).glob("*=*/*.parquet"))


def get_partition_dirs(lake: Lake, day) -> set[str]:
    return {file.parent.name for file in data_files(lake, day)}


@pytest.fixture
def coast_option(spark, tmp_path) -> list[str]:
    points = create_df(
        spark, "point_id bigint, lat double, lon double", [(0, 0.0, 0.0)]
    )
    points.write.parquet(str(tmp_path / "coast"))
    return ["--coast", str(tmp_path / "coast")]


def test_erasure_rebuilds_each_snapshot_with_its_stored_settings(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    shore = coast(spark, (0, 0))
    uppercase_record = {"LINK": {"HREF": "loud"}, "LISTING": {"USABLEAREAS": [1]}}
    write_raw_file(lake, JAN, "a.json", flat("jan"), flat("gone", advertiserId="x"))
    write_raw_file(
        lake,
        FEB,
        "a.json",
        flat("feb"),
        flat("gone", advertiserId="x"),
        uppercase_record,
    )
    process(spark, lake.raw.root, lake.processed.root, infer=True)
    curate(spark, lake.processed.root, lake.curated.root, shore, [JAN])
    publish_curated(
        lake.processed.read([FEB]), lake.curated.root, shore, [FEB], CURATION_BY_CITY
    )

    erase_accounts(spark, lake.root, ["x"], shore)
    curated_df = CURATION_BY_CITY.layer(spark, lake.curated.root).read()
    assert values(curated_df, "href", "pool", "dist_from_beach") == [
        ("feb", 1, None),
        ("jan", None, 0.0),
        ("loud", 0, None),
    ]
    assert get_partition_dirs(lake, JAN) == {"neighborhood=N"}
    assert "city=C" in get_partition_dirs(lake, FEB)


def test_stream_applies_stored_settings_to_late_files_and_new_snapshots(
    spark, tmp_path, coast_option
):
    lake = Lake(spark, str(tmp_path / "lake"))
    write_raw_file(lake, FEB, "a.json", flat("first"))
    process(spark, lake.raw.root, lake.processed.root)
    curate(
        spark,
        lake.processed.root,
        lake.curated.root,
        coast(spark, (0, 0)),
        None,
        CURATION_BY_CITY,
    )
    original_files = data_files(lake, FEB)

    for day in (JAN, FEB, MAR):
        write_raw_file(lake, day, "b.json", flat("late"))
    cli.main(["follow", lake.root, *coast_option], spark)
    assert (
        values(CURATION_BY_CITY.layer(spark, lake.curated.root).read(), "pool")
        == [1] * 4
    )
    assert [get_partition_dirs(lake, day) for day in (JAN, FEB, MAR)] == [
        {"city=C"}
    ] * 3
    assert data_files(lake, FEB) > original_files


def test_curate_reuses_settings_only_when_requested(spark, tmp_path, coast_option):
    lake = Lake(spark, str(tmp_path / "lake"))
    write_raw_file(lake, JAN, "a.json", flat("a"))
    process(spark, lake.raw.root, lake.processed.root)
    for options, expected_dir in (
        (["--keep-settings"], "neighborhood=N"),
        (["--partition-by", "city"], "city=C"),
        (["--keep-settings"], "city=C"),
        ([], "neighborhood=N"),
    ):
        cli.main(
            ["curate", lake.processed.root, lake.curated.root, *coast_option, *options],
            spark,
        )
        assert get_partition_dirs(lake, JAN) == {expected_dir}


def test_schema_inference_stays_enabled_until_explicitly_disabled(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    write_raw_file(
        lake,
        JAN,
        "a.json",
        make_ad_record("a"),
        {"Link": {"href": "b"}, "Listing": make_ad_record("b")["listing"]},
    )
    for options, hrefs in (
        (["--infer"], ["a", "b"]),
        ([], ["a", "b"]),
        (["--no-infer"], ["a"]),
    ):
        cli.main(["process", lake.raw.root, lake.processed.root, *options], spark)
        assert values(lake.processed.read(), "href") == hrefs
