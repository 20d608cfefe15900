"""Changing a stored layer: other curation settings, extra fields, and fewer files."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listing_lake import cli, schemas
from listing_lake.plans.layers import compact as compaction
from listing_lake.plans.layers.compact import compact
from listing_lake.plans.layers.curate import Curation
from listing_lake.plans.layers.process import backfill, process
from listing_lake.plans.layers.queries import ENERGY_FIELDS
from listing_lake.schemas import ExtraField
from listing_lake.sources.files import FileSystemClient
from listing_lake.sources.lake import Lake, Layer, get_processed_layer
from tests.support import FEB, JAN, MAR, assert_same_rows, listings, create_df, values


def data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_the_command_line_moves_a_curated_layer_to_other_settings(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    shore = str(tmp_path / "coast")
    create_df(
        spark, "point_id bigint, lat double, lon double", [(1, 0.0, 0.0)]
    ).write.parquet(shore)
    rows = [
        {
            "city": "007",
            "neighborhood": "",
            "amenities": ["POOL"],
            "lat": 0.0,
            "lon": 0.0,
        },
        {"city": "", "neighborhood": "Orla", "description": "aceita pet"},
    ]
    lake.processed.replace(listings(spark, *rows), [JAN])
    command = ["curate", lake.processed.root, lake.curated.root, "--coast", shore]
    cli.main(command, spark)
    settings = (
        "--amenity pool=POOL --phrase pets=cão --phrase pets=pet --partition-by city"
    )
    cli.main([*command, *settings.split(), "--unknown-distance", "null"], spark)
    layer = Curation({"pool": ""}, {"pets": []}, "city").layer(spark, lake.curated.root)
    assert values(
        layer.read(), "city", "neighborhood", "pool", "pets", "dist_from_beach"
    ) == [
        (None, "Orla", 0, 1, None),
        ("007", "", 1, 0, 0.0),
    ]
    assert not list(Path(layer.folder(JAN)).glob("neighborhood=*"))


@pytest.mark.parametrize(
    "settings",
    [
        {"partition_by": "borough"},
        {"partition_by": "amenities"},
        {"partition_by": "extracted_date"},
        {"amenity_flags": {"City": "POOL"}},
        {"amenity_flags": {"oceanView": "SEA_VIEW"}},
        {"phrase_flags": {"dist_from_beach": ["x"]}},
    ],
)
def test_bad_curation_settings_are_refused(settings):
    with pytest.raises(ValueError):
        Curation(**settings)


def write_listings(lake: Lake, *rows: tuple) -> None:
    """Rows of a date, a name, and further keys of the listing."""
    lines = [
        (
            json.dumps(
                {"link": {"href": name}, "listing": {"usableAreas": [1], **more}}
            ),
            day,
        )
        for day, name, more in rows
    ]
    lake.raw.replace(
        create_df(lake.spark, schemas.RAW_SCHEMA, lines), [row[0] for row in rows]
    )


def test_a_backfill_rewrites_only_the_dates_with_extra_values(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    write_listings(
        lake,
        (JAN, "plain", {}),
        (FEB, "mistyped", {"energyRating": {"label": ["A"], "audited": "true"}}),
        (FEB, "no area", {"energyRating": {"label": "A"}, "usableAreas": []}),
        (MAR, "rated", {"energyRating": {"label": "B", "audited": False}}),
        (MAR, "bare", {"energyRating": {"label": 7, "audited": 1}, "address": "?"}),
        (MAR, "flat", {"energyRating": "C"}),
    )
    process(spark, lake.raw.root, lake.processed.root)
    untouched = data_files(lake.processed.folder(JAN)) | data_files(
        lake.processed.folder(FEB)
    )
    for _ in range(2):
        assert backfill(spark, lake.raw.root, lake.processed.root, ENERGY_FIELDS) == [
            MAR
        ]
    rows = get_processed_layer(spark, lake.processed.root, ENERGY_FIELDS).read()
    assert values(rows, "href", "energy_label", "energy_audited") == [
        ("bare", "7", None),
        ("flat", None, None),
        ("mistyped", None, None),
        ("plain", None, None),
        ("rated", "B", False),
    ]
    assert untouched <= data_files(lake.processed.root)


def test_the_command_line_takes_extra_fields_of_any_type(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    given = {"a": 3, "b": "4", "c": 2.5, "d": True}
    write_listings(
        lake, *((JAN, name, {"unitFloor": floor}) for name, floor in given.items())
    )
    extra = [
        "--extra",
        "floor=listing.unitFloor:bigint",
        "--extra",
        "up=listing.unitFloor:double",
    ]
    cli.main(["process", lake.raw.root, lake.processed.root, *extra], spark)
    assert values(spark.read.parquet(lake.processed.root), "href", "floor", "up") == [
        ("a", 3, 3.0),
        ("b", 4, 4.0),
        ("c", None, 2.5),
        ("d", None, None),
    ]


def test_following_the_raw_layer_keeps_extra_fields_and_curation_settings(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    shore = str(tmp_path / "coast")
    create_df(
        spark, "point_id bigint, lat double, lon double", [(1, 0.0, 0.0)]
    ).write.parquet(shore)
    write_listings(lake, (JAN, "a", {"unitFloor": 3, "address": {"city": "A"}}))
    settings = ["--extra", "floor=listing.unitFloor:bigint", "--partition-by", "city"]
    cli.main(["follow", lake.root, "--coast", shore, *settings], spark)
    assert values(spark.read.parquet(lake.processed.root), "floor") == [3]
    assert Path(lake.curated.folder(JAN), "city=A").is_dir()


@pytest.mark.parametrize(
    "field",
    [
        ("Area", "listing.x", "string"),
        ("x", "listing.title", "string"),
        ("x", "y", "date"),
    ],
)
def test_a_bad_extra_field_is_refused_before_anything_is_written(
    spark, tmp_path, field
):
    with pytest.raises(ValueError):
        process(
            spark,
            str(tmp_path / "raw"),
            str(tmp_path / "out"),
            [],
            None,
            [ExtraField(*field)],
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture
def fragmented(spark, tmp_path) -> Layer:
    """Three files in each folder of January, but one in "Single"; and two in February's."""
    layer = Layer(
        spark, str(tmp_path / "a layer"), schemas.PROCESSED_SCHEMA, ["neighborhood"]
    )
    names = ["007", "Beira/Cais", "a+b%20 é}", None]
    for number in range(3):
        rows = [
            {"neighborhood": name, "href": "same", "amenities": [None]}
            for name in names
        ] * 2
        rows += (
            [{"neighborhood": "Single"}] if number == 0 else [{"extracted_date": FEB}]
        )
        writer = listings(spark, *rows).coalesce(1).write.mode("append")
        writer.partitionBy("extracted_date", "neighborhood").parquet(layer.root)
    layer.mark_finished([JAN, FEB])
    return layer


def test_compaction_merges_the_chosen_folders_and_changes_no_row(spark, fragmented):
    rows = fragmented.read().toArrow()
    others = data_files(fragmented.folder(FEB))
    others |= data_files(Path(fragmented.folder(JAN), "neighborhood=Single"))
    report = compact(spark, fragmented.root, [JAN])
    figures = values(report, "files_before", "files_after", "rewritten")
    assert figures == [(1, 1, False), *[(3, 1, True)] * 4]
    assert_same_rows(fragmented.read_finished(), rows)
    assert others <= data_files(fragmented.root)
    assert set(
        values(compact(spark, fragmented.root, target_bytes=1), "rewritten")
    ) == {False}


def test_a_stopped_compaction_neither_loses_nor_doubles_rows(
    spark, fragmented, monkeypatch
):
    rows = fragmented.read().toArrow()

    def rename(files, source, target, rename=FileSystemClient.rename):
        if target == f"{fragmented.folder(JAN)}/neighborhood=007":
            raise InterruptedError
        rename(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "rename", rename)
        compact(spark, fragmented.root)
    assert_same_rows(fragmented.read(), rows)
    assert set(values(compact(spark, fragmented.root), "files_after")) == {1}
    assert_same_rows(fragmented.read(), rows)


def test_merged_files_that_lack_rows_never_replace_the_old(
    spark, fragmented, monkeypatch
):
    before = data_files(fragmented.root)
    monkeypatch.setattr(
        compaction, "spread_by", lambda rows, *_: rows.filter(F.isnull("href"))
    )
    with pytest.raises(RuntimeError, match="differ"):
        compact(spark, fragmented.root)
    assert data_files(fragmented.root) == before


def test_layers_work_on_a_file_system_that_only_hadoop_can_open(spark, tmp_path):
    mounts = spark.sparkContext._jsc.hadoopConfiguration()
    mounts.set("fs.viewfs.mounttable.store.link./lake", tmp_path.as_uri())
    lake = Lake(spark, "viewfs://store/lake/santos")
    write_listings(lake, (JAN, "replaced", {}))
    write_listings(lake, (JAN, "first", {}))
    late = json.dumps({"link": {"href": "late"}, "listing": {"usableAreas": [1]}})
    lake.raw.append(create_df(spark, schemas.RAW_SCHEMA, [(late, JAN)]))
    process(spark, lake.raw.root, lake.processed.root)
    assert values(
        compact(spark, lake.processed.root), "files_before", "files_after"
    ) == [(2, 1)]
    assert values(lake.processed.read_finished(), "href") == ["first", "late"]
