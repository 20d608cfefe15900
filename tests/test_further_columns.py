"""Tests for schema evolution: layers persist extra columns and curation propagates them."""

import json

import pytest
from pyspark.sql import functions as F

from listing_lake import cli, schemas
from listing_lake.operators.lines import parse_lines
from listing_lake.plans.layers.curate import Curation, curate
from listing_lake.plans.layers.process import backfill, process
from listing_lake.schemas import ExtraField
from listing_lake.sources.lake import Lake
from tests.support import (
    FEB,
    JAN,
    make_ad_record,
    coast,
    write_raw_file,
    listings,
    create_df,
    values,
)

FLOOR = ExtraField("floor", "listing.unitFloor", "bigint")


def test_default_run_in_new_session_preserves_and_populates_extra_columns(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    paths = lake.raw.root, lake.processed.root
    write_raw_file(lake, JAN, "a.json", make_ad_record("before"))
    process(spark, *paths)
    curate(spark, lake.processed.root, lake.curated.root, coast(spark, (0, 0)))
    write_raw_file(
        lake, FEB, "a.json", make_ad_record("first", unitFloor=3, stamps=["NEW"])
    )
    assert backfill(spark, *paths, [FLOOR]) == [FEB]
    cli.main(["backfill", *paths, "--extra", "point_id=listing.stamps"], spark)

    new_session = spark.newSession()
    write_raw_file(lake, FEB, "b.json", make_ad_record("late", unitFloor="4"))
    process(new_session, *paths, [FEB])
    curate(
        new_session,
        lake.processed.root,
        lake.curated.root,
        coast(new_session, (0, 0)),
        [FEB],
    )
    assert values(
        Lake(new_session, lake.root).curated.read(), "href", "floor", "point_id"
    ) == [
        ("before", None, None),
        ("first", 3, ["NEW"]),
        ("late", 4, None),
    ]
    written_columns = spark.read.parquet(lake.curated.folder(FEB)).columns
    assert {*written_columns, "extracted_date"} == {
        *schemas.CURATED_SCHEMA.names,
        "floor",
        "point_id",
    }


def test_nested_extra_fields_null_only_mistyped_values(spark):
    extra_fields = [
        ExtraField(
            "offers",
            "listing.pricingInfos",
            "array<struct<price: bigint, ok: boolean>>",
        ),
        ExtraField(
            "place", "listing.address", "struct<city: string, zones: array<string>>"
        ),
        ExtraField("zones", "listing.address.zones", "array<double>"),
    ]
    offers = [{"price": "7", "ok": True}, {"price": 7.5, "ok": "true"}, "x", None]
    records = [
        make_ad_record(
            "a", pricingInfos=offers, address={"city": 12, "zones": ["1", 2.5, {}]}
        ),
        make_ad_record("b", pricingInfos={"price": 7}, address='{"city": "A"}'),
        make_ad_record("c"),
    ]
    lines_df = create_df(
        spark, "line string", [(json.dumps(record),) for record in records]
    )
    assert values(parse_lines(lines_df, extra_fields), "link.href", "extras.*") == [
        (
            "a",
            [{"price": 7, "ok": True}, {"price": None, "ok": None}, None, None],
            {"city": "12", "zones": ["1", None, None]},
            [1.0, 2.5, None],
        ),
        ("b", None, None, None),
        ("c", None, None, None),
    ]


def test_curation_propagates_externally_written_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    coastline = coast(spark, (0, 0))
    listings(spark, {"href": "a"}).drop("extracted_date").write.parquet(
        lake.processed.folder(JAN)
    )
    scored_df = listings(spark, {"href": "b"}).select(
        "href", F.lit(0.5).alias("model.score")
    )
    scored_df.withColumn("pool", F.lit(JAN)).write.parquet(lake.processed.folder(FEB))
    lake.processed.mark_finished([JAN, FEB])
    with pytest.raises(ValueError, match="pool"):
        curate(
            spark,
            lake.processed.root,
            lake.curated.root,
            coastline,
            None,
            Curation({"pool": "P"}),
        )
    assert lake.curated.dates() == []
    curate(spark, lake.processed.root, lake.curated.root, coastline)
    actual = values(lake.curated.read(), "href", "`model.score`", "pool", "elevator")
    assert actual == [("a", None, None, 0), ("b", 0.5, JAN, 0)]


def test_process_rejects_conflicting_or_invalid_extra_fields(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    process(spark, lake.raw.root, lake.processed.root, extra_fields=[FLOOR])
    for invalid_spec in (
        ("floor", FLOOR.path, "string"),
        ("floor", "listing.floors", "bigint"),
        ("FLOOR", FLOOR.path, "bigint"),
        ("elevator", "listing.lift", "boolean"),
        ("other", "listing.other", "map<string, string>"),
        ("other", "listing.other", "array<"),
        ("other", "listing.never_seen"),
    ):
        with pytest.raises(ValueError):
            process(
                spark,
                lake.raw.root,
                lake.processed.root,
                extra_fields=[ExtraField(*invalid_spec)],
            )
    assert lake.processed.schema.names[-2:] == ["floor", "extracted_date"]
