"""Test extract, process and curate on files. Malformed lines and response bodies are synthetic."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from listing_lake import schemas
from listing_lake.catalog import QUERIES
from listing_lake.cli import main
from listing_lake.operators.criteria import NO_SUBTYPE, SearchCriteria, filter_listings
from listing_lake.operators.reshape import select_fields
from listing_lake.plans.layers import monthly
from listing_lake.plans.layers.curate import (
    Curation,
    curate,
    with_beach_distances,
    with_features,
)
from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.process import process
from listing_lake.plans.places.landmarks import find_landmark_faults
from listing_lake.plans.quality.records import validate
from listing_lake.sources.lake import Lake, SnapshotNotReady
from listing_lake.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    coast,
    listings,
    create_df,
    values,
)


def record(href, neighborhood="Orla", **fields):
    address = {"neighborhood": neighborhood, "point": {"lat": 0, "lon": 1}}
    listing = {"address": address, "usableAreas": ["50"], **fields}
    return {"link": {"href": href}, "listing": listing}


def responses(spark, *pages):
    """Build a DataFrame with one valid response per (date, records) pair."""
    rows = [
        {
            "response_id": index,
            "search_id": index,
            "page_offset": 0,
            "extracted_date": day,
            "status": 200,
            "body": json.dumps({"search": {"result": {"listings": records}}}),
        }
        for index, (day, records) in enumerate(pages)
    ]
    return create_df(spark, schemas.RESPONSES_SCHEMA, rows)


def write_raw(root: Path, day, name: str, *lines: str) -> None:
    folder = root / f"extracted_date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines), encoding="utf-8")


def test_extract_writes_records_from_latest_valid_response_per_page(
    spark, data_dir, tmp_path
):
    pages, unusable_ids = {}, set()
    response_log = pq.read_table(f"{data_dir}/search_pages.parquet").sort_by(
        "response_id"
    )
    for response in response_log.to_pylist():
        try:
            results = json.loads(response["body"])["search"]["result"]["listings"]
        except (ValueError, LookupError, TypeError):
            results = None
        if response["status"] == 200 and isinstance(results, list):
            page_key = response["search_id"], response["page_offset"]
            pages[page_key] = response["extracted_date"], results
        else:
            unusable_ids.add(response["response_id"])
    expected = {
        (*page_key, position): (day, (result.get("listing") or {}).get("id"), result)
        for page_key, (day, results) in pages.items()
        for position, result in enumerate(results)
        if isinstance(result, dict)
    }

    for _ in range(2):
        extracted = extract(
            read_table(spark, data_dir, "search_pages"), tmp_path.as_uri()
        )
    rows = extracted.records.collect()
    assert {row[:3]: (*row[3:5], json.loads(row.record)) for row in rows} == expected
    assert not any("\\u" in row.record for row in rows)
    written_lines = [
        (file.parent.name, line)
        for file in tmp_path.glob("raw/*/*.json")
        for line in file.read_text("utf-8").split("\n")[:-1]
    ]
    returned_lines = [
        (f"extracted_date={row.extracted_date}", row.record) for row in rows
    ]
    assert sorted(written_lines) == sorted(returned_lines)
    assert values(extracted.unusable, "response_id") == sorted(unusable_ids)


def test_extract_keeps_only_json_objects_and_does_not_escape_unicode(spark, tmp_path):
    valid_record = {
        "listing": {"id": 7},
        "text": "é 🌊 \U00020000 \\uD83C\n",
        "n": [10**25, 1.5, None],
    }
    clean_page = [valid_record]
    mixed_page = ['{"looks": "like an object"}', 7, None, [valid_record], valid_record]
    extracted_df = extract(
        responses(spark, (JAN, clean_page), (JAN, mixed_page)), str(tmp_path)
    ).records
    assert values(extracted_df, "search_id", "position", "listing_id") == [
        (0, 0, "7"),
        (1, 4, "7"),
    ]
    for line in values(extracted_df, "record"):
        assert json.loads(line) == valid_record and "é 🌊 \U00020000" in line


def test_process_keeps_usable_records_and_rejects_invalid_lines(spark, tmp_path):
    pricing = [
        {"businessType": "RENTAL", "price": 2000},
        {"price": "9", "monthlyCondoFee": "5"},
    ]
    usable_records = [
        record(
            "repeated", usableAreas=["50", None, 50], suites=[], pricingInfos=pricing
        ),
        record("quoted", bedrooms=["2", 9], suites=[1], address={"zipcode": "0123"}),
        record(
            "mistyped",
            bedrooms=["two"],
            suites=[2.5],
            address={"zipCode": 7, "point": "?"},
        ),
    ]
    invalid_lines = [
        '{"link": {"hr',
        " ",
        "[1]",
        "{}",
        json.dumps(record("none", usableAreas=[])),
    ]
    write_raw(
        tmp_path / "raw",
        JAN,
        "a.json",
        *(json.dumps(ad) + "," for ad in usable_records),
        *invalid_lines,
    )
    write_raw(tmp_path / "raw", JAN, "notes.txt", json.dumps(record("not a raw file")))

    lake = Lake(spark, str(tmp_path))
    rejected_df = process(spark, lake.raw.root, lake.processed.root)
    columns = (
        "href",
        "area",
        "price",
        "monthlyCondoFee",
        "bedrooms",
        "suites",
        "zipcode",
        "lon",
    )
    assert values(lake.processed.read(), *columns) == [
        ("mistyped", "50", None, None, None, None, "7", None),
        ("quoted", "50", None, None, 2, 1, "0123", None),
        ("repeated", None, "2000", None, None, None, None, 1.0),
        *[("repeated", "50", "2000", None, None, None, None, 1.0)] * 2,
    ]
    reasons = ["malformed", "blank", "not_object", "no_listing", "no_area"]
    assert_same_rows(
        rejected_df,
        [("a.json", *rejection, JAN) for rejection in zip(invalid_lines, reasons)],
    )


def test_stages_raise_on_missing_snapshot(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.processed.replace(listings(spark, {"href": "a"}), [JAN])
    with pytest.raises(SnapshotNotReady, match="2023-01-01"):
        process(spark, lake.raw.root, lake.processed.root, [JAN])
    with pytest.raises(SnapshotNotReady, match="2023-02-01"):
        curate(
            spark,
            lake.processed.root,
            lake.curated.root,
            coast(spark, (0, 0)),
            [JAN, FEB],
        )
    assert values(lake.processed.read(), "href") == ["a"]
    assert lake.curated.dates() == []


def test_process_rejects_raw_snapshot_after_failed_write(spark, tmp_path):
    raw = Lake(spark, str(tmp_path)).raw
    lines = spark.range(0, 2, 1, 2).selectExpr(
        "IF(id = 0, '{}', string(raise_error('stop'))) AS line",
        f"DATE '{JAN}' AS extracted_date",
    )
    with pytest.raises(PySparkException):
        raw.replace(lines, [JAN])
    with pytest.raises(SnapshotNotReady, match="2023-01-01"):
        process(spark, raw.root, str(tmp_path / "processed"), [JAN])


def test_beach_distance_uses_nearest_point_and_defaults_to_zero(spark):
    coords = {
        "on": (0.0, 1.0),
        "off": (0.0, 2.0),
        "null": (None, 1.0),
        "nan": (0.0, math.nan),
    }
    df = listings(
        spark, *({"href": k, "lat": y, "lon": x} for k, (y, x) in coords.items())
    )
    shore = coast(spark, (0, 0), (0, 1))
    one_degree_m, two_degrees_m = np.float32([111125.11, 222250.23])
    assert values(with_features(df, shore), "dist_from_beach") == [
        0,
        0,
        0,
        one_degree_m,
    ]
    unknown_as_null_df = with_features(df, shore, Curation(unknown_distance=None))
    assert values(unknown_as_null_df, "dist_from_beach") == [
        None,
        None,
        0,
        one_degree_m,
    ]
    assert values(
        with_beach_distances(df, shore), "href", "point_id", "first_point_m"
    ) == [
        ("nan", None, 0),
        ("null", None, 0),
        ("off", 1, two_degrees_m),
        ("on", 1, one_degree_m),
    ]


def test_empty_coastline_raises(spark):
    with pytest.raises(ValueError, match="no landmark points"):
        coast(spark)


def test_interrupted_run_resumes_and_rerun_overwrites_only_requested_dates(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path.as_uri())
    shore = coast(spark, (0, 0))
    jan_records = [record("a"), record("b", "Vila")]
    initial_df = responses(spark, (JAN, jan_records), (FEB, [record("c")]), (MAR, []))

    def failing_curate(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "curate", failing_curate)
        monthly.run_snapshots(initial_df, lake.root, shore)
    processed_at = lake.processed.completed_at(JAN)
    monthly.run_snapshots(initial_df, lake.root, shore, resume=True)
    assert lake.processed.completed_at(JAN) == processed_at
    assert values(lake.curated.read(), "href") == ["a", "b", "c"]

    rerun_df = responses(spark, (JAN, [record("d")]), (FEB, [record("other date")]))
    monthly.run_snapshots(rerun_df, lake.root, shore, [JAN])
    assert values(lake.curated.read(), "href", "neighborhood") == [
        ("c", "Orla"),
        ("d", "Orla"),
    ]

    write_raw(tmp_path / "raw", FEB, "late.json", json.dumps(record("late")))
    monthly.run_snapshots(rerun_df, lake.root, shore, resume=True)
    assert values(lake.curated.read(), "href") == ["c", "d", "late"]


def test_cli_runs_stages_individually_or_end_to_end(spark, tmp_path):
    log_path = str(tmp_path / "log")
    coast_args = ["--coast", str(tmp_path / "coast")]
    responses(spark, (JAN, [record("a")]), (FEB, [record("b")])).write.parquet(log_path)
    create_df(
        spark, "point_id bigint, lat double, lon double", [(1, 0.0, 0.0)]
    ).write.parquet(coast_args[1])
    stepwise_lake = Lake(spark, str(tmp_path / "one"))
    pipeline_lake = Lake(spark, str(tmp_path / "two"))
    main(["extract", log_path, stepwise_lake.root], spark)
    main(
        [
            "process",
            stepwise_lake.raw.root,
            stepwise_lake.processed.root,
            "--dates",
            "2023-02-01",
        ],
        spark,
    )
    main(
        [
            "curate",
            stepwise_lake.processed.root,
            stepwise_lake.curated.root,
            *coast_args,
        ],
        spark,
    )
    main(
        [
            "run",
            pipeline_lake.root,
            "--responses",
            log_path,
            *coast_args,
            "--dates",
            "2023-02-01",
        ],
        spark,
    )
    assert values(stepwise_lake.curated.read(), "href") == ["b"]
    assert_same_rows(pipeline_lake.curated.read(), stepwise_lake.curated.read())
    main(["follow", stepwise_lake.root, *coast_args], spark)
    assert values(stepwise_lake.curated.read(), "href") == ["a", "b"]


def test_cli_prints_summary_by_default(spark, awkward_dir, capsys):
    main([awkward_dir], spark)
    assert "n_ocean_view" in capsys.readouterr().out
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_filter_listings_applies_search_criteria(spark, awkward_dir):
    records = read_table(spark, awkward_dir, "raw_listings")
    criteria = SearchCriteria(city="Guarujá", unit_sub_types=[NO_SUBTYPE])
    expected = records.filter(
        "listing.address.city = 'Guarujá' AND size(listing.unitSubTypes) = 0"
    )
    assert values(filter_listings(records, criteria), "record_id") == values(
        expected, "record_id"
    )
    assert filter_listings(records, SearchCriteria()).count() == records.count()


def test_select_fields_preserves_nesting_values_and_nulls(spark, awkward_dir):
    records = read_table(spark, awkward_dir, "raw_listings")
    paths = ["record_id", "listing.id", "listing.address.city", "medias"]

    def project_row(row: dict) -> dict:
        listing = row["listing"]
        if listing:
            address = listing["address"] and {"city": listing["address"]["city"]}
            listing = {"id": listing["id"], "address": address}
        return {
            "record_id": row["record_id"],
            "listing": listing,
            "medias": row["medias"],
        }

    selected = select_fields(records, paths).toArrow().to_pylist()
    assert selected == [project_row(row) for row in records.toArrow().to_pylist()]
    projected_df = QUERIES["select_fields"](spark, awkward_dir)
    assert "sourceSystem" not in projected_df.schema["listing"].dataType.names
    retained_fields = ("record_id", "listing.title")
    assert values(projected_df, *retained_fields) == values(records, *retained_fields)


def test_select_fields_projects_inside_arrays_and_preserves_nulls(spark):
    schema = "n int, a array<struct<x: int, y: int, deep: array<array<struct<p: int, q: int>>>>>"
    element = {"x": 1, "y": 2, "deep": [[{"p": 3, "q": 4}, None], None, []]}
    df = create_df(spark, schema, enumerate([[element, None, {}], [], None]))
    assert values(select_fields(df, ["n", "A.deep.q", "a.x"])) == [
        (
            0,
            [
                {"deep": [[{"q": 4}, None], None, []], "x": 1},
                None,
                {"deep": None, "x": None},
            ],
        ),
        (1, []),
        (2, None),
    ]
    assert_same_rows(select_fields(df, ["n", "a.x", "a"]), df)
    for path in ("a.z", "a.x.y"):
        with pytest.raises(ValueError, match="no field"):
            select_fields(df, [path])


def test_every_record_is_either_valid_or_quarantined(spark, sample_dir, tmp_path):
    records = read_table(spark, sample_dir, "raw_listings")
    valid_ids, quarantined_ids = (
        values(df, "record_id") for df in validate(records, str(tmp_path))
    )
    assert valid_ids and quarantined_ids
    assert sorted(valid_ids + quarantined_ids) == values(records, "record_id")


def test_rejected_landmarks_are_reported_with_reason(spark):
    rows = [
        (1, "PARK", None, [1.0]),
        (2, "PARK", [1.0, 2.0], [1.0]),
        (3, "PARK", [], []),
        (4, None, [1.0, None, math.nan, 91.0], [1.0] * 4),
    ]
    schema = "list_id bigint, kind string, lats array<double>, lons array<double>"
    landmark_lists = create_df(spark, schema, rows)
    assert values(find_landmark_faults(landmark_lists)) == [
        (1, None, "missing_list"),
        (2, None, "unequal_lengths"),
        (3, None, "empty_list"),
        (4, 1, "missing_coordinate"),
        (4, 2, "not_a_number"),
        (4, 3, "out_of_range"),
    ]
