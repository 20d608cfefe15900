"""Tests for erasing advertiser data from a lake. All accounts and phone numbers are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from listing_lake import cli, schemas
from listing_lake.plans.layers import erasure
from listing_lake.plans.layers.curate import curate
from listing_lake.plans.layers.erasure import erase_accounts, build_erasure_report
from listing_lake.plans.layers.monthly import run_snapshots
from listing_lake.plans.layers.process import process
from listing_lake.sources.lake import Lake, SnapshotNotReady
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

PHONE = "5550100"


def make_account_record(href: str, account_id) -> dict:
    """Build a record containing a phone number that propagates to every layer."""
    return make_ad_record(href, title=PHONE) | {"account": {"id": account_id}}


def make_response_body(*results: dict, **extra_fields) -> str:
    return json.dumps(
        {"search": {"result": {"listings": results}, "totalCount": 9}, **extra_fields}
    )


def responses(lake: Lake, *bodies: str | None) -> DataFrame:
    common = {"extracted_date": JAN, "page_offset": 0, "status": 200}
    rows = (
        {"search_id": i, "response_id": i, "body": body, **common}
        for i, body in enumerate(bodies)
    )
    return create_df(lake.spark, schemas.RESPONSES_SCHEMA, rows)


def run_layer_jobs(lake: Lake, quarantine_path: str | None = None) -> None:
    process(lake.spark, lake.raw.root, lake.processed.root, quarantine=quarantine_path)
    curate(
        lake.spark, lake.processed.root, lake.curated.root, coast(lake.spark, (0, 0))
    )


def run_erasure(lake: Lake, *account_ids: str) -> erasure.ErasureResult:
    return erase_accounts(lake.spark, lake.root, account_ids, coast(lake.spark, (0, 0)))


def stop(*_) -> None:
    raise InterruptedError


def get_file_mtimes(lake: Lake) -> dict[str, int]:
    return {
        str(f): f.stat().st_mtime_ns for f in Path(lake.root).rglob("*") if f.is_file()
    }


def find_unreported_pii_files(lake: Lake, result: erasure.ErasureResult) -> list[str]:
    """Return files that contain the phone number and are outside the directories reported for deletion."""

    def read_content(path: str) -> str:
        is_parquet = path.endswith(".parquet")
        return str(
            pq.ParquetFile(path).read().to_pylist()
            if is_parquet
            else Path(path).read_bytes()
        )

    files = (
        path for path in get_file_mtimes(lake) if path.endswith((".json", ".parquet"))
    )
    return [
        f
        for f in files
        if not f.startswith(tuple(result.to_destroy)) and PHONE in read_content(f)
    ]


def test_erasure_removes_only_matching_lines_and_skips_unaffected_snapshots(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    retained_lines = [
        *[json.dumps(make_ad_record("longer id") | {"account": {"id": "a-10"}}) + ", "]
        * 2,
        json.dumps(make_ad_record("mentions it", title="a-1")),
        '{"account":{"id":"a-1"},"account":{"id":"last key counts"}}',
        '{"account":{"id":"a-1',
        "<html>a-1</html>",
    ]
    erased_lines = [
        make_account_record("by account", "a-1"),
        make_account_record("by bare number", 7),
        make_ad_record("by advertiser", advertiserId="a-1", title=PHONE)
        | {"account": "mistyped"},
        json.dumps(make_account_record("escaped", "a-1")).replace("a-1", "\\u0061-1")
        + ",",
        f'{{"account":{{"id":"a-1","phone":"{PHONE}',
        '["a-1"]',
    ]
    write_raw_file(lake, JAN, "a.json", *retained_lines, *erased_lines)
    write_raw_file(lake, FEB, "a.json", make_ad_record("other month"))
    write_raw_file(lake, MAR, "a.json", make_account_record("all there is", "a-1"))
    run_layer_jobs(lake)
    mtimes_before = get_file_mtimes(lake)

    result = run_erasure(lake, "a-1", "7")
    assert values(lake.raw.read([JAN]), "line") == sorted(retained_lines)
    assert values(build_erasure_report(lake, result)) == [
        (JAN, 6, 4, 3, 3, 2),
        (FEB, 0, 1, 1, 1, 1),
        (MAR, 1, 0, 0, 0, 0),
    ]
    assert find_unreported_pii_files(lake, result) == []
    mtimes_after = get_file_mtimes(lake)
    assert all(
        mtimes_after[path] == mtime
        for path, mtime in mtimes_before.items()
        if str(FEB) in path
    )
    assert run_erasure(lake, "a-1", "7") == ({}, result.to_destroy)
    assert get_file_mtimes(lake) == mtimes_after


@pytest.mark.parametrize("stage", ["process", "curate"])
def test_rerun_completes_interrupted_erasure(spark, tmp_path, monkeypatch, stage):
    lake = Lake(spark, str(tmp_path))
    write_raw_file(
        lake,
        JAN,
        "a.json",
        make_account_record("goes", "a-1"),
        f'"a-1" {PHONE}',
        make_ad_record("stays"),
        "cut",
    )
    run_layer_jobs(lake, lake.quarantine.root)
    with monkeypatch.context() as patches, pytest.raises(InterruptedError):
        patches.setattr(erasure, stage, stop)
        run_erasure(lake, "a-1")
    assert find_unreported_pii_files(lake, run_erasure(lake, "a-1")) == []
    assert values(lake.curated.read_finished(), "href") == ["stays"]
    assert values(lake.quarantine.read(), "line") == ["cut"]


def test_reextraction_does_not_restore_erased_records(spark, tmp_path, capsys):
    erased_record = make_account_record("goes", "a-1")
    bodies = [
        make_response_body(erased_record, make_ad_record("second", title="🌊")),
        make_response_body(make_ad_record("beside an offer"), nearby=[erased_record]),
        make_response_body(erased_record)[:-9],
        make_response_body(make_ad_record("untouched"), page={"size": 20}),
        None,
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    coast_path = str(tmp_path / "coast")
    lake.responses.replace(responses(lake, *bodies), [JAN])
    run_snapshots(lake.responses.read(), lake.root, coast(spark, (0, 0)))
    spark.sql("SELECT 0L AS point_id, 0D AS lat, 0D AS lon").write.parquet(coast_path)

    cli.main(["erase", lake.root, "a-1", "--coast", coast_path], spark)
    reported_dirs = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(lake.root)
    ]
    assert (
        find_unreported_pii_files(lake, erasure.ErasureResult({}, reported_dirs)) == []
    )
    assert values(lake.responses.read().filter("search_id = 3"), "body") == [bodies[3]]
    run_snapshots(lake.responses.read(), lake.root, coast(spark, (0, 0)))
    assert values(lake.curated.read(), "href", "title") == [
        ("beside an offer", None),
        ("second", "🌊"),
        ("untouched", None),
    ]
    first_page = lake.pages.read().filter("search_id = 0").first()
    assert (first_page.total_count, first_page.listings[0]) == (9, None)


def test_erasure_does_not_mark_pending_snapshots_complete(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    write_raw_file(lake, JAN, "a.json", make_account_record("goes", "a-1"))
    lake.responses.append(
        responses(
            lake,
            make_response_body(
                make_account_record("goes", "a-1"), make_ad_record("not extracted yet")
            ),
        )
    )
    with pytest.raises(SnapshotNotReady):
        run_erasure(lake, "a-1")
    lake.responses.mark_finished([JAN])
    run_layer_jobs(lake)
    with monkeypatch.context() as patches, pytest.raises(InterruptedError):
        patches.setattr(erasure, "process", stop)
        run_erasure(lake, "a-1")
    run_erasure(lake, "a-1")
    assert lake.curated.read_finished().count() == 0
    run_snapshots(lake.responses.read(), lake.root, coast(spark, (0, 0)), resume=True)
    assert values(lake.curated.read(), "href") == ["not extracted yet"]


@pytest.mark.parametrize("accounts", ["a-1", ["a-1", ""]])
def test_account_matcher_rejects_bare_string_and_empty_ids(accounts):
    with pytest.raises(ValueError, match="list of non-empty ids"):
        erasure.AccountMatcher(accounts)
