"""Tests that incremental updates of the nested table match a full refresh with less work."""

import os

import pytest

from listing_lake.catalog import QUERIES
from listing_lake.plans.layers.nested import store_nested
from listing_lake.plans.layers.quarantine import Quarantine
from listing_lake.sources.lake import Lake
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    write_raw_file,
    run_sql_with_views,
    values,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path))
    write_raw_file(lake, JAN, "a.json", {"id": 1, "rooms": [{"size": 9}]})
    write_raw_file(lake, FEB, "a.json", {"id": 2, "rooms": [None]})
    assert update(lake).actions == {JAN: "new", FEB: "new"}
    return lake


def update(lake: Lake):
    return store_nested(
        lake.spark, lake.raw.root, f"{lake.root}/nested", incremental=True
    )


def assert_matches_full_refresh(lake: Lake, updated) -> None:
    full_refresh = store_nested(lake.spark, lake.raw.root, f"{lake.root}/fresh")
    assert_same_rows(updated.records, full_refresh.records)
    assert_same_rows(updated.faults, full_refresh.faults)


def test_adds_new_fields_without_rereading_ingested_files(lake):
    # Overwrite an ingested file, preserving its size and mtime, to detect whether it is reread.
    ingested_path = f"{lake.raw.folder(FEB)}/a.json"
    original_stat = os.stat(ingested_path)
    write_raw_file(lake, FEB, "a.json", '{"read": 1}'.ljust(original_stat.st_size - 1))
    os.utime(ingested_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_raw_file(
        lake, FEB, "b.json", {"ID": 3, "rooms": [{"sunny": True}]}, "cut for the test"
    )
    write_raw_file(lake, MAR, "a.json", {"id": 4, "tour": "yes"})

    updated = update(lake)
    assert updated.actions == {JAN: "untouched", FEB: "extended", MAR: "new"}
    assert values(updated.records.drop("file_name")) == [
        (1, [{"size": 9, "sunny": None}], None, JAN),
        (2, [None], None, FEB),
        (3, [{"size": None, "sunny": True}], None, FEB),
        (4, None, "yes", MAR),
    ]
    assert values(updated.faults, "line") == ["cut for the test"]
    assert set(update(lake).actions.values()) == {"untouched"}


def test_type_widening_rebuilds_only_snapshots_containing_the_field(lake):
    write_raw_file(lake, MAR, "a.json", {"id": 3, "fee": 300})
    update(lake)
    write_raw_file(lake, APR, "a.json", {"id": 4, "fee": "on request"})
    updated = update(lake)
    assert updated.actions == {
        JAN: "untouched",
        FEB: "untouched",
        MAR: "rebuilt",
        APR: "new",
    }
    assert_matches_full_refresh(lake, updated)


def test_replaced_file_is_ingested_once_after_failure_between_passes(lake, monkeypatch):
    def failing_write(*_):
        raise OSError("stopped for the test")

    write_raw_file(lake, JAN, "a.json", {"id": 1.5})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Quarantine, "write_rest", failing_write)
        update(lake)
    updated = update(lake)
    assert updated.actions == {JAN: "rebuilt", FEB: "rebuilt"}
    assert_matches_full_refresh(lake, updated)


def test_nested_table_update_query_accounts_for_every_line(spark, data_dir):
    expected_sql = """
        SELECT extracted_date, count(*) FILTER (json_type(document) = 'OBJECT') AS n_records,
            count(*) - n_records AS n_faults
        FROM lines GROUP BY extracted_date"""
    report_df = QUERIES["nested_table_update"](spark, data_dir)
    assert_same_rows(
        report_df.drop("action"), run_sql_with_views(data_dir, expected_sql)
    )
