"""Stored tables and streams converge to the same rows regardless of arrival order or failures."""

import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listing_lake.catalog import QUERIES, get_query_sql
from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.history import stored
from listing_lake.sources.lake import Lake
from listing_lake.sources.stored_table import VersionedTable
from listing_lake.sources.tables import read_table, stream_table
from listing_lake.streaming import ads, layers, responses
from tests.support import FEB, JAN, assert_same_rows, coast, run_sql, values


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("current_listings_upsert", stored.CurrentListings),
        ("listing_price_history", stored.PriceHistory),
        ("advertiser_directory", stored.AdvertiserDirectory),
    ],
)
def test_merge_handles_late_duplicate_and_empty_batches(
    spark, awkward_dir, tmp_path, name, kind
):
    records = read_table(spark, awkward_dir, "raw_listings")
    is_late = "month(extracted_date) = 2 OR record_id % 3 = 0"
    for condition in (
        f"NOT ({is_late})",
        is_late,
        "false",
        "month(extracted_date) = 1",
    ):
        kind(spark, str(tmp_path)).merge(records.filter(condition))
    assert_same_rows(
        kind(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, get_query_sql(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "kind", [stored.CurrentListings, stored.PriceHistory, stored.AdvertiserDirectory]
)
def test_small_merge_reads_and_writes_only_affected_buckets(
    spark, sample_dir, tmp_path, kind
):
    records = read_table(spark, sample_dir, "raw_listings")
    table = kind(spark, str(tmp_path), buckets=16)
    table.merge(records)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    expected = table.read().toArrow()
    batch_df = records.filter("listing.id IS NOT NULL AND account.id IS NOT NULL")
    batch_df = batch_df.filter(f"record_id = {min(values(batch_df, 'record_id'))}")
    table.merge(batch_df)
    affected_buckets = {
        file.parent.name
        for file in set(tmp_path.rglob("*.parquet")) - set(original_files)
    }
    assert 1 <= len(affected_buckets) <= 2

    # Corrupt the other buckets so that reading any of them would fail.
    for file in original_files:
        if file.parent.name not in affected_buckets:
            file.write_bytes(b"garbled")
    table.merge(batch_df)
    for file, content in original_files.items():
        file.write_bytes(content)
    assert_same_rows(table.read(), expected)


def test_large_merge_reads_only_affected_partitions(spark, tmp_path):
    keys = ["day", "key"]
    schema = "day date, key bigint, n bigint"
    table = VersionedTable(
        spark, str(tmp_path), schema, keys, buckets=2, partition_by=["day"]
    )
    day_expr = "nullif(date_from_unix_date(int(id % 20)), date'1970-01-10') AS day"
    df = spark.range(210_000).selectExpr(day_expr, "id div 20 AS key", "1L AS n")
    table.upsert(df)
    affected_dirs = (
        "day=1970-01-01",
        "day=1970-01-20",
        "day=__HIVE_DEFAULT_PARTITION__",
    )
    other_files = {
        f: f.read_bytes()
        for f in tmp_path.rglob("*.parquet")
        if f.parts[-3] not in affected_dirs
    }
    assert len({file.parts[-3] for file in other_files}) == 17

    # Corrupt the other partitions so that reading any of them would fail.
    for file in other_files:
        file.write_bytes(b"garbled")
    batch_df = df.filter("key % 20 = 0 AND coalesce(dayofmonth(day) IN (1, 20), true)")
    table.merge(
        batch_df,
        lambda combined_df: combined_df.groupBy(*keys).count().toDF(*keys, "n"),
    )
    for file, content in other_files.items():
        file.write_bytes(content)
    assert values(table.read().groupBy("n").count()) == [(1, 208_425), (2, 1_575)]


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_curated_totals", "flat_listings"),
        ("stream_page_landing", "search_pages"),
        ("stream_fetch_health", "search_pages"),
        ("stream_crawl_sessions", "search_pages"),
        ("stream_price_changes", "raw_listings"),
        ("stream_search_alerts", "raw_listings"),
    ],
)
def test_streams_handle_restarts_and_late_data(
    spark, awkward_dir, tmp_path, monkeypatch, name, source
):
    root = str(tmp_path / "state")
    landing_dir = tmp_path / f"{source}.parquet"
    landing_dir.mkdir()
    searches = read_table(spark, awkward_dir, "searches")
    shore = Landmarks(read_table(spark, awkward_dir, "beach_points"))
    stream_job = {
        "stream_curated_totals": lambda df: layers.follow_curated_totals(
            df, root, shore
        ),
        "stream_page_landing": lambda df: responses.stream_first_seen_ads(df, root),
        "stream_fetch_health": lambda df: responses.follow_fetch_health(df, root),
        "stream_crawl_sessions": lambda df: responses.follow_crawl_sessions(df, root),
        "stream_price_changes": lambda df: ads.follow_price_changes(df, root),
        "stream_search_alerts": lambda df: ads.follow_search_alerts(df, searches, root),
    }[name]
    source_table = pq.read_table(f"{awkward_dir}/{source}.parquet")

    def write_part(part: int, days_old: int = 0) -> None:
        file = landing_dir / f"{part}.parquet"
        pq.write_table(source_table.take(list(range(part, len(source_table), 3))), file)
        os.utime(file, (time.time() - days_old * 86_400,) * 2)

    def run_stream():
        return stream_job(stream_table(spark, str(tmp_path), source, bytes_per_batch=1))

    def upsert_then_fail(*args, original_upsert=VersionedTable.upsert):
        original_upsert(*args)
        raise InterruptedError

    write_part(0)
    run_stream()
    write_part(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        run_stream()
    write_part(2, days_old=50)
    assert_same_rows(run_stream(), run_sql(awkward_dir, get_query_sql(QUERIES[name])))


def test_late_raw_file_rebuilds_only_its_date_partition(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    shore = coast(spark, (0, 0))

    def write_raw_record(day, href: str) -> None:
        file = Path(lake.raw.folder(day), f"{href}.json")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            json.dumps({"link": {"href": href}, "listing": {"usableAreas": [1]}})
        )

    def failing_curate(*_):
        raise InterruptedError

    write_raw_record(JAN, "early")
    write_raw_record(FEB, "next")
    layers.stream_raw_layer(spark, lake.root, shore)
    feb_completed_at = lake.curated.completed_at(FEB)
    write_raw_record(JAN, "late")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "curate", failing_curate)
        layers.stream_raw_layer(spark, lake.root, shore)
    for _ in range(2):
        layers.stream_raw_layer(spark, lake.root, shore)
    actual = values(lake.curated.read(), "extracted_date", "href")
    assert actual == [(JAN, "early"), (JAN, "late"), (FEB, "next")]
    assert lake.curated.completed_at(FEB) == feb_completed_at
