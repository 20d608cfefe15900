"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.catalog import QUERIES
from listing_lake.operators.flags import with_keyword_flags
from listing_lake.operators.grouping import join_null_safe, get_top_n_per_key
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.point_tree import PointTree
from listing_lake.operators.reshape import select_fields
from listing_lake.plans.layers.curate import with_features
from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.process import process
from listing_lake.sources.lake import Lake, Layer
from listing_lake.sources.stored_table import VersionedTable
from listing_lake.sources.tables import read_fields, read_table
from tests.support import assert_same_rows


def plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every layer write."""
    plans, original_save = [], Layer._save

    def record_plan_and_save(layer, df, *args):
        plans.append(plan(df))
        original_save(layer, df, *args)

    monkeypatch.setattr(Layer, "_save", record_plan_and_save)
    return plans


def test_each_stage_parses_once_without_shuffling_records(
    spark, sample_dir, tmp_path, written_plans
):
    lake = Lake(spark, str(tmp_path))
    extract(read_table(spark, sample_dir, "search_pages"), lake.root)
    process(spark, lake.raw.root, lake.processed.root)
    pages_plan, raw_plan, processed_plan, quarantine_plan = written_plans
    # The other parser calls are in the fallback branch for JSON that doesn't match the schema.
    schema_parse_call = "from_json(StructField(found,ArrayType(StructType("
    assert [query_plan.count(schema_parse_call) for query_plan in written_plans] == [
        1,
        0,
        1,
        0,
    ]
    assert "from_json(" not in raw_plan + quarantine_plan
    assert not re.search(r"\bExchange|Python", pages_plan + raw_plan + processed_plan)
    assert "Scan text" not in quarantine_plan


def test_schema_inference_runs_in_jvm(spark, sample_dir):
    assert not re.search(
        "Python|Arrow", plan(QUERIES["raw_schema_inference"](spark, sample_dir))
    )


def test_radius_count_joins_each_tree_level_once(spark):
    points_df = spark.range(4**4).selectExpr("id / 1e3 AS lat", "0D AS lon")
    probes_df = spark.range(9).selectExpr("id / 1e2 AS lat", "0D AS lon")
    query_plan = plan(
        PointTree(points_df, fan_out=4).count_within(
            probes_df, probes_df.columns, "500"
        )
    )
    assert len(re.findall(r"Left keys .*_box", query_plan)) == 4


def test_features_use_one_arrow_udf_and_no_shuffle(spark, sample_dir):
    coastline = Landmarks(read_table(spark, sample_dir, "beach_points"))
    query_plan = plan(
        with_features(read_table(spark, sample_dir, "flat_listings"), coastline)
    )
    assert "Exchange" not in query_plan and "BatchEvalPython" not in query_plan
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", query_plan)) == 1


def test_search_filter_pushes_down_predicates_and_prunes_columns(spark, sample_dir):
    query_plan = plan(QUERIES["search_filter"](spark, sample_dir))
    assert "EqualTo(listing.address.city,Santos)" in query_plan
    assert "description" not in re.search("ReadSchema: .*", query_plan)[0]


def test_read_fields_prunes_nested_fields_inside_arrays(spark, data_dir):
    paths = [
        "record_id",
        "listing.pricingInfos.price",
        "MEDIAS.url",
        "listing.address.point.lat",
    ]
    pruned_df = read_fields(spark, data_dir, "raw_listings", paths)
    read_schema = re.search("ReadSchema: .*", plan(pruned_df))[0]
    assert "pricingInfos:array<struct<price:string>>" in read_schema
    assert "medias:array<struct<url:string>>" in read_schema
    assert_same_rows(
        pruned_df, select_fields(read_table(spark, data_dir, "raw_listings"), paths)
    )


def test_filter_is_pushed_down_through_keyword_flags(spark, sample_dir):
    listings_df = read_table(spark, sample_dir, "flat_listings")
    flagged_df = with_keyword_flags(
        listings_df, {"marble": ["mármore"], "sea": ["mar"]}
    )
    query_plan = plan(flagged_df.filter("city = 'Santos'"))
    assert "EqualTo(city,Santos)" in query_plan
    assert query_plan.count("IsWhite_Space}(?:") == 1


@pytest.mark.parametrize(
    "name",
    ["nearest_landmark", "landmarks_nearby", "radius_search", "nearest_comparables"],
)
def test_spatial_joins_are_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan(QUERIES[name](spark, awkward_dir))
    )


def test_large_key_lookup_skips_data_without_shuffle(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, n bigint", ["key"], buckets=2
    )
    table.upsert(
        spark.range(400_000).selectExpr("id * 7919 % 400000 AS key", "id AS n")
    )
    result_df = table.read(keys_of=spark.range(250_000, 251_000).toDF("key"))
    assert len(result_df.collect()) == 1_000
    assert "hashpartitioning" not in plan(result_df)
    scan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan(get_top_n_per_key(df, ["key"], ["id"], 5, "n")),
    )


def test_skewed_partition_is_split_when_joining_aggregates(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in plan(joined_df)
    finally:
        for name in settings:
            spark.conf.unset(name)
