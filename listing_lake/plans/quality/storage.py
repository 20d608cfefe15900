"""Storage audits across multiple lakes, based on object store keys, sizes and modification times."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.text import unescape_folder_name
from listing_lake.operators.grouping import fill_series_gaps
from listing_lake.operators.snapshots import date_array
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import SUCCESS_MARKER, FileSystemClient, literal
from listing_lake.sources.scratch import materialize
from listing_lake.sources.tables import empty_table

MIB = 1024 * 1024
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARQUET_LAYERS = ("processed", "curated")


def monthly_schedule(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through that of ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def check_snapshot_readiness(
    objects: DataFrame, schedule: Sequence[date], roots: Iterable[str] = ()
) -> DataFrame:
    """Check whether the processed snapshot has a Parquet file, for each root and scheduled date.

    Roots listed in ``roots`` are reported even if they contain no objects.
    """
    is_data_file = "layer = 'processed' AND endswith(name, '.parquet')"
    return _aggregate_by_scheduled_snapshot(
        _add_root_placeholders(objects, roots),
        schedule,
        f"count_if({is_data_file}) AS n_files",
        f"sum(IF({is_data_file}, size_bytes, NULL)) AS total_bytes",
        f"max(IF({is_data_file}, modified_at, NULL)) AS last_modified",
    ).selectExpr(
        "root",
        SNAPSHOT_COLUMN,
        "coalesce(n_files, 0) AS n_files",
        "coalesce(total_bytes, 0) AS total_bytes",
        "last_modified",
        "coalesce(n_files, 0) > 0 AS ready",
    )


def find_resume_points(
    objects: DataFrame, schedule: Sequence[date], roots: Iterable[str] = ()
) -> DataFrame:
    """Find the first missing, incomplete or stale stage for each root and scheduled date."""

    def build_completion_time_sql(layer: str) -> str:
        is_success_marker = f"layer = '{layer}' AND name = '{SUCCESS_MARKER}'"
        return f"max(IF({is_success_marker}, modified_at, NULL)) AS {layer}_at"

    resume_stage_sql = """
        CASE WHEN raw_at IS NULL THEN 'extract'
             WHEN processed_at IS NULL OR processed_at < raw_at THEN 'transform'
             WHEN curated_at IS NULL OR curated_at < processed_at THEN 'curate'
             ELSE 'done' END
    """
    return _aggregate_by_scheduled_snapshot(
        _add_root_placeholders(objects, roots),
        schedule,
        "max(IF(layer = 'raw' AND endswith(name, '.json'), modified_at, NULL)) AS raw_at",
        build_completion_time_sql("processed"),
        build_completion_time_sql("curated"),
    ).withColumn("resume_from", F.expr(resume_stage_sql))


def audit_curated_files(
    objects: DataFrame,
    small_file_bytes: int = 16 * MIB,
    target_file_bytes: int = 128 * MIB,
) -> DataFrame:
    """Report file statistics per neighborhood partition and flag those that need compaction."""
    partition_value = F.expr("substr(parts[3], length('neighborhood=') + 1)")
    neighborhood = F.when(
        ~partition_value.isin("", _NULL_PARTITION),
        unescape_folder_name(partition_value),
    )
    target_files_sql = f"greatest(1, (sum(size_bytes) + {target_file_bytes - 1}) div {target_file_bytes})"
    return (
        _split_object_keys(objects)
        .filter("""size(parts) = 5 AND get(parts, 1) = 'curated'
            AND startswith(get(parts, 3), 'neighborhood=')
            AND endswith(get(parts, 4), '.parquet')""")
        .withColumns(
            {SNAPSHOT_COLUMN: _parse_partition_date(), "neighborhood": neighborhood}
        )
        .filter(f"{SNAPSHOT_COLUMN} IS NOT NULL")
        .groupBy("root", SNAPSHOT_COLUMN, "neighborhood")
        .agg(
            F.expr("count(1) AS n_files"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr(f"count_if(size_bytes < {small_file_bytes}) AS n_small"),
            F.expr(f"{target_files_sql} AS target_files"),
        )
        .selectExpr("*", "n_files > target_files AS compact")
    )


def build_snapshot_inventory(
    objects: DataFrame, roots: Mapping[str, str], schedule: Sequence[date] = ()
) -> DataFrame:
    """Count files and rows per processed and curated snapshot. ``roots`` maps root names to URIs.

    Each root gets one row per layer for every date that is scheduled or has files in either layer,
    with zeros for missing partitions. Data files are ``.parquet`` files outside temporary directories.
    ``n_folders`` counts the directories containing them, and row counts come from Parquet footers.
    A snapshot is ``ready`` if it has a data file, and ``finished`` if it has a success marker.
    """
    relative_path = F.expr("array_join(slice(parts, 4, size(parts)), '/')")
    is_data_file = relative_path.endswith(".parquet") & ~relative_path.rlike(
        r"(\A|/)(\.|_[^/=]*(/|\z))"
    )
    in_parquet_layer = (F.size("parts") > 3) & F.get("parts", 1).isin(*_PARQUET_LAYERS)
    snapshot_keys = ["root", "layer", SNAPSHOT_COLUMN]
    parent_dir = F.when(is_data_file, F.expr("slice(parts, 1, size(parts) - 1)"))
    file_stats = materialize(
        _split_object_keys(_add_root_placeholders(objects, roots))
        .filter(F.col("root").isin(*roots))
        .withColumns(
            {
                "layer": F.get("parts", 1),
                SNAPSHOT_COLUMN: F.when(in_parquet_layer, _parse_partition_date()),
            }
        )
        .groupBy(snapshot_keys)
        .agg(
            F.count_if(is_data_file).alias("n_files"),
            F.sum(F.when(is_data_file, F.col("size_bytes"))).alias("total_bytes"),
            F.count_distinct(parent_dir).alias("n_folders"),
            F.bool_or(relative_path == SUCCESS_MARKER).alias("finished"),
        )
    )
    nonempty_layers = file_stats.filter(
        f"{SNAPSHOT_COLUMN} IS NOT NULL AND n_files > 0"
    ).select("root", "layer")
    row_counts = _count_snapshot_rows(
        objects.sparkSession, roots, nonempty_layers.distinct().collect()
    )
    dates = F.array_union(F.collect_set(SNAPSHOT_COLUMN), date_array(schedule)).alias(
        "dates"
    )
    return (
        file_stats.groupBy("root")
        .agg(dates)
        .withColumn("layer", F.explode(F.lit(list(_PARQUET_LAYERS))))
        .withColumn(SNAPSHOT_COLUMN, F.explode("dates"))
        .join(file_stats, snapshot_keys, "left")
        .join(row_counts, snapshot_keys, "left")
        .fillna(0)
        .fillna(False)
        .withColumn("ready", F.col("n_files") > 0)
        .select(
            *snapshot_keys,
            "n_files",
            "total_bytes",
            "n_folders",
            "n_rows",
            "ready",
            "finished",
        )
    )


def _count_snapshot_rows(
    spark: SparkSession, roots: Mapping[str, str], layers: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count rows per snapshot for each (root name, layer) pair without reading any data columns."""
    if not layers:
        return empty_table(
            spark, f"root string, layer string, {SNAPSHOT_COLUMN} date, n_rows bigint"
        )
    uris = {
        name: FileSystemClient(spark, roots[name]).qualified(roots[name])
        for name, _ in layers
    }
    reader = spark.read.schema("_none int")
    files = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    ).parquet(
        *(
            f"{literal(uris[name])}/{layer}/{SNAPSHOT_COLUMN}=*"
            for name, layer in layers
        )
    )
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    pattern = rf"(?s)\A(.*)/({'|'.join(_PARQUET_LAYERS)})/{SNAPSHOT_COLUMN}=(\d{{4}}-\d\d-\d\d)/"
    uri, layer, partition_date = (
        F.regexp_extract(path, pattern, group) for group in (1, 2, 3)
    )
    path_columns = {"uri": F.regexp_replace(uri, ":///", ":/"), "layer": layer}
    return (
        files.groupBy("_metadata.file_path")
        .count()
        .withColumns({**path_columns, SNAPSHOT_COLUMN: partition_date.try_cast("date")})
        .join(
            spark.createDataFrame(list(uris.items()), "root string, uri string"), "uri"
        )
        .groupBy("root", "layer", SNAPSHOT_COLUMN)
        .agg(F.sum("count").alias("n_rows"))
    )


def _add_root_placeholders(objects: DataFrame, roots: Iterable[str]) -> DataFrame:
    """Add a placeholder key outside any layer for each root, so empty roots are still reported."""
    if not (keys := [f"{root}/" for root in roots]):
        return objects
    placeholders = objects.sparkSession.range(1).select(
        F.explode(F.lit(keys)).alias("object_key")
    )
    return objects.unionByName(placeholders, allowMissingColumns=True)


def _split_object_keys(objects: DataFrame) -> DataFrame:
    return (
        objects.filter(F.col("object_key").contains("/"))
        .withColumn("parts", F.split("object_key", "/"))
        .withColumn("root", F.get("parts", 0))
    )


def _parse_partition_date() -> Column:
    """Parse the date in an object key's third segment; null unless it is a valid YYYY-MM-DD date."""
    pattern = rf"\A{SNAPSHOT_COLUMN}=((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\z"
    return F.regexp_extract(F.get("parts", 2), pattern, 1).try_cast("date")


def _aggregate_by_scheduled_snapshot(
    objects: DataFrame, schedule: Sequence[date], *aggregates: str
) -> DataFrame:
    """Aggregate the keys ``root/layer/extracted_date=.../name``, with a row for every date."""
    scheduled_dates = date_array(schedule)
    partition_date = _parse_partition_date()
    in_scheduled_snapshot = (F.size("parts") == 4) & F.array_contains(
        scheduled_dates, partition_date
    )
    aggregated = (
        _split_object_keys(objects)
        .withColumns(
            {
                SNAPSHOT_COLUMN: F.when(in_scheduled_snapshot, partition_date),
                "layer": F.get("parts", 1),
                "name": F.get("parts", 3),
            }
        )
        .groupBy("root", SNAPSHOT_COLUMN)
        .agg(*map(F.expr, aggregates))
    )
    return fill_series_gaps(aggregated, ["root"], SNAPSHOT_COLUMN, scheduled_dates)
