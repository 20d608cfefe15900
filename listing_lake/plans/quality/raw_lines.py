"""Raw layer checks: line quarantine, reconciliation, type mismatches and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.functions.columns import bind_once
from listing_lake.functions.documents import (
    line_payload,
    parse_json_object,
    typed_paths,
)
from listing_lake.functions.json_values import find_type_mismatches
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.lines import UNREADABLE_REASONS, validate_lines
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.schemas import EXPECTED_RECORD_SCHEMA, SNAPSHOT_COLUMN
from listing_lake.sources.lake import Layer

_FILE_KEYS = (SNAPSHOT_COLUMN, "file_name")


def find_faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that produce no processed row, each with its ``reason``.

    ``is_last`` flags the last line of a file, where a failure suggests the file was truncated.
    """
    faulty_lines = validate_lines(lines).filter("reason IS NOT NULL")
    last_line_ids = lines.groupBy(*_FILE_KEYS).agg(F.max("line_id").alias("last_id"))
    return join_null_safe(
        faulty_lines.select("line_id", *_FILE_KEYS, "line", "reason"),
        last_line_ids,
        _FILE_KEYS,
    ).selectExpr(
        "line_id", *_FILE_KEYS, "line", "reason", "line_id = last_id AS is_last"
    )


def quarantine_lines(lines: DataFrame, destination: str) -> DataFrame:
    """Write the output of ``find_faulty_lines`` partitioned by snapshot, and read it back."""
    faulty_lines = find_faulty_lines(lines)
    layer = Layer(lines.sparkSession, destination, faulty_lines.schema)
    dates = get_snapshot_dates(lines)
    layer.replace(faulty_lines.hint("rebalance", SNAPSHOT_COLUMN), dates)
    return layer.read(dates)


def reconcile_layers(lines: DataFrame) -> DataFrame:
    """Report rejected, dropped and kept lines, output rows and arrival delay per raw file."""
    landed_epoch_day = "floor(unix_seconds(max(landed_at)) / 86400)"
    return (
        validate_lines(lines)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.expr("count(1) AS n_lines"),
            F.count_if(F.col("reason").isin(*UNREADABLE_REASONS)).alias("n_rejected"),
            F.count_if(~F.col("reason").isin(*UNREADABLE_REASONS)).alias("n_dropped"),
            F.expr("count_if(reason IS NULL) AS n_kept"),
            F.expr("coalesce(sum(n_areas), 0) AS n_rows"),
            F.expr("max(landed_at) AS landed_at"),
            F.expr(
                f"int({landed_epoch_day} - unix_date({SNAPSHOT_COLUMN})) AS days_late"
            ),
        )
    )


def mistyped_values(
    lines: DataFrame, schema: StructType = EXPECTED_RECORD_SCHEMA
) -> DataFrame:
    """Count values that lenient parsing silently coerces or drops, per snapshot, path and JSON type.

    Type mismatches do not cause a record to be rejected, so these values never reach quarantine.
    ``n_converted`` counts coerced values, such as a quoted count or an unquoted price, and
    ``n_lost`` counts those set to null. ``line_id`` is the first line with a lost value, or else the
    first with any mismatch. Every array element is counted; for duplicate keys, only the last is.
    """
    mismatches = bind_once(
        parse_json_object(line_payload("line")),
        lambda record: find_type_mismatches(record, schema),
    )
    return (
        lines.select(SNAPSHOT_COLUMN, "line_id", F.inline(mismatches))
        .groupBy(SNAPSHOT_COLUMN, "path", "declared_type", "json_type")
        .agg(
            F.expr("count_if(NOT is_lost) AS n_converted"),
            F.expr("count_if(is_lost) AS n_lost"),
            F.expr(
                "coalesce(min(line_id) FILTER (WHERE is_lost), min(line_id)) AS line_id"
            ),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List every JSON path and type per snapshot, flagging new combinations and mixed-type paths."""
    paths = lines.select(
        SNAPSHOT_COLUMN, F.explode(typed_paths(line_payload("line"))).alias("found")
    )
    n_types = (
        f"count_if(json_type != 'null') OVER (PARTITION BY path, {SNAPSHOT_COLUMN})"
    )
    return (
        paths.groupBy(SNAPSHOT_COLUMN, "found")
        .count()
        .withColumn("parts", F.split("found", ":", 2))
        .selectExpr(
            SNAPSHOT_COLUMN,
            "parts[1] AS path",
            "parts[0] AS json_type",
            "count AS n_lines",
        )
        .repartition("path")
        .selectExpr(
            "*",
            f"{SNAPSHOT_COLUMN} = min({SNAPSHOT_COLUMN}) OVER (PARTITION BY path, json_type) AS is_new",
            f"{n_types} > 1 AS is_mixed",
        )
    )
