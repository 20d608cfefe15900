"""Write valid rows and quarantine invalid raw lines in a single pass."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources.files import join
from listing_lake.sources.lake import (
    REJECTED_DIR,
    SnapshotChange,
    Layer,
    get_quarantine_layer,
)

FAULT = "_fault"


def with_file_name(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "file_name", F.substring_index(F.input_file_name(), "/", -1)
    )


def encode_fault() -> Column:
    """Encode ``reason``, ``file_name`` and ``line`` as one string, or null if ``reason`` is null."""
    encoded = F.concat_ws("/", "reason", "file_name", "line")
    return F.when(F.isnotnull("reason"), encoded).alias(FAULT)


class Quarantine:
    """The layer of rejected lines at ``root``, by default ``destination/_quarantine``."""

    def __init__(self, spark: SparkSession, root: str | None, destination: str):
        self.layer = get_quarantine_layer(
            spark, root or join(destination, "_quarantine")
        )

    def read(self, dates: Iterable[date]) -> DataFrame:
        return self.layer.read(dates)

    def write_rest(self, layer: Layer, df: DataFrame, change: SnapshotChange) -> None:
        """Quarantine the rows that have a fault, and write the valid rows to ``layer``.

        Both share a single write and therefore one schema, so the encoded fault is stored in the
        layer's first column, which must be a string.
        """
        first_column = layer.schema.names[0]
        fault_columns = {
            first_column: F.coalesce(FAULT, first_column),
            REJECTED_DIR: F.isnotnull(FAULT),
        }

        def write_rejected(rejected: DataFrame) -> None:
            self._keep(
                rejected.select(SNAPSHOT_COLUMN, F.col(first_column).alias("fault")),
                change,
            )

        layer.write(df.withColumns(fault_columns), change, write_rejected)

    def _keep(self, faults: DataFrame, change: SnapshotChange) -> None:
        faults = faults.selectExpr(
            SNAPSHOT_COLUMN,
            "substring_index(fault, '/', 1) AS reason",
            "substring_index(substring_index(fault, '/', 2), '/', -1) AS file_name",
            "substr(fault, length(substring_index(fault, '/', 2)) + 2) AS line",
        )
        if change.adds:
            # A run interrupted before publishing its rows may have already quarantined these lines.
            self.layer.finish_deliveries()
            quarantined_files = (
                self.read(change.dates).select(SNAPSHOT_COLUMN, "file_name").distinct()
            )
            faults = faults.join(
                quarantined_files, [SNAPSHOT_COLUMN, "file_name"], "left_anti"
            )
        self.layer.write(
            faults.hint("rebalance", SNAPSHOT_COLUMN),
            SnapshotChange(change.dates, change.adds),
        )
