"""Registry of the columns added to a layer's base schema, stored alongside the layer."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from listing_lake.sources.files import FileSystemClient, join


class ExtraColumnRegistry:
    """Versioned schema files in ``<root>/_columns``. The latest version lists all extra columns.

    Schema evolution is additive only. A registered column can't change its type or meaning, since
    old and new snapshots could then no longer be read as one table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystemClient(spark, root)
        self._folder = join(root, "_columns")

    def read(self) -> StructType:
        schema_json = self._files.read_note(self._note(self._last_number()))
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else StructType()
        )

    def including(self, columns: Iterable[StructField]) -> StructType:
        """Return the registered columns followed by new ones. Raise ``ValueError`` on conflict."""
        columns_by_name = {column.name.lower(): column for column in self.read()}
        for column in StructType(list(columns)).toNullable():
            if (
                stored := columns_by_name.setdefault(column.name.lower(), column)
            ) != column:
                raise ValueError(
                    f"{column.name} needs another name: the layer has {stored.json()}"
                )
        return StructType(list(columns_by_name.values()))

    def extend(self, columns: Iterable[StructField]) -> None:
        """Register the columns. Call before writing so that no file has an unregistered column."""
        if (merged_schema := self.including(columns)) != self.read():
            self._files.write_note(
                self._note(self._last_number() + 1), merged_schema.json()
            )

    def _last_number(self) -> int:
        return max(
            map(int, filter(str.isdecimal, self._files.names(self._folder))), default=0
        )

    def _note(self, version: int) -> str:
        return join(self._folder, f"{version:06d}")
