"""Curation job: add the elevator, ocean-view and beach-distance features to processed rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from listing_lake import schemas
from listing_lake.functions.columns import empty_to_null, named
from listing_lake.functions.geo import haversine_m, is_finite_point, stored_distance
from listing_lake.operators import flags
from listing_lake.operators.flags import with_curated_flags
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.reshape import flatten_listings
from listing_lake.operators.snapshots import get_snapshot_dates
from listing_lake.sources.further_columns import ExtraColumnRegistry
from listing_lake.sources.increments import (
    WriteConfig,
    SourceFiles,
    group_dates_by_settings,
)
from listing_lake.sources.lake import (
    SnapshotChange,
    Layer,
    SnapshotNotReady,
    get_curated_layer,
    get_processed_layer,
)

_RESERVED_COLUMNS = (
    *schemas.PROCESSED_SCHEMA.names,
    "dist_from_beach",
    "point_id",
    "distance_m",
)


@dataclass(frozen=True)
class Curation:
    """Feature and partition settings for the curated layer. Invalid values raise ``ValueError``.

    ``amenity_flags`` maps column names to amenity codes, and ``phrase_flags`` maps them to phrases
    that are matched literally. ``partition_by`` must be a string or integer column. Rows without
    valid coordinates get ``unknown_distance``: either the legacy default of 0, which is
    indistinguishable from a beachfront location, or None for null.
    """

    amenity_flags: Mapping[str, str] = field(
        default_factory=lambda: {"elevator": flags.ELEVATOR}
    )
    phrase_flags: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"oceanView": flags.OCEAN_VIEW_PHRASES}
    )
    partition_by: str = "neighborhood"
    unknown_distance: float | None = 0.0

    def __post_init__(self) -> None:
        schemas.validate_new_column_names(
            [*self.amenity_flags, *self.phrase_flags], _RESERVED_COLUMNS
        )
        column_types = {column.name: column.dataType for column in self.schema}
        if not isinstance(
            column_types.get(self.partition_by), StringType | IntegralType
        ):
            raise ValueError(
                f"{self.partition_by!r} is no curated column of text or integers"
            )

    @property
    def schema(self) -> StructType:
        return schemas.curated([*self.amenity_flags, *self.phrase_flags])

    def as_json(self) -> str:
        amenities = dict(self.amenity_flags)
        phrases = {name: list(values) for name, values in self.phrase_flags.items()}
        return json.dumps(
            [amenities, phrases, self.partition_by, self.unknown_distance]
        )

    @classmethod
    def of_json(cls, text: str | None) -> "Curation":
        """Deserialize the output of ``as_json``, or return the default settings for None."""
        return cls(*json.loads(text or "[]"))

    def layer(self, spark: SparkSession, root: str) -> Layer:
        """Return the curated layer at ``root``, including its registered extra columns."""
        extra_schema = ExtraColumnRegistry(spark, root).read()
        schema = schemas.curated(
            [*self.amenity_flags, *self.phrase_flags], extra_schema
        )
        return Layer(spark, root, schema, [self.partition_by])


def with_features(
    listings: DataFrame, coast: Landmarks, settings: Curation = Curation()
) -> DataFrame:
    """Add the flags and ``dist_from_beach``, the distance in metres to the nearest coast point."""
    default_distance = F.lit(settings.unknown_distance).cast("float")
    flagged_df = flags.with_amenity_flags(listings, settings.amenity_flags)
    return (
        coast.with_nearest(flags.with_literal_flags(flagged_df, settings.phrase_flags))
        .withColumn(
            "dist_from_beach",
            F.coalesce(stored_distance("distance_m"), default_distance),
        )
        .drop("point_id", "distance_m")
    )


def publish_curated(
    listings: DataFrame,
    destination: str,
    coast: Landmarks,
    dates: Iterable[date] | None = None,
    settings: Curation = Curation(),
) -> None:
    """Overwrite the given curated snapshots (default: all snapshots in ``listings``).

    All input columns are kept, and those outside the standard schema are registered with the layer.
    Raises ``ValueError`` if an extra column has a feature's name or conflicts with its stored type.
    """
    dates = get_snapshot_dates(listings) if dates is None else sorted(set(dates))
    metadata = dict.fromkeys(dates, WriteConfig(settings=settings.as_json()).note())
    _write_curated(
        listings, destination, coast, settings, SnapshotChange(dates, notes=metadata)
    )


def curate(
    spark: SparkSession,
    source: str,
    destination: str,
    coast: Landmarks,
    dates: Iterable[date] | None = None,
    settings: Curation | None = Curation(),
    *,
    incremental: bool = False,
) -> None:
    """Rebuild the given curated snapshots (default: all) from the processed layer at ``source``.

    Nothing is written unless every source snapshot has Parquet files from a completed write. All
    columns in those files are preserved, regardless of the writer. With ``incremental``, only new
    source files are appended, unless the snapshot was built from different files or settings.

    Each snapshot stores its ``settings``. Pass None to reuse them, in which case a new snapshot
    inherits the settings of the previous one.
    """
    processed = get_processed_layer(spark, source)
    dates = processed.finished(dates)
    if missing_dates := [str(day) for day in dates if not processed.has_files(day)]:
        raise SnapshotNotReady(
            f"no Parquet files under {source} for {', '.join(missing_dates)}"
        )
    if settings is None:
        for settings_json, days in group_dates_by_settings(
            get_curated_layer(spark, destination), dates
        ).items():
            saved_settings = Curation.of_json(settings_json)
            curate(
                spark,
                source,
                destination,
                coast,
                days,
                saved_settings,
                incremental=incremental,
            )
        return
    _register_extra_columns(spark, destination, processed.schema, settings)
    curated = settings.layer(spark, destination)
    write_config = WriteConfig(
        f"{settings.as_json()} {coast.checksum}", settings.as_json()
    )
    for paths, change in SourceFiles(processed, dates).due_work(
        curated, write_config, incremental
    ):
        source_df = processed.reader().option("mergeSchema", True).load(paths)
        listings = _with_missing_columns(source_df, processed.schema)
        _write_curated(listings, destination, coast, settings, change)


def _with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema``, filling missing columns with null and placing extra ones last."""
    columns_by_name = {name.lower(): named(name) for name in df.columns}
    schema_columns = [
        columns_by_name.pop(column.name.lower(), F.lit(None))
        .cast(column.dataType)
        .alias(column.name)
        for column in schema
    ]
    return df.select(*schema_columns, *columns_by_name.values())


def _register_extra_columns(
    spark: SparkSession, destination: str, schema: StructType, settings: Curation
) -> StructType:
    """Register the schema's extra columns with the curated layer and return all registered ones."""
    registry = ExtraColumnRegistry(spark, destination)
    base_columns = schemas.PROCESSED_SCHEMA.names
    extra_schema = registry.including(
        StructField(column.name, column.dataType)
        for column in schema
        if column.name not in base_columns
    )
    reserved_names = {name.lower() for name in settings.schema.names}
    if conflicts := [
        name for name in extra_schema.names if name.lower() in reserved_names
    ]:
        raise ValueError(
            f"features would hide the processed columns {', '.join(conflicts)}"
        )
    registry.extend(extra_schema)
    return extra_schema


def _write_curated(
    listings: DataFrame,
    destination: str,
    coast: Landmarks,
    settings: Curation,
    change: SnapshotChange,
) -> None:
    base_columns = schemas.PROCESSED_SCHEMA.names
    spark = listings.sparkSession
    extra_schema = _register_extra_columns(
        spark, destination, listings.schema, settings
    )
    # Nest the extra columns in a struct to avoid name collisions with intermediate feature columns.
    nested_df = _with_missing_columns(listings, extra_schema).select(
        *base_columns, F.struct(*map(named, extra_schema.names)).alias("_further")
    )
    curated_df = with_features(nested_df, coast, settings)
    partition_col = settings.partition_by
    if settings.schema[partition_col].dataType == StringType():
        # Nulls and empty strings share a partition directory, so route them to the same task.
        curated_df = curated_df.withColumn(partition_col, empty_to_null(partition_col))
    curated_df = curated_df.select(*settings.schema.names, "_further.*")
    settings.layer(spark, destination).write(curated_df, change)


def with_beach_distances(listings: DataFrame, coast: Landmarks) -> DataFrame:
    """Add the nearest ``point_id`` and ``nearest_m`` (null if unknown), plus ``first_point_m``.

    ``first_point_m`` is the legacy metric, kept for validating old reports. It measures the
    distance to the first coast point only, and is 0 for an unknown location.
    """
    first_point_dist = haversine_m(
        "lat", "lon", F.lit(coast.first.lat), F.lit(coast.first.lon)
    )
    distances = {
        "nearest_m": stored_distance("distance_m"),
        "first_point_m": stored_distance(
            F.when(is_finite_point(), first_point_dist).otherwise(0.0)
        ),
    }
    return coast.with_nearest(listings).withColumns(distances).drop("distance_m")


def neighborhood_summary(records: DataFrame, coast: Landmarks) -> DataFrame:
    """Return row, elevator and ocean-view counts and minimum beach distance per neighborhood."""
    listings = with_curated_flags(flatten_listings(records)).select(
        empty_to_null("neighborhood").alias("neighborhood"),
        "elevator",
        "oceanView",
        "lat",
        "lon",
    )
    return (
        coast.with_nearest(listings)
        .groupBy("neighborhood")
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr("sum(elevator) AS n_elevator"),
            F.expr("sum(oceanView) AS n_ocean_view"),
            F.expr("sum(greatest(elevator, oceanView)) AS n_either"),
            F.expr("round(min(distance_m), 2) AS min_dist"),
        )
    )
