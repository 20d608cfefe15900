"""Extract and validate landmarks provided as parallel latitude and longitude arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once
from listing_lake.functions.geo import haversine_m, is_valid_point
from listing_lake.sources.files import join

_HAS_EQUAL_LENGTHS = "size(lats) = size(lons)"


def extract_landmark_points(landmark_lists: DataFrame) -> DataFrame:
    """Return one row per valid point with its ``position``, skipping arrays of unequal length."""
    return _explode_points(landmark_lists).filter(is_valid_point())


def find_landmark_faults(landmark_lists: DataFrame) -> DataFrame:
    """Return the lists and points that ``extract_landmark_points`` drops, each with a reason.

    ``position`` is null when a whole list is rejected.
    """
    list_reason_sql = """
        CASE WHEN lats IS NULL OR lons IS NULL THEN 'missing_list'
             WHEN size(lats) != size(lons) THEN 'unequal_lengths'
             WHEN size(lats) = 0 THEN 'empty_list' END
    """
    point_reason_sql = """
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinate'
             WHEN isnan(lat) OR isnan(lon) THEN 'not_a_number'
             ELSE 'out_of_range' END
    """
    invalid_lists = landmark_lists.selectExpr(
        "list_id", f"{list_reason_sql} AS reason"
    ).filter("reason IS NOT NULL")
    invalid_points = _explode_points(landmark_lists).filter(~is_valid_point())
    return invalid_points.selectExpr(
        "list_id", "position", f"{point_reason_sql} AS reason"
    ).unionByName(invalid_lists, allowMissingColumns=True)


def publish_landmarks(landmark_lists: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``points`` and ``faults`` tables to ``output_dir`` and read the points back."""
    points = extract_landmark_points(landmark_lists)
    find_landmark_faults(landmark_lists).write.mode("overwrite").parquet(
        join(output_dir, "faults")
    )
    points.write.mode("overwrite").parquet(join(output_dir, "points"))
    return landmark_lists.sparkSession.read.schema(points.schema).parquet(
        join(output_dir, "points")
    )


def audit_paths(landmark_lists: DataFrame, max_segment_m: float = 1_000) -> DataFrame:
    """Compute each landmark's path length and detect outlier points far from both neighbors.

    Outliers are usually data entry errors. Each path is processed within a single row.
    """

    def to_indexed_point(point: Column, position: Column) -> Column:
        lat = point.lats.alias("lat")
        lon = point.lons.alias("lon")
        return F.struct(lat, lon, position.alias("position"))

    def segment_length_m(start: Column, end: Column) -> Column:
        return haversine_m(start.lat, start.lon, end.lat, end.lon)

    path = F.filter(
        F.transform(F.arrays_zip("lats", "lons"), to_indexed_point),
        lambda point: is_valid_point(point.lat, point.lon),
    )
    n_segments = F.expr("greatest(size(path) - 1, 0)")
    segment_lengths = F.zip_with(
        F.slice("path", 1, n_segments), F.slice("path", 2, n_segments), segment_length_m
    )
    # Endpoints have only one adjacent segment, so pad the missing side with infinity.
    infinity_pad_sql = "array(double('inf'))"
    min_neighbor_distances_sql = f"""
        zip_with(concat({infinity_pad_sql}, steps), concat(steps, {infinity_pad_sql}), (to, fro) -> least(to, fro))
    """
    outlier_positions_sql = f"""
        array_compact(zip_with(path, {min_neighbor_distances_sql}, (point, step) ->
            IF(size(path) >= 3 AND step > {max_segment_m}D, point.position, NULL)))
    """
    return (
        landmark_lists.filter(_HAS_EQUAL_LENGTHS)
        .select("list_id", evaluate_once(path).alias("path"))
        .withColumn("steps", segment_lengths)
        .withColumn("strays", F.expr(outlier_positions_sql))
        .selectExpr(
            "list_id",
            "size(path) AS n_points",
            "aggregate(steps, 0D, (total, step) -> total + step) AS length_m",
            "coalesce(array_max(steps), 0D) AS max_gap_m",
            "size(strays) AS n_stray",
            "array_min(strays) AS first_stray",
        )
    )


def _explode_points(landmark_lists: DataFrame) -> DataFrame:
    return (
        landmark_lists.filter(_HAS_EQUAL_LENGTHS)
        .selectExpr(
            "list_id", "kind", "posexplode(arrays_zip(lats, lons)) AS (position, point)"
        )
        .selectExpr(
            "list_id", "position", "kind", "point.lats AS lat", "point.lons AS lon"
        )
    )
