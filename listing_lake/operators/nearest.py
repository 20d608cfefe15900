"""Nearest-landmark lookup for each row, such as the nearest point on the coastline."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once
from listing_lake.functions.geo import haversine_m, is_finite_point
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.point_tree import find_nearest_points

# Maximum landmarks in the UDF closure: about 100 kB per task and a few microseconds per location.
MAX_IN_TASK_POINTS = 4096

_CELLS_PER_BLOCK = 1 << 19
_COSINE_TOLERANCE = 1e-14


class Landmarks:
    """Nearest-neighbor lookup over a non-empty table of ``point_id``, ``lat`` and ``lon``.

    The table size is checked once. A small table is searched within each task to avoid shuffling
    wide listing rows. A larger one is joined to the distinct locations using a point tree.
    """

    def __init__(self, points: DataFrame, max_in_task: int = MAX_IN_TASK_POINTS):
        self._points = points.select("point_id", "lat", "lon").filter(is_finite_point())
        first_points = self._points.orderBy("point_id").take(max_in_task + 1)
        if not first_points:
            raise ValueError("there are no landmark points to measure distances to")
        self.first: Row = first_points[0]
        self._search = (
            _build_in_task_search(first_points)
            if len(first_points) <= max_in_task
            else None
        )

    @cached_property
    def checksum(self) -> int:
        """Checksum of the coordinates, which changes when a point is moved, added or removed."""
        return int(
            self._points.agg(F.expr("sum(xxhash64(lat, lon)::decimal(38, 0))")).first()[
                0
            ]
        )

    def with_nearest(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``point_id`` and its unrounded ``distance_m``; ties go to the lowest id.

        Both are null where ``lat`` or ``lon`` is null, NaN or infinite. All rows are preserved.
        """
        if self._search is None:
            locations = df.select("lat", "lon").filter(is_finite_point()).distinct()
            nearest = find_nearest_points(locations, self._points, ["point_id"])
            return join_null_safe(df, nearest, ["lat", "lon"], "left")
        distance = haversine_m("lat", "lon", "_nearest.lat", "_nearest.lon")
        return (
            df.withColumn("_nearest", evaluate_once(self._search("lat", "lon")))
            .withColumns(
                {"point_id": F.col("_nearest.point_id"), "distance_m": distance}
            )
            .drop("_nearest")
        )


def _build_in_task_search(points: Sequence[Row]) -> Callable[..., Column]:
    ids, lats, lons = (np.array(column) for column in zip(*points))

    @F.arrow_udf("point_id bigint, lat double, lon double")
    def search(lat: pa.Array, lon: pa.Array) -> pa.Array:
        lat, lon = (degrees.to_numpy(zero_copy_only=False) for degrees in (lat, lon))
        is_finite = np.isfinite(lat) & np.isfinite(lon)
        unique_coords, inverse = np.unique(
            lat[is_finite] + 1j * lon[is_finite], return_inverse=True
        )
        index = np.zeros(len(lat), dtype=np.int64)
        index[is_finite] = _nearest_index(
            unique_coords.real, unique_coords.imag, lats, lons
        )[inverse]
        fields = [
            pa.array(values[index], mask=~is_finite) for values in (ids, lats, lons)
        ]
        return pa.StructArray.from_arrays(fields, ["point_id", "lat", "lon"])

    return search


def _nearest_index(
    lat: np.ndarray, lon: np.ndarray, point_lat: np.ndarray, point_lon: np.ndarray
) -> np.ndarray:
    """Find nearest-point indices by cosine similarity, resolving near ties by haversine."""
    phi, lam, point_phi, point_lam = map(np.radians, (lat, lon, point_lat, point_lon))
    vectors = _to_unit_vectors(phi, lam)
    point_vectors = _to_unit_vectors(point_phi, point_lam)
    nearest = np.empty(len(phi), dtype=np.int64)
    block_rows = max(1, _CELLS_PER_BLOCK // len(point_phi))
    for start in range(0, len(phi), block_rows):
        cosines = vectors[start : start + block_rows] @ point_vectors.T
        is_candidate = cosines >= cosines.max(axis=1, keepdims=True) - _COSINE_TOLERANCE
        row, point = np.divmod(np.flatnonzero(is_candidate), len(point_phi))
        row += start
        lat_term = np.sin((point_phi[point] - phi[row]) / 2) ** 2
        lon_term = np.sin((point_lam[point] - lam[row]) / 2) ** 2
        order = np.lexsort(
            (
                point,
                lat_term + np.cos(phi[row]) * np.cos(point_phi[point]) * lon_term,
                row,
            )
        )
        unique_rows, first_indices = np.unique(row[order], return_index=True)
        nearest[unique_rows] = point[order][first_indices]
    return nearest


def _to_unit_vectors(phi: np.ndarray, lam: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi))
    )
