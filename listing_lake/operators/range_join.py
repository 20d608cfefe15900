"""Count the points within a fixed radius of each location, without materializing the pairs.

Space is partitioned into a 3D grid, which works at the poles and across the antimeridian. Each
location belongs to one cell, and each point is replicated to the cells in range, at most eight.
Within a cell, locations are indexed in a bounding-box tree. A point is counted once for a box that
is entirely in range, and only boxes crossing the circle's boundary are expanded, so the cost per
point scales with the square root of the number of locations in range.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.geo import EARTH_RADIUS_M, cartesian, z_order
from listing_lake.operators.grouping import join_null_safe, spread_by

_BLOCK_KEYS = ("cell", "location_slice", "point_slice")
_COUNTS_SCHEMA = (
    "lat double, lon double, n_points bigint, n_groups bigint, kinds array<string>"
)

_AXIS_BITS = 21
# Minimum cell size, so that cell indices across the Earth's diameter fit in `_AXIS_BITS`.
_MIN_SIDE_M = 8.0
_FAN_OUT = 4
_POINT_BATCH_SIZE = 512


def count_within(
    locations: DataFrame, points: DataFrame, radius_m: float, block_rows: int = 50_000
) -> DataFrame:
    """Return ``n_points``, ``n_groups`` and ``n_kinds`` within the radius of each location.

    Distances are rounded to the centimetre. Both sides must have valid ``lat`` and ``lon``, and
    locations must be distinct. Each point has a ``weight``, a non-null ``group`` and a string
    ``kind``; null kinds are excluded from ``n_kinds``. Dense cells are split into blocks of about
    ``block_rows`` rows per side, keeping the points of each group together.
    """
    # Use the chord length of the smallest distance that rounds to more than the radius.
    cutoff_m = (math.floor(radius_m * 100 + 1e-6) + 0.5) / 100
    chord_radius = (
        2 * EARTH_RADIUS_M * math.sin(min(cutoff_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
    cell_size = max(2 * chord_radius, _MIN_SIDE_M)

    def cell_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {cell_size}D)"

    def cell_id_sql(x: str, y: str, z: str) -> str:
        return f"({x} * {2**_AXIS_BITS}L + {y}) * {2**_AXIS_BITS}L + {z}"

    left = locations.select("lat", "lon").withColumns(
        {**cartesian(), "curve": z_order()}
    )
    left = left.withColumn("cell", F.expr(cell_id_sql(*map(cell_index_sql, "xyz"))))
    right = points.withColumns(cartesian())
    for axis in "xyz":
        low = cell_index_sql(f"{axis} - {chord_radius}D")
        high = cell_index_sql(f"{axis} + {chord_radius}D")
        right = right.withColumn(
            f"cube_{axis}", F.expr(f"explode(sequence({low}, {high}))")
        )
    right = right.selectExpr(
        *"xyz",
        "weight",
        "group",
        "kind",
        f"{cell_id_sql('cube_x', 'cube_y', 'cube_z')} AS cell",
    )

    def count_slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"ceil(count(1) / {block_rows}) AS {name}")
        )

    def assign_blocks(
        df: DataFrame, slice_col: str, hash_cols: str, other_slice_col: str
    ) -> DataFrame:
        slice_counts = count_slices(left, "location_slices").join(
            count_slices(right, "point_slices"), "cell"
        )
        blocks = join_null_safe(df, slice_counts, ["cell"]).selectExpr(
            *df.columns,
            f"pmod(xxhash64({hash_cols}), {slice_col}s) AS {slice_col}",
            f"explode(sequence(0L, {other_slice_col}s - 1)) AS {other_slice_col}",
        )
        return spread_by(blocks, *_BLOCK_KEYS)

    def count_block(block_locations: pa.Table, block_points: pa.Table) -> pa.Table:
        return _count_block(block_locations, block_points, chord_radius)

    block_counts = (
        assign_blocks(left, "location_slice", "lat, lon", "point_slice")
        .groupBy(*_BLOCK_KEYS)
        .cogroup(
            assign_blocks(right, "point_slice", "group", "location_slice").groupBy(
                *_BLOCK_KEYS
            )
        )
        .applyInArrow(count_block, _COUNTS_SCHEMA)
    )
    return (
        block_counts.unionByName(
            locations.select("lat", "lon"), allowMissingColumns=True
        )
        .groupBy("lat", "lon")
        .agg(
            F.expr("coalesce(sum(n_points), 0) AS n_points"),
            F.expr("coalesce(sum(n_groups), 0) AS n_groups"),
            F.expr("size(array_distinct(flatten(collect_set(kinds)))) AS n_kinds"),
        )
    )


class BoxTree:
    """Bounding-box tree over spatially sorted locations.

    Box ``b`` at level ``l`` starts at index ``b * 4**l``. ``n_tests`` counts point-box comparisons.
    """

    def __init__(self, locations: np.ndarray):
        self.levels = [(locations, locations)]
        low = high = locations
        while len(low) > 1:
            starts = np.arange(0, len(low), _FAN_OUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
        self.n_tests = 0

    def covers(
        self, points: np.ndarray, chord_radius: float
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the largest boxes entirely within the radius of each point, from the root down."""
        point = np.arange(len(points))
        box = np.zeros(len(points), np.int64)
        for level, (low, high) in reversed(list(enumerate(self.levels))):
            point = point[box < len(low)]
            box = box[box < len(low)]
            self.n_tests += len(box)
            below = low[box] - points[point]
            above = points[point] - high[box]
            farthest = np.minimum(below, above)
            nearest = np.maximum(np.maximum(below, above), 0)
            is_inside = np.einsum("ij,ij->i", farthest, farthest) < chord_radius**2
            yield level, point[is_inside], box[is_inside]
            on_boundary = ~is_inside & (
                np.einsum("ij,ij->i", nearest, nearest) < chord_radius**2
            )
            point = np.repeat(point[on_boundary], _FAN_OUT)
            box = (box[on_boundary, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()


def _count_block(
    locations: pa.Table, points: pa.Table, chord_radius: float
) -> pa.Table:
    """Count matches using difference arrays, as each box spans a contiguous range of locations."""
    locations = locations.sort_by("curve")
    points = points.sort_by("group")
    size = len(locations)
    tree = BoxTree(_to_xyz_array(locations))
    kinds = pc.dictionary_encode(points["kind"].combine_chunks())
    kind_ids = kinds.indices.fill_null(len(kinds.dictionary)).to_numpy()
    group_ids = pc.dictionary_encode(
        points["group"].combine_chunks()
    ).indices.to_numpy()
    weights = points["weight"].to_numpy()
    coordinates = _to_xyz_array(points)
    kind_weights = np.zeros((size + 1, len(kinds.dictionary) + 1), np.int64)
    group_deltas = np.zeros(size + 1, np.int64)
    batch_starts = np.unique(
        np.searchsorted(group_ids, group_ids[::_POINT_BATCH_SIZE])
    ).tolist()
    for batch_start, batch_end in zip(batch_starts, [*batch_starts[1:], len(points)]):
        intervals = [
            (
                batch_start + point,
                box * _FAN_OUT**level,
                np.minimum((box + 1) * _FAN_OUT**level, size),
            )
            for level, point, box in tree.covers(
                coordinates[batch_start:batch_end], chord_radius
            )
        ]
        point, start, end = map(np.concatenate, zip(*intervals))
        np.add.at(kind_weights, (start, kind_ids[point]), weights[point])
        np.subtract.at(kind_weights, (end, kind_ids[point]), weights[point])
        start, end = _merge_intervals(group_ids[point], start, end, size + 1)
        group_deltas += np.bincount(start, minlength=size + 1) - np.bincount(
            end, minlength=size + 1
        )
    kind_weights = np.cumsum(kind_weights, axis=0)[:-1]
    location_indices, matched_kind_ids = np.nonzero(kind_weights[:, :-1])
    offsets = np.searchsorted(location_indices, np.arange(size + 1)).astype(np.int32)
    counts = {
        "n_points": kind_weights.sum(axis=1),
        "n_groups": np.cumsum(group_deltas)[:-1],
        "kinds": pa.ListArray.from_arrays(
            offsets, kinds.dictionary.take(matched_kind_ids)
        ),
    }
    return pa.table({"lat": locations["lat"], "lon": locations["lon"], **counts})


def _merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals per group, offsetting groups by ``stride`` to separate them."""
    starts, ends = (
        np.sort(group_ids.astype(np.int64) * stride + bound) for bound in (start, end)
    )
    is_start, is_end = np.ones((2, len(starts)), bool)
    is_start[1:] = is_end[:-1] = starts[1:] > ends[:-1]
    return starts[is_start] % stride, ends[is_end] % stride


def _to_xyz_array(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in "xyz"])
