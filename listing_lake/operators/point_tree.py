"""Exact nearest-neighbor and radius joins between two large sets of points.

One side is sorted along a space-filling curve and packed into a tree of bounding boxes with a
fan-out of 16. Each probe starts at the root and is joined, level by level, to the children of the
boxes that have not been pruned. Each step is an equi-join that produces at most 16 rows per input
row. Boxes hold the same number of points regardless of density, so neither dense areas nor distant
probes cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once
from listing_lake.functions.geo import cartesian, chord_m, haversine_m, z_order
from listing_lake.operators.grouping import spread_by
from listing_lake.operators.numbering import add_row_index
from listing_lake.sources.scratch import MAX_BROADCAST_ROWS, hint_for_size

# Margin added to pruning bounds, so that distances that round to the same value can still tie.
_TOLERANCE_M = 0.02


def _norm_sql(component: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({component.format(a=axis)}, 2)" for axis in "xyz")
        + ")"
    )


_MIN_BOX_DISTANCE_SQL = _norm_sql("greatest(_low_{a} - {a}, {a} - _high_{a}, 0)")
_MAX_BOX_DISTANCE_SQL = _norm_sql("greatest({a} - _low_{a}, _high_{a} - {a})")
_POINT_DISTANCE_SQL = _norm_sql("{a} - _point_{a}")


class PointTree:
    """Spatial index of points with finite ``lat`` and ``lon``, grouped by non-null ``keys``.

    Probes have ``lat``, ``lon`` and the same keys, and match only points in their own group.
    Merge duplicate points into one row, with ``weight`` giving the count at that location.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str] = (),
        weight: str | None = None,
        fan_out: int = 16,
        broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._keys = list(keys)
        self._fan_out = fan_out
        self._broadcast_rows = broadcast_rows
        self._carried = [
            name for name in points.columns if name not in (*keys, "lat", "lon")
        ]
        encoded_points = points.withColumns(
            {
                "_curve": z_order(),
                "_weight": F.expr(weight or "1L"),
                **{f"_point_{axis}": value for axis, value in cartesian().items()},
            }
        )
        self._points, self._size = add_row_index(
            encoded_points, [*keys, "_curve"], "_position"
        )
        self._depth = next(
            depth for depth in range(1, 64) if fan_out**depth >= self._size
        )
        self._n_groups = self._size
        if self._size > broadcast_rows:
            self._n_groups = self._points.select(*keys).distinct().count()

    def groups(self) -> DataFrame:
        return self._points.select(*self._keys).distinct()

    def candidates(
        self,
        probes: DataFrame,
        probe_keys: Sequence[str],
        k: int = 1,
        radius: str | None = None,
        certain: str = "true",
    ) -> DataFrame:
        """Return probe-point pairs that include each probe's ``k`` nearest neighbors and any ties.

        Pairs have ``point_lat``, ``point_lon``, the points' other columns and ``distance_m``.
        ``probe_keys`` identifies a probe, which may have a row in each of several groups.
        ``radius`` is a SQL expression for the search radius. If the caller filters out points
        afterwards, ``certain`` must be false on the probe rows that can match those points.
        """
        probe_window = f"PARTITION BY _hash, {', '.join(probe_keys)}"
        frontier = self._start(probes, probe_keys, radius)
        for level in range(self._depth - 1, 0, -1):
            boxes = self._open_boxes(frontier, level)
            if k == 1:
                boxes = boxes.withColumn(
                    "_enough", F.expr(f"IF({certain}, {_POINT_DISTANCE_SQL}, NULL)")
                )
            else:
                running_weight = f"sum(IF({certain}, _weight, 0)) OVER ({probe_window} ORDER BY _far)"
                boxes = boxes.withColumn(
                    "_enough", F.expr(f"IF({running_weight} >= {k}, _far, NULL)")
                )
            bound = (
                f"least(_bound, min(_enough) OVER ({probe_window}) + {_TOLERANCE_M}D)"
            )
            frontier = (
                boxes.withColumn("_bound", F.expr(bound))
                .filter("_near <= _bound")
                .select(frontier.columns)
            )
        pairs = self._open_points(frontier)
        return pairs.select(
            *probes.columns, "point_lat", "point_lon", *self._carried, "distance_m"
        )

    def count_within(
        self, probes: DataFrame, probe_keys: Sequence[str], radius: str
    ) -> DataFrame:
        """Return ``n_within``, the total weight within ``radius``, for each probe with a match.

        Distances are rounded to the centimetre and the radius is inclusive. A box entirely inside
        the circle is counted without being expanded, so the cost per probe scales with the points
        near the boundary rather than those inside. Its row is carried through the lower levels, so
        that each level is joined only once.
        """

        def count_weight_if(condition: str) -> Column:
            return F.expr(f"coalesce(_counted, IF({condition}, _weight, NULL))")

        # Negative ids match no box and, unlike null, are spread across the join's partitions.
        next_box = F.expr("IF(_counted IS NULL, _box, ~shiftrightunsigned(_hash, 1))")
        frontier = self._start(probes, probe_keys, radius).withColumn(
            "_counted", F.lit(None)
        )
        for level in range(self._depth - 1, 0, -1):
            frontier = (
                self._open_boxes(frontier, level, "left")
                .withColumn(
                    "_counted", count_weight_if(f"_far <= _bound - {2 * _TOLERANCE_M}D")
                )
                .withColumn("_box", next_box)
                .filter("_box IS NOT NULL")
                .select(frontier.columns)
            )
        return (
            self._open_points(frontier, "left")
            .withColumn(
                "_counted", count_weight_if(f"round(distance_m, 2) <= {radius}")
            )
            .groupBy(*probe_keys)
            .agg(F.sum("_counted").alias("n_within"))
            .filter("n_within IS NOT NULL")
        )

    def _start(
        self, probes: DataFrame, probe_keys: Sequence[str], radius: str | None
    ) -> DataFrame:
        bound = (
            chord_m(F.expr(radius)) + _TOLERANCE_M if radius else F.lit(float("inf"))
        )
        # Partition by a hash, because windows normalize floating-point keys and would reshuffle.
        partitioned = spread_by(
            probes.withColumn("_hash", F.xxhash64(*probe_keys)), "_hash"
        )
        frontier = partitioned.withColumns({**cartesian(), "_bound": bound})
        # A literal join key would be constant-folded, preventing a hash join at the first level.
        return frontier.withColumn("_box", evaluate_once(F.expr("0L")))

    def _open_boxes(
        self, frontier: DataFrame, level: int, how: str = "inner"
    ) -> DataFrame:
        points_per_box = self._fan_out**level
        midpoint_offset = (
            f"abs(4 * (_position % {points_per_box}) - {2 * points_per_box - 1})"
        )
        aggregations = ["sum(_weight) AS _weight"]
        for axis in "xyz":
            aggregations += [
                f"min(_point_{axis}) AS _low_{axis}",
                f"max(_point_{axis}) AS _high_{axis}",
                f"min_by(_point_{axis}, {midpoint_offset}) AS _point_{axis}",
            ]
        boxes = (
            self._points.groupBy(
                *self._keys, F.expr(f"_position div {points_per_box} AS _inner")
            )
            .agg(*map(F.expr, aggregations))
            .withColumn("_box", F.expr(f"_inner div {self._fan_out}"))
        )
        max_boxes = min(self._size, self._size // points_per_box + 1 + self._n_groups)
        distances = {
            "_near": F.expr(_MIN_BOX_DISTANCE_SQL),
            "_far": F.expr(_MAX_BOX_DISTANCE_SQL),
        }
        return (
            self._join(frontier, boxes, max_boxes, how)
            .withColumns({**distances, "_box": F.col("_inner")})
            .filter("_weight IS NULL OR _near <= _bound")
        )

    def _open_points(self, frontier: DataFrame, how: str = "inner") -> DataFrame:
        points = self._points.withColumnsRenamed(
            {"lat": "point_lat", "lon": "point_lon"}
        )
        points = points.withColumn("_box", F.expr(f"_position div {self._fan_out}"))
        return (
            self._join(frontier, points, self._size, how)
            .filter(f"_weight IS NULL OR {_POINT_DISTANCE_SQL} <= _bound")
            .withColumn(
                "distance_m", haversine_m("lat", "lon", "point_lat", "point_lon")
            )
        )

    def _join(
        self, frontier: DataFrame, children: DataFrame, max_rows: int, how: str
    ) -> DataFrame:
        children = hint_for_size(children, max_rows, self._broadcast_rows)
        return frontier.join(children, [*self._keys, "_box"], how)


def find_nearest_points(
    locations: DataFrame,
    points: DataFrame,
    id_cols: Sequence[str],
    per: str | None = None,
    **tree_options: int,
) -> DataFrame:
    """Return the nearest point's ``id_cols`` and ``distance_m`` for each distinct location.

    Ties go to the lowest id. If ``per`` names a non-null column of ``points``, return one row per
    location and value of that column. Other columns of ``locations`` are preserved.
    """
    keys = [per] if per else []
    unique_points = points.groupBy(*keys, "lat", "lon").agg(
        F.min(F.struct(*id_cols)).alias("_identity")
    )
    tree = PointTree(unique_points, keys, **tree_options)
    probes = locations
    if per:
        groups, n_groups = add_row_index(tree.groups(), keys, "_group")
        group_index = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        probes = probes.withColumn("_group", group_index)
        probes = probes.join(hint_for_size(groups, n_groups), "_group").drop("_group")
    return (
        tree.candidates(probes, ["lat", "lon", *keys])
        .groupBy(*probes.columns)
        .agg(F.min(F.struct("distance_m", "_identity")).alias("_best"))
        .select(*probes.columns, "_best._identity.*", "_best.distance_m")
    )
