"""Find near-duplicate vectors with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and
projection never increases that distance. Vectors are therefore sorted by their cell in a grid of
width epsilon over the leading principal components, and the sequence is self-joined recursively:
interval pairs whose bounding boxes are more than epsilon apart are pruned, and the rest are split.

The upper levels of the recursion are joins on the bounding boxes. They produce candidate block
pairs, which a task splits further and compares by matrix multiplication. Adjacent pairs are grouped
into squares of the block-pair matrix, and each block is sent once to each square that needs it.
Tasks emit neighbour counts and a spanning forest, never the matching pairs. Identical vectors are
deduplicated before the join. Pruning depends on the data: vectors spread evenly over many
dimensions are nearly all compared, block by block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.batches import lengths_to_offsets, slice_by_size, sum_over_batches
from listing_lake.operators.components import with_component
from listing_lake.operators.grouping import join_null_safe, spread_by
from listing_lake.operators.numbering import add_row_index
from listing_lake.sources.scratch import broadcast_if_small, checkpoint, materialize

N_AXES = 12

# A block holds this many vector elements, capped at 2,048 vectors.
BLOCK_NUMBERS = 2**19
_BLOCK_VECTORS = 2_048
_TILE_VECTORS = 256
_FAN_OUT = 8

# Side length of a square, in blocks. A task holds at most twice this many blocks at a time.
_SQUARE_BLOCKS = 8

# PCA uses at most this many dimensions, which bounds the size of the covariance matrix.
_MAX_WIDTH = 512

# Floating-point tolerance, so that rounding cannot prune a pair that is exactly epsilon apart.
_EPSILON = 1e-9


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    n_axes: int = N_AXES,
    block_numbers: int = BLOCK_NUMBERS,
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors with the same dimension and group are linked if their cosine similarity, in double
    precision, is at least the threshold. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true only for that vector. A vector has no links if it is null, empty
    or zero, if it contains a null, NaN or infinity, or if its group is null. Rows with a null id
    are dropped, and rows with the same id are deduplicated to one of them. Other columns are
    ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine, from -1 to 1")
    vectors = materialize(
        _deduplicate_by_id(rows, id_column, vector_column, group_column), "vectors"
    )
    points = materialize(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            F.first("row").alias("row"),
        )
        .select("digest", "id", "weight", "row.*"),
        "points",
    )
    n_dims = points.agg(F.max(F.size("vector"))).first()[0] or 1
    block_size = max(1, min(_BLOCK_VECTORS, block_numbers // n_dims))
    axes = _principal_axes(points, min(n_dims, _MAX_WIDTH), n_axes)
    reach = math.sqrt(2 - 2 * threshold + _EPSILON)
    blocks, n_blocks = _sorted_blocks(points, axes, reach, block_size)

    def join_square(square: pa.Table) -> pa.Table:
        return _join_square(square, threshold, reach)

    squares = _replicate_to_squares(
        blocks, _close_blocks(blocks, n_blocks, axes.shape[1], reach)
    )
    grouped = spread_by(squares, "square", "group").groupBy("square", "group")
    links = materialize(
        grouped.applyInArrow(join_square, "id long, n long, link long"), "links"
    )

    link_counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    components = with_component(
        points.select("digest", "id", "weight"), "id", links, "component"
    )
    components = components.join(link_counts, "id", "left").selectExpr(
        "digest", "weight - 1 + coalesce(n, 0) AS n_links", "component"
    )
    return join_null_safe(
        vectors.select("id", "digest"), components, ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component, id) = id AS kept"),
    )


def _deduplicate_by_id(
    rows: DataFrame, id_column: str, vector_column: str, group_column: str | None
) -> DataFrame:
    """Return one ``row`` of group and vector per id, with a 128-bit ``digest`` if it is valid."""
    vector = F.col(vector_column)
    label = F.col(group_column) if group_column else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    group = F.struct(label.alias("label"), F.size(vector).alias("length"))
    row = F.when(is_valid, F.struct(group.alias("group"), vector.alias("vector")))
    digest = F.array(*(F.xxhash64(F.lit(salt), "row") for salt in range(2)))
    return (
        rows.select(F.col(id_column).cast("long").alias("id"), row.alias("row"))
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .withColumn("digest", F.when(F.col("row").isNotNull(), digest))
    )


def _normalize_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return the L2-normalized vectors as a matrix, truncated or padded to ``n_dims`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(n_dims, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scale by the largest absolute value first, so that squaring cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix[:, :n_dims] / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_normalized_slices(vectors: pa.Array, n_dims: int) -> Iterator[np.ndarray]:
    sizes = 8 * np.maximum(vectors.value_lengths().to_numpy(), n_dims)
    return (
        _normalize_vectors(vectors[row_slice], n_dims)
        for row_slice in slice_by_size(sizes)
    )


def _principal_axes(points: DataFrame, n_dims: int, n_axes: int) -> np.ndarray:
    """Compute the leading principal axes of the unit vectors, as orthonormal columns."""

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for unit_vectors in _iter_normalized_slices(batch["vector"], n_dims):
            augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            yield (augmented.T @ augmented).ravel()

    sums = sum_over_batches(points.select("vector"), (n_dims + 1) ** 2, compute_moments)
    means = sums.reshape(n_dims + 1, -1) / max(sums[0], 1)
    _, axes = np.linalg.eigh(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))
    return axes[:, ::-1][:, :n_axes]


def _sorted_blocks(
    points: DataFrame, axes: np.ndarray, reach: float, block_size: int
) -> tuple[DataFrame, int]:
    """Sort the points in grid order and split them into numbered blocks.

    Returns a DataFrame with one row per block and group, and the number of blocks.
    """

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for unit_vectors in _iter_normalized_slices(vectors, len(axes)):
                offsets = (
                    np.arange(len(unit_vectors) + 1, dtype=np.int32) * axes.shape[1]
                )
                yield pa.ListArray.from_arrays(offsets, (unit_vectors @ axes).ravel())

    projected = (
        points.drop("digest")
        .withColumn("point", F.arrow_udf(project, "array<double>")("vector"))
        .withColumn("cell", F.transform("point", lambda value: F.floor(value / reach)))
    )
    ordered, n_points = add_row_index(projected, ["group", "cell", "id"], "position")
    members = F.collect_list(F.struct("position", "id", "weight", "vector", "point"))
    blocks = ordered.groupBy(
        F.expr(f"position div {block_size}").alias("block"), "group"
    ).agg(
        F.sort_array(members).alias("members"), *_box("point", "point", axes.shape[1])
    )
    return materialize(blocks, "blocks"), -(-n_points // block_size)


def _box(low_column: str, high_column: str, n_axes: int) -> tuple[Column, Column]:
    return (
        F.array(*(F.min(F.col(low_column)[axis]) for axis in range(n_axes))).alias(
            "low"
        ),
        F.array(*(F.max(F.col(high_column)[axis]) for axis in range(n_axes))).alias(
            "high"
        ),
    )


def _close_blocks(
    blocks: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Find candidate block pairs, ``one`` <= ``other``, by top-down bounding box pruning."""
    gaps = (
        F.expr(
            f"greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0)"
        )
        for axis in range(n_axes)
    )
    is_candidate = (sum(gap**2 for gap in gaps) <= reach**2) & F.expr(
        "b.first <= a.last"
    )
    pairs = blocks.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    span = 1
    while span < n_blocks:
        span *= _FAN_OUT
    while span > 1:
        span //= _FAN_OUT
        group_bounds = F.min("group").alias("first"), F.max("group").alias("last")
        boxes = blocks.groupBy(F.expr(f"block div {span}")).agg(
            F.struct(*group_bounds, *_box("low", "high", n_axes))
        )
        for side in ("one", "other"):
            children = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, F.explode(children))
        pairs = checkpoint(
            pairs.filter("one <= other")
            .join(boxes.toDF("one", "a"), "one")
            .join(boxes.toDF("other", "b"), "other")
            .filter(is_candidate)
            .select("one", "other")
        )
    return pairs


def _replicate_to_squares(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each block once per ``square`` that needs it.

    ``partners`` lists the blocks in that square to compare it with, all with an equal or higher id.
    """
    assignments = (
        pairs.selectExpr(
            f"array(one div {_SQUARE_BLOCKS}, other div {_SQUARE_BLOCKS}) AS square",
            "stack(2, one, other, other, NULL) AS (block, partner)",
        )
        .groupBy("square", "block")
        .agg(F.collect_list("partner").alias("partners"))
    )
    return blocks.select("block", "group", "members").join(
        broadcast_if_small(assignments), "block"
    )


class _Block(NamedTuple):
    ids: np.ndarray
    weights: np.ndarray
    units: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Block":
        vectors = members.field("vector")
        points = members.field("point").flatten().to_numpy().reshape(len(members), -1)
        ids, weights = (members.field(name).to_numpy() for name in ("id", "weight"))
        return cls(ids, weights, _normalize_vectors(vectors, len(vectors[0])), points)


def _join_square(square: pa.Table, threshold: float, reach: float) -> pa.Table:
    """Return the link count and component root of each linked vector in one group of a square."""
    square = square.sort_by("block")
    members = square["members"].combine_chunks()
    offsets = lengths_to_offsets(members.value_lengths()).tolist()
    block_ids = square["block"].to_pylist()
    slices = dict(zip(block_ids, map(slice, offsets, offsets[1:])))
    block = _Block.of(members.flatten())
    tiles = (
        tile
        for block_id, partners in zip(block_ids, square["partners"].to_pylist())
        for partner in slices.keys() & partners
        for tile in _iter_candidate_tiles(
            block.points, slices[block_id], slices[partner], reach
        )
    )
    counts = np.zeros(offsets[-1], np.int64)
    roots = np.arange(offsets[-1])
    for left, right in tiles:
        adjacency = block.units[left] @ block.units[right].T >= threshold
        adjacency = np.triu(adjacency, 1) if left == right else adjacency
        if adjacency.any():
            counts[left] += adjacency @ block.weights[right]
            counts[right] += block.weights[left] @ adjacency
            rows, columns = np.nonzero(adjacency)
            roots = _union_components(roots, rows + left.start, columns + right.start)
    has_links = counts > 0
    return pa.table(
        {
            "id": block.ids[has_links],
            "n": counts[has_links],
            "link": block.ids[roots[has_links]],
        }
    )


def _iter_candidate_tiles(
    points: np.ndarray, left: slice, right: slice, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two equal or disjoint intervals into tiles, pruning by bounding box."""
    left_pts, right_pts = points[left], points[right]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > reach:
        return
    if max(len(left_pts), len(right_pts)) <= _TILE_VECTORS:
        yield left, right
        return
    for left_half in _bisect_interval(left):
        for right_half in _bisect_interval(right):
            if left_half.start <= right_half.start:
                yield from _iter_candidate_tiles(points, left_half, right_half, reach)


def _bisect_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    if interval.stop - interval.start <= _TILE_VECTORS:
        return [interval]
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge (union-find) and return every node's root."""
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
