"""Connected components of nodes that share a link value, such as listings that share a photo.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating
large-star and small-star steps contract each component into a star rooted at its smallest node. The
number of iterations is logarithmic in the length of the longest chain. Between iterations, each
task also applies path compression to its local edges, so small graphs converge early.

An edge always points from ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.grouping import join_null_safe
from listing_lake.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def with_component(
    df: DataFrame,
    node_col: str,
    links_df: DataFrame,
    component_col: str,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add ``component_col``, the smallest node ID in each row's connected component.

    ``links_df`` must have non-null ``node_col`` and ``link`` columns. Nodes that share a link are
    connected. A node without links forms its own component.
    """
    stars_df = _contract_to_stars(
        links_df.select(F.col(node_col).alias("node"), "link"), edges_per_chunk
    )
    components_df = stars_df.select(
        F.col("node").alias(node_col), F.col("parent").alias(component_col)
    )
    return join_null_safe(df, components_df, [node_col], "left").withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def _contract_to_stars(links_df: DataFrame, edges_per_chunk: int) -> DataFrame:
    # Connect each node only to the smallest node with the same link, so the edge count is linear
    # rather than quadratic in the number of nodes that share it.
    hubs_df = (
        links_df.groupBy("link")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter("parent < last")
    )
    edges_df = (
        join_null_safe(links_df, hubs_df, ["link"])
        .filter("parent < node")
        .select("node", "parent")
    )
    compress_chunks = partial(_compress_edge_chunks, edges_per_chunk=edges_per_chunk)
    while True:
        # Sort so that a retried task builds the same chunks and emits the same edges.
        sorted_df = edges_df.distinct().sortWithinPartitions("parent", "node")
        edges_df = materialize(
            sorted_df.mapInArrow(compress_chunks, edges_df.schema).distinct(), "edges"
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _min_parent_per_node(edges_df).withColumnRenamed("node", "parent")
    return join_null_safe(edges_df, grandparents_df, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return join_null_safe(
        edges_df, _min_parent_per_node(edges_df), ["node"]
    ).selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        edges_df.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
        .groupBy("node")
        .agg(F.expr("max(upward) = 1 AND count(1) > 1 AS unfinished"))
        .filter("unfinished")
        .isEmpty()
    )


def _compress_edge_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    def flush(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffer:
            table = pa.Table.from_batches(buffer)
            for start in range(0, len(table), edges_per_chunk):
                yield _compress_paths(table.slice(start, edges_per_chunk))

    buffer, edge_count = [], 0
    for batch in batches:
        if edge_count + len(batch) > edges_per_chunk:
            yield from flush(buffer)
            buffer, edge_count = [], 0
        buffer.append(batch)
        edge_count += len(batch)
    yield from flush(buffer)


def _compress_paths(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on the edges, pointing each node at the smallest node in its component."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    node_ids = pc.unique(endpoints).sort()
    node_indices, parent_indices = (
        pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    )
    roots = np.arange(len(node_ids))
    while (
        (node_roots := roots[node_indices]) != (parent_roots := roots[parent_indices])
    ).any():
        np.minimum.at(
            roots,
            np.maximum(node_roots, parent_roots),
            np.minimum(node_roots, parent_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(children), node_ids.take(roots[children])], ["node", "parent"]
    )
