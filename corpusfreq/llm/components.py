"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step shuffles all edges, so tasks first contract bounded chunks of nearby edges into stars
(Lattanzi et al., 2011). The steps then only need to merge components that span chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

NEIGHBOURHOOD_BITS = 14
LOT_EDGES = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` from undirected edges ``(node, other)``.

    The root is the smallest node in a component and gets no row of its own. The steps repeat until
    the graph is a star forest. They never increase the edge count, and each is a partial
    aggregation plus a join that salts high-degree nodes. Convergence is fastest when connected
    nodes tend to have nearby IDs.
    """
    oriented_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = _contract_neighbourhoods(oriented_edges, LOT_EDGES)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("other", "root")


def _contract_neighbourhoods(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Partition edges by the ID ranges of their endpoints and contract each chunk into stars.

    The edges of a high-degree node are distributed by their other endpoint. Components are
    preserved regardless of where the chunk boundaries fall.
    """

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_edge_chunks(batches, chunk_size):
            nodes, endpoints = np.unique(chunk, return_inverse=True)
            roots = nodes[
                find_component_roots(len(nodes), endpoints.reshape(chunk.shape))
            ]
            yield pa.record_batch({"node": nodes, "other": roots}).filter(
                nodes != roots
            )

    range_keys = [
        shiftright(endpoint, NEIGHBOURHOOD_BITS) for endpoint in edges.columns
    ]
    partitioned_edges = edges.repartition(*range_keys).sortWithinPartitions(*range_keys)
    return materialize(
        partitioned_edges.mapInArrow(contract, "node bigint, other bigint")
    )


def _iter_edge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` endpoint arrays, flushing once ``chunk_size`` or more edges are buffered."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        n_edges += len(batch)
        if n_edges >= chunk_size:
            yield np.hstack(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield np.hstack(buffer)


def find_component_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the root of each node in ``range(n_nodes)``. ``endpoints`` has one column per edge."""
    roots = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    joined = join_lookup(edges, min_neighbours, ["other"], "left")
    return materialize(
        joined.select("node", coalesce("lowest", "other").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    child = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    new_edges = join_lookup(edges, min_neighbours, ["node"]).select(
        child.alias("node"), "lowest"
    )
    return materialize(new_edges.toDF("node", "other").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("other", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_child") & (count("*") > 1)).alias("tangled")
    )
    return nodes.agg(count_if("tangled")).first()[0] == 0
