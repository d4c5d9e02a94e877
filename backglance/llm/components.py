"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.llm.tasks import map_partitions, numbers, materialize
from backglance.operators.skew import join_to_aggregate

# Maximum number of edges (16 bytes each) to solve locally in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest reachable node ID.

    The graph is contracted in rounds: nodes that select the same neighbour under a random ranking are merged. Each
    round removes a constant fraction of the nodes and materializes its result. Once at most ``max_edges_per_task``
    edges remain, they are solved in a single task.
    """
    return materialize(
        _contract_components(edges.toDF("a", "b"), max_edges_per_task, depth=0),
        "components",
    )


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. n_nodes - 1`` via the edges ``src[i]``-``dst[i]``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _contract_components(
    edges: DataFrame, max_edges_per_task: int, depth: int
) -> DataFrame:
    edges = materialize(edges, "links")
    if edges.count() <= max_edges_per_task:
        return map_partitions(
            edges.coalesce(1),
            _solve_components_locally,
            "node bigint, component bigint",
        )

    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(depth)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    neighbours = edges.union(edges.select("b", "a"))
    min_neighbours = neighbours.groupBy("a").agg(
        F.min(F.least(rank_node("a"), rank_node("b")))["node"].alias("pick")
    )
    representatives = min_neighbours.groupBy("pick").agg(F.min("a").alias("merged"))
    node_mapping = materialize(
        join_to_aggregate(min_neighbours, representatives, "pick").select(
            F.col("a").alias("node"), "merged"
        ),
        "contraction",
    )
    remapped_edges = (
        edges.join(node_mapping.toDF("a", "x"), "a")
        .join(node_mapping.toDF("b", "y"), "b")
        .filter("x != y")
    )
    contracted_edges = remapped_edges.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()
    components = _contract_components(
        contracted_edges, max_edges_per_task, depth + 1
    ).toDF("merged", "component")
    return node_mapping.join(components, "merged", "left").select(
        "node", F.coalesce("component", "merged").alias("component")
    )


def _solve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    edge_arrays = [
        np.stack([numbers(batch["a"]), numbers(batch["b"])]) for batch in batches
    ]
    if edge_arrays:
        nodes, (src, dst) = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield [nodes, nodes[min_reachable_nodes(len(nodes), src, dst)]]
