"""Near-duplicate detection for embeddings, using collision-counting locality-sensitive hashing (LSH).

Unit vectors are projected onto random directions, and each projection is sorted. A vector collides with a query in a
projection if it falls in a window centred on the query. Similar vectors collide in most projections; the binomial
distribution gives the collision count that a pair at the threshold reaches with the target recall. Only pairs that
reach this count are verified by exact cosine similarity.

Exact duplicates are removed before the search. Groups are partitioned into tiles (block pairs) of bounded size, which
return neighbor counts and a spanning forest rather than pairs. Very large groups are first bucketed into cells using
several random-hyperplane hash tables to avoid quadratic work. Counting links remains quadratic only among vectors
that are nearly, but not exactly, equal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.llm.components import connected_components, min_reachable_nodes
from backglance.llm.tasks import (
    broadcast_if_small,
    map_groups,
    map_partitions,
    numbers,
    materialize,
)
from backglance.operators.skew import repartition_fixed_width

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW = 1.75
# Up to this many blocks, comparing all block pairs replicates each vector less than LSH bucketing would.
_MAX_UNBUCKETED_BLOCKS = 16
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class CosineLSH:
    """LSH for linking vectors with cosine similarity of at least ``threshold``. At any input size, a pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs with higher probability. Each tile
    holds two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 64
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and min(self.projections, self.block_rows) > 0
        ):
            raise ValueError(f"unusable settings: {self}")

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most half the false-negative budget. Bucketing gets the rest."""
        n_projections = self.projections
        p_collision = math.erf(_HALF_WINDOW / math.sqrt(2))
        pmf = (
            math.comb(n_projections, n)
            * p_collision**n
            * (1 - p_collision) ** (n_projections - n)
            for n in range(n_projections)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each batch of unit ``queries``, yield its offset and a mask of ``targets`` with enough collisions."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.projections, queries.shape[1])
        )
        radius = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        min_collisions = self.min_collisions
        rank_dtype = np.min_scalar_type(len(targets))
        windows = []
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            sorted_values = np.sort(values)
            lower, upper = np.searchsorted(
                sorted_values, centres - radius
            ), np.searchsorted(sorted_values, centres + radius, "right")
            windows.append(
                [
                    ranks.astype(rank_dtype)
                    for ranks in (np.searchsorted(sorted_values, values), lower, upper)
                ]
            )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            counts = np.zeros(
                (len(queries[batch]), len(targets)),
                np.min_scalar_type(self.projections),
            )
            for ranks, lower, upper in windows:
                counts += (ranks >= lower[batch, None]) & (ranks < upper[batch, None])
            yield start, counts >= min_collisions

    def cells(self, unit_vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return each vector's cell per hash table, using ``bits`` hyperplanes each and enough tables for recall."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** bits
        n_tables = (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - p_same_cell))
            if bits
            else 1
        )
        hyperplanes = np.random.default_rng([self.seed, bits, 1]).standard_normal(
            (n_tables, unit_vectors.shape[1], bits)
        )
        return np.column_stack(
            [
                (unit_vectors @ table_planes > 0) @ (1 << np.arange(bits))
                for table_planes in hyperplanes
            ]
        )


def cluster_embeddings(
    embeddings: DataFrame,
    within: str | None = None,
    collisions: CosineLSH = CosineLSH(),
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``component_id`` is the smallest id in the vector's connected component.

    ``embeddings`` must have ``vec_id`` and ``embedding`` columns. Vectors are compared in double precision if they
    have the same dimension and, when ``within`` is set, the same non-null value in that column. Null, empty and zero
    vectors, and those with a null or non-finite element, are never linked. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the maximum row. Empty input produces an empty result.
    """
    payload = F.struct(
        (F.col(within) if within else F.lit(0)).alias("group"),
        F.col("embedding").alias("vector"),
    )
    by_id = embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(payload).alias("row")
    )
    deduplicated = by_id.filter("vec_id IS NOT NULL").select("vec_id", "row.*")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "group", "vector") for salt in range(2))
    )
    vectors = materialize(
        deduplicated.withColumn("digest", F.when(_is_comparable(), digest)), "vectors"
    )

    by_digest = vectors.filter("digest IS NOT NULL").groupBy("digest", "group")
    representatives = by_digest.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.max("vector").alias("vector"),
    )
    distinct_vectors = materialize(
        representatives.withColumn("width", F.size("vector")), "distinct-vectors"
    )
    tiles = _build_block_pairs(
        _assign_cells(distinct_vectors, collisions), collisions.block_rows
    )
    tile_key = ["scope", "split", "cell", "low", "high"]
    schema = "vec_id bigint, links bigint, root bigint"
    neighbors = materialize(
        map_groups(
            repartition_fixed_width(tiles, *tile_key),
            tile_key,
            partial(_find_neighbors, collisions),
            schema,
        ),
        "collisions",
    )

    link_counts = neighbors.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(neighbors.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    clusters_by_digest = distinct_vectors.join(
        link_counts.join(components, "vec_id"), "vec_id", "left"
    ).select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    clustered = (
        vectors.select("vec_id", "digest")
        .join(clusters_by_digest, "digest")
        .select("vec_id", "links", "component")
    )
    non_comparable = vectors.filter("digest IS NULL").select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = clustered.union(non_comparable).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _is_comparable() -> Column:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return F.col("group").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)


def _assign_cells(distinct_vectors: DataFrame, collisions: CosineLSH) -> DataFrame:
    """Assign each vector its LSH ``cells`` and a ``scope`` id shared by vectors of the same group and dimension."""
    scopes = distinct_vectors.groupBy("group", "width").agg(
        F.min("vec_id").alias("scope"), F.count("*").alias("size")
    )
    n_blocks = F.col("size") / collisions.block_rows
    bits = F.when(
        n_blocks > _MAX_UNBUCKETED_BLOCKS, F.ceil(F.log2(n_blocks))
    ).otherwise(0)
    scoped = distinct_vectors.join(
        broadcast_if_small(materialize(scopes.withColumn("bits", bits), "scopes")),
        ["group", "width"],
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            shapes = np.column_stack([numbers(batch["width"]), numbers(batch["bits"])])
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                yield [
                    *sub_batch.columns[:-2],
                    list(
                        collisions.cells(
                            _normalize_vectors(sub_batch["vector"]), int(shape[1])
                        )
                    ),
                ]

    inputs = scoped.select("vec_id", "copies", "scope", "vector", "width", "bits")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*inputs.dtypes[:-2], ("cells", "array<bigint>")]
    )
    return materialize(map_partitions(inputs, hash_batches, schema), "cells")


def _build_block_pairs(bucketed_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Split cells into blocks and replicate each vector to every pair ``low <= high`` that includes its block."""
    cell_key = ["scope", "split", "cell"]
    members = bucketed_vectors.select("*", F.posexplode("cells").alias("split", "cell"))
    oversized_cells = (
        members.groupBy(*cell_key)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = members.join(
        broadcast_if_small(materialize(oversized_cells, "crowded-cells")),
        cell_key,
        "left",
    ).fillna({"blocks": 1})
    partner_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
        "partner"
    )
    replicated = with_block_counts.select(
        "*", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"), partner_block
    )
    block_pair = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    earlier_cells = F.slice("cells", 1, F.col("split")).alias("earlier_cells")
    return replicated.select(
        *cell_key, *block_pair, "block", "vec_id", "copies", "vector", earlier_cells
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling by the maximum absolute value first to avoid overflow."""
    matrix = numbers(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_neighbors(collisions: CosineLSH, tile: pa.RecordBatch) -> list:
    """Return the id, neighbor count (including duplicates) and component root of each linked vector in the tile."""
    unit_vectors = _normalize_vectors(tile["vector"])
    ids = numbers(tile["vec_id"])
    copies = numbers(tile["copies"])
    earlier_cells = numbers(tile["earlier_cells"].flatten()).reshape(
        len(tile), tile["split"][0].as_py()
    )
    query_idx, target_idx = (
        np.flatnonzero(numbers(tile["block"]) == tile[side][0].as_py())
        for side in ("low", "high")
    )
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for start, is_candidate in collisions.candidates(
        unit_vectors[query_idx], unit_vectors[target_idx]
    ):
        batch_idx = query_idx[start : start + len(is_candidate)]
        if tile["low"][0] == tile["high"][0]:
            is_candidate &= batch_idx[:, None] < target_idx
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        batch_idx = batch_idx[row_mask]
        candidate_idx = target_idx[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        # Count each pair only in the first hash table where it shares a cell.
        for cell in earlier_cells.T:
            is_candidate &= cell[batch_idx, None] != cell[candidate_idx]
        is_linked = is_candidate & (
            unit_vectors[batch_idx] @ unit_vectors[candidate_idx].T
            >= collisions.threshold
        )
        link_counts[batch_idx] += is_linked @ copies[candidate_idx]
        link_counts[candidate_idx] += copies[batch_idx] @ is_linked
        src, dst = np.nonzero(
            is_linked & (root[batch_idx, None] != root[candidate_idx])
        )
        root = min_reachable_nodes(
            len(tile), root[batch_idx[src]], root[candidate_idx[dst]]
        )[root]
    return [
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[root[link_counts > 0]],
    ]
