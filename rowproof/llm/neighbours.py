"""Approximate nearest neighbour search by cosine similarity, using random projections.

Implements SRS (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index", 2014). Under ``m`` Gaussian projections, the ratio
of projected to true squared distance is chi-square distributed with ``m`` degrees of freedom.
A kd-tree yields candidates by increasing projected distance, and each is scored on its full vector.
The search stops once a closer vector is unlikely to lie beyond the current projected distance.

Vectors are hash-partitioned into shards and queries into blocks, and each task searches one shard for
one block. Neither input has to fit in memory, and large groups of identical vectors do not cause skew.
Each shard is shuffled and indexed once per block, so blocks are as large as shards unless cores would be idle.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rowproof.llm.arrays import from_list_array
from rowproof.operators.ordered import top_n_per_group
from rowproof.sources.scratch import materialize

LEAF_SIZE = 256
# Minimum number of queries needed to justify the cost of building a shard's index.
MIN_BLOCK_SIZE = 256
# Allows for rounding error so that vectors tied with the k-th neighbour are not pruned.
DISTANCE_TOLERANCE = 1e-12
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    projections: int = 10,
    confidence: float = 0.99,
    seed: int = 0,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, returning ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each true neighbour is found with probability
    at least ``confidence``. A query's own id is excluded, and ties are broken by the smaller id. If there
    are fewer than ``k`` candidates, all are returned. Only vectors of the same dimension are compared.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    n_shards = math.ceil(vectors.count() / shard_rows) or 1
    n_blocks = count_blocks(
        queries.count(),
        block_rows,
        n_shards,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    quantile = chi_square_quantile(confidence, projections)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return NEIGHBOURS_SCHEMA.empty_table()
        index = ProjectedIndex(*_extract_ids_and_vectors(shard), projections, seed)
        query_ids, points = _extract_ids_and_vectors(block)
        ids, scores = zip(
            *(
                index.search(point, query_id, k, quantile)
                for query_id, point in zip(query_ids, points)
            )
        )
        columns = [
            np.repeat(query_ids, [len(hits) for hits in ids]),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=NEIGHBOURS_SCHEMA)

    keys = ("length", "shard", "block")
    query_groups = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    ).groupBy(*keys)
    vector_groups = vectors.withColumns(
        {
            "shard": _hash_partition_id(n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
    ).groupBy(*keys)
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    neighbours = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, place="rank"
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def count_blocks(n_queries: int, block_rows: int, n_shards: int, cores: int) -> int:
    """Return the minimum number of blocks that fits the queries, aiming for two searches per core.

    The block count does not affect search results.
    """
    blocks_for_parallelism = min(
        math.ceil(2 * cores / n_shards), n_queries // MIN_BLOCK_SIZE
    )
    return max(math.ceil(n_queries / block_rows), blocks_for_parallelism, 1)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile (inverse CDF) of the chi-square distribution with ``dof`` degrees of freedom."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie strictly between 0 and 1")

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * dof + 200
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A balanced kd-tree. Node ``i`` has children ``2i`` and ``2i + 1`` and covers a slice of ``order``."""

    def __init__(self, points: np.ndarray):
        self.first_leaf = 1 << ((len(points) - 1) // LEAF_SIZE).bit_length()
        self.order = np.arange(len(points))
        self.members = {1: slice(0, len(points))}
        self.lows, self.highs = np.empty((2, 2 * self.first_leaf, points.shape[1]))
        for node in range(1, 2 * self.first_leaf):
            node_slice = self.members[node]
            node_points = points[self.order[node_slice]]
            self.lows[node], self.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.first_leaf:
                split_axis = np.argmax(self.highs[node] - self.lows[node])
                mid = len(node_points) // 2
                self.order[node_slice] = self.order[node_slice][
                    np.argpartition(node_points[:, split_axis], mid)
                ]
                self.members[2 * node] = slice(node_slice.start, node_slice.start + mid)
                self.members[2 * node + 1] = slice(
                    node_slice.start + mid, node_slice.stop
                )

    def leaves_by_distance(self, point: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Lazily yield leaves, nearest first, each with the squared distance to its bounding box."""
        frontier = [(0.0, 1)]
        while frontier:
            distance, node = heapq.heappop(frontier)
            if node >= self.first_leaf:
                yield distance, self.members[node]
                continue
            children = slice(2 * node, 2 * node + 2)
            deltas = (
                np.minimum(np.maximum(point, self.lows[children]), self.highs[children])
                - point
            )
            for child, child_distance in enumerate(
                _rowwise_dot(deltas, deltas).tolist(), 2 * node
            ):
                heapq.heappush(frontier, (child_distance, child))


class ProjectedIndex:
    """A kd-tree index over random projections of one shard's normalized vectors, with rows stored in tree order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self.axes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], projections)
        )
        norms = np.sqrt(_rowwise_dot(vectors, vectors))
        projected = vectors @ self.axes / norms[:, None]
        self.tree = KdTree(projected)
        self.ids, self.vectors, self.norms, self.projected = (
            values[self.tree.order] for values in (ids, vectors, norms, projected)
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int, distance_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` approximate nearest neighbours.

        The search stops when the squared projected distance exceeds ``distance_factor`` times the true
        squared distance of the current ``k``-th best match.
        """
        norm = math.sqrt(query @ query)
        projected_query = query @ self.axes / norm
        ids = self.ids[:0]
        scores = self.norms[:0]
        cutoff = math.inf
        for distance, leaf in self.tree.leaves_by_distance(projected_query):
            if distance > cutoff:
                break
            deltas = self.projected[leaf] - projected_query
            candidates = leaf.start + np.flatnonzero(
                (_rowwise_dot(deltas, deltas) <= cutoff) & (self.ids[leaf] != query_id)
            )
            cosines = _rowwise_dot(self.vectors[candidates], query[None]) / (
                self.norms[candidates] * norm
            )
            if len(ids) < k or (cosines >= scores[-1]).any():
                ids = np.append(ids, self.ids[candidates])
                scores = np.append(scores, cosines)
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    cutoff = distance_factor * (2 - 2 * scores[-1] + DISTANCE_TOLERANCE)
        return ids, scores


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, this rounds identical rows the same way, keeping ties exact."""
    return np.einsum("ij,ij->i", left, right)


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and rescaled vectors, sorted by id.

    Scaling each vector by a power of two prevents overflow when squaring and preserves cosine similarity.
    """
    table = table.sort_by("vec_id")
    vectors = (
        from_list_array(table["embedding"])[0]
        .reshape(table.num_rows, -1)
        .astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
