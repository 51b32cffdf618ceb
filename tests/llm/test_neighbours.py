import math

import numpy as np
import pytest

from rowproof.llm import queries
from rowproof.llm.neighbours import (
    KdTree,
    ProjectedIndex,
    chi_square_quantile,
    count_blocks,
    find_nearest_neighbours,
)
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.helpers import with_conflicting_columns


def embeddings(spark, records):
    return make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", records)


def compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Return recall@5 of the results, asserting that each score is the exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert score == pytest.approx(similarities[vec_id], abs=1e-14)
        hits += vec_id in np.argsort(-similarities)[1:6]
    return hits / len(results)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 10, 23.209)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_yields_each_point_once_in_order_of_distance_lower_bound():
    points = np.random.default_rng(0).standard_normal((3001, 4))
    tree = KdTree(points)
    bounds, leaves = zip(*tree.leaves_by_distance(points[0]))
    assert list(bounds) == sorted(bounds)
    assert sorted(np.concatenate([tree.order[leaf] for leaf in leaves])) == list(
        range(3001)
    )
    for bound, leaf in zip(bounds, leaves):
        assert bound <= ((points[tree.order[leaf]] - points[0]) ** 2).sum(axis=1).min()


def test_search_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((1000, 32)), 10, axis=0
    ) + 0.05 * rng.standard_normal((10_000, 32))
    index = ProjectedIndex(np.arange(10_000), vectors, projections=10, seed=0)
    iter_leaves = index.tree.leaves_by_distance
    visited_leaves = []
    index.tree.leaves_by_distance = lambda point: (
        visited_leaves.append(leaf) or leaf for leaf in iter_leaves(point)
    )
    ids, _ = index.search(vectors[0], 0, 5, chi_square_quantile(0.99, 10))
    assert set(ids) < set(range(1, 10))
    assert len(visited_leaves) < index.tree.first_leaf / 4


def test_recall_holds_across_shards_and_blocks(spread_spark):
    vectors = (
        np.random.default_rng(1).standard_normal((3000, 12))
        * np.arange(1, 3001)[:, None]
    )
    vectors_df = embeddings(spread_spark, enumerate(vectors.tolist()))
    actual = rows(
        find_nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 50 = 0"),
            shard_rows=1000,
            block_rows=25,
        )
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 6)
    ]
    assert compute_recall(actual, vectors) >= 0.97
    assert (
        rows(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=1000
            )
        )
        == actual
    )


@pytest.mark.parametrize(
    ("n_queries", "shards", "blocks"),
    [(0, 1, 1), (600, 1, 2), (10_000, 4, 4), (10_000, 16, 1), (2_000_000, 6104, 123)],
)
def test_shards_are_replicated_only_as_needed_for_memory_and_parallelism(
    n_queries, shards, blocks
):
    assert count_blocks(n_queries, 16_384, shards, cores=8) == blocks


def test_recall_on_sample_embeddings(spark, medium_data):
    vectors = np.array(
        [row[1] for row in rows(queries.read_table(spark, medium_data, "embeddings"))]
    )
    assert (
        compute_recall(rows(queries.nearest_embeddings(spark, medium_data)), vectors)
        >= 0.97
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = embeddings(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1200)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (2, 900)"), shard_rows=700
    )
    assert [row[2] for row in rows(neighbours_df)] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_records = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_records, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "shard", "block", "length", "rank"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(rows(neighbours_df), [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])
    assert (
        rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
        == rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))
        == []
    )
