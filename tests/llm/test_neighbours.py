"""Test k-means tree nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import read_parquet_rows
from tests.support import create_df, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.kmeans_tree import KMeansTree
from tillroll.llm.neighbours import build_index, nearest_neighbours

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, leaf string"


def validate_and_measure_recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Assert that the ranks and scores in ``rows`` are correct, then return recall@k."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbours = sorted(row[1:4] for row in rows if row.query_id == query_id)
        ranks, ids, actual_scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and ids == sorted(
            set(ids), key=exact_ranking.index
        )
        assert actual_scores == pytest.approx(scores[ids], rel=1e-12)
        hits += [vec_id in ids for vec_id in exact_ranking[:k]]
    return np.mean(hits)


def test_best_bins_yields_each_leaf_once_and_assigned_leaf_early():
    vectors = np.random.default_rng(0).normal(size=(2_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree(vectors, branching=4, leaf_rows=30)
    visit_orders = [list(tree.best_bins(vector)) for vector in vectors[:50]]
    assert all(sorted(order) == list(range(tree.leaves)) for order in visit_orders)
    assert (
        np.mean(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaves_of(vectors))
            ]
        )
        < 2
    )


def test_skewed_clustered_vectors_with_varying_norms_need_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16)).repeat(75, axis=0) + rng.normal(
        0, 0.2, (3_000, 16)
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (3_000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    index = build_index(
        create_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))),
        leaf_rows=32,
    )
    rows = nearest_neighbours(index, col("vec_id") % 20 == 0, k=10).collect()
    assert validate_and_measure_recall(rows, vectors, 10) >= max(
        rows[0].measured_recall - 1e-9, 0.95
    )
    assert rows[0].leaf_visits < index.tree.value.leaves / 4


def test_leaves_are_sized_for_full_table_not_sample(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 8)).repeat(40, axis=0) + rng.normal(
        0, 0.2, (4_000, 8)
    )
    vectors = vectors.astype(np.float32)
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    index = build_index(embeddings_df, leaf_rows=100, sample_values=8 * 400)
    assert index.tree.value.leaves >= 4_000 / 100
    rows = nearest_neighbours(index, col("vec_id") % 20 == 0, k=10).collect()
    assert validate_and_measure_recall(rows, vectors, 10) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [],
        [1, 1, 1],
    ]
    rows = [
        (10, [1, 0]),
        (12, [2, 5]),
        (11, [2, 7]),
        (11, [2, 7]),
        (13, [-1, 0]),
        (None, [9, 9]),
    ]
    index = build_index(
        create_df(spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), *rows])
    )
    neighbours_df = nearest_neighbours(index, col("vec_id") <= 10, k=20)
    assert [row[:4] for row in collect_sorted_rows(neighbours_df)] == [
        (10, 1, 11, 2),
        (10, 2, 12, 2),
        (10, 3, 13, -1),
    ]
    assert nearest_neighbours(index, lit(False), k=20).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    index = build_index(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert nearest_neighbours(index, lit(True), k=3).isEmpty()


def test_tree_neighbours_query_meets_recall_target(spark, large_tables):
    embeddings_by_id = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(large_tables, "embeddings")
    }
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    assert (
        validate_and_measure_recall(
            queries.tree_neighbours(spark, large_tables).collect(), vectors, 20
        )
        >= 0.95
    )
