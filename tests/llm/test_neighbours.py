"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from songmart.llm.centroids import CentroidGraph
from songmart.llm.neighbours import build_index
from songmart.llm.queries import nearest_embeddings, read_table
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.shops import rows_of

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(vectors: dict[int, list], query_ids: list[int]) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = sorted(
            (math.dist(query, v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(candidates[:10], 1):
            rows.append((query_id, rank, vec_id, pytest.approx(distance, rel=1e-13)))
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = {(row[0], row[2]) for row in actual}
    return sum((row[0], row[2]) in pairs for row in expected) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 3, (30, 12))
    return centres[rng.zipf(1.5, count) % 30] + rng.normal(size=(count, 12))


def test_posting_lists_are_balanced_and_boundary_vectors_replicated():
    points = make_clustered_vectors(8000)
    graph = CentroidGraph.fit(points, 80)
    assignments = graph.assign(points, replicas=4, slack=1.1)
    assert np.bincount(assignments[:, 0]).max() < 2.5 * 100
    distances = np.linalg.norm(points[:, None] - graph.centroids, axis=2)
    assert (assignments[:, 0] == distances.argmin(axis=1)).all()
    rows, cols = np.nonzero(assignments >= 0)
    assert 8000 < len(rows) < 3 * 8000
    assert (
        distances[rows, assignments[rows, cols]] <= 1.1001 * distances.min(axis=1)[rows]
    ).all()


def test_graph_search_selects_posting_lists_within_distance_ratio():
    points = make_clustered_vectors(8000)
    graph = CentroidGraph.fit(points, 400)
    distances = np.linalg.norm(points[:300, None] - graph.centroids, axis=2)
    expected = distances <= 1.2 * distances.min(axis=1, keepdims=True)
    selected = graph.select(points[:300], 1.2, min_lists=5)
    assert selected[expected].mean() > 0.98 and selected.mean() < 0.2
    assert selected.sum(axis=1).min() >= 5


@pytest.mark.parametrize(
    "points",
    [make_clustered_vectors(4000), np.random.default_rng(2).normal(size=(4000, 48))],
    ids=["clustered", "shapeless"],
)
def test_tuned_search_meets_target_recall(large_scale, points):
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(large_scale, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings)
    ratio, measured_recall = index.tune()
    queries = embeddings.filter("vec_id % 20 = 0")
    actual = rows_of(index.search(queries, ratio))
    assert measured_recall >= 0.95 and len(actual) == 2000
    assert (
        recall(actual, reference_neighbours(vectors, list(range(0, 4000, 20)))) >= 0.95
    )
    assert rows_of(index.search(queries, ratio, tile_rows=60)) == actual


def test_sample_search_has_high_recall_and_exact_distances(spark, training_dir):
    embeddings = read_table(spark, training_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    neighbours = nearest_embeddings(spark, training_dir)
    assert neighbours.first().index_recall >= 0.95
    rows = rows_of(neighbours.drop("index_recall"))
    assert (
        recall(
            rows, reference_neighbours(vectors, [i for i in vectors if i % 100 == 0])
        )
        >= 0.9
    )
    for query_id, _, vec_id, distance in rows:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-13
        )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors = {
        i: [5.0, 5.0] if i % 3 == 0 else [1.0 + i % 7, 1.0 + i % 2] for i in range(900)
    }
    embeddings = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings)
    assert index.postings.count() == 900
    neighbours = index.search(embeddings.filter("vec_id IN (0, 1, 30, 897)"), 1.0)
    assert rows_of(neighbours) == reference_neighbours(vectors, [0, 1, 30, 897])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], -2: [0.0, -1e30], 3: [1e-30, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])]
    embeddings = with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
    index = build_index(embeddings)
    neighbours = index.search(embeddings, index.tune()[0])
    assert rows_of(neighbours) == reference_neighbours(valid, [-2, 1, 3])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = table(spark, rows, EMBEDDING_SCHEMA)
    index = build_index(embeddings)
    assert index.search(embeddings, index.tune()[0]).isEmpty()
