import numpy as np
import pytest

from statlas.llm import queries
from statlas.llm.collision_index import CollisionIndex, LSHConfig
from statlas.llm.neighbours import nearest_neighbours
from statlas.sources.tables import read_table
from tests.comparison import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k against an exact search, and assert that ranks and cosine similarities are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_positives = 0
    for query_id in {row[0] for row in neighbours}:
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id)
        )
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        true_positives += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return true_positives / len(neighbours)


def test_query_meets_recall_target(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, medium_dir, "embeddings").collect())
        ]
    )
    neighbours = queries.embedding_neighbours(spark, medium_dir).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(vectors), 50))
    assert recall(neighbours, vectors, 5) >= 0.9


def test_meets_recall_target_with_multiple_query_and_vector_blocks(table):
    vectors = np.random.default_rng(0).normal(size=(1500, 32))
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df, 3, block_bytes=300_000
    ).collect()
    assert len(neighbours) == 4500
    assert recall([row for row in neighbours if row.query_id < 200], vectors, 3) >= 0.9


def test_verifies_few_candidates_when_neighbours_are_close():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(500, 48)), 8, axis=0) + rng.normal(
        scale=0.2, size=(4000, 48)
    )
    verified, _ = CollisionIndex(vectors, LSHConfig()).search(
        vectors[0], 5, excluded=np.arange(4000) == 0
    )
    assert set(verified[:5]) < set(range(1, 8)) and len(verified) < 20


def test_ties_between_identical_vectors_are_broken_by_smallest_id(table):
    vectors_df = table(
        VECTORS_SCHEMA, *((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300))
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, block_bytes=100_000
    )
    assert_rows(result_df.select("rank", "neighbour_id"), [(1, 0), (2, 2), (3, 3)])


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = table(
        VECTORS_SCHEMA, *valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS rank")
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1.0),
    ]
    assert_rows(nearest_neighbours(vectors_df, vectors_df, 5), expected)


def test_empty_input_returns_no_rows(table):
    vectors_df = table(VECTORS_SCHEMA, (1, [1.0]), (2, [2.0]))
    assert nearest_neighbours(table(VECTORS_SCHEMA), vectors_df, 1).count() == 0
    assert nearest_neighbours(vectors_df, table(VECTORS_SCHEMA), 1).count() == 0
