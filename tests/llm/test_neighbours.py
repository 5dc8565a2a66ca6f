"""Test collision-counting approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from skymart.llm import queries
from skymart.llm.collision_index import CollisionIndex, CollisionSettings
from skymart.llm.neighbours import nearest_neighbours
from tests.comparison import values
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import frame

COLUMNS = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query][:k].tolist()


def generate_vectors(distribution: str, num_rows: int = 4000) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(num_rows, 48))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "uneven lengths": noise * rng.lognormal(sigma=0.5, size=(num_rows, 1)),
        "clusters": noise[rng.integers(0, 30, num_rows)] + 0.2 * noise,
        "a third equal": np.where(
            np.arange(num_rows)[:, None] % 3 == 0, noise[0], noise
        ),
    }[distribution]


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "clusters", "a third equal"]
)
def test_index_achieves_high_recall_while_pruning_candidates(shape):
    vectors = generate_vectors(shape)
    ids = np.arange(len(vectors))
    results = CollisionIndex(ids, vectors, CollisionSettings()).search(
        ids[::50], vectors[::50], 20
    )
    hits = [
        len(set(top_k.ids) & set(brute_force_knn(vectors, query, 20)))
        for query, top_k in zip(ids[::50], results)
    ]
    assert np.mean(hits) >= 0.95 * 20
    assert np.mean([top_k.verified for top_k in results]) < 0.6 * len(vectors)


def test_sharded_search_returns_exact_scores_and_breaks_ties_by_id(spark):
    vectors = generate_vectors("a third equal", 900).astype(np.float32).astype(float)
    corpus = frame(spark, COLUMNS, list(enumerate(vectors.tolist())))
    actual = values(
        nearest_neighbours(
            corpus, corpus.where("vec_id % 20 = 0"), 10, shard_rows=100, block_rows=20
        )
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 900, 20) for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(vectors[query] @ vectors[vec_id], rel=1e-12)
        for query, _, vec_id, score in actual
    )
    assert (
        np.mean(
            [
                vec_id in brute_force_knn(vectors, query, 10)
                for query, _, vec_id, _ in actual
            ]
        )
        >= 0.97
    )
    assert [vec_id for query, _, vec_id, _ in actual if query == 0] == list(
        range(3, 33, 3)
    )


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{large_sample_dir}/embeddings.parquet")
        .toPandas()
        .sort_values("vec_id")
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    expected = {
        (query, vec_id)
        for query in range(0, len(vectors), 20)
        for vec_id in brute_force_knn(vectors, query, 20)
    }
    actual = values(
        queries.embedding_neighbours(spark, large_sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.97 * len(expected)


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-3, 0]),
        (2, [2, 5]),
        (3, [1, 1]),
        (3, [2, 1]),
    ]
    rows += [(None, [9, 9]), (4, [1] * 999), *enumerate(invalid_vectors, start=5)]
    vectors_df = with_conflicting_columns(frame(spark, COLUMNS, rows))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3")
    )
    assert values(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -3.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = frame(spark, COLUMNS, [])
    assert nearest_neighbours(empty_df, empty_df).collect() == []
