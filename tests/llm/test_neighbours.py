import math
from collections import defaultdict

import numpy as np
import pytest

from reachline.llm import jobs
from reachline.llm.neighbours import PermutationIndex

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_neighbours(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def compute_recall(neighbours_df, matrix, k=20):
    """Return recall@k against exact search. Also check the scores and their order."""
    neighbours_by_query = collect_ranked_neighbours(neighbours_df)
    hits = 0
    assert sorted(neighbours_by_query) == list(range(0, len(matrix), 20))
    for query_id, neighbours in neighbours_by_query.items():
        ids, scores = map(list, zip(*neighbours))
        exact_scores = matrix @ matrix[query_id]
        assert (
            len(ids) == k
            and query_id not in ids
            and scores == pytest.approx(exact_scores[ids], abs=1e-12)
        )
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        exact_scores[query_id] = -math.inf
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = (
        spark.read.parquet(f"{large_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    matrix = np.array([row.embedding for row in rows])
    assert compute_recall(jobs.nearest_neighbours(spark, large_dir), matrix) >= 0.95


def test_recall_across_many_tiles_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 24)) * rng.lognormal(sigma=0.5, size=(3_000, 1))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    neighbours_df = PermutationIndex.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), 20, block_rows=120
    )
    assert compute_recall(neighbours_df, matrix) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vector = np.random.default_rng(2).normal(size=37).tolist()
    vectors = spark.createDataFrame([(i, vector) for i in range(400)], VECTORS_SCHEMA)
    neighbours_df = PermutationIndex.build(vectors).search(
        vectors.where("vec_id = 2"), 5, block_rows=150
    )
    assert [vec_id for vec_id, _ in collect_ranked_neighbours(neighbours_df)[2]] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.5]),
        (None, [9.0, 9.0]),
    ]
    vectors = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 3)), VECTORS_SCHEMA
    )
    vectors = vectors.selectExpr("*", "1 AS nearest", "2 AS tile", "3 AS score")
    assert collect_ranked_neighbours(
        PermutationIndex.build(vectors).search(vectors, 20)
    ) == {
        0: [(1, 3.0), (2, 0.0)],
        1: [(0, 3.0), (2, -3.0)],
        2: [(0, 0.0), (1, -3.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    query = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    assert PermutationIndex.build(vectors).search(query, 20).collect() == []
