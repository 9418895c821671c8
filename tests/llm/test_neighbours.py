from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from ebbwatch.llm import neighbours
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import LONG, build_schema
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows):
    df = create_literal_df(
        spark, rows, build_schema(vec_id=LONG, embedding=ArrayType(FloatType()))
    )
    return df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("shard", "length", "block", "score"))
    )


def test_recall_with_varying_norms_dense_cluster_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 70)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    matrix[::7] = matrix[1] + 0.05 * rng.normal(size=matrix[::7].shape)
    matrix[::3] = matrix[2]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    index = neighbours.build_index(vectors_df, shard_rows=3000)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == len(matrix)
    results = sorted(index.search(vectors_df.filter("vec_id % 50 = 0"), k=10).collect())

    hits = 0
    for query_id in range(0, len(matrix), 50):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        query_results = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == pytest.approx(
            scores[[row.vec_id for row in query_results]], rel=1e-12
        )
        hits += len({row.vec_id for row in query_results} & set(exact_top_k))
    assert hits / len(results) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [-2.0, 1.0]),
        (3, [9.0, 9.0]),
    ]
    vectors_df = create_embeddings_df(
        spark,
        [*valid_rows, (4, [1.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    expected = [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, -2.0),
    ]
    for shard_rows in (2, 100):
        assert_same_rows(
            neighbours.build_index(vectors_df, shard_rows).search(vectors_df, k=5),
            expected,
        )


@pytest.mark.parametrize("size", [0, 30])
def test_saved_index_returns_same_neighbours(spark, tmp_path, size):
    vectors_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(size, 4)).tolist())
    )
    index = neighbours.build_index(vectors_df, shard_rows=10)
    path = str(tmp_path / "index")
    index.save(path)
    results = neighbours.GraphIndex.open(spark, path).search(vectors_df, k=3).collect()
    assert len(results) == 3 * size
    assert_same_rows(index.search(vectors_df, k=3), results)
