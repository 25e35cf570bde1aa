"""Test top-k search against a brute-force reference that scores every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doorstep.llm import kd_tree, queries, queries_sql
from doorstep.llm.top_k import top_k
from doorstep.sources.tables import create_small_dataframe
from tests.compare import assert_matches_sql, assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: float(np.dot(a, b)),
    "euclidean": lambda a, b: -float(np.square(np.subtract(a, b)).sum()),
}


def reference_top_k(
    vectors: dict, query_ids: list[int], k: int, metric: str
) -> list[tuple]:
    ranked = {
        query_id: sorted(
            (-SCORE_FUNCTIONS[metric](vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        for query_id in query_ids
    }
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, vec_id) in enumerate(ranked[query_id][:k], 1)
    ]


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_kd_tree_is_exact_and_prunes_most_points_in_low_dimensions(metric):
    scored_pair_counts = []

    class CountingMetric(kd_tree.METRICS[metric]):
        @staticmethod
        def scores(query_vectors, points):
            scored_pair_counts.append(len(query_vectors) * len(points))
            return kd_tree.METRICS[metric].scores(query_vectors, points)

    points = np.random.default_rng(1).integers(-40, 40, (5000, 3)).astype(float)
    _, neighbour_indices, _ = kd_tree.search(
        points,
        points[:300],
        np.full(300, -np.inf),
        np.arange(300),
        4,
        CountingMetric,
        leaf_rows=16,
    )
    all_scores = kd_tree.METRICS[metric].scores(points[:300], points)
    np.fill_diagonal(all_scores, -np.inf)
    expected = np.argsort(-all_scores, axis=1, kind="stable")[:, :4]
    assert sorted(neighbour_indices.reshape(-1, 4).tolist()) == sorted(
        expected.tolist()
    )
    assert sum(scored_pair_counts) < 0.3 * all_scores.size


@pytest.mark.parametrize(
    "metric, shard_values",
    [("inner_product", 1 << 20), ("inner_product", 90), ("euclidean", 1500)],
)
def test_top_k_handles_ties_and_many_duplicates_for_any_shard_count(
    spark, metric, shard_values
):
    rng = random.Random(2)
    vectors = {
        vec_id: [3.0, -2.0, 1.0] if vec_id % 3 == 0 else rng.choices(range(-4, 5), k=3)
        for vec_id in range(-300, 600)
    }
    vectors_df = create_small_dataframe(
        spark, vectors.items(), VECTOR_SCHEMA
    ).withColumns({"shard": lit("x"), "score": lit(0)})
    queries_df = vectors_df.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    expected = reference_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 5, metric
    )
    assert_same_rows(
        top_k(vectors_df, queries_df, 5, metric, shard_values=shard_values), expected
    )


def test_top_k_handles_malformed_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_small_dataframe(
        spark,
        [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (2, [4.0, 4.0]),
            (3, []),
            *invalid_rows,
        ],
        VECTOR_SCHEMA,
    )
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    expected = reference_top_k(
        {1: [1, 2], 2: [3, 0], 3: [0, 0]}, [1, 2, 3], 5, "inner_product"
    )
    assert_same_rows(top_k(vectors_df, queries_df, 5, shard_values=2), expected)
    assert_same_rows(
        top_k(vectors_df, queries_df.filter("query_id = 1"), 1, exclude_self=False),
        [(1, 1, 1, 5.0)],
    )
    assert (
        top_k(vectors_df.limit(0), queries_df, 5).isEmpty()
        and top_k(vectors_df, queries_df.limit(0), 5).isEmpty()
    )


def test_best_inner_products_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.best_inner_products(spark, medium_dir),
        queries_sql.BEST_INNER_PRODUCTS,
        medium_dir,
    )
