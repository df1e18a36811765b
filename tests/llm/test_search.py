"""Tests for exact top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pricehouse.llm.queries import nearest_embeddings
from pricehouse.llm.queries_sql import NEAREST_EMBEDDINGS
from pricehouse.llm.search import (
    VectorBlock,
    quantise,
    compute_segment_statistics,
    top_inner_products,
)
from pricehouse.sources.tables import create_literal_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates
        }
        scores = {
            vec_id: max(-(2**63), min(2**63 - 1, score))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_nearest_embeddings_match_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_EMBEDDINGS).fetchall()
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == sorted(expected)


def test_multi_block_search_with_ties_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (600, 18))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries, candidates = (
        create_literal_df(spark, data, VECTOR_SCHEMA) for data in (rows[::4], rows)
    )
    result_df = top_inner_products(queries, candidates, 5, block_values=1500)
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::4], rows, 5)


def test_upper_bounds_tighten_per_level_and_prune_candidates():
    rng = np.random.default_rng(2)
    smooth_vectors = rng.integers(-90, 90, (2000, 16)).repeat(4, axis=1)
    vectors = smooth_vectors + rng.integers(-5, 5, (2000, 64))
    upper_bounds = [
        level @ level[0] for level in compute_segment_statistics(vectors.astype(float))
    ]
    for coarse, fine in zip(upper_bounds, [*upper_bounds[1:], vectors @ vectors[0]]):
        assert (coarse >= fine - 1e-6).all()
    block = VectorBlock(np.arange(2000), vectors)
    assert 5 <= block.survivors(block, np.array([0]), 5).sum() < 20


@pytest.mark.parametrize(
    "equal_neighbours, most_left", [(1, 0.5), (8, 0.01), (32, 0.01)]
)
def test_pruning_retains_top_k_regardless_of_vector_smoothness(
    equal_neighbours, most_left
):
    segment_values = np.random.default_rng(3).normal(
        0, 32, (8000, 64 // equal_neighbours)
    )
    vectors = segment_values.astype(np.int64).repeat(equal_neighbours, axis=1)
    query_indices = np.arange(40)
    block = VectorBlock(np.arange(len(vectors)), vectors)
    candidate_mask = block.survivors(block, query_indices, 5)

    scores = vectors[query_indices] @ vectors.T
    scores[query_indices, query_indices] = scores.min()
    assert candidate_mask[scores >= np.sort(scores)[:, [-5]]].all()
    assert candidate_mask.mean() < most_left


def test_handles_edge_case_inputs(spark):
    valid_rows = [(0, [1, 2]), (1, []), (2, [3]), (3, [-1] * 5000)]
    valid_rows += [
        (4, [2**62, 2**62]),
        (5, [-(2**62), 1]),
        (9, [2**62, 2**61]),
        (10, [2**53 + 1]),
    ]
    rows = [*valid_rows, (2, [3]), (2, [-3]), (None, [9, 9]), (6, None), (7, [1, None])]
    df = create_literal_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"row": F.lit("x"), "score": F.lit("x")}
    )
    for k in (2, 20):
        actual = top_inner_products(df, df, k).collect()
        assert sorted(actual) == brute_force_top_k(valid_rows, valid_rows, k)
    assert top_inner_products(df, df.limit(0), 5).count() == 0
    assert top_inner_products(df.limit(0), df, 5).count() == 0


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, 3e38, math.inf, -math.inf, math.nan, None]
    df = create_literal_df(spark, [(values,)], "embedding array<float>")
    (quantised,) = df.select(quantise(F.col("embedding"), 256)).first()
    assert quantised == [128, -1, 2**63 - 1] + [None] * 4
