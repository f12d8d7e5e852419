"""Tests for nearest-neighbour recall against brute force and for estimation error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedloom.llm import queries
from feedloom.llm.neighbours import CodeIndex, Quantizer, sign_products
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import read_column_by_id

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        )
        scored = sorted(
            (-np.cumsum(np.multiply(query, vectors[vec_id]))[-1], vec_id)
            for vec_id in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def recall(actual, expected):
    pairs = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    ]
    assert len(pairs[0]) == len(pairs[1])
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_query_recall(spark, large_tables):
    vectors = read_column_by_id(large_tables, "embeddings", "embedding")
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(
            collect_sorted_rows(queries.nearest_embeddings(spark, large_tables)),
            expected,
        )
        >= 0.99
    )


def test_blocked_search_recall_with_unnormalized_uncentred_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 24)) + 2) * rng.lognormal(0, 0.5, (900, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_small_df(spark, vectors.items(), SCHEMA)
    result_df = CodeIndex.build(df).search(
        df.where("vec_id < 150"), k=30, block_rows=128
    )
    assert (
        recall(
            collect_sorted_rows(result_df),
            brute_force_neighbours(vectors, range(150), 30),
        )
        >= 0.99
    )


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 1, (5000, 64))
    query = rng.normal(1, 1, (1, 64))
    quantizer = Quantizer({64: vectors.mean(axis=0)})
    codes, scale, shift, error_scale = quantizer.encode(vectors)
    rotated_query = quantizer.rotated(query)[0]
    products = sign_products(
        codes.T, np.bitwise_count(codes).sum(axis=1), rotated_query
    )
    errors = scale * products + shift + (quantizer.centre(64) - vectors) @ query[0]
    z_scores = errors / (error_scale * np.linalg.norm(rotated_query))
    assert z_scores.mean() == pytest.approx(0, abs=0.05)
    assert z_scores.std() < 1.1 and (np.abs(z_scores) > 3).mean() < 0.01


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [2.0, 1.0],
        3: [2.0, 1.0],
        4: [-1.0, 5.0],
        5: [1.0] * 3000,
    }
    valid_vectors[6] = [0.5] * 3000
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (2, valid_vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = create_small_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["code", "rank"], lit(0))
    )
    assert collect_sorted_rows(CodeIndex.build(df).search(df)) == list(
        brute_force_neighbours(valid_vectors, valid_vectors, 20)
    )


def test_handles_empty_input(spark):
    df = create_small_df(spark, [], SCHEMA)
    assert collect_sorted_rows(CodeIndex.build(df).search(df)) == []
