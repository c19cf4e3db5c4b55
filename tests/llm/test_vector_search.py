"""Compare exact top-k vector search with a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from mastline.llm import queries, vector_search
from mastline.llm.vector_search import to_fixed_point, top_k
from mastline.runtime import create_small_df
from tests.support import rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    neighbours = []
    for query_id, query in sorted(query_vectors):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scores[:k], 1)
        ]
    return neighbours


def test_top_k_is_exact_with_coarse_cells_small_tiles_and_ties(spark, monkeypatch):
    for name, value in {
        "CELLS": 4,
        "TILE_QUERIES": 8,
        "TILE_VECTORS": 90,
        "QUERIES_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(5)
    embeddings = [
        [rng.randint(-9, 9) for _ in range(rng.choice([6, 6, 6, 3]))]
        for _ in range(200)
    ]
    embeddings += [[9] * 6] * 100 + [
        [],
        [0] * 6,
        [2**29, -(2**29) + 1],
        [2**29 + 1, -(2**29)],
    ]
    rng.shuffle(embeddings)
    vectors = list(enumerate(embeddings))
    query_vectors = [
        *vectors[::10],
        (1000, [0]),
        (1001, [2**29, 2**29 - 1, 0, 0, 0, 0, 7]),
    ]
    neighbours_df = top_k(
        create_small_df(spark, query_vectors, SCHEMA),
        create_small_df(spark, vectors, SCHEMA),
        k=5,
    )
    assert rows(neighbours_df) == brute_force_top_k(query_vectors, vectors, 5)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = [(1, [0.5, -0.0001]), (2, [1.0, 1.0]), (2, [1.0, 1.0])]
    invalid = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (7, [1e30]),
        (None, [1.0]),
    ]
    input_df = create_small_df(
        spark, valid + invalid, "vec_id long, embedding array<float>"
    )
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "query_id", "cells", "asks"], lit("mine")
    )
    vectors_df = to_fixed_point(
        input_df.withColumn("vector", lit("mine")), 1024
    ).withColumns(conflicting_columns)
    assert rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 511 * 1024),
        (2, 1, 1, 511 * 1024),
    ]


@pytest.mark.parametrize(
    ("asked", "vectors"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_top_k_is_empty_without_queries_or_candidates(spark, asked, vectors):
    assert (
        rows(
            top_k(
                create_small_df(spark, asked, SCHEMA),
                create_small_df(spark, vectors, SCHEMA),
            )
        )
        == []
    )


def test_sample_nearest_neighbours_match_brute_force(spark, sample_dir):
    embeddings = rows(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = [
        (vec_id, [math.floor(1024 * component) for component in embedding])
        for vec_id, embedding in embeddings
    ]
    query_vectors = [
        (vec_id, vector) for vec_id, vector in vectors if vec_id % 100 == 0
    ]
    assert rows(queries.nearest_vectors(spark, sample_dir)) == brute_force_top_k(
        query_vectors, vectors, 10
    )
