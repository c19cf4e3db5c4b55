"""Exact top-k search by inner product, with a vector-approximation file (Weber, Schek and Blott, 1998).

Each component is quantized to a one-byte cell index. Blocks of queries scan blocks of quantized vectors to get
lower and upper bounds on each score. Candidates are then reranked with the exact vectors in descending order of
upper bound (ascending lower bound on distance), until no remaining candidate can beat the k-th result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    zip_with,
)

from mastline.llm.arrays import ragged_arange
from mastline.llm.frames import stage
from mastline.llm.tiles import (
    Columns,
    compare_tiles,
    replicate_to_tiles,
    take_rows,
    concat_batches,
)
from mastline.primitives import union_all
from mastline.runtime import materialize_with_metrics, release

CELLS = 256
TILE_QUERIES = 1024
TILE_VECTORS = 16_384
QUERIES_AT_ONCE = 64
INITIAL_DEPTH_FACTOR = 4
DEPTH_GROWTH_FACTOR = 8
# Vectors with a squared norm below this limit have inner products that fit in a long.
MAX_SQUARED_LENGTH = 2.0**62


def to_fixed_point(
    rows: DataFrame, scale: int, embedding_col: str = "embedding"
) -> DataFrame:
    """Convert embeddings to fixed point, returning ``vec_id`` and the integer ``vector`` floor(scale * x).

    Vectors that are null, contain a null or non-finite component, or could overflow 64-bit scores are dropped.
    """
    scaled = transform(embedding_col, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_rows = rows.where(squared_norm < MAX_SQUARED_LENGTH)
    return valid_rows.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches the row
    with its own id, and ties go to the smaller id. Shorter vectors, including empty ones, are zero-padded. Rows with
    a null id, vector or component are dropped, and the rest are deduplicated by id. If either input is empty, the
    result is empty.
    """
    queries, query_metrics = materialize_with_metrics(
        _clean_vectors(queries), n=count("*")
    )
    # Among duplicate vectors only the k smallest ids can rank. Keep one extra in case it is the query's own id.
    vectors, vector_metrics = materialize_with_metrics(
        _best(_clean_vectors(vectors), "vector", k + 1).drop("rank"), n=count("*")
    )
    cell_edges = _compute_quantization_edges(vectors)
    quantized = stage(_quantize_vectors(vectors, cell_edges))

    results = []
    depth = INITIAL_DEPTH_FACTOR * k
    to_release = [queries, vectors, quantized]
    while True:
        candidates = _scan_candidates(
            queries,
            query_metrics["n"],
            quantized,
            vector_metrics["n"],
            cell_edges,
            k,
            depth + 1,
        )
        reranked = stage(
            _rerank_exact(
                _best(candidates, "query_id", depth + 1, desc("bound")),
                queries,
                vectors,
                k,
                depth,
            )
        )
        results.append(reranked.where("certain").drop("certain"))
        unresolved = reranked.where("NOT certain").select(
            col("query_id").alias("vec_id")
        )
        queries, query_metrics = materialize_with_metrics(
            queries.join(unresolved, "vec_id", "left_semi"), n=count("*")
        )
        to_release.append(queries)
        if not query_metrics["n"]:
            release(*to_release)
            return union_all(results)
        depth *= DEPTH_GROWTH_FACTOR


def _clean_vectors(rows: DataFrame) -> DataFrame:
    non_null = rows.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    typed = non_null.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _best(rows: DataFrame, key: str, limit: int, *order_by: Column) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by, "vec_id"))
    return rows.withColumn("rank", rank).where(col("rank") <= limit)


def _compute_quantization_edges(vectors: DataFrame) -> np.ndarray:
    """Compute approximate equal-frequency cell edges per dimension, extending the range to cover zero padding."""
    components = vectors.select(posexplode("vector").alias("dimension", "value"))
    quantiles = expr(
        f"array({', '.join(f'{cell / CELLS}D' for cell in range(1, CELLS))})"
    )
    min_edge = least(F.min("value"), lit(0))
    max_edge = greatest(F.max("value"), lit(0))
    edges = concat(
        array(min_edge),
        percentile_approx("value", quantiles, 4 * CELLS),
        array(max_edge),
    )
    by_dimension = sorted(
        components.groupBy("dimension").agg(edges.alias("edges")).collect()
    )
    return np.array([row.edges for row in by_dimension], np.float64).reshape(
        -1, CELLS + 1
    )


def _to_padded_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Extra dimensions are truncated, as they would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.repeat(np.arange(len(vectors)), lengths), ragged_arange(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _quantize_vectors(vectors: DataFrame, cell_edges: np.ndarray) -> DataFrame:
    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], len(cell_edges))
            cells = np.empty(matrix.shape, np.uint8)
            for dimension, edges in enumerate(cell_edges):
                cells[:, dimension] = np.searchsorted(edges[1:-1], matrix[:, dimension])
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "cells": [row.tobytes() for row in cells]}
            )

    return vectors.mapInArrow(quantize, "vec_id long, cells binary")


def _scan_candidates(
    queries: DataFrame,
    n_queries: int,
    quantized: DataFrame,
    n_vectors: int,
    cell_edges: np.ndarray,
    k: int,
    depth: int,
) -> DataFrame:
    """Return the top ``depth`` candidates by upper bound per query and tile, pruning any that cannot make the top k."""

    def compute_bounds(query_block: Columns, vector_block: Columns) -> Columns:
        vector_block = take_rows(vector_block, np.argsort(vector_block["vec_id"]))
        vec_ids = vector_block["vec_id"]
        query_ids = query_block["vec_id"]
        cells = np.frombuffer(b"".join(vector_block["cells"]), np.uint8).reshape(
            len(vec_ids), len(cell_edges)
        )
        low, high = (
            edges[np.arange(len(cell_edges)), cells]
            for edges in (cell_edges[:, :-1], cell_edges[:, 1:])
        )
        centres = (low + high) / 2
        # The last term allows for rounding error when products exceed the 53-bit precision of a double.
        radii = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))
        query_matrix = _to_padded_matrix(
            pa.array(query_block["vector"]), len(cell_edges)
        )
        candidates = []
        for start in range(0, len(query_matrix), QUERIES_AT_ONCE):
            batch = query_matrix[start : start + QUERIES_AT_ONCE]
            for query_id, estimate, error in zip(
                query_ids[start:], batch @ centres.T, np.abs(batch) @ radii.T
            ):
                rows = _prune_candidates(
                    estimate - error,
                    estimate + error,
                    np.flatnonzero(vec_ids != query_id),
                    k,
                )[:depth]
                upper_bound = estimate[rows] + error[rows]
                candidates.append(
                    {
                        "query_id": np.full(len(rows), query_id),
                        "vec_id": vec_ids[rows],
                        "bound": upper_bound,
                    }
                )
        return concat_batches(candidates)

    combined = union_all(
        [
            queries.withColumn("asks", lit(True)),
            quantized.withColumn("asks", lit(False)),
        ]
    )
    n_query_blocks = math.ceil(max(n_queries, 1) / TILE_QUERIES)
    n_vector_blocks = math.ceil(max(n_vectors, 1) / TILE_VECTORS)
    tiles = replicate_to_tiles(
        combined.withColumn("group", lit(0)),
        "vec_id",
        lit(n_query_blocks),
        lit(n_vector_blocks),
    )
    return compare_tiles(
        tiles, compute_bounds, "query_id long, vec_id long, bound double"
    )


def _prune_candidates(
    lower: np.ndarray, upper: np.ndarray, rows: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices in ``rows`` that could be in the top k, stably sorted by descending upper bound."""
    if len(rows) > k:
        rows = rows[upper[rows] >= np.partition(lower[rows], -k)[-k]]
    return rows[np.argsort(-upper[rows], kind="stable")]


def _rerank_exact(
    candidates: DataFrame, queries: DataFrame, vectors: DataFrame, k: int, depth: int
) -> DataFrame:
    """Return each query's top k by exact score, flagged ``certain`` if no bound beyond ``depth`` beats the k-th."""

    def sort_key(score_col: str) -> Column:
        return struct((-col(score_col)).cast("double").alias("distance"), "vec_id")

    pairs = candidates.join(vectors, "vec_id").join(
        queries.toDF("query_id", "query"), "query_id"
    )
    products = zip_with(
        "query", "vector", lambda left, right: coalesce(left * right, lit(0))
    )
    score = aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)
    query_window = Window.partitionBy("query_id")
    best_remaining = F.min(when(col("rank") > depth, sort_key("bound"))).over(
        query_window
    )
    top_matches = _best(
        pairs.withColumns({"score": score, "unread": best_remaining}),
        "query_id",
        k,
        desc("score"),
    )
    is_certain = coalesce(
        col("unread") >= F.max(sort_key("score")).over(query_window), lit(True)
    )
    return top_matches.select(
        "query_id", "rank", "vec_id", "score", is_certain.alias("certain")
    )
