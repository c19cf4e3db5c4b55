"""Skew-resistant joins, ordered scans and graph operations that Spark does not provide."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from mastline.runtime import materialize

REPEAT_CHUNK_SIZE = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_group_totals(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that would process each group in a single task.

    The aggregates are materialized first: Spark splits a skewed join key only if both sides come directly
    from a shuffle. The input is read twice.
    """
    return df.join(materialize(df.groupBy(key).agg(*agg_exprs)), key)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive count in ``count_col``. Large counts are split across tasks."""
    count = col(count_col)
    chunks = (
        df.where(count > REPEAT_CHUNK_SIZE)
        .withColumn(
            "_done", explode(sequence(lit(0), count - 1, lit(REPEAT_CHUNK_SIZE)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_done")
        .withColumn(count_col, least(count - col("_done"), lit(REPEAT_CHUNK_SIZE)))
        .drop("_done")
    )
    chunked_df = df.where(count <= REPEAT_CHUNK_SIZE).unionByName(chunks)
    return chunked_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )
