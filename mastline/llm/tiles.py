"""Pairwise comparison of a group's two sides in bounded-size tiles, to spread skewed groups across many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mastline.llm.arrays import rebatch_by_group
from mastline.llm.frames import stage
from mastline.runtime import broadcast_if_small

# A columnar batch of rows, mapping each column name to an array.
Columns = dict[str, np.ndarray]


def split_groups_into_tiles(
    df: DataFrame, id_col: str, weight: Column, target_block_weight: int
) -> DataFrame:
    """Split each side of a ``group`` into blocks of about ``target_block_weight`` using :func:`replicate_to_tiles`."""

    def count_blocks(side_filter: Column) -> Column:
        return greatest(
            ceil(F.sum(when(side_filter, weight)) / target_block_weight), lit(1)
        )

    block_counts = df.groupBy("group").agg(
        count_blocks(col("asks")).alias("down"),
        count_blocks(~col("asks")).alias("across"),
    )
    large_groups = stage(block_counts.where(col("down") * col("across") > 1))
    with_block_counts = df.join(
        broadcast_if_small(large_groups, large_groups.count()), "group", "left"
    )
    return replicate_to_tiles(
        with_block_counts, id_col, coalesce("down", lit(1)), coalesce("across", lit(1))
    ).drop("down", "across")


def replicate_to_tiles(
    df: DataFrame, id_col: str, n_query_blocks: Column, n_candidate_blocks: Column
) -> DataFrame:
    """Replicate rows so that each query row (``asks`` is true) shares exactly one ``tile`` with each candidate row."""
    is_query = col("asks")
    block = pmod(
        xxhash64(id_col), when(is_query, n_query_blocks).otherwise(n_candidate_blocks)
    )
    opposite_block = explode(
        sequence(
            lit(0), when(is_query, n_candidate_blocks).otherwise(n_query_blocks) - 1
        )
    )
    tile = when(is_query, block * n_candidate_blocks + col("tile")).otherwise(
        col("tile") * n_candidate_blocks.cast("long") + block
    )
    return df.withColumn("tile", opposite_block).withColumn("tile", tile)


def compare_tiles(
    df: DataFrame, compare: Callable[[Columns, Columns], Columns], output_schema: str
) -> DataFrame:
    """Call ``compare`` with the query rows and candidate rows of each ``group`` and ``tile`` that has both.

    Most tiles are tiny, so they are sent to Python in batches and split there.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_starts in rebatch_by_group(batches, "group", "tile"):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            results = []
            for start, end in pairwise([*tile_starts.tolist(), len(batch)]):
                query_end = start + np.count_nonzero(columns["asks"][start:end])
                if start < query_end < end:
                    results.append(
                        compare(
                            take_rows(columns, slice(start, query_end)),
                            take_rows(columns, slice(query_end, end)),
                        )
                    )
            if results:
                yield pa.record_batch(concat_batches(results))

    partitioned_df = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("asks")
    )
    return partitioned_df.mapInArrow(compare_partition, output_schema)


def take_rows(columns: Columns, indexer: slice | np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def concat_batches(batches: Sequence[Columns]) -> Columns:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
