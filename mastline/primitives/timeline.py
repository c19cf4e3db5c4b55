"""Skew-tolerant window computations over each key's rows in time order.

A window partitioned by subscriber puts a call centre's whole history into one task. To avoid this, a sample
first identifies the hot keys: those with too many rows for one task, regardless of their share of the table.
Regular keys use plain windows after a single shuffle, with the partition count based on the row count. A hot
key's rows are split into consecutive blocks. Each block is aggregated to one row, a window over those rows
computes what the preceding and following blocks contribute, and the blocks are then processed in parallel, again
in partitions sized by row count. Both strategies give the same result, so sampling only affects performance.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from mastline.functions import ColumnOrName, column
from mastline.primitives import repeat_rows, with_group_totals
from mastline.runtime import CORES, HOT_KEY_ROWS, TASK_ROWS, materialize

BLOCKS_PER_CORE = 48
MAX_BLOCKS = 50_000
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class WindowAggregate:
    """A value computed for each row from its preceding or following rows.

    ``over`` evaluates it over a window. ``total`` reduces a block's values, given their sort keys, to
    a partial aggregate that represents the whole block.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    total: Callable[[str, Column], Column]


def previous(value: ColumnOrName) -> WindowAggregate:
    """Return the previous row's value, or null for the first row."""
    return WindowAggregate(
        column(value), lambda name, window: lag(name).over(window), max_by
    )


def following(value: ColumnOrName) -> WindowAggregate:
    """Return the next row's value, or null for the last row."""
    return WindowAggregate(
        column(value), lambda name, window: lead(name).over(window), min_by
    )


def next_known(value: ColumnOrName) -> WindowAggregate:
    """Return the first non-null value after the current row."""
    return WindowAggregate(
        column(value),
        lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name, sort_key: min_by(name, when(col(name).isNotNull(), sort_key)),
    )


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return WindowAggregate(
        column(value).cast("long"),
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_frame(window)), lit(0)
        ),
        lambda name, sort_key: F.sum(name),
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum over all preceding rows, or null for the first row."""
    return WindowAggregate(
        column(value),
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda name, sort_key: F.max(name),
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations for keys that each fit in one task. ``size`` is the estimated total row count."""

    keys: Sequence[str]
    size: int = 0

    def per(self, key_column: str) -> Self:
        """Return a timeline that is also partitioned by ``key_column``."""
        return replace(self, keys=[*self.keys, key_column])

    def gather(self, rows: DataFrame) -> DataFrame:
        """Partition the rows for efficient grouping by the keys and any additional columns."""
        return self._spread(rows, self.keys)

    def tally(self, rows: DataFrame) -> DataFrame:
        """Apply :meth:`gather` and add ``copies``, the number of identical rows that each row represents.

        Duplicates are collapsed only when there could be too many of them for one task.
        """
        return self.gather(rows).withColumn("copies", lit(1).cast("long"))

    def untally(self, rows: DataFrame) -> DataFrame:
        """Undo :meth:`tally`, returning each row ``copies`` times."""
        return rows.drop("copies")

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows if this timeline implementation reads them more than once."""
        return rows

    def with_least(
        self, rows: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        """Add the per-key minimum of ``value_column`` to rows prepared by :meth:`settle`."""
        return rows.withColumn(
            output_column, F.min(value_column).over(Window.partitionBy(*self.keys))
        )

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        totals_source: DataFrame | None = None,
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Add one column per window aggregate, computed per key in ascending ``order_by`` order.

        ``totals_source`` must give the same totals as ``rows`` and be cheap to read; it avoids materializing ``rows``.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return _apply_window_aggregates(
            _with_aggregate_inputs(rows, aggregates), aggregates, window
        )

    def _spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition by the given columns, deriving the partition count from the timeline's row count.

        A task holds one copy of its rows per sort order. Spark would size partitions by compressed shuffle
        bytes alone, so the row count is used instead.
        """
        spark = rows.sparkSession
        num_tasks = math.ceil(self.size / TASK_ROWS.of(spark))
        return (
            rows.repartition(max(num_tasks, _get_parallelism(spark)), *by)
            if num_tasks > 1
            else rows.repartition(*by)
        )


@dataclass(frozen=True)
class BlockedTimeline(Timeline):
    """Window operations for hot keys that must be split across tasks. ``size`` is the estimated total row count."""

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows

    def tally(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    def untally(self, rows: DataFrame) -> DataFrame:
        return repeat_rows(rows, "copies")

    def settle(self, rows: DataFrame) -> DataFrame:
        return materialize(rows)

    def with_least(
        self, rows: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        keyed = rows.withColumn("_key", struct(*self.keys))
        return with_group_totals(
            keyed, "_key", F.min(value_column).alias(output_column)
        ).drop("_key")

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        totals_source: DataFrame | None = None,
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        if totals_source is None:
            rows = totals_source = self.settle(rows)
        block_keys = [*self.keys, "_block"]
        boundaries = _sample_block_boundaries(totals_source, order_by, self.size)
        rows, totals_source = (
            _with_block_id(_with_aggregate_inputs(df, aggregates), order_by, boundaries)
            for df in (rows, totals_source)
        )
        block_totals = totals_source.groupBy(*block_keys).agg(
            *(
                agg.total(name, struct(*order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # With high-cardinality keys, there are nearly as many block totals as rows.
        block_totals = self._spread(block_totals, self.keys)
        # A sentinel row at each end of a block holds the contribution of the other blocks.
        sentinels = _apply_window_aggregates(
            block_totals, aggregates, Window.partitionBy(*self.keys).orderBy("_block")
        )
        sentinels = sentinels.withColumn("_edge", explode(lit([-1, 1])))
        padded = rows.withColumn("_edge", lit(0)).unionByName(
            sentinels, allowMissingColumns=True
        )
        windowed = _apply_window_aggregates(
            self._spread(padded, block_keys),
            aggregates,
            Window.partitionBy(*block_keys).orderBy("_edge", *order_by),
        )
        return windowed.where(col("_edge") == 0).drop("_block", "_edge")


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to all rows, choosing each key's timeline implementation by its row count."""
    size, hot_key_counts = _estimate_row_counts(rows, keys)
    if not hot_key_counts:
        return transform(rows, Timeline(keys, size))
    if len(hot_key_counts) > MAX_HOT_KEYS:
        return transform(rows, BlockedTimeline(keys, rows.count()))
    is_hot = xxhash64(*keys).isin(list(hot_key_counts))
    hot_size = sum(hot_key_counts.values())
    regular_result = transform(rows.where(~is_hot), Timeline(keys, size - hot_size))
    return regular_result.unionByName(
        transform(rows.where(is_hot), BlockedTimeline(keys, hot_size))
    )


def _estimate_row_counts(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Estimate the total row count and the row counts of up to ``MAX_HOT_KEYS + 1`` hot keys, by key hash."""
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = (
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
    )
    total_and_hot = sample_counts.where(
        col("hash").isNull() | (col("count") > threshold * fraction)
    )
    estimates = {
        key: round(count / fraction)
        for key, count in total_and_hot.orderBy(desc("count")).take(MAX_HOT_KEYS + 2)
    }
    return estimates.pop(None, 0), estimates


def _sample_block_boundaries(
    rows: DataFrame, order_by: Sequence[str], size: int
) -> list[dict]:
    """Sample sorted block boundaries: several per core, and enough to keep blocks below the hot key threshold.

    Blocks therefore cover shorter ranges where rows are dense, and even a single high-volume second is split.
    """
    spark = rows.sparkSession
    num_blocks = min(
        max(BLOCKS_PER_CORE * _get_parallelism(spark), size // HOT_KEY_ROWS.of(spark)),
        MAX_BLOCKS,
    )
    sample = rows.select(struct(*order_by).alias("position")).sample(
        num_blocks / max(size, num_blocks), seed=0
    )
    return json.loads(
        sample.agg(to_json(sort_array(collect_list("position")))).first()[0]
    )


def _with_block_id(
    rows: DataFrame, order_by: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add a ``_block`` id that is non-decreasing in sort order and increases at each boundary."""
    rows = rows.withColumns({"_position": struct(*order_by), "_block": lit(0)})
    array_type = ArrayType(rows.schema["_position"].dataType)
    # Binary search: each level splits every current block at its middle boundary.
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])), array_type
        )
        in_upper_half = (get(midpoints, col("_block")) <= col("_position")).eqNullSafe(
            True
        )
        rows = rows.withColumn("_block", 2 * col("_block") + in_upper_half.cast("int"))
    return rows.drop("_position")


def _get_parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, CORES.of(spark))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_aggregate_inputs(
    rows: DataFrame, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns({name: agg.value for name, agg in aggregates.items()})


def _apply_window_aggregates(
    rows: DataFrame, aggregates: dict[str, WindowAggregate], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(name, window) for name, agg in aggregates.items()}
    )
