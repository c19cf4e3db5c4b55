"""Audits of the three traffic feeds for cells missing from the inventory and late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from mastline.functions.clock import seconds_between
from mastline.functions.windows import TumblingWindows, is_late
from mastline.operators.lookups import CELL_KEY, select_cell_inventory
from mastline.primitives import union_all
from mastline.runtime import materialize
from mastline.sources.schemas import FEED_TIMES

FEED_WINDOW_KEY = ["feed", "report_time"]
DELAY_BIN_SECONDS = 1024


def traffic(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds on their common columns, adding the source table name as ``feed``."""
    return union_all(
        df.select(
            lit(name).alias("feed"),
            "record_id",
            "msisdn",
            *CELL_KEY,
            col(FEED_TIMES[name]).alias("seen_at"),
            "loaded_at",
        )
        for name, df in feeds.items()
    )


def unknown_cells(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Summarize, per feed, the cells in :func:`traffic` missing from the inventory, flagging known LACs."""
    unmatched = (
        records.join(select_cell_inventory(cells), CELL_KEY, "left_anti")
        .drop("loaded_at")
        .distinct()
    )
    cell_stats = unmatched.groupBy("feed", *CELL_KEY).agg(
        count("*").alias("records"),
        count_distinct("msisdn").alias("subscribers"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    lacs = cells.select("lac", lit(True).alias("lac_known")).distinct()
    return (
        cell_stats.join(lacs, "lac", "left")
        .select(*cell_stats.columns, "lac_known")
        .fillna({"lac_known": False})
    )


def lateness(records: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Count duplicate and late records in :func:`traffic` per feed and window, with p90 and maximum delay.

    The exact percentile takes two passes. The first builds a histogram of delays to find the bins
    containing the two ranks to interpolate between; the second counts records per second within those
    bins only. This avoids sorting a window's records, however skewed the traffic is.
    """
    deduplicated = materialize(
        windows.assign(records, "seen_at")
        .withColumns(
            {"delay": seconds_between("seen_at", "loaded_at"), "late": is_late()}
        )
        .groupBy(*FEED_WINDOW_KEY, "record_id", "delay", "late")
        .agg(count("*").alias("copies"))
        .drop("record_id")
    ).withColumn("band", floor(col("delay") / DELAY_BIN_SECONDS))
    bin_key = [*FEED_WINDOW_KEY, "band"]
    histogram = deduplicated.groupBy(*bin_key).agg(
        count("*").alias("in_band"),
        F.sum(col("copies") - 1).alias("repeats"),
        count_if("late").alias("late_records"),
        F.max("delay").alias("max_delay"),
    )
    window_spec = Window.partitionBy(*FEED_WINDOW_KEY)
    totals = {
        "records": F.sum("in_band").over(window_spec),
        "repeats": F.sum("repeats").over(window_spec),
        "late_records": F.sum("late_records").over(window_spec),
        "max_delay": F.max("max_delay").over(window_spec),
    }
    p90_rank = 0.9 * (col("records") - 1)
    preceding_count = F.sum("in_band").over(window_spec.orderBy("band")) - col(
        "in_band"
    )
    p90_bins = histogram.withColumns({**totals, "earlier": preceding_count}).where(
        (col("earlier") <= ceil(p90_rank))
        & (col("earlier") + col("in_band") > floor(p90_rank))
    )

    delay_counts = (
        deduplicated.join(materialize(p90_bins), bin_key)
        .groupBy(*bin_key, *totals, "earlier", "delay")
        .count()
    )
    cumulative_count = col("earlier") + F.sum("count").over(
        Window.partitionBy(*bin_key).orderBy("delay")
    )
    lower, upper = (
        F.min(when(col("up_to") > round_fn(p90_rank), col("delay")))
        for round_fn in (floor, ceil)
    )
    return (
        delay_counts.withColumn("up_to", cumulative_count)
        .groupBy(*FEED_WINDOW_KEY, *totals)
        .agg((lower + (upper - lower) * (p90_rank % 1)).alias("p90_delay"))
        .select(
            *FEED_WINDOW_KEY,
            "records",
            "repeats",
            "late_records",
            "p90_delay",
            "max_delay",
        )
    )
