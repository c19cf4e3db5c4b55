"""Feed readiness and gap detection for report windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, concat_ws, explode, lit, sequence, when

from mastline.functions.clock import timestamp_literal
from mastline.functions.text import blank_to_null
from mastline.functions.windows import TumblingWindows

# Ledger flag for each feed. The flags share no bits, so a bitwise OR equals the sum of the distinct flags.
FEED_FLAGS = {"data": 1, "location": 10, "voice": 100}
ALL_FEEDS = sum(FEED_FLAGS.values())

WAIT, READY, DONE = "WAIT", "READY", "DONE"
WINDOW_KEY = ["report_name", "report_time"]


def feed_arrivals(task_log: DataFrame) -> DataFrame:
    """Return the feed completion entries from the task log, mapping unrecognised flags to 0."""
    flag = when(col("flag").isin(*FEED_FLAGS.values()), col("flag")).otherwise(0)
    arrivals = task_log.where(col("entry_kind") == "FEED").dropna(subset=WINDOW_KEY)
    return arrivals.select(*WINDOW_KEY, flag.alias("flag"), "logged_at")


def compute_readiness(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate arrivals into a combined ``flag`` and ``status`` per report window. Duplicate feeds count once."""
    flag = bit_or("flag")
    status = when(flag == ALL_FEEDS, READY).otherwise(WAIT)
    return arrivals.groupBy(*WINDOW_KEY).agg(
        flag.alias("flag"), status.alias("status"), *extra_aggs
    )


def feed_names(present: bool) -> Column:
    """Return the comma-separated names of the feeds present in (or missing from) ``flag``, or null if none."""
    names = (
        when((col("flag").bitwiseAND(flag) != 0) == present, name)
        for name, flag in FEED_FLAGS.items()
    )
    return blank_to_null(concat_ws(",", *names))


def gaps(
    arrivals: DataFrame, report_names: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Classify each expected window of the given reports as missing, partial or complete."""
    if windows.ends is None:
        raise ValueError("gaps can only be listed for a bounded range of windows")
    report_times = lit(None).cast("array<timestamp_ntz>")
    if windows.ends:
        report_times = sequence(
            timestamp_literal(min(windows.ends)),
            timestamp_literal(max(windows.ends)),
            lit(windows.step),
        )
    expected_windows = report_names.select(
        "report_name", explode(report_times).alias("report_time")
    )
    gap_state = when(col("flag") == 0, "missing").when(
        col("flag") == ALL_FEEDS, "complete"
    )
    return (
        expected_windows.where(windows.includes("report_time"))
        .join(compute_readiness(arrivals), WINDOW_KEY, "left")
        .fillna({"flag": 0})
        .select(
            *WINDOW_KEY,
            (col("report_time") - windows.step).alias("window_start"),
            "flag",
            gap_state.otherwise("partial").alias("gap_state"),
            feed_names(present=False).alias("missing_feeds"),
        )
    )
