"""Range joins against closed time intervals, implemented as equi-joins on a key and an hourly slot.

Slots wrap around after ``NUM_SLOTS`` hours. An interval is exploded into every slot it overlaps, so even
a very long one produces at most ``NUM_SLOTS`` rows, and an exact timestamp comparison filters out the
rare slot collision from another cycle. At a site with thousands of alarms, a call is therefore compared
only with the few alarms in its own slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from mastline.functions import ColumnOrName
from mastline.functions.clock import HOUR, to_seconds
from mastline.runtime import broadcast_if_small

NUM_SLOTS = 2048

# Names of an interval's start and end columns; both bounds are inclusive.
Span = tuple[str, str]


def overlap_join(
    events: DataFrame,
    event_span: Span,
    intervals: DataFrame,
    interval_span: Span,
    join_key: str,
) -> DataFrame:
    """Join events to overlapping intervals with the same key, returning each pair exactly once."""
    overlap_start = greatest(event_span[0], interval_span[0])
    overlap_end = least(event_span[1], interval_span[1])
    index = _explode_slots(intervals, join_key, interval_span)
    pairs = _explode_slots(events, join_key, event_span).join(
        broadcast_if_small(index, index.count()), [join_key, "_slot"]
    )
    return pairs.where(
        (overlap_start <= overlap_end) & (col("_slot") == _slot(overlap_start))
    ).drop("_slot")


def flag_covered(
    events: DataFrame,
    time_cols: Sequence[str],
    intervals: DataFrame,
    interval_span: Span,
    join_key: str,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true when any of the event's ``time_cols`` falls within an interval with the same key.

    Overlapping intervals are trimmed first so that at most one matches any timestamp. The join therefore
    cannot fan out, and the events need no shuffle for deduplication.
    """
    start_col, end_col = interval_span
    interval_slots = _explode_slots(intervals, join_key, interval_span)
    preceding_window = (
        Window.partitionBy(join_key, "_slot")
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index = (
        interval_slots.groupBy(join_key, "_slot", start_col)
        .agg(F.max(end_col).alias("_stop"))
        .withColumn("_taken", F.max("_stop").over(preceding_window))
        .where(col("_taken").isNull() | (col("_stop") > col("_taken")))
        .withColumnsRenamed({join_key: "_key", start_col: "_start"})
    )
    index = broadcast_if_small(index, interval_slots.count())
    events = events.withColumn(flag_col, lit(False))
    for time in map(col, time_cols):
        in_interval = time.between(col("_start"), col("_stop")) & coalesce(
            time > col("_taken"), lit(True)
        )
        same_slot = (col(join_key) == col("_key")) & (_slot(time) == col("_slot"))
        events = events.join(index, same_slot & in_interval, "left")
        events = events.withColumn(
            flag_col, col(flag_col) | col("_key").isNotNull()
        ).drop(*index.columns)
    return events


def _epoch_hour(time: ColumnOrName) -> Column:
    return floor(to_seconds(time) / HOUR)


def _slot(time: ColumnOrName) -> Column:
    return pmod(_epoch_hour(time), lit(NUM_SLOTS))


def _explode_slots(df: DataFrame, join_key: str, span: Span) -> DataFrame:
    """Explode intervals into one row per slot, dropping those with a null key, a null bound or end before start."""
    first_hour, last_hour = map(_epoch_hour, span)
    df = df.where(col(join_key).isNotNull() & (col(span[0]) <= col(span[1])))
    df = df.withColumn(
        "_slot",
        explode(sequence(first_hour, least(last_hour, first_hour + (NUM_SLOTS - 1)))),
    )
    return df.withColumn("_slot", pmod("_slot", lit(NUM_SLOTS)))
