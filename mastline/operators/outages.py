"""Site outage analysis: outage intervals, call impact, availability and inactivity detection."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from mastline.functions.calls import duration, is_dropped
from mastline.functions.clock import (
    DAY,
    EPOCH,
    timestamp_literal,
    add_seconds,
    to_seconds,
)
from mastline.functions.windows import TumblingWindows
from mastline.operators.lookups import with_category, with_site
from mastline.primitives.intervals import overlap_join
from mastline.primitives.timeline import (
    Timeline,
    apply_over_timelines,
    max_before,
    sum_before,
)
from mastline.runtime import materialize

ALARM_SPAN = ("alarm_start", "alarm_stop")
ALARM_KEY = ["site_id", *ALARM_SPAN]


def get_alarm_intervals(alarms: DataFrame) -> DataFrame:
    """Return alarms as closed intervals, keeping those with a site and non-null bounds where start <= stop."""
    intervals = alarms.select(
        "site_id",
        col("alarm_time_start").alias("alarm_start"),
        coalesce("alarm_time_stop", "prdv_time_stop_webmap").alias("alarm_stop"),
    )
    return intervals.where(
        col("site_id").isNotNull() & (col("alarm_start") <= col("alarm_stop"))
    )


def merge_outages(alarms: DataFrame) -> DataFrame:
    """Merge each site's overlapping or adjacent alarms into half-open ``[outage_start, outage_stop)`` intervals."""

    def merge_intervals(df: DataFrame, timeline: Timeline) -> DataFrame:
        by_start = (
            timeline.gather(df)
            .groupBy("site_id", "alarm_start")
            .agg(F.max("alarm_stop").alias("alarm_stop"))
        )
        by_start = by_start.withColumn("at", to_seconds("alarm_start"))
        df = timeline.scan(by_start, ["at"], down_until=max_before("alarm_stop"))
        new_outage_flag = coalesce(
            col("alarm_start") > col("down_until"), lit(True)
        ).cast("long")
        grouped = timeline.scan(df, ["at"], opened=sum_before(new_outage_flag)).groupBy(
            "site_id", col("opened") + new_outage_flag
        )
        outages = grouped.agg(
            F.min("alarm_start").alias("outage_start"),
            F.max("alarm_stop").alias("outage_stop"),
        )
        return outages.select("site_id", "outage_start", "outage_stop")

    nonempty_intervals = get_alarm_intervals(alarms).where(
        col("alarm_start") < col("alarm_stop")
    )
    return materialize(
        apply_over_timelines(nonempty_intervals, ["site_id"], merge_intervals)
    )


def compute_call_impact(
    alarms: DataFrame, cdrs: DataFrame, cells: DataFrame, clear_codes: DataFrame
) -> DataFrame:
    """Count the overlapping calls, dropped calls and affected subscribers at the site of each distinct alarm."""
    outages = get_alarm_intervals(alarms).distinct()
    calls = with_category(with_site(cdrs, cells), clear_codes).select(
        "record_id",
        "msisdn",
        "site_id",
        "event_date",
        add_seconds("event_date", greatest(duration(), lit(0))).alias("end_time"),
        is_dropped().alias("dropped"),
    )
    # Deduplicate after the join, when few calls are left to shuffle.
    affected_calls = overlap_join(
        calls, ("event_date", "end_time"), outages, ALARM_SPAN, "site_id"
    )
    impact = (
        affected_calls.select(*ALARM_KEY, "record_id", "msisdn", "dropped")
        .distinct()
        .groupBy(*ALARM_KEY)
        .agg(
            count("*").alias("call_count"),
            count_if("dropped").alias("drop_calls"),
            count_distinct("msisdn").alias("subscribers"),
        )
    )
    return outages.join(impact, ALARM_KEY, "left").fillna(0)


def compute_daily_availability(
    alarms: DataFrame, cells: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each site's outage count, downtime and availability for every day in the range.

    Overlapping or adjacent alarms count as one outage. Alarms are split at midnight before they are
    merged, so even a flapping site is sorted one day at a time.
    """
    min_day, max_day = (
        lit(day.toordinal() - EPOCH.toordinal()).cast("long")
        for day in (first_day, last_day)
    )
    start = col("start")
    stop = col("stop")
    day_start = col("day") * DAY
    from_day = greatest(floor(start / DAY), min_day)
    to_day = least(floor((stop - 1) / DAY), max_day)
    daily_intervals = (
        get_alarm_intervals(alarms)
        .select(
            "site_id",
            to_seconds("alarm_start").alias("start"),
            to_seconds("alarm_stop").alias("stop"),
        )
        .where((start < stop) & (from_day <= to_day))
        .withColumn("day", explode(sequence(from_day, to_day)))
        .groupBy("site_id", "day", greatest(start, day_start).alias("start"))
        .agg(F.max(least(stop, day_start + DAY)).alias("stop"))
    )
    preceding_window = (
        Window.partitionBy("site_id", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    downtime = (
        daily_intervals.withColumn("down_until", F.max(stop).over(preceding_window))
        .groupBy("site_id", "day")
        .agg(
            count_if(coalesce(start > col("down_until"), lit(True))).alias("outages"),
            F.sum(greatest(stop - greatest(start, "down_until"), lit(0))).alias(
                "outage_seconds"
            ),
        )
    )
    days = when(min_day <= max_day, sequence(min_day, max_day))
    site_days = cells.select("site_id").distinct().withColumn("day", explode(days))
    return (
        site_days.join(downtime, ["site_id", "day"], "left")
        .fillna(0)
        .select(
            "site_id",
            date_from_unix_date(col("day").cast("int")).alias("report_day"),
            "outages",
            "outage_seconds",
            (1 - col("outage_seconds") / DAY).alias("availability"),
        )
    )


def find_silent_windows(
    locations: DataFrame,
    cells: DataFrame,
    alarms: DataFrame,
    until: datetime,
    lookback_days: int = 7,
    min_active_days: int = 5,
) -> DataFrame:
    """Find windows up to ``until`` with no location updates at a site that is usually active at that time of day."""
    windows = TumblingWindows()
    site_window_key = ["site_id", "report_time"]
    active_windows = (
        with_site(windows.assign(locations, "date_occurrence"), cells)
        .select(*site_window_key)
        .distinct()
    )
    # Explode each active window to its own day and to the same time on each of the next lookback_days days.
    silent_windows = (
        active_windows.withColumn(
            "days_on", explode(sequence(lit(0), lit(lookback_days)))
        )
        .withColumn("report_time", add_seconds("report_time", col("days_on") * DAY))
        .where(col("report_time") <= timestamp_literal(until))
        .groupBy(*site_window_key)
        .agg(count("*").alias("active_days"), F.min("days_on").alias("days_silent"))
        .where((col("days_silent") > 0) & (col("active_days") >= min_active_days))
        .drop("days_silent")
    )
    silent_windows = materialize(silent_windows)
    intervals = silent_windows.withColumns(
        {
            "opens": col("report_time") - windows.step,
            "closes": col("report_time") - timedelta.resolution,
        }
    )
    overlaps = overlap_join(
        intervals,
        ("opens", "closes"),
        get_alarm_intervals(alarms).distinct(),
        ALARM_SPAN,
        "site_id",
    )
    alarm_windows = overlaps.select(
        *site_window_key, lit(True).alias("has_alarm")
    ).distinct()
    return silent_windows.join(alarm_windows, site_window_key, "left").fillna(
        {"has_alarm": False}
    )
