"""Subscriber presence across all three feeds: daily experience, home and work sites, and outage fallback sites."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    to_date,
    weekday,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import (
    INCOMING,
    OUTGOING,
    duration,
    has_record_type,
    is_dropped,
    is_successful,
    with_fallback,
)
from mastline.functions.clock import add_seconds, to_seconds
from mastline.operators.audit import traffic
from mastline.operators.lookups import CELL_KEY, with_category, with_site
from mastline.operators.outages import ALARM_SPAN, get_alarm_intervals, merge_outages
from mastline.primitives import union_all
from mastline.primitives.intervals import flag_covered, overlap_join
from mastline.primitives.timeline import Timeline, apply_over_timelines, following

CALL_KINDS = ["succ_calls", "drop_calls", "zero_calls", "outage_calls"]
# Half-open ranges of the hour of day.
NIGHT_HOURS = (21, 6)
WORK_HOURS = (9, 18)
# How long a location update remains valid as the subscriber's current location.
PRESENCE_TIMEOUT = timedelta(hours=3)


def build_experience_records(
    feeds: Mapping[str, DataFrame],
    cells: DataFrame,
    clear_codes: DataFrame,
    alarms: DataFrame,
) -> DataFrame:
    """Union the records with a timestamp and subscriber, adding ``day``, their own cell's site and call type flags."""
    calls = with_category(feeds["cdrs"], clear_codes).select(
        lit("cdrs").alias("feed"),
        "record_id",
        "msisdn",
        col("event_date").alias("seen_at"),
        add_seconds("event_date", duration()).alias("end_time"),
        struct(*CELL_KEY).alias("own_cell"),
        with_fallback("lac", "forwarding_first_lac").alias("lac"),
        with_fallback("cellid", "forwarding_first_ci").alias("cellid"),
        is_successful().alias("succ_calls"),
        is_dropped().alias("drop_calls"),
        (duration() == 0).alias("zero_calls"),
    )
    time_cols = ("seen_at", "end_time")
    outages = get_alarm_intervals(alarms)
    flagged = flag_covered(
        with_site(calls, cells, "left"),
        time_cols,
        outages,
        ALARM_SPAN,
        "site_id",
        "outage_calls",
    )
    non_call_records = traffic(
        {name: df for name, df in feeds.items() if name != "cdrs"}
    )
    records = union_all(
        [flagged.drop("site_id", *CELL_KEY).select("*", "own_cell.*"), non_call_records]
    )
    site_records = with_site(
        records.where(all_not_null("msisdn", "seen_at")), cells, "left"
    )
    return site_records.select(
        "feed",
        "record_id",
        "msisdn",
        "site_id",
        *CALL_KINDS,
        to_date("seen_at").alias("day"),
    )


def aggregate_daily_experience(records: DataFrame) -> DataFrame:
    """Aggregate :func:`build_experience_records` output per subscriber and day, counting duplicate records once."""
    group_cols = ["msisdn", "day", "site_id"]
    deduplicated = records.groupBy(*group_cols, "feed", "record_id").agg(
        *(bool_or(kind).alias(kind) for kind in CALL_KINDS)
    )
    metric_flags = {
        **{kind: col(kind) for kind in CALL_KINDS},
        "data_sessions": col("feed") == "sessions",
        "location_updates": col("feed") == "locations",
    }
    by_site = deduplicated.groupBy(*group_cols).agg(
        count("site_id").alias("records"),
        *(count_if(flag).alias(name) for name, flag in metric_flags.items()),
    )
    return by_site.groupBy("msisdn", col("day").alias("report_day")).agg(
        *(F.sum(name).alias(name) for name in metric_flags),
        count("site_id").alias("sites_seen"),
        _top_site("site_id", "records").alias("main_site_id"),
    )


def infer_home_and_work_sites(
    feeds: Mapping[str, DataFrame], cells: DataFrame
) -> DataFrame:
    """Infer each subscriber's home site (most distinct nights) and work site (most distinct workdays)."""
    records = traffic(
        {**feeds, "cdrs": feeds["cdrs"].where(has_record_type(OUTGOING, INCOMING))}
    )
    hour = F.hour("seen_at")
    day = to_date("seen_at")
    night = when(hour >= NIGHT_HOURS[0], day).when(hour < NIGHT_HOURS[1], day - 1)
    workday = when(
        (hour >= WORK_HOURS[0]) & (hour < WORK_HOURS[1]) & (weekday(day) < 5), day
    )
    site_records = with_site(
        records.where(all_not_null("msisdn", "seen_at")), cells
    ).select(
        "feed",
        "record_id",
        "msisdn",
        "site_id",
        night.alias("night"),
        workday.alias("workday"),
    )
    by_day = (
        site_records.distinct().groupBy("msisdn", "site_id", "night", "workday").count()
    )
    by_site = by_day.groupBy("msisdn", "site_id").agg(
        count("night").alias("nights"),
        count("workday").alias("workdays"),
        *(
            F.sum(when(all_not_null(period), col("count"))).alias(f"by_{period}")
            for period in ("night", "workday")
        ),
    )
    return by_site.groupBy("msisdn").agg(
        _top_site("site_id", "nights", "by_night").alias("home_site_id"),
        F.max("nights").alias("home_nights"),
        _top_site("site_id", "workdays", "by_workday").alias("work_site_id"),
        F.max("workdays").alias("work_days"),
    )


def compute_outage_fallback(
    alarms: DataFrame, locations: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count the subscribers at each outage's site when it began, split by their next location during the outage.

    An update is valid until the subscriber's next update or ``PRESENCE_TIMEOUT``, whichever comes first,
    so it is joined to the outages that start in that interval.
    """

    def with_next_update(df: DataFrame, timeline: Timeline) -> DataFrame:
        update = struct("date_occurrence", "site_id")
        return timeline.scan(
            timeline.tally(df), ["at", "record_id"], next=following(update)
        )

    updates = with_site(
        locations.where(all_not_null("msisdn", "date_occurrence")), cells
    ).select(
        "msisdn",
        "site_id",
        "record_id",
        "date_occurrence",
        to_seconds("date_occurrence").alias("at"),
    )
    update_time = col("date_occurrence")
    next_update_time = col("next.date_occurrence")
    stays = apply_over_timelines(updates, ["msisdn"], with_next_update).withColumns(
        {
            "since": update_time + timedelta.resolution,
            "until": least(next_update_time, update_time + PRESENCE_TIMEOUT),
        }
    )
    affected_stays = overlap_join(
        stays,
        ("since", "until"),
        merge_outages(alarms),
        ("outage_start",) * 2,
        "site_id",
    )
    outage_key = ["site_id", "outage_start", "outage_stop"]
    next_site = when(next_update_time < col("outage_stop"), col("next.site_id")).alias(
        "next_site"
    )
    outcomes = affected_stays.groupBy(*outage_key, next_site).count()
    site_changed = col("next_site") != col("site_id")
    outcome_flags = {
        "stayed": ~site_changed,
        "moved": site_changed,
        "unseen": col("next_site").isNull(),
    }
    outcomes = outcomes.withColumns(
        {
            name: when(flag, col("count")).otherwise(0)
            for name, flag in outcome_flags.items()
        }
    )
    return outcomes.groupBy(*outage_key).agg(
        F.sum("count").alias("exposed"),
        *(F.sum(name).alias(name) for name in outcome_flags),
        _top_site("next_site", "moved").alias("fallback_site_id"),
    )


def _top_site(site_col: str, *count_cols: str) -> Column:
    """Return the site with the highest counts, breaking ties by lowest id; null if the first count is 0 for all sites."""
    sort_key = struct(*(-col(name) for name in count_cols), site_col)
    return F.min(when(col(count_cols[0]) > 0, sort_key))[site_col]
