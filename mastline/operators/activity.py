"""Subscriber counts per cell and report window from the location, data and voice feeds.

Each feed assigns a subscriber to the cell where they were last seen in the window. This uses partial
aggregation before the shuffle, so a skewed subscriber or cell key contributes only one row
per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    unix_date,
    when,
)

from mastline.functions.calls import INCOMING, OUTGOING, has_record_type, tac
from mastline.functions.windows import TumblingWindows
from mastline.operators.lookups import CELL_KEY, select_cell_inventory, with_device_type
from mastline.primitives import union_all

# Maps each count column to its device types (exact match). All remaining types count as "others".
DEVICE_CLASSES = {
    "phones": ("Phone",),
    "smartphones": ("Smartphone", "SmartPhone", "Mobile Phone/Feature phone"),
    "modems": ("USB modem", "Modem"),
    "routers": ("WLAN Router", "Router"),
    "tablets": ("Tablet",),
    "network_devices": ("Network device",),
    "data_cards": ("Data card",),
    "laptops": ("Laptop",),
}

# Code of the operator branch that issues the report.
BRANCH = "СтФ"

WINDOW_CELL_KEY = ["report_time", *CELL_KEY]
SITE_COLUMNS = ["bs_type", "latitude", "longitude"]
REPORT_COUNTS = [
    "vlr_count",
    "data_count",
    "voice_count",
    "old_subs_count",
    "phones",
    "smartphones",
    "modems",
    "routers",
    "tablets",
    "data_cards",
    "network_devices",
    "laptops",
    "others",
]

FEED_COUNTS = {"location": "vlr_count", "data": "data_count", "voice": "voice_count"}

_WINDOW_CELL_SCHEMA = "report_time timestamp_ntz, lac bigint, cellid bigint"
FEED_SCHEMAS = {
    feed: ", ".join(
        [_WINDOW_CELL_SCHEMA, *(f"{name} bigint" for name in count_columns)]
    )
    for feed, count_columns in {
        "location": [*DEVICE_CLASSES, "others", "vlr_count", "old_subs_count"],
        "data": ["data_count"],
        "voice": ["voice_count"],
    }.items()
}
REPORT_SCHEMA = f"""
    report_time timestamp_ntz, branch string, site_id bigint, lac bigint, cellid bigint, bs_type string,
    latitude double, longitude double, {", ".join(name + " bigint" for name in REPORT_COUNTS)}"""


def last_seen(
    windowed: DataFrame, time_column: str, *extra_columns: Column
) -> DataFrame:
    """Return the cell key and any extra columns from each subscriber's latest row in each window.

    Ties are broken by the highest ``record_id``. Rows with a null ``msisdn`` are treated as one subscriber.
    """
    latest = max_by(struct(*CELL_KEY, *extra_columns), struct(time_column, "record_id"))
    return (
        windowed.groupBy("report_time", "msisdn")
        .agg(latest.alias("latest"))
        .select("report_time", "msisdn", "latest.*")
    )


def device_census(
    locations: DataFrame, devices: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Count subscribers per window and cell by their latest location update, in total and by device class."""
    subscribers = last_seen(
        windows.assign(locations, "date_occurrence"),
        "date_occurrence",
        tac("imei").alias("tac"),
    )
    class_counts = {
        name: count_if(col("device_type").isin(*types))
        for name, types in DEVICE_CLASSES.items()
    }
    return (
        with_device_type(subscribers, devices)
        .groupBy(*WINDOW_CELL_KEY)
        .agg(
            *(count_expr.alias(name) for name, count_expr in class_counts.items()),
            (count("*") - sum(class_counts.values())).alias("others"),
            count("msisdn").alias("vlr_count"),
            lit(0).cast("long").alias("old_subs_count"),
        )
    )


def data_users(sessions: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Count subscribers per window and cell by their latest data session; ties count in every tied cell."""
    visits = (
        windows.assign(sessions.where(col("msisdn").isNotNull()), "open_time")
        .groupBy(*WINDOW_CELL_KEY, "msisdn")
        .agg(F.max("open_time").alias("opened"))
    )
    latest_first = Window.partitionBy("report_time", "msisdn").orderBy(desc("opened"))
    latest_visits = visits.withColumn("place", rank().over(latest_first)).where(
        col("place") == 1
    )
    return latest_visits.groupBy(*WINDOW_CELL_KEY).agg(count("*").alias("data_count"))


def voice_users(cdrs: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Count subscribers per window and cell by their latest outgoing or incoming call."""
    calls = windows.assign(
        cdrs.where(has_record_type(OUTGOING, INCOMING)), "event_date"
    )
    return (
        last_seen(calls, "event_date")
        .groupBy(*WINDOW_CELL_KEY)
        .agg(count("msisdn").alias("voice_count"))
    )


def merge_feeds(
    location_counts: DataFrame,
    data_counts: DataFrame,
    voice_counts: DataFrame,
    cells: DataFrame,
    branch: str = BRANCH,
) -> DataFrame:
    """Build the cell report by combining the three feeds' counts and adding each cell's site and coordinates.

    Data gateways report many nonexistent cells, so a cell seen only in data sessions is included only
    if it is in the inventory. Rows with an incomplete cell key are kept with all counts set to 0.
    """
    has_complete_key = col("lac").isNotNull() & col("cellid").isNotNull()
    merged = (
        union_all([location_counts, data_counts, voice_counts])
        .groupBy(*WINDOW_CELL_KEY)
        .agg(
            *(
                coalesce(when(has_complete_key, F.sum(name)), lit(0)).alias(name)
                for name in REPORT_COUNTS
            ),
            bool_or(col("data_count").isNull()).alias("confirmed"),
        )
    )
    return (
        merged.join(
            select_cell_inventory(cells, "site_id", *SITE_COLUMNS), CELL_KEY, "left"
        )
        .where(col("confirmed") | col("site_id").isNotNull())
        .select(
            "report_time",
            lit(branch).alias("branch"),
            "site_id",
            *CELL_KEY,
            *SITE_COLUMNS,
            *REPORT_COUNTS,
        )
    )


def staleness(reported: DataFrame, current: DataFrame, metric: str) -> DataFrame:
    """Compare a feed's reported and current subscriber totals per window, and count the cells that differ."""
    combined = union_all(
        [
            reported.withColumnRenamed(metric, "reported"),
            current.withColumnRenamed(metric, "known"),
        ]
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("reported", "known")
    ]
    stale_cells = count_if(col("reported") != col("known")).alias("stale_cells")
    return (
        combined.groupBy(*WINDOW_CELL_KEY)
        .agg(*totals)
        .groupBy("report_time")
        .agg(*totals, stale_cells)
    )


def network_rollup(report: DataFrame) -> DataFrame:
    """Sum the cell report per window by site, by radio technology and for the whole network."""
    level = when(grouping("site_id") == 0, "site").when(
        grouping("bs_type") == 0, "technology"
    )
    grouping_sets = [
        ("report_time", "site_id"),
        ("report_time", "bs_type"),
        ("report_time",),
    ]
    count_columns = ["vlr_count", "data_count", "voice_count", "smartphones"]
    return (
        report.groupingSets(grouping_sets, "report_time", "site_id", "bs_type")
        .agg(
            level.otherwise("network").alias("rollup_level"),
            count("*").alias("cell_count"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select(
            "report_time",
            "rollup_level",
            "site_id",
            "bs_type",
            "cell_count",
            *count_columns,
        )
    )


def busy_windows(locations: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Compute the peak window, mean load and rolling 7-day peak for each cell and day."""
    updates = windows.assign(
        locations.where(col("msisdn").isNotNull()), "date_occurrence"
    )
    loads = (
        last_seen(updates, "date_occurrence")
        .dropna(subset=CELL_KEY)
        .groupBy(*WINDOW_CELL_KEY)
        .count()
    )
    daily_stats = loads.groupBy(
        (col("report_time") - windows.step).cast("date").alias("report_day"), *CELL_KEY
    ).agg(
        min_by("report_time", struct(-col("count"), "report_time")).alias("peak_time"),
        F.max("count").alias("peak_count"),
        (F.sum("count") / (timedelta(days=1) / windows.step)).alias("mean_count"),
    )
    trailing_week = (
        Window.partitionBy(*CELL_KEY)
        .orderBy(unix_date("report_day"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumn("week_peak", F.max("peak_count").over(trailing_week))
