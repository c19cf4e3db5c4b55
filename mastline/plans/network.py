"""Network and feed health: outages, silent sites, unknown cells, late records and approximate aggregates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastline.functions.windows import TumblingWindows
from mastline.operators import audit, estimates, outages, presence
from mastline.sources.tables import Tables


def alarm_call_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls, dropped calls and subscribers affected by each outage alarm."""
    impact = outages.compute_call_impact(
        *Tables(spark, data_dir).each("alarms", "cdrs", "cells", "clear_codes")
    )
    return impact.withColumnsRenamed(
        {"alarm_start": "start_time", "alarm_stop": "stop_time"}
    )


def site_daily_availability(
    spark: SparkSession, data_dir: str, *, start: datetime, end: datetime
) -> DataFrame:
    """Merge overlapping alarms into outages, and report daily downtime per site up to ``end`` (exclusive)."""
    alarms, cells = Tables(spark, data_dir).each("alarms", "cells")
    return outages.compute_daily_availability(
        alarms, cells, start.date(), (end - timedelta.resolution).date()
    )


def silent_site_windows(
    spark: SparkSession, data_dir: str, *, until: datetime
) -> DataFrame:
    """Detect sites with no traffic in a normally active window, and flag whether an alarm explains the gap."""
    return outages.find_silent_windows(
        *Tables(spark, data_dir).each("locations", "cells", "alarms"), until
    )


def outage_subscriber_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outage, report the number of subscribers at the site, their outcomes and the fallback site."""
    return presence.compute_outage_fallback(
        *Tables(spark, data_dir).each("alarms", "locations", "cells")
    )


def unknown_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that carry traffic but are missing from the inventory."""
    tables = Tables(spark, data_dir)
    return audit.unknown_cells(audit.traffic(tables.feeds()), tables.read("cells"))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delay to identify the report windows that need reprocessing."""
    return audit.lateness(
        audit.traffic(Tables(spark, data_dir).feeds()), TumblingWindows()
    )


def approx_site_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct subscribers across all three feeds: by day, by month and overall."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_site_subscribers(
        audit.traffic(tables.feeds()), tables.read("cells")
    )


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail call durations per month, termination category and radio technology."""
    return estimates.estimate_duration_quantiles(
        *Tables(spark, data_dir).each("cdrs", "clear_codes", "cells")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.004
) -> DataFrame:
    """Find the subscribers and cells that account for a disproportionate share of each feed."""
    return estimates.find_heavy_hitters(
        audit.traffic(Tables(spark, data_dir).feeds()), min_share
    )
