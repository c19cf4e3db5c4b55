"""Forecast next week's subscriber counts per site and report window."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    hour,
    lit,
    sequence,
    weekday,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.clock import timestamp_literal
from mastline.functions.windows import TumblingWindows
from mastline.operators.lookups import with_site
from mastline.runtime import materialize_with_metrics

# Pseudo-count, in subscriber-windows, used to smooth a site's seasonal profile towards the network's.
PRIOR_LOAD = 40.0
SATURDAY = 5


def forecast_load(
    locations: DataFrame,
    cells: DataFrame,
    train_start: datetime,
    train_end: datetime,
    horizon_days: int = 7,
) -> DataFrame:
    """Return each site's forecast and actual load for the ``horizon_days`` after ``train_end``.

    The model is seasonal. A site's total load is distributed over time slots, where a slot is a time
    of day on either a weekday or a weekend. Slot shares are smoothed towards the network-wide shares,
    which reduces noise for low-traffic sites.
    """
    train_windows = TumblingWindows.covering(train_start, train_end)
    forecast_end = train_end + timedelta(days=horizon_days)
    window_start = col("report_time") - train_windows.step
    slot = (weekday(window_start) >= SATURDAY).cast("int") * 24 + hour(window_start)
    starts = [end - train_windows.step for end in train_windows.ends]
    windows_per_slot = Counter(
        (start.weekday() >= SATURDAY) * 24 + start.hour for start in starts
    )

    windowed = TumblingWindows.covering(train_start, forecast_end).assign(
        locations.where(all_not_null("msisdn")), "date_occurrence"
    )
    loads = (
        with_site(windowed, cells)
        .groupBy("site_id", "report_time")
        .agg(count_distinct("msisdn").alias("actual"))
    )
    is_train = col("report_time") <= timestamp_literal(train_end)
    loads, metrics = materialize_with_metrics(
        loads, network_load=F.sum(when(is_train, col("actual")))
    )

    site_slots = (
        loads.where(is_train)
        .groupBy("site_id", slot.alias("slot"))
        .agg(F.sum("actual").alias("slot_load"))
    )
    site_totals = site_slots.groupBy("site_id").agg(
        F.sum("slot_load").alias("site_load")
    )
    network_share = F.sum("slot_load") / lit(metrics["network_load"])
    network_profile = site_slots.groupBy("slot").agg(network_share.alias("usual_share"))

    smoothed_share = (col("slot_load") + PRIOR_LOAD * col("usual_share")) / (
        col("site_load") + PRIOR_LOAD
    )
    n_windows = create_map(
        *(lit(value) for pair in windows_per_slot.items() for value in pair)
    )[col("slot")]
    forecast_times = sequence(
        timestamp_literal(train_windows.ends[-1] + train_windows.step),
        timestamp_literal(forecast_end),
        lit(train_windows.step),
    )
    return (
        site_totals.withColumn("report_time", explode(forecast_times))
        .withColumn("slot", slot)
        .join(site_slots, ["site_id", "slot"], "left")
        .join(network_profile, "slot", "left")
        .join(loads, ["site_id", "report_time"], "left")
        .fillna(0)
        .select(
            "site_id",
            "report_time",
            "actual",
            coalesce(col("site_load") * smoothed_share / n_windows, lit(0.0)).alias(
                "forecast"
            ),
        )
    )
