"""Subscriber mobility derived from location updates: cell stays, cell transitions and handset usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lag,
    lit,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import is_valid_imei
from mastline.functions.clock import HOUR, from_seconds, to_seconds
from mastline.functions.text import is_digits
from mastline.functions.windows import TumblingWindows
from mastline.operators.activity import last_seen
from mastline.operators.lookups import CELL_KEY
from mastline.primitives import with_group_totals
from mastline.primitives.graph import connected_components
from mastline.primitives.timeline import (
    Timeline,
    apply_over_timelines,
    following,
    previous,
    sum_before,
)
from mastline.runtime import materialize

LOCATION_COLUMNS = ["msisdn", "date_occurrence", *CELL_KEY]
UPDATE_ORDER = ["at", "record_id"]


def sessionize_cell_stays(
    locations: DataFrame, max_gap_seconds: int = 3 * HOUR
) -> DataFrame:
    """Sessionize each subscriber's updates into stays, which end on a cell change or a gap over ``max_gap_seconds``."""

    def sessionize(updates: DataFrame, timeline: Timeline) -> DataFrame:
        updates = timeline.gather(updates).distinct()
        updates = timeline.scan(
            updates,
            UPDATE_ORDER,
            at_before=previous("at"),
            cell_before=previous(struct(*CELL_KEY)),
        )
        is_same_stay = (col("cell_before") == struct(*CELL_KEY)) & (
            col("at") - col("at_before") <= max_gap_seconds
        )
        new_stay_flag = when(is_same_stay, 0).otherwise(1)
        updates = timeline.scan(updates, UPDATE_ORDER, opened=sum_before(new_stay_flag))
        return updates.groupBy(
            "msisdn", (col("opened") + new_stay_flag).alias("stay_no"), *CELL_KEY
        ).agg(
            from_seconds(F.min("at")).alias("first_seen"),
            from_seconds(F.max("at")).alias("last_seen"),
            count("*").alias("update_count"),
        )

    valid_updates = locations.where(all_not_null(*LOCATION_COLUMNS))
    valid_updates = valid_updates.select(
        "msisdn", to_seconds("date_occurrence").alias("at"), "record_id", *CELL_KEY
    )
    return apply_over_timelines(valid_updates, ["msisdn"], sessionize)


def count_cell_transitions(locations: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Count cell transitions between consecutive windows, grouped by the start hour of the later window."""
    # Reduce to one row per subscriber and window, regardless of the number of updates.
    windowed_updates = windows.assign(
        locations.where(all_not_null(*LOCATION_COLUMNS)), "date_occurrence"
    )
    latest_locations = last_seen(windowed_updates, "date_occurrence")
    prev_location = lag(struct("report_time", *CELL_KEY)).over(
        Window.partitionBy("msisdn").orderBy("report_time")
    )
    window_start = col("report_time") - windows.step
    cell_changed = (col("before.lac") != col("lac")) | (
        col("before.cellid") != col("cellid")
    )
    return (
        latest_locations.withColumn("before", prev_location)
        .where((col("before.report_time") == window_start) & cell_changed)
        .groupBy(
            hour(window_start).alias("window_hour"),
            *(col(f"before.{name}").alias(f"from_{name}") for name in CELL_KEY),
            *(col(name).alias(f"to_{name}") for name in CELL_KEY),
        )
        .agg(count("*").alias("moves"), count_distinct("msisdn").alias("subscribers"))
    )


def handset_sightings(locations: DataFrame) -> DataFrame:
    """Return the location updates that have a timestamp, a subscriber and a valid IMEI."""
    is_valid = all_not_null("msisdn", "date_occurrence") & is_valid_imei("imei")
    return locations.where(is_valid).select(
        "msisdn", "date_occurrence", "record_id", "imei"
    )


def compute_handset_periods(sightings: DataFrame) -> DataFrame:
    """Return one validity period per run of a subscriber's consecutive updates with the same handset."""

    def build_periods(updates: DataFrame, timeline: Timeline) -> DataFrame:
        updates = timeline.tally(updates).withColumn(
            "at", to_seconds("date_occurrence")
        )
        updates = timeline.scan(updates, UPDATE_ORDER, imei_before=previous("imei"))
        changes = updates.where(~col("imei").eqNullSafe(col("imei_before")))
        changes = timeline.scan(
            changes,
            UPDATE_ORDER,
            earlier=sum_before(lit(1)),
            valid_to=following("date_occurrence"),
        )
        return changes.select(
            "msisdn",
            (col("earlier") + 1).alias("period_no"),
            "imei",
            col("date_occurrence").alias("valid_from"),
            "valid_to",
        )

    return apply_over_timelines(sightings, ["msisdn"], build_periods)


def group_by_shared_handsets(locations: DataFrame) -> DataFrame:
    """Group subscribers into connected components, linked directly or transitively by shared handsets."""
    subscriber_handsets = (
        locations.select("msisdn", "imei")
        .distinct()
        .where(is_digits("msisdn") & is_valid_imei("imei"))
    )
    subscriber_handsets = materialize(subscriber_handsets)
    # Link each user of a handset to its lowest MSISDN, which connects them all without generating every pair.
    with_owner = with_group_totals(
        subscriber_handsets, "imei", F.min("msisdn").alias("owner")
    )
    components = connected_components(
        with_owner.select(col("msisdn").alias("a"), col("owner").alias("b"))
    )
    members = materialize(
        with_owner.groupBy("msisdn")
        .agg(count_if(col("msisdn") == col("owner")).alias("owns"))
        .join(components.withColumnRenamed("node", "msisdn"), "msisdn", "left")
        .withColumn("component", coalesce("component", "msisdn"))
    )
    aggregates = (
        F.min("msisdn").alias("group_id"),
        count("*").alias("subscribers"),
        F.sum("owns").alias("handsets"),
    )
    return with_group_totals(members, "component", *aggregates).drop(
        "component", "owns"
    )
