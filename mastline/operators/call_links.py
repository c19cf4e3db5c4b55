"""Call record correlation: redials, call leg pairing, last known cells, forwarding chains and retry bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import (
    FAILED_ATTEMPT,
    FORWARDED,
    INCOMING,
    OUTGOING,
    duration,
    has_record_type,
    is_dropped,
    national,
)
from mastline.functions.clock import HOUR, from_seconds, add_seconds, to_seconds
from mastline.operators.lookups import CELL_KEY, with_category
from mastline.primitives import union_all
from mastline.primitives.asof import asof_join_nearest
from mastline.primitives.graph import resolve_chains
from mastline.primitives.timeline import (
    Timeline,
    apply_over_timelines,
    max_before,
    sum_before,
)
from mastline.runtime import materialize

BURST_GAP_SECONDS = 5


def redials(
    cdrs: DataFrame, clear_codes: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Match each dropped call to the next call between the same parties, up to ``within_seconds`` after it ends."""
    counterpart = when(has_record_type(OUTGOING), col("called_number")).otherwise(
        col("calling_number")
    )
    # In a single scan, emit a candidate event at each call's start and a probe event at each dropped call's end.
    start_event = struct("at", lit(False).alias("is_probe"))
    end_event = struct(
        (col("at") + duration()).alias("at"), lit(True).alias("is_probe")
    )
    events = with_category(
        _filter_timestamped_records(cdrs, OUTGOING, INCOMING), clear_codes
    ).select(
        "record_id",
        "msisdn",
        national(counterpart).alias("counterpart"),
        inline(
            when(is_dropped(), array(start_event, end_event)).otherwise(
                array(start_event)
            )
        ),
    )
    return asof_join_nearest(
        events, ["msisdn", "counterpart"], back=0, ahead=within_seconds
    ).select(
        "record_id",
        "msisdn",
        from_seconds("at").alias("end_time"),
        col("mark.record_id").alias("redial_record_id"),
        col("offset").alias("gap_seconds"),
    )


def pair_legs(cdrs: DataFrame, within_seconds: int = 5) -> DataFrame:
    """Match each outgoing record to the callee's incoming record that is nearest in time."""
    is_outgoing = has_record_type(OUTGOING)
    events = _filter_timestamped_records(cdrs, OUTGOING, INCOMING).select(
        "record_id",
        when(is_outgoing, col("msisdn"))
        .otherwise(national("calling_number"))
        .alias("caller"),
        when(is_outgoing, national("called_number"))
        .otherwise(col("msisdn"))
        .alias("callee"),
        "at",
        is_outgoing.alias("is_probe"),
        *CELL_KEY,
    )
    return asof_join_nearest(
        events, ["caller", "callee"], back=within_seconds, ahead=within_seconds
    ).select(
        "record_id",
        col("mark.record_id").alias("callee_record_id"),
        col("offset").alias("offset_seconds"),
        col("mark.lac").alias("callee_lac"),
        col("mark.cellid").alias("callee_cellid"),
    )


def last_known_cells(
    cdrs: DataFrame, locations: DataFrame, max_age_seconds: int = 3 * HOUR
) -> DataFrame:
    """For each call missing a cell, look up the cell from the subscriber's latest location update as of the call."""
    calls_without_cell = cdrs.where(~all_not_null(*CELL_KEY)).select(
        "record_id",
        "msisdn",
        to_seconds("event_date").alias("at"),
        lit(True).alias("is_probe"),
    )
    updates = locations.where(all_not_null(*CELL_KEY)).select(
        "record_id",
        "msisdn",
        to_seconds("date_occurrence").alias("at"),
        lit(False).alias("is_probe"),
        *CELL_KEY,
    )
    events = union_all([calls_without_cell, updates])
    return asof_join_nearest(
        events, ["msisdn"], back=max_age_seconds, ahead=0, highest_id_wins=True
    ).select(
        "record_id",
        col("mark.lac").alias("known_lac"),
        col("mark.cellid").alias("known_cellid"),
        (-col("offset")).alias("age_seconds"),
    )


def forwarding_chains(cdrs: DataFrame) -> DataFrame:
    """Resolve each subscriber's latest forwarding rule to its final destination number, flagging loops."""
    forwarded_calls = _filter_timestamped_records(cdrs, FORWARDED).withColumn(
        "target", national("forwarded_to_number")
    )
    rules = materialize(
        forwarded_calls.where(col("target").isNotNull())
        .groupBy(col("msisdn").alias("node"))
        .agg(max_by("target", struct("event_date", "record_id")).alias("target"))
    )
    return rules.join(resolve_chains(rules), "node").select(
        col("node").alias("msisdn"),
        col("target").alias("next_number"),
        col("final").alias("final_number"),
        "hops",
        col("final").isNull().alias("in_loop"),
    )


def failed_attempts(cdrs: DataFrame) -> DataFrame:
    """Return each failed attempt as a single-attempt burst, keeping its ``record_id``."""
    return _filter_timestamped_records(cdrs, FAILED_ATTEMPT).select(
        "record_id",
        "msisdn",
        col("event_date").alias("burst_start"),
        add_seconds("event_date", greatest(duration(), lit(0))).alias("burst_end"),
        lit(1).cast("long").alias("attempts"),
    )


def merge_bursts(
    bursts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS, per: Sequence[str] = ()
) -> DataFrame:
    """Merge bursts that overlap or are at most ``gap_seconds`` apart, grouped by subscriber and ``per``.

    The output can be merged again with new bursts, so a late-arriving attempt can connect two existing ones.
    """
    keys = ["msisdn", *per]

    def merge_intervals(df: DataFrame, timeline: Timeline) -> DataFrame:
        grouped = timeline.gather(df).groupBy(
            *keys, to_seconds("burst_start").alias("start")
        )
        df = grouped.agg(
            F.max(to_seconds("burst_end")).alias("end"),
            F.sum("attempts").alias("attempts"),
        )
        df = timeline.scan(df, ["start"], busy_until=max_before("end"))
        is_new_burst = coalesce(
            col("start") - col("busy_until") > gap_seconds, lit(True)
        ).cast("long")
        df = timeline.scan(df, ["start"], opened=sum_before(is_new_burst))
        merged = df.groupBy(*keys, (col("opened") + is_new_burst).alias("burst")).agg(
            from_seconds(F.min("start")).alias("burst_start"),
            from_seconds(F.max("end")).alias("burst_end"),
            F.sum("attempts").alias("attempts"),
        )
        return merged.drop("burst")

    return apply_over_timelines(bursts, keys, merge_intervals)


def _filter_timestamped_records(cdrs: DataFrame, *record_types: int) -> DataFrame:
    """Keep records of the given types with a non-null subscriber and time, adding the time in seconds as ``at``."""
    condition = has_record_type(*record_types) & all_not_null("msisdn", "event_date")
    return cdrs.where(condition).withColumn("at", to_seconds("event_date"))
