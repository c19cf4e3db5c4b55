"""Call histories for the support desk: the end-to-end pipeline and its individual stages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastline.functions.clock import timestamp_literal, parse_input_time
from mastline.operators import history
from mastline.sources.tables import Tables

ENRICHED_COLUMNS = """
    record_id subscriber msc msisdn start_time end_time imei imsi model band thelac cellid
    site_id latitude longitude bs_type bs_band category description_full""".split()


def call_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    subscribers: list[str] | None = None,
) -> DataFrame:
    """Build the cleaned, enriched call history for all or selected subscribers over an inclusive time range."""
    tables = Tables(spark, data_dir, (start, end))
    cdr_filter = col("event_date").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    if subscribers is not None:
        cdr_filter &= col("msisdn").isin(subscribers)
    dimensions = tables.each(
        "clear_codes", "cells", "devices", "alarms", "site_problems"
    )
    return history.call_history(
        tables.read("cdrs", cdr_filter),
        *dimensions,
        few_subscribers=subscribers is not None,
    )


def subscriber_call_lookup(
    spark: SparkSession, data_dir: str, *, subscriber: str, time_from: str, time_to: str
) -> DataFrame:
    """Look up one subscriber's calls between two timestamps in day.month.year format, ordered by start time."""
    start = parse_input_time(time_from)
    end = parse_input_time(time_to)
    return call_history(
        spark, data_dir, start=start, end=end, subscribers=[subscriber]
    ).orderBy("id")


def cdr_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize switch CDRs to a common schema, selecting parties, handset, duration and cell by record type."""
    return history.normalize(Tables(spark, data_dir).read("cdrs"))


def cdr_switch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls recorded by two switches and drop calls to routing numbers."""
    return history.drop_switch_duplicates(cdr_normalize(spark, data_dir))


def cdr_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each call with its termination cause, site, coordinates, bands, handset model and end time."""
    dimensions = Tables(spark, data_dir).each("clear_codes", "cells", "devices")
    return history.enrich(cdr_normalize(spark, data_dir), *dimensions).select(
        *ENRICHED_COLUMNS
    )


def call_alarm_overlap(
    spark: SparkSession, data_dir: str, *, any_overlap: bool = False
) -> DataFrame:
    """Flag calls that start or end during an outage alarm at their site. With ``any_overlap``, flag all overlaps."""
    flagged = history.flag_alarms(
        _load_calls_with_cell(spark, data_dir),
        Tables(spark, data_dir).read("alarms"),
        any_overlap,
    )
    return flagged.select("record_id", "site_id", "start_time", "end_time", "alarms")


def call_alarm_any_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calls that overlap an outage alarm at their site, including alarms fully contained in the call."""
    return call_alarm_overlap(spark, data_dir, any_overlap=True)


def call_site_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the site's known problem to each call, using a default message if there is none."""
    call_sites = _load_calls_with_cell(spark, data_dir).select("record_id", "site_id")
    return history.with_site_problem(
        call_sites, Tables(spark, data_dir).read("site_problems")
    )


def call_leg_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per call by removing interconnect legs and repeated failed attempts."""
    deduplicated = history.deduplicate_calls(cdr_normalize(spark, data_dir))
    return deduplicated.select(
        "subscriber",
        "id",
        "record_id",
        "rec_type",
        "start_time",
        "end_time",
        "duration",
    )


def call_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous counterparty, preceding idle time and Unix timestamp to each cleaned call."""
    sequenced = history.sequence_calls(cdr_normalize(spark, data_dir))
    return sequenced.select(
        "subscriber",
        "id",
        "record_id",
        "start_time",
        "prev_b_num",
        "weight",
        "unix_time",
    )


def _load_calls_with_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = history.with_end_time(cdr_normalize(spark, data_dir))
    return history.with_cell(calls, Tables(spark, data_dir).read("cells"))
