"""Daily per-subscriber aggregates across all three feeds, updated incrementally with late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastline.operators.presence import CALL_KINDS, aggregate_daily_experience
from mastline.sources.loads import LoadLog
from mastline.sources.store import Store, Table

RECORD_SCHEMA = f"""
    feed string, record_id bigint, msisdn string, site_id bigint, {" boolean, ".join(CALL_KINDS)} boolean"""
DAY_SCHEMA = """
    msisdn string, report_day date, succ_calls bigint, drop_calls bigint, zero_calls bigint, outage_calls bigint,
    data_sessions bigint, location_updates bigint, sites_seen bigint, main_site_id bigint"""


class DailyExperienceJob:
    """Stores daily aggregates and their narrow source records, as distinct sites and the main site are non-additive."""

    def __init__(self, store: Store):
        self.records = LoadLog(store, "experience_records", RECORD_SCHEMA)
        self.days = Table(store, "subscriber_days", DAY_SCHEMA, ["report_day"])

    def merge(self, records: DataFrame) -> None:
        """Store a batch of records and recompute the affected days. Each record is counted only once."""
        affected_days = {day for day, load_id in self.records.add(records)}
        self.days.replace(aggregate_daily_experience(self.records.read(affected_days)))
