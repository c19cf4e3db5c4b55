"""Streaming CDR jobs that count each record exactly once, despite duplicate or late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date, unix_date, window

from mastline.functions import all_not_null
from mastline.functions.buckets import VOICE_DAILY_LAYOUT
from mastline.functions.calls import duration
from mastline.functions.clock import day_number, add_seconds
from mastline.operators.call_links import (
    BURST_GAP_SECONDS,
    failed_attempts,
    merge_bursts,
)
from mastline.operators.lookups import filter_connected_calls, with_site
from mastline.operators.outages import ALARM_KEY, ALARM_SPAN, get_alarm_intervals
from mastline.primitives import union_all
from mastline.primitives.intervals import overlap_join
from mastline.runtime import cached, materialize
from mastline.sources.bucketed import BucketedTable
from mastline.sources.loads import LoadLog
from mastline.sources.store import VersionedTable, Store, Table
from mastline.streaming.base import ArrivalLog, StreamJob


class VoiceIngestStream(StreamJob):
    """Ingests CDRs into the day-bucketed voice table.

    Records are deduplicated against the table itself, so replaying a batch is idempotent.
    """

    def __init__(self, store: Store, cdrs: DataFrame):
        super().__init__(store, "voice_ingest", cdrs)
        self.voice = BucketedTable(store, "cdrs", cdrs.schema, VOICE_DAILY_LAYOUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.voice.add_new_records(batch_df.distinct())

    def read(self) -> DataFrame:
        return self.voice.read()


class AlarmMatchStream(StreamJob):
    """Finds calls that started or ended during an alarm at their site, regardless of arrival order."""

    SCHEMA = """
        record_id bigint, site_id bigint, event_date timestamp_ntz,
        alarm_start timestamp_ntz, alarm_stop timestamp_ntz"""

    def __init__(
        self, store: Store, cdrs: DataFrame, alarms: DataFrame, cells: DataFrame
    ):
        call_bounds = array("event_date", add_seconds("event_date", duration()))
        events = with_site(cdrs.where(all_not_null("event_date")), cells).select(
            "record_id", "site_id", "event_date", explode(call_bounds).alias("moment")
        )
        outages = get_alarm_intervals(alarms)
        super().__init__(store, "alarm_matches", union_all([events, outages]))
        self.moments = ArrivalLog(
            store, "alarm_match_moments", events.schema, "moment", ["record_id"]
        )
        self.outages = ArrivalLog(
            store, "alarm_match_alarms", outages.schema, "alarm_stop", ALARM_KEY
        )
        self.matches = LoadLog(store, "alarm_matches", self.SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_events = self.moments.add(
                batch_df.where(all_not_null("record_id")).drop(*ALARM_SPAN), batch_id
            )
            new_outages = self.outages.add(
                batch_df.where(all_not_null("alarm_start")).select(*ALARM_KEY), batch_id
            )
        # Emit each match in the batch where its later side arrives, reading only days that can match the new rows.
        min_day = new_events.agg(F.min(unix_date(to_date("moment")))).first()[0]
        outage_days = [
            day
            for day in self.outages.log.days()
            if min_day is not None and day_number(day) >= min_day
        ]
        match_dfs = [
            self._match(
                new_events, self.outages.read(outage_days, before_batch=batch_id + 1)
            )
        ]
        if batch_id:
            ranges = (
                new_outages.select(*(unix_date(to_date(bound)) for bound in ALARM_SPAN))
                .distinct()
                .collect()
            )
            days = [
                day
                for day in self.moments.log.days()
                if any(lo <= day_number(day) <= hi for lo, hi in ranges)
            ]
            match_dfs.append(
                self._match(self.moments.read(days, before_batch=batch_id), new_outages)
            )
        self.matches.add(
            union_all(match_dfs).withColumn("day", to_date("event_date")), batch_id
        )

    @staticmethod
    def _match(events: DataFrame, outages: DataFrame) -> DataFrame:
        return (
            overlap_join(events, ("moment", "moment"), outages, ALARM_SPAN, "site_id")
            .drop("moment")
            .distinct()
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("day")


class DropAlertStream(StreamJob):
    """Flags sites with a high call drop rate in a sliding window. Calls that arrive later can retract an alert."""

    WINDOW, SLIDE = "3 hours", "1 hour"
    MIN_DROPS = 3
    CALLS_PER_DROP = 5
    SCHEMA = "site_id bigint, window_end timestamp_ntz, call_count bigint, drop_calls bigint, day date"

    def __init__(
        self, store: Store, cdrs: DataFrame, clear_codes: DataFrame, cells: DataFrame
    ):
        calls = with_site(
            filter_connected_calls(cdrs.where(all_not_null("event_date")), clear_codes),
            cells,
        )
        super().__init__(
            store,
            "drop_alerts",
            calls.select("record_id", "site_id", "event_date", "dropped"),
        )
        self.calls = ArrivalLog(
            store, "drop_alert_calls", self.stream.schema, "event_date", ["record_id"]
        )
        self.counts = VersionedTable(store, "drop_alert_counts", self.SCHEMA, "day")
        self.alerts = Table(
            store, "drop_alerts", f"{self.SCHEMA}, drop_rate double", ["day"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(updates_df).groupBy(
                "site_id", "window_end", "day"
            )
            return grouped.agg(
                F.sum("call_count").alias("call_count"),
                F.sum("drop_calls").alias("drop_calls"),
            )

        windowed = self.calls.add(batch_df, batch_id).select(
            "site_id",
            window("event_date", self.WINDOW, self.SLIDE).end.alias("window_end"),
            lit(1).alias("call_count"),
            col("dropped").cast("int").alias("drop_calls"),
        )
        days = self.counts.merge(
            windowed.withColumn("day", col("window_end").cast("date")),
            merge_counts,
            batch_id,
        )
        drops = col("drop_calls")
        calls = col("call_count")
        alerts = self.counts.read(days).where(
            (drops >= self.MIN_DROPS) & (drops * self.CALLS_PER_DROP >= calls)
        )
        self.alerts.replace(alerts.withColumn("drop_rate", drops / calls), days)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")


class RetryBurstStream(StreamJob):
    """Sessionizes each subscriber's failed call attempts into bursts. A late attempt can merge two stored bursts.

    Single attempts are also stored, since a later one may extend them. Attempts are sessionized per day, so a
    late attempt rewrites only its own day. The few bursts that may cross midnight are merged on read.
    """

    SCHEMA = "msisdn string, burst_start timestamp_ntz, burst_end timestamp_ntz, attempts bigint, day date"

    def __init__(self, store: Store, cdrs: DataFrame):
        super().__init__(store, "retry_bursts", failed_attempts(cdrs))
        self.attempts = ArrivalLog(
            store, "retry_attempts", self.stream.schema, "burst_start", ["record_id"]
        )
        self.bursts = VersionedTable(store, "retry_bursts", self.SCHEMA, "day")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_bursts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            subscribers = updates_df.select("msisdn").distinct()
            affected = existing_df.join(subscribers, "msisdn", "left_semi").unionByName(
                updates_df
            )
            return existing_df.join(subscribers, "msisdn", "left_anti").unionByName(
                merge_bursts(affected, per=["day"])
            )

        new_attempts = self.attempts.add(batch_df, batch_id).drop("record_id")
        self.bursts.merge(
            new_attempts.withColumn("day", to_date("burst_start")),
            upsert_bursts,
            batch_id,
        )

    def read(self) -> DataFrame:
        bursts = self.bursts.read()
        expiry = add_seconds("burst_end", lit(BURST_GAP_SECONDS))
        spans_days = to_date(expiry) > col("day")
        stored_days = lit(self.bursts.slices()).cast("array<date>")
        later_days = F.filter(
            stored_days, lambda day: (day > col("day")) & (day <= to_date(expiry))
        )
        carryover = bursts.where(spans_days).select(
            "msisdn", explode(later_days).alias("day"), expiry.alias("until")
        )
        cutoffs = carryover.groupBy("msisdn", "day").agg(F.max("until").alias("until"))
        bursts = bursts.join(materialize(cutoffs), ["msisdn", "day"], "left")
        needs_merge = spans_days | (col("burst_start") <= col("until")).eqNullSafe(True)
        merged_df = merge_bursts(bursts.where(needs_merge))
        return merged_df.union(
            bursts.where(~needs_merge).select(merged_df.columns)
        ).where(col("attempts") > 1)
