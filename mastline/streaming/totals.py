"""Streaming aggregations: each micro-batch is aggregated and merged with the stored results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import INCOMING, OUTGOING, has_record_type
from mastline.functions.clock import truncate_to_month
from mastline.operators.audit import traffic
from mastline.operators.complaints import SCORE_SCHEMA, compute_weighted_scores
from mastline.operators.coverage import find_narrow_matches, compute_site_priorities
from mastline.operators.lookups import CELL_KEY
from mastline.operators.quality import (
    QUALITY_COUNTS,
    QUALITY_KEY,
    QUALITY_SCHEMA,
    call_quality,
)
from mastline.operators.readiness import (
    FEED_FLAGS,
    READY,
    WINDOW_KEY,
    feed_arrivals,
    compute_readiness,
)
from mastline.primitives import union_all
from mastline.sources.store import VersionedTable, Store
from mastline.streaming.base import IncrementalAggregate, StreamJob


class FeedReadinessStream(StreamJob):
    """Track the readiness of each report window and the earliest time at which all its feeds had arrived."""

    def __init__(self, store: Store, task_log: DataFrame):
        arrival_columns = {
            f"{feed}_at": when(col("flag") == flag, col("logged_at"))
            for feed, flag in FEED_FLAGS.items()
        }
        arrivals = (
            feed_arrivals(task_log)
            .withColumns({**arrival_columns, "month": truncate_to_month("report_time")})
            .drop("logged_at")
        )
        super().__init__(store, "feed_readiness", arrivals)
        self.first_times = list(arrival_columns)
        self.ledger = VersionedTable(
            store, "live_feed_ledger", self._combine(arrivals).schema, "month"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch, self._combine, batch_id)

    def read(self) -> DataFrame:
        ready_at = when(col("status") == READY, greatest(*self.first_times))
        return self.ledger.read().select(
            *WINDOW_KEY, "flag", "status", ready_at.alias("ready_at")
        )

    def _combine(self, *parts: DataFrame) -> DataFrame:
        return compute_readiness(
            union_all(parts),
            *(F.min(name).alias(name) for name in [*self.first_times, "month"]),
        )


class SiteScoreStream(StreamJob):
    """Accumulate weighted site scores from incoming complaints, with ages computed relative to ``as_of``."""

    def __init__(
        self,
        store: Store,
        complaints: DataFrame,
        cells: DataFrame,
        grid: DataFrame,
        as_of: datetime,
    ):
        matches = find_narrow_matches(complaints, cells, as_of).select(
            "site_id", "age", "radius", "distance"
        )
        super().__init__(store, "site_scores", matches)
        self.priorities = compute_site_priorities(cells, grid)
        self.scores = VersionedTable(store, "live_site_scores", SCORE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sum_scores = partial(_sum_by_key, ["site_id"], ["e", "inquiries"])
        self.scores.merge(
            compute_weighted_scores(batch, self.priorities), sum_scores, batch_id
        )

    def read(self) -> DataFrame:
        return self.scores.read()


class CallQualityStream(StreamJob):
    """Aggregate month-to-date call quality per subscriber and cell. Upserts rewrite only the affected months."""

    def __init__(self, store: Store, cdrs: DataFrame, clear_codes: DataFrame):
        required_columns = [
            "event_date",
            "msisdn",
            *CELL_KEY,
            "rec_type",
            "mcz_duration",
            "az_duration",
            "cause_for_termination",
        ]
        super().__init__(store, "call_quality", cdrs.select(*required_columns))
        self.clear_codes = clear_codes
        table = VersionedTable(
            store, "live_call_quality", QUALITY_SCHEMA, "mmonth", gather=False
        )
        self.quality = IncrementalAggregate(
            store,
            "live_call_quality",
            table,
            partial(_sum_by_key, QUALITY_KEY, QUALITY_COUNTS),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quality.add(call_quality(batch, self.clear_codes), batch_id)

    def read(self) -> DataFrame:
        return self.quality.read()


class PresenceStream(StreamJob):
    """Track each subscriber's last known location across feeds. Upserts rewrite only the affected shards."""

    # Feeds in ascending priority, used to break ties between events in the same second.
    TRUST = ("cdrs", "sessions", "locations")
    SHARDS = 16
    SCHEMA = "msisdn string, seen_at timestamp_ntz, lac bigint, cellid bigint, feed string, record_id bigint, shard int"

    def __init__(self, store: Store, feeds: Mapping[str, DataFrame]):
        records = traffic(
            {**feeds, "cdrs": feeds["cdrs"].where(has_record_type(OUTGOING, INCOMING))}
        )
        location_events = records.where(
            all_not_null("msisdn", "seen_at", *CELL_KEY)
        ).drop("loaded_at")
        super().__init__(
            store,
            "presence",
            location_events.withColumn(
                "shard", pmod(F.hash("msisdn"), lit(self.SHARDS))
            ),
        )
        table = VersionedTable(store, "subscriber_presence", self.SCHEMA, "shard")
        self.presence = IncrementalAggregate(
            store, "subscriber_presence", table, self._latest
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.presence.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.presence.read().drop("record_id", "shard")

    def _latest(self, *parts: DataFrame) -> DataFrame:
        recency = struct(
            "seen_at", array_position(lit(list(self.TRUST)), col("feed")), "record_id"
        )
        latest_event = max_by(
            struct("seen_at", *CELL_KEY, "feed", "record_id"), recency
        ).alias("sighting")
        return (
            union_all(parts)
            .groupBy("msisdn", "shard")
            .agg(latest_event)
            .select("msisdn", "sighting.*", "shard")
        )


def _sum_by_key(keys: list[str], counts: list[str], *parts: DataFrame) -> DataFrame:
    return (
        union_all(parts)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
