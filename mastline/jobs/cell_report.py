"""Cell activity report job: aggregate each feed, record it in the ledger, and merge the windows that are ready."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mastline.functions.clock import timestamp_literal
from mastline.functions.windows import TumblingWindows, is_late
from mastline.jobs.feed_ledger import FeedLedger
from mastline.operators import activity
from mastline.operators.readiness import FEED_FLAGS, READY
from mastline.primitives import union_all
from mastline.runtime import run_concurrently, create_small_df
from mastline.sources.schemas import FEED_TIMES
from mastline.sources.store import Store, Table
from mastline.sources.tables import Tables

REPORT_NAME = "cell_report"


@dataclass(frozen=True)
class ReportInputs:
    """The report's three input feeds and two dimension tables."""

    locations: DataFrame
    sessions: DataFrame
    cdrs: DataFrame
    devices: DataFrame
    cells: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> ReportInputs:
        return cls(*(tables.read(field.name) for field in fields(cls)))

    def with_feeds(
        self, transform: Callable[[DataFrame, str], DataFrame]
    ) -> ReportInputs:
        """Return a copy with ``transform(df, time_column)`` applied to each feed."""
        return replace(
            self,
            **{
                name: transform(getattr(self, name), ts_col)
                for name, ts_col in FEED_TIMES.items()
            },
        )

    def loaded_by(self, as_of: datetime) -> ReportInputs:
        """Filter the feeds to rows loaded at or before ``as_of``, so that scheduled runs are reproducible."""
        return self.with_feeds(
            lambda df, ts_col: df.where(col("loaded_at") <= timestamp_literal(as_of))
        )

    def punctual(self, windows: TumblingWindows) -> ReportInputs:
        """Drop feed rows that arrived after their window's allowed lateness."""
        return self.with_feeds(
            lambda df, ts_col: windows.assign(df, ts_col)
            .where(~is_late())
            .drop("report_time")
        )

    def count(self, feed: str, windows: TumblingWindows) -> DataFrame:
        """Count subscribers per window and cell for one feed."""
        if feed == "location":
            return activity.device_census(self.locations, self.devices, windows)
        if feed == "data":
            return activity.data_users(self.sessions, windows)
        return activity.voice_users(self.cdrs, windows)

    def report(self, windows: TumblingWindows) -> DataFrame:
        """Build the merged report as a single lazy plan, without persisting anything."""
        return activity.merge_feeds(
            *(self.count(feed, windows) for feed in activity.FEED_SCHEMAS), self.cells
        )


class CellReportJob:
    """Maintains one table per feed, the merged report and their ledger, all keyed by ``report_time``.

    All requested windows are aggregated in one pass over each feed. Ledger entries are written after
    the data they track, so :meth:`backfill` can detect the work left by an interrupted run.
    """

    def __init__(self, store: Store, name: str = REPORT_NAME):
        self.spark = store.spark
        self.name = name
        self.ledger = FeedLedger(store)
        self.report = Table(store, name, activity.REPORT_SCHEMA, ["report_time"])
        self.feeds = {
            feed: Table(store, f"{name}_{feed}", schema, ["report_time"])
            for feed, schema in activity.FEED_SCHEMAS.items()
        }

    def run(self, inputs: ReportInputs, windows: TumblingWindows) -> None:
        """Aggregate and merge all three feeds for the given windows, overwriting their partitions."""
        self.collect(inputs, dict.fromkeys(self.feeds, windows))
        self.merge_ready(inputs.cells, windows)

    def collect(
        self, inputs: ReportInputs, windows: Mapping[str, TumblingWindows]
    ) -> None:
        """Aggregate the given feeds concurrently, each over its own windows, and record them in the ledger.

        Windows in which a feed has no rows are also recorded, so that they do not block the merge.
        """

        def list_partitions(*feeds: str) -> set[str]:
            return {ts for feed in feeds for (ts,) in self.feeds[feed].partitions()}

        def write_feed_counts(feed: str) -> None:
            self.feeds[feed].replace(
                inputs.count(feed, windows[feed]), windows[feed].among(prior_times)
            )

        prior_times = list_partitions(*windows)
        to_replace = {
            FEED_FLAGS[feed]: list_partitions(feed)
            & set(windows[feed].among(prior_times))
            for feed in windows
        }
        if any(to_replace.values()):
            self.ledger.withdraw(self.name, to_replace)
        run_concurrently(self.spark, write_feed_counts, windows)
        current_times = list_partitions(*windows)
        entries = [
            (self.name, ts, FEED_FLAGS[feed])
            for feed in windows
            for ts in windows[feed].among(current_times)
        ]
        entries_df = create_small_df(
            self.spark, entries, "report_name string, report_time string, flag int"
        )
        self.ledger.record(
            entries_df.withColumn(
                "report_time", col("report_time").cast("timestamp_ntz")
            )
        )

    def merge_ready(self, cells: DataFrame, windows: TumblingWindows) -> None:
        """Merge the windows for which all three feeds are loaded, and mark them done."""
        ready_times = [
            entry.report_time
            for entry in self.ledger.entries(self.name, windows)
            if entry.status == READY
        ]
        if ready_times:
            feed_counts = (table.read(ready_times) for table in self.feeds.values())
            self.report.replace(activity.merge_feeds(*feed_counts, cells), ready_times)
            self.ledger.mark_done(self.name, ready_times)

    def backfill(
        self, inputs: ReportInputs, windows: TumblingWindows
    ) -> TumblingWindows:
        """Aggregate only the feed windows missing from the ledger, merge, and return the backfilled windows."""
        flags = {
            entry.report_time: entry.flag
            for entry in self.ledger.entries(self.name, windows)
        }
        missing_by_feed = {
            feed: windows.only(
                end for end in windows.ends if not flags.get(str(end), 0) & flag
            )
            for feed, flag in FEED_FLAGS.items()
        }
        to_backfill = {
            feed: missing for feed, missing in missing_by_feed.items() if missing.ends
        }
        if to_backfill:
            self.collect(inputs, to_backfill)
        self.merge_ready(inputs.cells, windows)
        return windows.only(
            end for missing in to_backfill.values() for end in missing.ends
        )

    def recollect(self, inputs: ReportInputs, windows: TumblingWindows) -> None:
        """Rebuild the windows from scratch, regardless of ledger state, to include late-arriving records."""
        self.purge(windows.ends)
        self.run(inputs, windows)

    def purge(self, report_times: Iterable[datetime]) -> None:
        """Remove windows from the ledger, the report and the feed tables. Missing windows are ignored."""
        report_times = list(report_times)
        self.ledger.forget(self.name, report_times)
        for table in (self.report, *self.feeds.values()):
            table.drop(report_times)

    def stored_rows(self) -> DataFrame:
        """Return the row count (``rows``) per ``store_name`` and ``report_time`` for all five tables."""
        tables = {**self.feeds, "report": self.report, "ledger": self.ledger.table}
        dfs = (
            table.read().select(lit(name).alias("store_name"), "report_time")
            for name, table in tables.items()
        )
        return (
            union_all(dfs)
            .groupBy("store_name", "report_time")
            .agg(F.count("*").alias("rows"))
        )
