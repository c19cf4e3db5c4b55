"""Jobs backed by task tables: the queue scheduling cycle and the hourly backfill."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when

from mastline.functions import all_not_null
from mastline.functions.buckets import SESSION_HOURLY_LAYOUT
from mastline.functions.clock import start_of_hour
from mastline.functions.text import isin_as_string
from mastline.functions.windows import TumblingWindows
from mastline.operators.tasks import DONE, READY, cycle, entries
from mastline.primitives import union_all
from mastline.runtime import create_small_df
from mastline.sources.store import VersionedTable, Store

TASK_SCHEMA = """
    entry_id bigint, report_name string, report_time timestamp_ntz, job_prefix string,
    status string, old_status string, dispatched boolean"""
HOUR_TASK_SCHEMA = "hour timestamp_ntz, status string"

ONE_HOUR = timedelta(hours=1)


class TaskQueue:
    """Persistent task queue. ``old_status`` and ``dispatched`` record how the latest cycle changed each task."""

    def __init__(self, store: Store):
        self.table = VersionedTable(store, "tasks", TASK_SCHEMA)

    def enqueue(self, tasks: DataFrame) -> None:
        """Insert tasks with a new ``entry_id``. Existing tasks keep their stored status."""
        self.table.update(
            lambda df: union_all([df, tasks.join(df, "entry_id", "left_anti")])
        )

    def cycle(self, task_log: DataFrame) -> None:
        """Activate each report's next task and apply the outcomes in the job runner's log."""
        self.table.update(
            lambda df: cycle(
                df, entries(task_log, "RUNNING"), entries(task_log, "OUTCOME")
            )
        )


class HourlyDataStats:
    """Hourly data session counts per subscriber, backfilled with one task per hour."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.tasks = VersionedTable(store, "data_stats_tasks", HOUR_TASK_SCHEMA)
        self.stats = VersionedTable(
            store,
            "data_stats",
            "bucket_label string, msisdn string, session_count bigint, day date",
            "day",
        )

    def enqueue(self, start: datetime, end: datetime) -> None:
        """Enqueue a ``READY`` task for each full clock hour up to ``end`` that does not already have a task."""
        window_ends = TumblingWindows.covering(
            start_of_hour(start), start_of_hour(end), ONE_HOUR
        ).ends
        requested_df = create_small_df(
            self.spark, [(ts - ONE_HOUR, READY) for ts in window_ends], HOUR_TASK_SCHEMA
        )
        self.tasks.update(
            lambda df: df.unionByName(requested_df.join(df, "hour", "left_anti"))
        )

    def pending(self) -> TumblingWindows:
        """Return the hourly windows whose tasks are not ``DONE``."""
        tasks = self.tasks.read().where(col("status") != DONE).collect()
        return TumblingWindows(ONE_HOUR).only(task.hour + ONE_HOUR for task in tasks)

    def work(self, sessions: DataFrame, hours_per_commit: int | None = None) -> None:
        """Process the pending hours, oldest first, in a single batch or in batches of ``hours_per_commit``."""
        pending = self.pending()
        batch_size = hours_per_commit or max(len(pending.ends), 1)
        for offset in range(0, len(pending.ends), batch_size):
            self._complete(
                sessions, pending.only(pending.ends[offset : offset + batch_size])
            )

    def read(self) -> DataFrame:
        return self.stats.read().drop("day")

    def _complete(self, sessions: DataFrame, windows: TumblingWindows) -> None:
        hours = [end - ONE_HOUR for end in windows.ends]
        counts_df = (
            windows.assign(sessions.where(all_not_null("msisdn")), "open_time")
            .groupBy((col("report_time") - ONE_HOUR).alias("hour"), "msisdn")
            .agg(count_distinct("record_id").alias("session_count"))
            .withColumns(
                {
                    "bucket_label": SESSION_HOURLY_LAYOUT.label(col("hour")),
                    "day": col("hour").cast("date"),
                }
            )
        )
        is_other_hour = ~isin_as_string(
            "bucket_label", map(SESSION_HOURLY_LAYOUT.label_of, hours)
        )
        affected_days = {hour.date() for hour in hours}
        self.stats.update(
            lambda df: union_all([df.where(is_other_hour), counts_df]), affected_days
        )
        status = when(isin_as_string("hour", hours), DONE).otherwise(col("status"))
        self.tasks.update(lambda df: df.withColumn("status", status))
