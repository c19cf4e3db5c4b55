"""The three-hourly report of subscribers per cell, with its backfills and derived summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mastline.functions import all_not_null
from mastline.functions.windows import REPORT_STEP, TumblingWindows
from mastline.jobs.cell_report import CellReportJob, ReportInputs
from mastline.jobs.feed_ledger import FeedLedger
from mastline.operators import activity, readiness
from mastline.operators.tasks import entries
from mastline.primitives import union_all
from mastline.runtime import materialize
from mastline.sources.store import Store
from mastline.sources.tables import Tables


def cell_activity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    step: timedelta = REPORT_STEP,
    database: str | None = None,
) -> DataFrame:
    """Count subscribers and device classes per cell and window from all three feeds, and store the report.

    If ``start`` and ``end`` are omitted, the report covers every window that has traffic.
    """
    windows = TumblingWindows.covering(start, end, step)
    job, inputs = _build_job_and_inputs(spark, data_dir, database, windows)
    job.run(inputs, windows)
    return job.report.read(windows.ends)


def cell_device_census(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store location feed subscriber counts per cell and device class, for a range or the window before ``as_of``."""
    return _collect_feed(spark, data_dir, database, "location", start, end, as_of)


def cell_data_users(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store data feed subscriber counts per cell, for a range or the three full hours before ``as_of``."""
    return _collect_feed(spark, data_dir, database, "data", start, end, as_of)


def cell_voice_users(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store voice feed subscriber counts per cell, for a range or the three full hours before ``as_of``."""
    return _collect_feed(spark, data_dir, database, "voice", start, end, as_of)


def trailing_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    hours: int = 3,
    lag: int = 1,
    database: str | None = None,
) -> DataFrame:
    """Run the scheduled cell report for the window ending ``lag`` hours before ``as_of``, truncated to the hour."""
    windows = TumblingWindows.trailing(as_of, hours, lag)
    job, inputs = _build_job_and_inputs(spark, data_dir, database, windows)
    job.run(inputs.loaded_by(as_of), windows)
    return job.report.read(windows.ends)


def backfill_report(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    start: datetime,
    end: datetime,
    step: timedelta = REPORT_STEP,
) -> DataFrame:
    """Backfill gaps in a stored cell report, processing only the feeds missing from its ledger."""
    windows = TumblingWindows.ending_between(start, end, step)
    job, inputs = _build_job_and_inputs(spark, data_dir, database, windows)
    backfilled_windows = job.backfill(inputs, windows)
    return job.report.read(windows.ends).withColumn(
        "repaired", backfilled_windows.includes("report_time")
    )


def recollect_report(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    start: datetime,
    end: datetime,
    step: timedelta = REPORT_STEP,
) -> DataFrame:
    """Fully recompute a time range of a stored cell report to include late-arriving records."""
    windows = TumblingWindows.ending_between(start, end, step)
    job, inputs = _build_job_and_inputs(spark, data_dir, database, windows)
    job.recollect(inputs, windows)
    return job.report.read().withColumn("recollected", windows.includes("report_time"))


def purge_report(
    spark: SparkSession, *, database: str, report_times: list[datetime]
) -> DataFrame:
    """Delete windows from a stored cell report, its feed tables and its ledger; return row counts before and after."""
    job = CellReportJob(Store.open(spark, database))
    counts_before = materialize(job.stored_rows()).withColumnRenamed("rows", "before")
    job.purge(report_times)
    combined_counts = counts_before.unionByName(
        job.stored_rows(), allowMissingColumns=True
    ).fillna(0)
    return combined_counts.groupBy("store_name", "report_time").agg(
        F.sum("before").alias("rows_before"), F.sum("rows").alias("rows_after")
    )


def feed_readiness(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Upsert logged feed arrivals into the ledger and report which windows are ready to merge."""
    ledger = FeedLedger(Store.open(spark, database))
    ledger.record(readiness.feed_arrivals(Tables(spark, data_dir).read("task_log")))
    feeds = readiness.feed_names(present=True).alias("feeds")
    return ledger.table.read().select(*readiness.WINDOW_KEY, "flag", feeds, "status")


def report_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    step: timedelta = REPORT_STEP,
) -> DataFrame:
    """Classify each report's expected windows as missing, partial or complete, and list their missing feeds."""
    task_log = Tables(spark, data_dir).read("task_log")
    names = (
        entries(task_log, "FEED")
        .select("report_name")
        .where(all_not_null("report_name"))
        .distinct()
    )
    return readiness.gaps(
        readiness.feed_arrivals(task_log),
        names,
        TumblingWindows.ending_between(start, end, step),
    )


def report_staleness(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Measure how much late-arriving records changed each feed's counts, to identify windows worth recomputing."""
    windows = TumblingWindows.covering(start, end)
    all_inputs = ReportInputs.read(Tables(spark, data_dir, windows.period))
    on_time_inputs = all_inputs.punctual(windows)

    def compare_counts(feed: str) -> DataFrame:
        counts = on_time_inputs.count(feed, windows), all_inputs.count(feed, windows)
        return activity.staleness(*counts, activity.FEED_COUNTS[feed]).select(
            lit(feed).alias("feed"), "*"
        )

    return union_all(map(compare_counts, activity.FEED_COUNTS))


def network_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cell report to site, radio technology and network level."""
    return activity.network_rollup(
        ReportInputs.read(Tables(spark, data_dir)).report(TumblingWindows())
    )


def cell_busy_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest window per cell and day, for capacity planning."""
    return activity.busy_windows(
        Tables(spark, data_dir).read("locations"), TumblingWindows()
    )


def _build_job_and_inputs(
    spark: SparkSession, data_dir: str, database: str | None, windows: TumblingWindows
) -> tuple[CellReportJob, ReportInputs]:
    inputs = ReportInputs.read(Tables(spark, data_dir, windows.period))
    return CellReportJob(Store.open(spark, database)), inputs


def _collect_feed(
    spark: SparkSession,
    data_dir: str,
    database: str | None,
    feed: str,
    start: datetime | None,
    end: datetime | None,
    as_of: datetime | None,
) -> DataFrame:
    if as_of and (start or end):
        raise ValueError("give either a range or as_of")
    windows = (
        TumblingWindows.trailing(as_of, hours=3, lag=0)
        if as_of
        else TumblingWindows.covering(start, end)
    )
    job, inputs = _build_job_and_inputs(spark, data_dir, database, windows)
    job.collect(inputs.loaded_by(as_of) if as_of else inputs, {feed: windows})
    return job.feeds[feed].read(windows.ends)
