"""Task queue plans: status reporting, a single scheduling cycle and a queue-tracked backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastline.jobs.task_queue import HourlyDataStats, TaskQueue
from mastline.operators import tasks
from mastline.operators.tasks import entries
from mastline.sources.store import Store
from mastline.sources.tables import Tables


def run_status_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    status: str = "FAILED",
) -> DataFrame:
    """Count each report's unfinished tasks, and those in ``status``, over an inclusive range of report times."""
    return tasks.count_by_status(
        entries(Tables(spark, data_dir).read("task_log"), "TASK"), start, end, status
    )


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each report's next runnable task, skipping reports whose job type is already running."""
    task_log = Tables(spark, data_dir).read("task_log")
    return tasks.backlog(entries(task_log, "TASK"), entries(task_log, "RUNNING"))


def run_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile active tasks with the outcomes logged by the job runner."""
    task_log = Tables(spark, data_dir).read("task_log")
    active_tasks = entries(task_log, "TASK").where(col("status") == tasks.ACTIVE)
    reconciled_tasks = tasks.with_outcomes(active_tasks, entries(task_log, "OUTCOME"))
    return reconciled_tasks.select(
        "entry_id", "report_name", "job_name", "new_status", "outcomes"
    )


def task_queue_cycle(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Run one cycle of the stored queue: activate each report's next task, then apply logged outcomes."""
    task_log = Tables(spark, data_dir).read("task_log")
    queue = TaskQueue(Store.open(spark, database))
    queue.enqueue(entries(task_log, "TASK"))
    queue.cycle(task_log)
    return queue.table.read().select(
        "entry_id",
        "report_name",
        "report_time",
        "old_status",
        col("status").alias("new_status"),
        "dispatched",
    )


def hourly_data_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    hours_per_commit: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Backfill hourly data session statistics per subscriber over a time range; a restart skips completed hours."""
    job = HourlyDataStats(Store.open(spark, database))
    job.enqueue(start, end)
    job.work(
        Tables(spark, data_dir, job.pending().period).read("sessions"), hours_per_commit
    )
    return job.read()
