"""Queries over the task queue and the job runner's log. This module does not launch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from mastline.functions.clock import timestamp_literal

READY, ACTIVE, DONE = "READY", "ACTIVE", "DONE"

# The job runner logs success with either spelling.
SUCCESS_OUTCOMES = ("SUCCEEDED", "SUCCEDED")

TASK_COLUMNS = ["entry_id", "report_name", "report_time", "job_prefix"]


def entries(task_log: DataFrame, kind: str) -> DataFrame:
    """Filter the task log by entry kind: ``FEED``, ``TASK``, ``RUNNING`` or ``OUTCOME``."""
    return task_log.where(col("entry_kind") == kind)


def count_by_status(
    tasks: DataFrame, start: datetime, end: datetime, status: str
) -> DataFrame:
    """Count each report's unfinished tasks and tasks in ``status``, from ``start`` to ``end`` inclusive.

    Both counts are null for a report with no tasks in the range, to distinguish it from one whose tasks are all done.
    """
    in_range = col("report_time").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    conditions = {
        "not_done": ~col("status").eqNullSafe(DONE),
        "in_status": col("status").eqNullSafe(status),
    }
    counts = (
        F.sum(when(in_range, condition.cast("long"))).alias(name)
        for name, condition in conditions.items()
    )
    return tasks.dropna(subset="report_name").groupBy("report_name").agg(*counts)


def backlog(tasks: DataFrame, running_jobs: DataFrame) -> DataFrame:
    """Return each report's oldest ready task, unless a running job's name starts with that task's job prefix."""
    sort_key = struct(col("report_time").isNull(), "report_time", "entry_id")
    oldest_tasks = (
        tasks.where(col("status") == READY)
        .groupBy("report_name")
        .agg(min_by(struct(*TASK_COLUMNS), sort_key).alias("task"))
        .select("task.*")
    )
    # Explode each running job name into all its prefixes so the prefix match becomes an equi-join.
    lengths = running_jobs.select(
        "job_name", explode(sequence(lit(1), length("job_name"))).alias("length")
    )
    running_prefixes = lengths.select(
        left("job_name", "length").alias("job_prefix")
    ).distinct()
    return oldest_tasks.join(running_prefixes, "job_prefix", "left_anti").select(
        *TASK_COLUMNS
    )


def with_outcomes(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``job_name``, the count of logged ``outcomes`` and a ``new_status`` derived from the latest outcome.

    Only active tasks change status.
    """
    latest_outcomes = outcomes.groupBy("job_name").agg(
        max_by("status", "entry_id").alias("outcome"), count("*").alias("outcomes")
    )
    named_tasks = tasks.withColumn(
        "job_name", concat_ws("", "job_prefix", col("entry_id").cast("string"))
    )
    should_update = (col("status") == ACTIVE) & col("outcomes").isNotNull()
    outcome_status = when(col("outcome").isin(*SUCCESS_OUTCOMES), DONE).otherwise(
        col("outcome")
    )
    return (
        named_tasks.join(latest_outcomes, "job_name", "left")
        .withColumn(
            "new_status", when(should_update, outcome_status).otherwise(col("status"))
        )
        .fillna({"outcomes": 0})
        .drop("outcome")
    )


def cycle(tasks: DataFrame, running_jobs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the tasks after one scheduler cycle: activate the backlog, then apply job outcomes to active tasks."""
    dispatched = backlog(tasks, running_jobs).select(
        "entry_id", lit(True).alias("dispatched")
    )
    updated_tasks = (
        tasks.select(*TASK_COLUMNS, col("status").alias("old_status"))
        .join(dispatched, "entry_id", "left")
        .fillna({"dispatched": False})
        .withColumn(
            "status", when(col("dispatched"), ACTIVE).otherwise(col("old_status"))
        )
    )
    return with_outcomes(updated_tasks, outcomes).select(
        *TASK_COLUMNS, col("new_status").alias("status"), "old_status", "dispatched"
    )
