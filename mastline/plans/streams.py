"""Streaming jobs that run until all available input in ``data_dir`` is processed.

When rerun with the same ``database``, a plan reads only the files that arrived since the previous run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mastline.functions.calls import duration
from mastline.jobs.cell_report import ReportInputs
from mastline.sources.schemas import FEED_TIMES
from mastline.sources.store import Store
from mastline.sources.tables import Tables
from mastline.streaming.calls import (
    AlarmMatchStream,
    DropAlertStream,
    RetryBurstStream,
    VoiceIngestStream,
)
from mastline.streaming.cell_activity import CellActivityStream
from mastline.streaming.monitor import FeedArrivalStream
from mastline.streaming.totals import (
    CallQualityStream,
    FeedReadinessStream,
    PresenceStream,
    SiteScoreStream,
)

# Maximum files per table in one micro-batch, so a large backlog is split across batches.
FILES_PER_BATCH = 1000


def stream_cell_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds_ended: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Produce the three-hour cell report from three streams, allowing one hour for late records.

    Windows that could still receive records stay unpublished unless ``feeds_ended`` signals the end of input.
    """
    tables = Tables(spark, data_dir)
    feeds = {name: tables.stream(name, files_per_batch) for name in FEED_TIMES}
    inputs = ReportInputs(
        **feeds, devices=tables.read("devices"), cells=tables.read("cells")
    )
    job = CellActivityStream(Store.open(spark, database), inputs).catch_up()
    return (job.close_open_windows() if feeds_ended else job).read()


def stream_feed_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Track feed completions in the task log, and mark a window ready once all three feeds are complete."""
    task_log = Tables(spark, data_dir).stream("task_log", files_per_batch)
    return FeedReadinessStream(Store.open(spark, database), task_log).catch_up().read()


def stream_site_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Maintain running weighted site scores as complaints arrive."""
    tables = Tables(spark, data_dir)
    complaints = tables.stream("complaints", files_per_batch)
    job = SiteScoreStream(
        Store.open(spark, database), complaints, *tables.each("cells", "grid"), as_of
    )
    return job.catch_up().read()


def stream_cdr_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Ingest each switch record exactly once into the day-bucketed voice table, and summarise that table."""
    cdrs = Tables(spark, data_dir).stream("cdrs", files_per_batch)
    ingested_cdrs = (
        VoiceIngestStream(Store.open(spark, database), cdrs).catch_up().read()
    )
    return ingested_cdrs.groupBy("bucket_label", "exchange_id").agg(
        count("*").alias("row_count"),
        F.sum(duration()).alias("total_duration"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def stream_call_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Incrementally update month-to-date call quality per subscriber and cell."""
    tables = Tables(spark, data_dir)
    cdrs = tables.stream("cdrs", files_per_batch)
    return (
        CallQualityStream(Store.open(spark, database), cdrs, tables.read("clear_codes"))
        .catch_up()
        .read()
    )


def stream_call_alarm_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Join the call and alarm streams to report the calls made during outages."""
    tables = Tables(spark, data_dir)
    cdrs, alarms = (tables.stream(name, files_per_batch) for name in ("cdrs", "alarms"))
    return (
        AlarmMatchStream(
            Store.open(spark, database), cdrs, alarms, tables.read("cells")
        )
        .catch_up()
        .read()
    )


def stream_subscriber_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Maintain each subscriber's last known cell from all three feeds."""
    feeds = {
        name: Tables(spark, data_dir).stream(name, files_per_batch)
        for name in FEED_TIMES
    }
    return PresenceStream(Store.open(spark, database), feeds).catch_up().read()


def stream_drop_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Alert on sites with a high call drop rate over a three-hour sliding window."""
    tables = Tables(spark, data_dir)
    cdrs = tables.stream("cdrs", files_per_batch)
    return (
        DropAlertStream(
            Store.open(spark, database), cdrs, *tables.each("clear_codes", "cells")
        )
        .catch_up()
        .read()
    )


def stream_retry_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Detect bursts of repeated failed call attempts per subscriber."""
    cdrs = Tables(spark, data_dir).stream("cdrs", files_per_batch)
    return RetryBurstStream(Store.open(spark, database), cdrs).catch_up().read()


def stream_feed_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    database: str | None = None,
) -> DataFrame:
    """Count total and late records per feed and arrival hour."""
    feeds = {
        name: Tables(spark, data_dir).stream(name, files_per_batch)
        for name in FEED_TIMES
    }
    return FeedArrivalStream(Store.open(spark, database), feeds).catch_up().read()
