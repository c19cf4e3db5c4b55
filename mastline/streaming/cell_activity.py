"""Streaming job that builds the three-hour cell report from the three traffic feeds."""

from __future__ import annotations

from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, when

from mastline.functions.calls import INCOMING, OUTGOING, has_record_type
from mastline.functions.text import isin_as_string
from mastline.functions.windows import ALLOWED_LATENESS, TumblingWindows, is_late
from mastline.jobs.cell_report import ReportInputs
from mastline.operators.activity import REPORT_SCHEMA
from mastline.operators.lookups import CELL_KEY
from mastline.primitives import union_all
from mastline.sources.loads import LoadLog
from mastline.sources.schemas import FEED_TIMES
from mastline.sources.store import (
    VersionedTable,
    Store,
    Table,
    collect_partition_values,
)
from mastline.streaming.base import StreamJob

SIGHTING_SCHEMA = """
    feed string, report_time timestamp_ntz, lac bigint, cellid bigint, msisdn string, seen_at timestamp_ntz,
    record_id bigint, imei string, rec_type int"""
PROGRESS_SCHEMA = "report_time timestamp_ntz, loaded_until timestamp_ntz"


class CellActivityStream(StreamJob):
    """Publishes a window once any feed's load time is over an hour past its end, so an idle feed cannot block it.

    Lateness is determined by each row's ``loaded_at`` rather than an event-time watermark,
    which a future-dated record would advance. The report is therefore independent of micro-batch
    boundaries. If an eligible row arrives after its window was published, e.g. from a lagging
    loader, the window is republished. Only each subscriber's latest rows are retained for this.
    """

    def __init__(self, store: Store, inputs: ReportInputs):
        self.inputs = inputs
        self.windows = TumblingWindows()
        records = union_all(
            getattr(inputs, name).withColumns(
                {"feed": lit(name), "seen_at": col(time_col)}
            )
            for name, time_col in FEED_TIMES.items()
        )
        columns = [
            "feed",
            *CELL_KEY,
            "msisdn",
            "seen_at",
            "record_id",
            "imei",
            "rec_type",
            "loaded_at",
        ]
        super().__init__(store, "cell_activity", records.select(*columns))
        self.sightings = LoadLog(store, "live_cell_sightings", SIGHTING_SCHEMA)
        # One row per open window, plus a row with a null report_time that holds the latest overall load time.
        self.progress = VersionedTable(store, "live_cell_progress", PROGRESS_SCHEMA)
        self.report = Table(store, "live_cell_report", REPORT_SCHEMA, ["report_time"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        eligible_df = batch_df.where(
            (col("feed") != "cdrs") | has_record_type(OUTGOING, INCOMING)
        )
        latest_df = _latest(
            self.windows.assign(eligible_df, "seen_at").where(~is_late())
        )
        written = self.sightings.add(
            latest_df.withColumn("day", to_date("report_time")), batch_id
        )
        updates = [
            self.sightings.table.read(written).select("report_time"),
            batch_df.selectExpr("loaded_at AS loaded_until"),
        ]
        self.progress.update(
            lambda existing_df: _aggregate_max_progress(
                union_all([existing_df, *updates])
            )
        )

        progress = self.progress.read()
        loaded_until = progress.agg(F.max("loaded_until")).scalar()
        self._publish(
            progress.where(col("report_time") + ALLOWED_LATENESS < loaded_until)
        )

    def close_open_windows(self) -> Self:
        """Publish all windows that are still open. Call this while the stream is stopped."""
        self._publish(self.progress.read().where(col("report_time").isNotNull()))
        return self

    def read(self) -> DataFrame:
        return self.report.read()

    def _publish(self, closed_windows: DataFrame) -> None:
        end_times = collect_partition_values(closed_windows, "report_time")
        if not end_times:
            return
        observations = self.sightings.read(
            {end.partition(" ")[0] for end in end_times}
        ).where(isin_as_string("report_time", end_times))
        feeds = {
            name: observations.where(col("feed") == name).withColumnRenamed(
                "seen_at", time_col
            )
            for name, time_col in FEED_TIMES.items()
        }
        self.report.replace(
            replace(self.inputs, **feeds).report(self.windows), end_times
        )
        open_window = when(
            ~isin_as_string("report_time", end_times), col("report_time")
        )
        self.progress.update(
            lambda existing_df: _aggregate_max_progress(
                existing_df.withColumn("report_time", open_window)
            )
        )


def _latest(observations: DataFrame) -> DataFrame:
    """Return each subscriber's latest row per feed and window. Sessions can tie across cells, so keep one per cell."""
    session_cell = when(col("feed") == "sessions", struct(*CELL_KEY))
    latest_record = F.max(
        struct("seen_at", "record_id", *CELL_KEY, "imei", "rec_type")
    ).alias("last")
    group_keys = ["feed", "report_time", "msisdn"]
    return (
        observations.groupBy(*group_keys, session_cell)
        .agg(latest_record)
        .select(*group_keys, "last.*")
    )


def _aggregate_max_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("report_time").agg(
        F.max("loaded_until").alias("loaded_until")
    )
