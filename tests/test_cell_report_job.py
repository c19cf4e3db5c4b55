"""Tests for reruns, backfills and purges of the persisted cell report."""

from datetime import datetime

import pytest

from mastline.functions.windows import TumblingWindows
from mastline.jobs.cell_report import CellReportJob, ReportInputs
from mastline.plans import activity
from tests.support import Stopped, at, create_dataframe, rows, stop_at, write_tables

THREE, SIX = at("03:00"), at("06:00")
BOTH_WINDOWS = TumblingWindows.covering(at(), SIX)


def inputs(spark, *updates, sessions=()):
    def make_records(time_column, events):
        return (
            {"msisdn": "a", "lac": 1, "cellid": cell, time_column: at(time_of_day)}
            for time_of_day, cell in events
        )

    cells = ({"site_id": 1, "lac": 1, "cell_id": cell} for cell in (1, 2, 3))
    return ReportInputs(
        create_dataframe(spark, "locations", *make_records("date_occurrence", updates)),
        create_dataframe(spark, "sessions", *make_records("open_time", sessions)),
        create_dataframe(spark, "cdrs"),
        create_dataframe(spark, "devices"),
        create_dataframe(spark, "cells", *cells),
    )


def report(job):
    return rows(job.report.read(), "report_time", "cellid", "vlr_count", "data_count")


def ledger(job):
    return rows(
        job.ledger.table.read().where(f"report_name = '{job.name}'"),
        "report_time",
        "flag",
        "status",
    )


@pytest.fixture
def job(store):
    return CellReportJob(store)


def test_window_is_merged_only_after_all_feeds_are_collected(spark, job):
    report_inputs = inputs(spark, ("00:10", 1), ("02:50", 2), ("03:00", 3))
    job.collect(
        report_inputs,
        {
            "location": BOTH_WINDOWS,
            "data": BOTH_WINDOWS,
            "voice": BOTH_WINDOWS.only([THREE]),
        },
    )
    job.merge_ready(report_inputs.cells, BOTH_WINDOWS)
    assert report(job) == [(THREE, 2, 1, 0)]
    assert ledger(job) == [(THREE, 111, "DONE"), (SIX, 11, "WAIT")]


def test_rerun_overwrites_only_requested_windows(spark, job):
    job.run(
        inputs(spark, ("01:00", 1), ("04:00", 1), sessions=[("01:00", 3)]), BOTH_WINDOWS
    )
    job.run(
        inputs(spark, ("01:00", 1), ("02:00", 2), ("05:00", 2)),
        BOTH_WINDOWS.only([THREE]),
    )
    assert report(job) == [(THREE, 2, 1, 0), (SIX, 1, 1, 0)]
    assert ledger(job) == [(THREE, 111, "DONE"), (SIX, 111, "DONE")]


def test_backfill_recovers_from_interrupted_rerun(spark, job):
    job.run(inputs(spark, ("01:00", 1)), BOTH_WINDOWS)
    with stop_at(job.feeds["location"], "replace"), pytest.raises(Stopped):
        job.collect(inputs(spark, ("01:00", 2)), {"location": BOTH_WINDOWS})
    assert ledger(job) == [(THREE, 101, "WAIT"), (SIX, 101, "WAIT")]
    job.backfill(inputs(spark, ("01:00", 2)), BOTH_WINDOWS)
    assert report(job) == [(THREE, 2, 1, 0)]


def test_full_rerun_preserves_unaligned_window(spark, job):
    report_inputs = inputs(spark, ("02:00", 1))
    job.run(report_inputs, TumblingWindows.trailing(at("05:20"), hours=3, lag=1))
    job.run(report_inputs, TumblingWindows())
    assert report(job) == [(THREE, 1, 1, 0), (at("04:00"), 1, 1, 0)]


def test_backfill_processes_only_missing_feeds_and_is_idempotent(spark, job):
    job.collect(inputs(spark, ("01:00", 1)), {"location": BOTH_WINDOWS.only([THREE])})
    with_late_rows = inputs(
        spark, ("01:00", 1), ("02:00", 2), ("04:00", 3), sessions=[("01:00", 1)]
    )
    assert job.backfill(with_late_rows, BOTH_WINDOWS).ends == (THREE, SIX)
    assert report(job) == [(THREE, 1, 1, 1), (SIX, 3, 1, 0)]
    assert ledger(job) == [(THREE, 111, "DONE"), (SIX, 111, "DONE")]

    files = set(job.report.read().inputFiles())
    assert job.backfill(with_late_rows, BOTH_WINDOWS).ends == ()
    assert set(job.report.read().inputFiles()) == files


def test_recollect_removes_stale_rows(spark, job):
    job.run(inputs(spark, ("01:00", 1), ("04:00", 1)), TumblingWindows())
    job.recollect(inputs(spark, ("05:00", 2)), BOTH_WINDOWS.only([THREE]))
    assert report(job) == [(SIX, 1, 1, 0)]
    assert ledger(job) == [(THREE, 111, "DONE"), (SIX, 111, "DONE")]


def test_purge_preserves_other_windows_and_reports(spark, store, job):
    report_inputs = inputs(spark, ("01:00", 1), ("04:00", 1))
    job.run(report_inputs, BOTH_WINDOWS)
    CellReportJob(store, "other_report").collect(
        report_inputs, {"data": BOTH_WINDOWS.only([THREE])}
    )
    counts_df = activity.purge_report(
        spark, database=store.database, report_times=[THREE, at(day=9)]
    )
    assert rows(counts_df) == [
        ("ledger", THREE, 2, 1),
        ("ledger", SIX, 1, 1),
        ("location", THREE, 1, 0),
        ("location", SIX, 1, 1),
        ("report", THREE, 1, 0),
        ("report", SIX, 1, 1),
    ]


def test_feed_job_covers_last_three_full_hours(spark, store, job, sample_dir):
    counts_df = activity.cell_voice_users(
        spark, sample_dir, as_of=at("13:40", 5), database=store.database
    )
    assert set(rows(counts_df, "report_time")) == {(at("13:00", 5),)}
    assert ledger(job) == [(at("13:00", 5), 100, "WAIT")]


def test_report_handles_max_timestamp(spark, tmp_path):
    updates = [
        {"msisdn": "a", "lac": 1, "cellid": 1, "date_occurrence": time}
        for time in (at(), datetime.max)
    ]
    report_df = activity.cell_activity_report(
        spark, write_tables(tmp_path, locations=updates)
    )
    assert rows(report_df.selectExpr("year(report_time)", "vlr_count")) == [
        (2024, 1),
        (10000, 1),
    ]
