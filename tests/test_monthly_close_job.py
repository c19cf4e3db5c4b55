"""Test the monthly close and hourly backfill jobs, including recovery from a failure at each step."""

from datetime import datetime

import pytest

from mastline.jobs.monthly_close import MonthlyClose
from mastline.jobs.task_queue import HourlyDataStats
from mastline.operators.load_ledger import (
    FEED_FIELDS,
    MERGED,
    STATUS_FIELDS,
    TRANSFERRED,
)
from mastline.operators.quality import call_quality
from mastline.plans import quality
from mastline.plans.tasks import task_queue_cycle
from mastline.sources.remote import RemoteTable
from mastline.sources.tables import Tables
from tests.support import Stopped, at, create_dataframe, rows, stop_at, write_tables

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
AS_OF = datetime(2024, 3, 11)
LOADED_STATUSES = dict.fromkeys(FEED_FIELDS, "Ok")


@pytest.fixture
def job(store):
    return MonthlyClose(store)


def calls(spark, *months):
    records = ({"msisdn": "a", "event_date": month} for month in months)
    return create_dataframe(spark, "cdrs", *records), create_dataframe(
        spark, "clear_codes"
    )


def get_published_rows(job):
    return rows(job.history.read(), "mmonth", "zero_calls")


@pytest.mark.parametrize(
    "days",
    [
        [],
        [
            {"dday": FEBRUARY, **LOADED_STATUSES},
            {"dday": at(day=2), "status_calls": "ok"},
        ],
    ],
)
def test_blocked_month_leaves_tables_and_ledger_unchanged(spark, job, days):
    job.ledger.take_over(create_dataframe(spark, "load_days", *days))
    job.close(*calls(spark, FEBRUARY), AS_OF)
    assert job.history.partitions() == job.buffer.partitions() == set()
    assert rows(job.ledger.table.read()) == rows(
        create_dataframe(spark, "load_days", *days)
    )


def test_merged_month_is_marked_transferred_despite_failed_feed(spark, job):
    job.ledger.take_over(
        create_dataframe(
            spark,
            "load_days",
            {"dday": FEBRUARY, "status_calls": "Failed", MERGED: "Ok"},
        )
    )
    job.close(*calls(spark, FEBRUARY), AS_OF)
    assert (
        job.ledger.complete_fields() == {FEBRUARY: {MERGED, TRANSFERRED}}
        and get_published_rows(job) == []
    )


def test_close_is_idempotent(spark, job):
    for attempt in range(2):
        job.ledger.take_over(
            create_dataframe(spark, "load_days", {"dday": FEBRUARY, **LOADED_STATUSES})
        )
        job.close(*calls(spark, JANUARY, FEBRUARY, FEBRUARY), AS_OF)
        assert get_published_rows(job) == [(FEBRUARY, 2)]
    assert job.buffer.partitions() == set()
    assert job.ledger.complete_fields() == {FEBRUARY: set(STATUS_FIELDS)}


@pytest.mark.parametrize(
    ("part", "method", "call", "resumed"),
    [
        ("ledger", "mark", 1, False),
        ("history", "replace", 1, True),
        ("ledger", "mark", 2, True),
    ],
)
def test_restart_resumes_from_first_incomplete_step(
    spark, job, part, method, call, resumed
):
    load_days = create_dataframe(
        spark, "load_days", {"dday": FEBRUARY, **LOADED_STATUSES}
    )
    job.ledger.take_over(load_days)
    with stop_at(getattr(job, part), method, call), pytest.raises(Stopped):
        job.close(*calls(spark, FEBRUARY), AS_OF)
    assert TRANSFERRED not in job.ledger.complete_fields()[FEBRUARY]

    job.ledger.take_over(load_days)
    assert job.restart(*calls(spark, FEBRUARY, FEBRUARY), AS_OF) == (
        [FEBRUARY] if resumed else []
    )
    assert get_published_rows(job) == [(FEBRUARY, 1 if resumed else 2)]
    assert job.buffer.partitions() == set() and job.due_months(AS_OF) == {}


def test_merged_month_with_missing_buffer_is_recomputed(spark, job):
    days = [
        {"dday": JANUARY, **LOADED_STATUSES, MERGED: "Ok"},
        {"dday": AS_OF, **LOADED_STATUSES},
    ]
    job.ledger.take_over(create_dataframe(spark, "load_days", *days))
    assert job.restart(*calls(spark, JANUARY, AS_OF), AS_OF) == []
    assert get_published_rows(job) == [(JANUARY, 1)]


def test_empty_buffer_partition_overwrites_history_but_missing_partition_does_not(
    spark, job
):
    for month, call_months in [
        (JANUARY, [JANUARY]),
        (FEBRUARY, [FEBRUARY]),
        (FEBRUARY, []),
    ]:
        job.fill_buffer(*calls(spark, *call_months), month)
        job.publish(month)
    job.publish(JANUARY)
    assert get_published_rows(job) == [(JANUARY, 1)]


def test_publish_overwrites_month_in_remote_table(spark, store, rough_dir):
    # Derby runs as an embedded in-memory database, so no port is opened.
    url = f"jdbc:derby:memory:{store.database};create=true"
    job = MonthlyClose(
        store,
        RemoteTable(url, "quality", {"createTableColumnTypes": "msisdn VARCHAR(32)"}),
    )
    cdrs, clear_codes = Tables(spark, rough_dir).each("cdrs", "clear_codes")
    for month, input_df in [
        (JANUARY, cdrs),
        (FEBRUARY, cdrs.union(cdrs)),
        (FEBRUARY, cdrs),
    ]:
        job.fill_buffer(input_df, clear_codes, month)
        job.publish(month)
    remote_df = spark.read.jdbc(
        url, "quality", properties={"preferTimestampNTZ": "true"}
    )
    assert rows(remote_df) == rows(
        call_quality(cdrs, clear_codes).where("month(mmonth) < 3")
    )
    assert (None,) in rows(remote_df, "msisdn")


def test_resumed_restatement_reports_each_change_once_and_updates_remote_table(
    spark, store, job, tmp_path
):
    # Derby runs as an embedded in-memory database, so no port is opened.
    target = {
        "database": store.database,
        "jdbc_url": f"jdbc:derby:memory:{store.database};create=true",
    }
    january_call, february_call = (
        {"msisdn": "a", "event_date": month} for month in (JANUARY, FEBRUARY)
    )
    quality.publish_month(
        spark, write_tables(tmp_path, cdrs=[january_call]), month=JANUARY, **target
    )
    data_dir = write_tables(tmp_path, cdrs=[january_call, january_call, february_call])
    with stop_at(RemoteTable, "replace", 2), pytest.raises(Stopped):
        quality.restate_history(spark, data_dir, **target)

    changes = rows(
        quality.restate_history(spark, data_dir, **target),
        "change_kind",
        "old_zero_calls",
        "zero_calls",
    )
    assert changes == [("added", None, 1), ("corrected", 1, 2)]
    remote_df = spark.read.jdbc(
        target["jdbc_url"],
        quality.REMOTE_TABLE,
        properties={"preferTimestampNTZ": "true"},
    )
    assert (
        rows(remote_df, "mmonth", "zero_calls")
        == get_published_rows(job)
        == [(JANUARY, 2), (FEBRUARY, 1)]
    )
    assert quality.restate_history(spark, data_dir, **target).isEmpty()


def test_ledger_rejects_unknown_status_column(job):
    with pytest.raises(ValueError, match="not a status column"):
        job.ledger.mark(FEBRUARY, "dday")


def test_hourly_backfill_resumes_pending_hours(spark, store):
    def create_sessions(copies):
        records = (
            {"msisdn": "a", "open_time": at(f"0{hour}:30")}
            for hour in [0, 1, 3] * copies
        )
        return create_dataframe(spark, "sessions", *records)

    stats = HourlyDataStats(store)
    stats.enqueue(at(), at("04:00"))
    with stop_at(stats.tasks, "update", 2), pytest.raises(Stopped):
        stats.work(create_sessions(1), hours_per_commit=1)
    assert [status for hour, status in rows(stats.tasks.read())] == [
        "DONE",
        "READY",
        "READY",
        "READY",
    ]

    stats.enqueue(at(), at("04:00"))
    stats.work(create_sessions(2))
    assert rows(stats.read()) == [
        ("CD_20240201_00", "a", 1),
        ("CD_20240201_01", "a", 2),
        ("CD_20240201_03", "a", 2),
    ]
    assert [status for hour, status in rows(stats.tasks.read())] == ["DONE"] * 4


def test_second_queue_cycle_activates_next_task(spark, store, tmp_path):
    task = {
        "entry_kind": "TASK",
        "report_name": "stats",
        "job_prefix": "S_",
        "status": "READY",
    }
    task_log = [
        task,
        task,
        task,
        {"entry_kind": "OUTCOME", "job_name": "S_1", "status": "SUCCEDED"},
    ]
    data_dir = write_tables(
        tmp_path, task_log=[*task_log, {"entry_kind": "RUNNING", "job_name": "SX7"}]
    )
    task_queue_cycle(spark, data_dir, database=store.database)
    second_cycle_df = task_queue_cycle(spark, data_dir, database=store.database)
    expected = [(1, "DONE", "DONE"), (2, "READY", "ACTIVE"), (3, "READY", "READY")]
    assert rows(second_cycle_df, "entry_id", "old_status", "new_status") == expected
