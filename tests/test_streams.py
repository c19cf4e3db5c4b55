"""Tests that streams match batch results regardless of micro-batch boundaries, input order, restarts and replays."""

from functools import partial
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mastline.cli import discover_plans
from mastline.plans.examples import PERIOD_END
from mastline.plans.statements import load_statements
from mastline.plans.streams import (
    stream_cell_activity,
    stream_feed_arrivals,
    stream_retry_bursts,
)
from mastline.sources import loads
from mastline.sources.schemas import FEED_TIMES, SCHEMAS
from mastline.sources.store import Store
from mastline.streaming.base import ArrivalLog, IncrementalAggregate, StreamJob
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_matches_sql,
    at,
    create_dataframe,
    rows,
    run_selected_cases,
)

STREAMS = {
    name: plan
    for name, plan in discover_plans().items()
    if "files_per_batch" in signature(plan).parameters
}
OPTIONS = {
    "stream_cell_activity": {"feeds_ended": True},
    "stream_site_scores": {"as_of": PERIOD_END},
}
STREAMED_TABLES = [*FEED_TIMES, "complaints", "task_log", "alarms"]


def write_part_file(data_dir, name, part_id, table):
    Path(data_dir, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(data_dir, f"{name}.parquet", f"part-{part_id}.parquet"))


def write_input_batch(source_dir, data_dir, part_id):
    for name in STREAMED_TABLES if part_id else SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        size = -(-len(table) // 4)
        write_part_file(
            data_dir,
            name,
            part_id,
            table.slice(part_id * size, size) if name in STREAMED_TABLES else table,
        )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, rough_dir, tmp_path_factory):
    """Return each stream's result over four input batches. The middle two fail once between write and commit."""
    original_start = StreamJob.start
    failed_batches = set()
    root = tmp_path_factory.mktemp("deliveries")

    def start_with_fault_injection(job):
        original_process = job.process

        def fail_once_before_commit(batch_df, batch_id):
            original_process(batch_df, batch_id)
            if batch_id in (1, 2) and (job.checkpoint, batch_id) not in failed_batches:
                failed_batches.add((job.checkpoint, batch_id))
                raise Stopped

        job.process = fail_once_before_commit
        return original_start(job)

    def run_with_restarts(name):
        options = {
            "files_per_batch": 1,
            "database": Store.open(spark).database,
            **OPTIONS.get(name, {}),
        }
        run_stream = partial(STREAMS[name], spark, str(root / name), **options)
        write_input_batch(rough_dir, root / name, 0)
        for part_id in (1, 2):
            write_input_batch(rough_dir, root / name, part_id)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream()
        write_input_batch(rough_dir, root / name, 3)
        return run_stream()

    with (
        patch.object(StreamJob, "start", start_with_fault_injection),
        patch.object(IncrementalAggregate, "UPSERT_EVERY", 2),
        patch.object(loads, "FAN_IN", 2),
    ):
        return run_selected_cases(request, run_with_restarts)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_between_write_and_commit(
    interrupted_runs, rough_dir, name
):
    assert_matches_sql(
        interrupted_runs[name].result(), rough_dir, load_statements()[name]
    )


def test_arrival_log_deduplicates_across_batches_and_compacts_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(loads, "FAN_IN", 2)
    log = ArrivalLog(store, "log", SCHEMAS["sessions"], "open_time", ["record_id"])
    for batch_id in range(10):
        cumulative_df = create_dataframe(
            spark,
            "sessions",
            *({"record_id": n, "open_time": at()} for n in range(batch_id + 1)),
        )
        assert rows(log.add(cumulative_df, batch_id), "record_id") == [(batch_id,)]
    assert {load_id for day, load_id in log.log.table.partitions()} == {
        "no0-7",
        "no8",
        "no9",
    }


def test_feed_arrivals_include_latest_hour_and_lagging_feed(spark, store, tmp_path):
    def run_batch(part_id, feed, *load_times):
        for name, time_col in FEED_TIMES.items():
            records = (
                {time_col: at(), "loaded_at": at(load_time)}
                for load_time in load_times
                if name == feed
            )
            write_part_file(tmp_path, name, part_id, create_arrow_table(name, records))
        return rows(stream_feed_arrivals(spark, str(tmp_path), database=store.database))

    session_counts = [
        ("sessions", at(), 1, 0),
        ("sessions", at("04:00"), 2, 1),
        ("sessions", at("06:00"), 1, 1),
    ]
    assert (
        run_batch(0, "sessions", "00:10", "04:00", "04:30", "06:00") == session_counts
    )
    assert run_batch(1, "cdrs", "02:10", "02:20") == [
        ("cdrs", at("02:00"), 2, 0),
        *session_counts,
    ]


def test_window_is_published_when_any_feed_passes_its_end_and_updated_for_late_events(
    spark, store, tmp_path
):
    def write_events(part_id, name, *events):
        extra = {"rec_type": 1} if name == "cdrs" else {}
        records = (
            {
                "msisdn": msisdn,
                "lac": 1,
                "cellid": 1,
                FEED_TIMES[name]: at(event_ts),
                "loaded_at": at(load_ts),
                **extra,
            }
            for msisdn, event_ts, load_ts in events
        )
        write_part_file(tmp_path, name, part_id, create_arrow_table(name, records))

    def run_report(**options):
        published_df = stream_cell_activity(
            spark, str(tmp_path), database=store.database, **options
        )
        return rows(published_df, "report_time", "vlr_count", "voice_count")

    for empty_table in ("sessions", "devices", "cells"):
        write_events(0, empty_table)
    write_events(0, "locations", ("a", "01:00", "01:05"), ("early", "23:00", "01:05"))
    write_events(0, "cdrs", ("a", "02:00", "04:00"))
    assert run_report() == []

    write_events(1, "locations", ("a", "04:30", "04:35"))
    assert run_report() == [(at("03:00"), 1, 1)]
    write_events(
        1,
        "cdrs",
        ("just in time", "02:00", "04:00"),
        ("late", "02:00", "04:00:01"),
        ("a", "04:10", "04:15"),
    )
    assert run_report() == [(at("03:00"), 1, 2)]
    assert run_report(feeds_ended=True) == [
        (at("03:00"), 1, 2),
        (at("06:00"), 1, 1),
        (at(day=2), 1, 0),
    ]


def test_late_attempt_rewrites_its_day_and_merges_bursts_across_midnight(
    spark, store, tmp_path
):
    def run_batch(part_id, *start_times):
        attempts = (
            {
                "record_id": 10 * part_id + index,
                "msisdn": "a",
                "rec_type": 17,
                "event_date": start_time,
            }
            for index, start_time in enumerate(start_times)
        )
        write_part_file(tmp_path, "cdrs", part_id, create_arrow_table("cdrs", attempts))
        return rows(
            stream_retry_bursts(spark, str(tmp_path), database=store.database),
            "burst_start",
            "attempts",
        )

    assert run_batch(
        0, at("23:59:53"), at("00:00:03", 2), at("00:00:08", 2), at(day=9)
    ) == [(at("00:00:03", 2), 2)]
    assert run_batch(1, at("23:59:58")) == [(at("23:59:53"), 4)]
    assert rows(
        spark.table(f"{store.database}.retry_bursts").where("revision = '1'"), "day"
    ) == [("2024-02-01",)]
