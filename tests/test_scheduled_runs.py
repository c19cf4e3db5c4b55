"""Tests for plans run sequentially against the same database, as a scheduler would run them."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from mastline.functions.buckets import BucketLayout
from mastline.jobs.maintenance import POLICY_SCHEMA
from mastline.plans import (
    activity,
    complaints,
    examples,
    lifecycle,
    quality,
    subscribers,
)
from mastline.plans.examples import HOUSEKEEPING_RUN, PERIOD_END, PERIOD_START
from mastline.plans.statements import load_statements
from mastline.runtime import create_small_df
from mastline.sources.bucketed import BucketedTable
from mastline.sources.schemas import FEED_TIMES, SCHEMAS
from mastline.sources.tables import Tables
from tests.support import assert_matches_sql, at, rows, write_tables

STATEMENTS = load_statements()


@pytest.fixture
def catalog(spark, store, rough_dir):
    """Load the feeds from `rough_dir` into daily buckets, along with the cell and device reference tables."""
    tables = Tables(spark, rough_dir)
    for name, time_col in FEED_TIMES.items():
        BucketedTable(
            store, name, SCHEMAS[name], BucketLayout(time_col, "T", "DAY")
        ).write(tables.raw(name), "first")
    for name in ("cells", "devices"):
        store.save(name, tables.raw(name))
    return f"catalog:{store.database}"


def test_report_reads_bucketed_feeds_after_maintenance(
    spark, store, catalog, rough_dir
):
    policies = [
        (name, time_col, "T", "DAY", None, 1, 30, 2, "cold")
        for name, time_col in FEED_TIMES.items()
    ]
    store.save("policies", create_small_df(spark, policies, POLICY_SCHEMA))
    options = {
        "database": store.database,
        "policy_table": f"{store.database}.policies",
        "as_of": HOUSEKEEPING_RUN,
    }
    states = set(rows(lifecycle.maintain_tables(spark, **options), "bucket_state"))
    assert states == {("added",), ("cold",), ("dropped",), ("hot",)}
    assert_matches_sql(
        examples.trailing_window_report(spark, catalog),
        rough_dir,
        STATEMENTS["trailing_window_report"],
    )


def test_filter_is_pushed_down_to_bucketed_table_scan(spark, catalog, capsys):
    Tables(spark, catalog, (at(), at(day=3))).read(
        "cdrs", col("msisdn") == "unknown"
    ).explain(mode="formatted")
    assert "EqualTo(msisdn,unknown)" in capsys.readouterr().out


def test_backfill_and_recollect_restore_purged_windows(spark, store, rough_dir):
    period = {"database": store.database, "start": at(day=2), "end": at(day=3)}
    expected = rows(
        activity.backfill_report(spark, rough_dir, **period).drop("repaired")
    )
    activity.purge_report(spark, database=store.database, report_times=[at("12:00", 2)])
    backfilled_df = activity.backfill_report(spark, rough_dir, **period)
    assert set(rows(backfilled_df, "report_time", "repaired")) == {
        (at("12:00", 2), True),
        (at("15:00", 2), False),
    }
    assert rows(backfilled_df.drop("repaired")) == expected
    assert (
        rows(activity.recollect_report(spark, rough_dir, **period).drop("recollected"))
        == expected
    )


def test_restart_after_monthly_close_adds_only_older_month(spark, store, rough_dir):
    quality.monthly_close(spark, rough_dir, as_of=PERIOD_END, database=store.database)
    history_df = quality.restart_monthly_close(
        spark, rough_dir, as_of=PERIOD_END, database=store.database
    )
    expected = rows(
        quality.monthly_call_quality(spark, rough_dir).where("month(mmonth) < 3")
    )
    assert rows(history_df.where("NOT resumed").drop("resumed")) == expected
    assert (
        rows(
            quality.publish_month(
                spark, rough_dir, month=at(day=15), database=store.database
            )
        )
        == expected
    )


def test_handset_loads_are_order_independent_and_idempotent(spark, store, rough_dir):
    bounds = [
        datetime(2024, 1, 1),
        datetime(2024, 2, 5),
        datetime(2024, 3, 1),
        datetime(2025, 1, 1),
    ]
    for load in (2, 0, 1, 0):
        history_df = subscribers.merge_handset_load(
            spark,
            rough_dir,
            database=store.database,
            loaded_from=bounds[load],
            loaded_until=bounds[load + 1],
        )
    assert_matches_sql(history_df, rough_dir, STATEMENTS["handset_change_history"])


def test_site_scores_are_added_once_per_period(spark, store, tmp_path):
    antenna = {
        "latitude": 1.0,
        "longitude": 1.0,
        "azimuth": 180.0,
        "width": 90.0,
        "avg_ms_bs_distance": 0.5,
    }
    data_dir = write_tables(
        tmp_path,
        cells=[{"site_id": 7, "lac": 1, "cell_id": 1, **antenna}],
        grid=[
            {"lat1": 0.0, "lat2": 2.0, "lon1": 0.0, "lon2": 2.0, "color_priority": 2}
        ],
        complaints=[
            {"latitude": "1", "longitude": "1", "registration_date": at(day=day)}
            for day in (1, 5)
        ],
    )
    bounds = [PERIOD_START, at(day=4), at(day=6)]
    for batch in (0, 1, 1):
        period = {"batch": batch, "start": bounds[batch], "end": bounds[batch + 1]}
        scores_df = complaints.add_site_scores(
            spark, data_dir, database=store.database, **period
        )
    assert rows(scores_df) == [(7, 2 * (3 + 1) * 1000.0, 2, "updated")]


def test_late_event_splits_handset_period_without_rewriting_older_weeks(
    spark, store, tmp_path
):
    imei_a, imei_b = "1" * 15, "2" * 15
    events = [
        (1, imei_b, 1),
        (2, imei_a, 2),
        (12, imei_a, 12),
        (20, imei_a, 20),
        (21, imei_a, 21),
        (16, imei_b, 25),
    ]
    locations = [
        {
            "msisdn": "a",
            "imei": imei,
            "date_occurrence": at(day=event_day),
            "loaded_at": at(day=load_day),
        }
        for event_day, imei, load_day in events
    ]
    merge = partial(
        subscribers.merge_handset_load,
        spark,
        write_tables(tmp_path, locations=locations),
    )
    merge(database=store.database, loaded_from=at(), loaded_until=at(day=25))
    history_df = merge(
        database=store.database, loaded_from=at(day=25), loaded_until=at(day=26)
    )
    expected = [
        (1, imei_b, at(day=1)),
        (2, imei_a, at(day=2)),
        (3, imei_b, at(day=16)),
        (4, imei_a, at(day=20)),
    ]
    assert rows(history_df, "period_no", "imei", "valid_from") == expected
    assert rows(
        spark.table(f"{store.database}.handset_history").where("period_no = 1"),
        "revision",
    ) == [("0",)]


def test_daily_experience_load_is_idempotent_and_rewrites_only_affected_days(
    spark, store, tmp_path
):
    days = [(1, 1), (2, 2), (2, 9)]
    sessions = [
        {"msisdn": "a", "open_time": at(day=opened), "loaded_at": at(day=loaded)}
        for opened, loaded in days
    ]
    merge = partial(
        subscribers.subscriber_daily_experience,
        spark,
        write_tables(tmp_path, sessions=sessions),
    )
    initial_files = merge(loaded_until=at(day=5), database=store.database).inputFiles()
    for attempt in range(2):
        stored_df = merge(loaded_from=at(day=5), database=store.database)
    assert rows(stored_df, "report_day", "data_sessions") == [
        (at(day=1).date(), 1),
        (at(day=2).date(), 2),
    ]
    assert [
        "2024-02-01" in file
        for file in set(initial_files) & set(stored_df.inputFiles())
    ] == [True]


def test_nightly_housekeeping_moves_rows_to_policy_location_and_is_idempotent(
    spark, store, tmp_path
):
    sessions = [{"open_time": at(day=day), "loaded_at": at(day=9)} for day in (1, 5, 9)]
    policy = ("sessions", "open_time", "CD", "DAY", None, None, 7, 3, "tape")
    store.save("policies", create_small_df(spark, [policy], POLICY_SCHEMA))
    options = {
        "database": store.database,
        "policy_table": f"{store.database}.policies",
        "as_of": at("02:00", 10),
    }
    run_nightly = partial(
        lifecycle.nightly_housekeeping,
        spark,
        write_tables(tmp_path, sessions=sessions),
        **options,
    )
    columns = ["rows_loaded", "rows_dropped", "rows_moved", "rows_stored", "stored_in"]
    assert rows(run_nightly(), *columns) == [
        (1, 0, 0, 1, "hot"),
        (1, 0, 1, 1, "tape"),
        (1, 1, 0, 0, None),
    ]
    assert rows(run_nightly(), *columns) == [(0, 0, 0, 1, "hot"), (0, 0, 0, 1, "tape")]
    assert rows(spark.table(f"{store.database}_tape.sessions"), "record_id") == [(2,)]
