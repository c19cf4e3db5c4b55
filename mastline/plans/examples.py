"""Example runs of the plans that require dates or policies, using the seven weeks of sample data.

The plans themselves have no default period and never read the system clock. Each function here calls the plan of the
same name with the arguments used by the reference queries in ``sql/``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastline.jobs.maintenance import POLICY_SCHEMA
from mastline.plans import (
    activity,
    complaints,
    history,
    learning,
    lifecycle,
    network,
    quality,
    streams,
    subscribers,
    tasks,
)
from mastline.primitives import union_all
from mastline.runtime import materialize, create_small_df
from mastline.sources.store import Store

PERIOD_START = datetime(2024, 1, 22)
PERIOD_END = datetime(2024, 3, 11)
PERIOD = {"start": PERIOD_START, "end": PERIOD_END}
# The last full month of the period, as a half-open range and in the support desk's input format.
MONTH_START = datetime(2024, 2, 1)
MONTH_END = datetime(2024, 3, 1)
TYPED_MONTH = {"time_from": "01.02.2024 00:00:00", "time_to": "29.02.2024 23:59:59"}
CALL_CENTRE = "5000000000"

REPORT_RUN = datetime(2024, 3, 8, 18, 20)
HOUSEKEEPING_RUN = datetime(2024, 3, 11, 10, 20)
REVIEW_PERIODS = [
    (PERIOD_START, datetime(2024, 2, 5)),
    (MONTH_START, MONTH_END),
    (datetime(2024, 2, 26), datetime(2024, 3, 7)),
    (PERIOD_START, PERIOD_END),
]

NIGHTLY_RUNS = [datetime(2024, 3, day, 2) for day in (8, 9, 12)]
NIGHTLY_POLICIES = [
    ("cdrs", "event_date", "CV", "DAY", None, None, 20, 7, "voice_archive"),
    ("sessions", "open_time", "CD", "DAY", None, None, 10, 3, "data_archive"),
    ("locations", "date_occurrence", "CL", "DAY", None, None, 14, 7, None),
]
EXPIRY_RUN = datetime(2024, 3, 11, 10, 30)
RETENTION_DAYS = {"complaints": 20, "cdrs": 20, "sessions": 30, "locations": 14}


def trailing_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trailing_window_report(spark, data_dir, as_of=REPORT_RUN)


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.report_gaps(spark, data_dir, **PERIOD)


def month_mark_done(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.month_mark_done(spark, data_dir, month=MONTH_START)


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monthly_close(spark, data_dir, as_of=PERIOD_END)


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.run_status_counts(spark, data_dir, start=MONTH_START, end=MONTH_END)


def hourly_data_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.hourly_data_stats_backfill(spark, data_dir, **PERIOD)


def call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.call_history(spark, data_dir, **PERIOD)


def subscriber_call_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.subscriber_call_lookup(
        spark, data_dir, subscriber=CALL_CENTRE, **TYPED_MONTH
    )


def sector_match_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.sector_match_narrow(spark, data_dir, as_of=PERIOD_END)


def sector_match_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.sector_match_wide(spark, data_dir, **PERIOD)


def site_score_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.site_score_weighted(spark, data_dir, as_of=PERIOD_END)


def site_score_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.site_score_accumulate(
        spark, data_dir, first_run=datetime(2024, 2, 19), as_of=PERIOD_END
    )


def site_score_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.site_score_asof(
        spark, data_dir, start=PERIOD_START, as_of=PERIOD_END
    )


def complaint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.complaint_clusters(spark, data_dir, as_of=PERIOD_END)


def complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.complaint_hotspots(spark, data_dir, **PERIOD)


def hotspots_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.hotspots_incremental(spark, data_dir, **PERIOD)


def hotspot_backlog_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.hotspot_backlog_review(spark, data_dir, periods=REVIEW_PERIODS)


def approx_hotspot_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.approx_hotspot_threshold(spark, data_dir, **PERIOD)


def complaint_site_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.complaint_site_diagnosis(spark, data_dir, as_of=PERIOD_END)


def site_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.site_repair_plan(spark, data_dir, **PERIOD)


def site_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.site_daily_availability(spark, data_dir, **PERIOD)


def silent_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.silent_site_windows(spark, data_dir, until=PERIOD_END)


def call_drop_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.call_drop_risk_model(spark, data_dir, learn_until=MONTH_END)


def site_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.site_load_forecast(
        spark, data_dir, learn_from=PERIOD_START, learn_until=datetime(2024, 3, 4)
    )


def stream_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_cell_activity(spark, data_dir, feeds_ended=True)


def stream_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_site_scores(spark, data_dir, as_of=PERIOD_END)


def handset_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.handset_change_history(
        spark, data_dir, first_load_until=MONTH_END
    )


def subscriber_daily_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from records loaded by month end, then incrementally merge the remaining records."""
    database = Store.open(spark).database
    subscribers.subscriber_daily_experience(
        spark, data_dir, loaded_until=MONTH_END, database=database
    )
    return subscribers.subscriber_daily_experience(
        spark, data_dir, loaded_from=MONTH_END, database=database
    )


def partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.partition_coverage(spark, data_dir, as_of=HOUSEKEEPING_RUN)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.retention_purge(spark, data_dir, as_of=HOUSEKEEPING_RUN)


def cold_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.cold_archive(spark, data_dir, as_of=HOUSEKEEPING_RUN)


def partition_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.partition_maintenance(spark, data_dir, as_of=HOUSEKEEPING_RUN)


def nightly_housekeeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly housekeeping three times on a new database. The final run loads all remaining data."""
    options = _create_database_with_policies(spark, NIGHTLY_POLICIES, POLICY_SCHEMA)
    return union_all(
        lifecycle.nightly_housekeeping(
            spark,
            data_dir,
            as_of=run_at,
            load_all=run_at == NIGHTLY_RUNS[-1],
            **options,
        )
        for run_at in NIGHTLY_RUNS
    )


def expire_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables, then run ``expire_by_policy`` with and without dry-run mode, counting rows after each run."""
    options = _create_database_with_policies(
        spark, list(RETENTION_DAYS.items()), "table_name string, keep_days int"
    )
    join_keys = ["table_name", "bucket_label"]

    def count_rows(count_column: str) -> DataFrame:
        counts = lifecycle.stored_buckets(
            spark, database=options["database"], tables=list(RETENTION_DAYS)
        )
        return materialize(counts.toDF(*join_keys, count_column))

    lifecycle.partitioned_write(spark, data_dir, database=options["database"])
    expiry_plan = lifecycle.expire_by_policy(spark, as_of=EXPIRY_RUN, **options)
    after_dry_run = count_rows("rows_after_dry_run")
    lifecycle.expire_by_policy(spark, as_of=EXPIRY_RUN, dry_run=False, **options)
    return (
        expiry_plan.join(after_dry_run, join_keys, "left")
        .join(count_rows("rows_kept"), join_keys, "left")
        .fillna(0)
    )


def _create_database_with_policies(
    spark: SparkSession, policies: list[tuple], schema: str
) -> dict[str, str]:
    store = Store.open(spark)
    store.save("policies", create_small_df(spark, policies, schema))
    return {"database": store.database, "policy_table": f"{store.database}.policies"}
