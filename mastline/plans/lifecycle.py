"""Lifecycle of time-bucketed fact tables: partitioning, bucket creation, retention and archival.

Plans that write a table load ``data_dir`` under ``load_id``. Rerunning with the same id overwrites
that load; a new id appends to the table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from mastline.functions.buckets import (
    COLD_TIER,
    COMPLAINT_MONTHLY_LAYOUT,
    SESSION_HOURLY_LAYOUT,
    VOICE_DAILY_LAYOUT,
    BucketLayout,
)
from mastline.functions.text import isin_as_string
from mastline.jobs.intake import SwitchFileIngest
from mastline.jobs.maintenance import (
    POLICY_SCHEMA,
    MaintenanceJob,
    NightlyMaintenanceJob,
    layout_from_policy,
)
from mastline.operators.buckets import bucket_coverage
from mastline.primitives import union_all
from mastline.runtime import materialize, run_concurrently, create_small_df
from mastline.sources.bucketed import BucketedTable
from mastline.sources.store import Store
from mastline.sources.switch_files import read_switch_files
from mastline.sources.tables import Tables

FIRST_LOAD = "initial"

LAYOUTS = {
    "complaints": COMPLAINT_MONTHLY_LAYOUT,
    "cdrs": VOICE_DAILY_LAYOUT,
    "sessions": SESSION_HOURLY_LAYOUT,
    "locations": BucketLayout("date_occurrence", "CL", "MINUTE", 90),
}

# Bucket layout and retention period in days for each table.
RETENTION = {
    "cdrs": (VOICE_DAILY_LAYOUT, 20),
    "locations": (BucketLayout("date_occurrence", "CL", "DAY"), None),
    "complaints": (COMPLAINT_MONTHLY_LAYOUT, 20),
}

# Policy rows: table, time column, prefix, period, minutes, days ahead, retention days, hot days, cold location.
POLICIES = [
    ("cdrs", "event_date", "CV", "DAY", None, 3, 30, 7, COLD_TIER),
    ("sessions", "open_time", "CD", "HOUR", None, 3, 20, None, None),
    ("complaints", "registration_date", "CI", "MONTH", None, 3, None, 30, COLD_TIER),
]


def partitioned_write(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str = FIRST_LOAD,
    database: str | None = None,
) -> DataFrame:
    """Write the fact tables partitioned by month, day, hour or N-minute interval, and summarise each bucket."""
    tables = _load(Store.open(spark, database), data_dir, LAYOUTS, load_id)
    event_times = _union_with_table_name(
        {
            name: table.read().select(
                "bucket_label", col(table.layout.time_column).alias("time")
            )
            for name, table in tables.items()
        }
    )
    return event_times.groupBy("table_name", "bucket_label").agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def partition_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime, days_ahead: int = 3
) -> DataFrame:
    """Count rows per time bucket, and list the buckets still to be created up to the ``days_ahead`` horizon."""
    tables = Tables(spark, data_dir)
    return _union_with_table_name(
        {
            name: bucket_coverage(tables.raw(name), layout, as_of, days_ahead)
            for name, layout in LAYOUTS.items()
        }
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    load_id: str = FIRST_LOAD,
    database: str | None = None,
) -> DataFrame:
    """Load the bucketed tables, drop expired buckets, and report retained and removed row counts."""
    layouts = {name: layout for name, (layout, keep_days) in RETENTION.items()}
    tables = _load(Store.open(spark, database), data_dir, layouts, load_id)
    bucket_keys = ["table_name", "bucket_label"]

    def count_bucket_rows(count_col: str) -> DataFrame:
        labels = _union_with_table_name(
            {
                name: table.read().select("bucket_label")
                for name, table in tables.items()
            }
        )
        return labels.groupBy(*bucket_keys).agg(count("*").alias(count_col))

    counts_before = materialize(count_bucket_rows("rows_before"))
    expired_labels = []
    for name, (layout, keep_days) in RETENTION.items():
        labels = tables[name].older_than(as_of, keep_days)
        tables[name].drop(labels)
        expired_labels += labels
    counts = counts_before.join(
        count_bucket_rows("rows_kept"), bucket_keys, "left"
    ).fillna(0)
    rows_removed = col("rows_before") - col("rows_kept")
    is_expired = isin_as_string("bucket_label", expired_labels)
    return counts.select(
        *bucket_keys,
        is_expired.alias("expired"),
        "rows_kept",
        rows_removed.alias("rows_removed"),
    )


def expire_buckets(
    spark: SparkSession,
    *,
    database: str,
    table: str,
    as_of: datetime,
    keep_days: int,
    by_end: bool = False,
    apply: bool = False,
) -> DataFrame:
    """Return row counts for a stored table's expired buckets, and drop the buckets only if ``apply`` is set."""
    bucketed_table = BucketedTable.existing(Store.open(spark, database), table)
    expired_labels = bucketed_table.older_than(as_of, keep_days, by_end)
    counts = materialize(
        bucketed_table.read(expired_labels)
        .groupBy("bucket_label")
        .agg(count("*").alias("row_count"))
    )
    if apply:
        bucketed_table.drop(expired_labels)
    return counts


def expire_by_policy(
    spark: SparkSession,
    *,
    database: str,
    policy_table: str,
    as_of: datetime,
    dry_run: bool = True,
) -> DataFrame:
    """Report which buckets ended before their policy's retention cutoff, and drop them unless ``dry_run`` is set."""
    store = Store.open(spark, database)
    keep_days = dict(
        spark.table(policy_table).select("table_name", "keep_days").collect()
    )
    tables = {name: BucketedTable.existing(store, name) for name in keep_days}
    expired_labels = {
        name: table.older_than(as_of, keep_days[name], by_end=True)
        for name, table in tables.items()
    }
    expiry_flags = _union_with_table_name(
        {
            name: table.read().select(
                "bucket_label",
                isin_as_string("bucket_label", expired_labels[name]).alias("expired"),
            )
            for name, table in tables.items()
        }
    )
    report = materialize(
        expiry_flags.groupBy(expiry_flags.columns).agg(
            count_if("expired").alias("rows_to_remove")
        )
    )
    if not dry_run:
        for name, table in tables.items():
            table.drop(expired_labels[name])
    return report


def stored_buckets(
    spark: SparkSession, *, database: str, tables: list[str]
) -> DataFrame:
    """Count the rows in each bucket of the given stored tables."""
    store = Store.open(spark, database)
    labels = _union_with_table_name(
        {
            name: BucketedTable.existing(store, name).read().select("bucket_label")
            for name in tables
        }
    )
    return labels.groupBy(labels.columns).agg(count("*").alias("row_count"))


def cold_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    move_after_days: int = 7,
    load_id: str = FIRST_LOAD,
    database: str | None = None,
) -> DataFrame:
    """Load the voice table into daily buckets and archive the older ones to compressed cold storage."""
    voice_table = _load(
        Store.open(spark, database), data_dir, {"cdrs": VOICE_DAILY_LAYOUT}, load_id
    )["cdrs"]
    voice_table.archive(voice_table.older_than(as_of, move_after_days))
    return _summarize_tiers(voice_table)


def finish_archive_move(spark: SparkSession, *, database: str, table: str) -> DataFrame:
    """Complete a table's interrupted move to cold storage; rows loaded since then stay in the hot tier."""
    bucketed_table = BucketedTable.existing(Store.open(spark, database), table)
    bucketed_table.finish_moves()
    return _summarize_tiers(bucketed_table)


def partition_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    policy_table: str | None = None,
    load_id: str = FIRST_LOAD,
    database: str | None = None,
) -> DataFrame:
    """Load the tables listed in the policies, then add, drop and archive their buckets accordingly."""
    store = Store.open(spark, database)
    policies = (
        spark.table(policy_table)
        if policy_table
        else create_small_df(spark, POLICIES, POLICY_SCHEMA)
    )
    _load(
        store,
        data_dir,
        {
            policy.table_name: layout_from_policy(policy)
            for policy in policies.collect()
        },
        load_id,
    )
    return MaintenanceJob(store).run(policies, as_of)


def maintain_tables(
    spark: SparkSession, *, database: str, policy_table: str, as_of: datetime
) -> DataFrame:
    """Run nightly maintenance on existing tables: add, drop and archive buckets."""
    return MaintenanceJob(Store.open(spark, database)).run(
        spark.table(policy_table), as_of
    )


def nightly_housekeeping(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    policy_table: str,
    as_of: datetime,
    load_all: bool = False,
) -> DataFrame:
    """Load feed rows that arrived since the previous nightly run, then drop and archive buckets by policy."""
    job = NightlyMaintenanceJob(Store.open(spark, database))
    return job.run(
        Tables(spark, data_dir).raw, spark.table(policy_table), as_of, load_all
    )


def ingest_switch_files(
    spark: SparkSession,
    data_dir: str,
    *,
    quoted_line_breaks: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Ingest the switch text files in ``data_dir`` into the voice table, quarantining invalid records."""
    job = SwitchFileIngest(Store.open(spark, database))
    job.load(read_switch_files(spark, data_dir, quoted_line_breaks))
    return job.read().select(
        "record_id",
        "verdict",
        "bucket_label",
        "copies",
        "msisdn",
        "event_date",
        "calling_imei",
        "mcz_duration",
    )


def unused_folders(spark: SparkSession, *, database: str) -> DataFrame:
    """List orphaned folders that the database's tables no longer reference, for the storage owner to delete.

    Run this only while no job is writing to the database: in-progress writes also appear unreferenced.
    """
    return create_small_df(
        spark,
        [(folder,) for folder in Store(spark, database).unused_folders()],
        "folder string",
    )


def _load(
    store: Store, data_dir: str, layouts: Mapping[str, BucketLayout], load_id: str
) -> dict[str, BucketedTable]:
    def load_table(name: str) -> BucketedTable:
        df = Tables(store.spark, data_dir).raw(name)
        table = BucketedTable(store, name, df.schema, layouts[name])
        table.write(df, load_id)
        return table

    return dict(zip(layouts, run_concurrently(store.spark, load_table, layouts)))


def _union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def _summarize_tiers(table: BucketedTable) -> DataFrame:
    grouped = table.read().groupBy("bucket_label", "tier")
    return grouped.agg(
        count("*").alias("row_count"), count_distinct("record_id").alias("records")
    )
