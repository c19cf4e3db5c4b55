"""Nightly maintenance of bucketed tables: add future buckets, drop expired ones and archive older ones."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mastline.functions.buckets import COLD_TIER, BucketLayout
from mastline.functions.clock import in_time_range
from mastline.runtime import run_concurrently, create_small_df
from mastline.sources.bucketed import BucketedTable
from mastline.sources.store import Store, Table

logger = logging.getLogger(__name__)

# One row per managed table. A null day count or cold location disables the corresponding step.
POLICY_SCHEMA = """
    table_name string, time_column string, prefix string, period string, minutes int,
    days_ahead int, keep_days int, move_after_days int, cold_location string"""
OUTCOME_SCHEMA = "table_name string, bucket_label string, bucket_state string, rows_before bigint, rows_after bigint"
FAILURE_SCHEMA = "as_of timestamp_ntz, table_name string, step string, message string"
RUN_SCHEMA = "as_of timestamp_ntz, tables bigint, failed_steps bigint"


def layout_from_policy(policy: Row) -> BucketLayout:
    cold_location = policy.cold_location or COLD_TIER
    return BucketLayout(
        policy.time_column,
        policy.prefix,
        policy.period,
        policy.minutes,
        cold_location=cold_location,
    )


class MaintenanceJob:
    """Applies maintenance policies. Failed steps are logged to a table and do not stop the remaining steps."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.store = store
        self.failures = Table(store, "maintenance_exceptions", FAILURE_SCHEMA)
        self.runs = Table(store, "maintenance_runs", RUN_SCHEMA)

    def run(self, policies: DataFrame, as_of: datetime) -> DataFrame:
        """Maintain all tables concurrently, and return one row per bucket that had rows or was added."""
        failures = []
        results = run_concurrently(
            self.spark,
            lambda policy: self._maintain(policy, as_of, failures),
            policies.collect(),
        )
        if failures:
            self.failures.append(
                create_small_df(
                    self.spark,
                    [(as_of, *failure) for failure in failures],
                    FAILURE_SCHEMA,
                )
            )
        self.runs.append(
            create_small_df(
                self.spark, [(as_of, len(results), len(failures))], RUN_SCHEMA
            )
        )
        return create_small_df(
            self.spark,
            [outcome for outcomes in results for outcome in outcomes],
            OUTCOME_SCHEMA,
        )

    def _maintain(
        self, policy: Row, as_of: datetime, failures: list[tuple]
    ) -> list[tuple]:
        @contextmanager
        def capture_failure(step_name: str) -> Iterator[None]:
            try:
                yield
            except Exception as error:
                logger.exception(
                    "step %s failed for table %s", step_name, policy.table_name
                )
                failures.append((policy.table_name, step_name, str(error)))

        with capture_failure("inspect"):
            table = BucketedTable.existing(self.store, policy.table_name)
            counts_before = _count_rows_by_bucket(table)
            with capture_failure("add"):
                if policy.days_ahead is not None:
                    counts_before |= dict.fromkeys(
                        table.reserve(as_of, policy.days_ahead), 0
                    )
            with capture_failure("drop"):
                table.drop(table.older_than(as_of, policy.keep_days))
            with capture_failure("move"):
                if policy.cold_location not in (None, table.layout.cold_location):
                    raise ValueError(
                        f"the table's cold location is {table.layout.cold_location}"
                    )
                table.archive(
                    table.older_than(
                        as_of, policy.move_after_days if policy.cold_location else None
                    )
                )
            return _build_outcome_rows(policy.table_name, table, counts_before)
        return []


class NightlyMaintenanceJob:
    """Incrementally loads new rows into each table's buckets, then applies the maintenance policies.

    Each table has a stored high-water mark, and a load's id is derived from its starting watermark. An interrupted
    load is therefore overwritten by the next run, and rerunning a completed load adds nothing.
    """

    SCHEMA = """
        as_of timestamp_ntz, table_name string, bucket_label string,
        rows_loaded bigint, rows_dropped bigint, rows_moved bigint, rows_stored bigint, stored_in string"""

    def __init__(self, store: Store):
        self.store = store
        self.maintenance = MaintenanceJob(store)
        progress_schema = "note string, table_name string, loaded_until timestamp_ntz"
        self.progress = Table(
            store, "housekeeping_loads", progress_schema, ["table_name", "loaded_until"]
        )

    def run(
        self,
        read_source: Callable[[str], DataFrame],
        policies: DataFrame,
        as_of: datetime,
        load_all: bool = False,
    ) -> DataFrame:
        """Load each table's new rows (before ``as_of`` unless ``load_all``) and return per-bucket metrics."""
        spark = self.store.spark
        policy_rows = policies.collect()
        loads = run_concurrently(
            spark,
            lambda row: self._load(read_source(row.table_name), row, as_of, load_all),
            policy_rows,
        )
        self.maintenance.run(policies, as_of)
        outcomes = []
        for policy, (table, loaded_counts, counts_before) in zip(policy_rows, loads):
            counts_after = _count_rows_by_tier(table)
            for label in sorted({label for label, tier in counts_before}):
                stored = counts_after[label, "hot"] + counts_after[label, "cold"]
                dropped = (
                    counts_before[label, "hot"] + counts_before[label, "cold"] - stored
                )
                moved = (
                    counts_after[label, "cold"] - counts_before[label, "cold"]
                    if stored
                    else 0
                )
                location = (
                    "hot"
                    if counts_after[label, "hot"]
                    else policy.cold_location if stored else None
                )
                outcomes.append(
                    (
                        as_of,
                        policy.table_name,
                        label,
                        loaded_counts.get(label, 0),
                        dropped,
                        moved,
                        stored,
                        location,
                    )
                )
        return create_small_df(spark, outcomes, self.SCHEMA)

    def _load(
        self, df: DataFrame, policy: Row, as_of: datetime, load_all: bool
    ) -> tuple[BucketedTable, dict, Counter]:
        """Load new rows and return the table, loaded row counts by bucket, and total counts by bucket and tier."""
        table = BucketedTable(
            self.store, policy.table_name, df.schema, layout_from_policy(policy)
        )
        loaded_counts = {}
        watermarks = (
            datetime.fromisoformat(ts)
            for name, ts in self.progress.partitions()
            if name == policy.table_name
        )
        since = max(watermarks, default=datetime.min)
        until = as_of
        if load_all and (max_loaded_at := df.agg(F.max("loaded_at")).first()[0]):
            until = max(as_of, max_loaded_at + timedelta(seconds=1))
        if since < until:
            written_df = table.write(
                df.where(in_time_range("loaded_at", since, until)),
                f"from{since:%Y%m%d%H%M%S}",
            )
            loaded_counts = dict(written_df.groupBy("bucket_label").count().collect())
            self.progress.register([(policy.table_name, until)])
        return table, loaded_counts, _count_rows_by_tier(table)


def _count_rows_by_tier(table: BucketedTable) -> Counter:
    counts = table.read().groupBy("bucket_label", "tier").count().collect()
    return Counter({(label, tier): count for label, tier, count in counts})


def _count_rows_by_bucket(table: BucketedTable) -> dict[str, int]:
    return dict(table.read().groupBy("bucket_label").agg(F.count("*")).collect())


def _build_outcome_rows(
    table_name: str, table: BucketedTable, counts_before: dict[str, int]
) -> list[tuple]:
    counts_after = _count_rows_by_bucket(table)
    states = {label: "cold" for label, load_id in table.cold.partitions()}
    states |= {
        label: "hot" if counts_before.get(label) else "added"
        for label, load_id in table.hot.partitions()
    }
    return [
        (
            table_name,
            label,
            states.get(label, "dropped"),
            row_count,
            counts_after.get(label, 0),
        )
        for label, row_count in sorted(counts_before.items())
    ]
