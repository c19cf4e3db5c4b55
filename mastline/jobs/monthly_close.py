"""Monthly close: compute a month's call quality, publish it to history and update the load ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from mastline.functions.clock import timestamp_literal, start_of_month, in_time_range
from mastline.functions.text import isin_as_string
from mastline.operators.load_ledger import (
    FEED_FIELDS,
    MERGED,
    TRANSFERRED,
    count_incomplete_days,
    mark_months_ok,
)
from mastline.operators.quality import QUALITY_SCHEMA, call_quality, diff_quality
from mastline.runtime import materialize, temporary_stages
from mastline.sources.remote import RemoteTable
from mastline.sources.schemas import SCHEMAS
from mastline.sources.store import VersionedTable, Store, Table


class LoadLedger:
    """Persistent ledger of daily load statuses."""

    def __init__(self, store: Store):
        self.table = VersionedTable(store, "load_days", SCHEMAS["load_days"])

    def take_over(self, load_days: DataFrame) -> None:
        """Import the loader's current ledger, preserving the statuses set by previous closes."""
        prior_fields = {} if self.table.is_new() else self.complete_fields()
        for field in (MERGED, TRANSFERRED):
            load_days = mark_months_ok(
                load_days,
                [month for month in prior_fields if field in prior_fields[month]],
                field,
            )
        self.table.write(load_days)

    def mark(self, month: datetime, field: str) -> None:
        self.table.update(lambda df: mark_months_ok(df, [month], field))

    def complete_fields(self) -> dict[datetime, set[str]]:
        """Map each month in the ledger to the status columns that are ``Ok`` on all of its rows."""
        completed_fields = collect_set(when(col("is_complete"), col("field_name")))
        month_rows = (
            count_incomplete_days(self.table.read())
            .groupBy("mmonth")
            .agg(completed_fields)
            .collect()
        )
        return {month: set(fields) for month, fields in month_rows}


class MonthlyClose:
    """Aggregates a month of switch records into a staging table and publishes it to a separate history store.

    Every step overwrites a whole month and is marked complete only on success, so any step is safe to
    retry. History is stored in the database ``<database>_history``; create it beforehand to use a different
    storage location. Every published month is also written to the ``remote`` table, if given.
    """

    def __init__(self, store: Store, remote: RemoteTable | None = None):
        self.remote = remote
        self.ledger = LoadLedger(store)
        self.buffer = Table(store, "call_quality_buffer", QUALITY_SCHEMA, ["mmonth"])
        self.history = _history_table(store)

    def close(self, cdrs: DataFrame, clear_codes: DataFrame, as_of: datetime) -> None:
        """Close the month before ``as_of``, running only the steps whose prerequisites are complete in the ledger."""
        month = start_of_month(as_of, -1)
        completed_fields = self.ledger.complete_fields().get(month, set())
        if completed_fields.issuperset(FEED_FIELDS):
            self.merge(cdrs, clear_codes, month)
            self.transfer(month)
        elif MERGED in completed_fields:
            self.transfer(month)

    def restart(
        self, cdrs: DataFrame, clear_codes: DataFrame, as_of: datetime
    ) -> list[datetime]:
        """Close every due month before the month of ``as_of``, starting each from its first incomplete step.

        Returns the months that were resumed, i.e. published without being recomputed.
        """
        resumed_months = []
        for month, completed_fields in self.due_months(as_of).items():
            if MERGED in completed_fields and (
                _has_month_partition(self.buffer, month)
                or _has_month_partition(self.history, month)
            ):
                resumed_months.append(month)
            else:
                self.merge(cdrs, clear_codes, month)
            self.transfer(month)
        return resumed_months

    def due_months(self, as_of: datetime) -> dict[datetime, set[str]]:
        """Return past months that are fully loaded but not transferred, with their completed status columns."""
        return {
            month: fields
            for month, fields in sorted(self.ledger.complete_fields().items())
            if month < start_of_month(as_of)
            and fields.issuperset(FEED_FIELDS)
            and TRANSFERRED not in fields
        }

    def merge(self, cdrs: DataFrame, clear_codes: DataFrame, month: datetime) -> None:
        """Compute and stage the month's call quality, then mark the month as merged."""
        self.fill_buffer(cdrs, clear_codes, month)
        self.ledger.mark(month, MERGED)

    def transfer(self, month: datetime) -> None:
        """Publish the month and mark it as transferred."""
        self.publish(month)
        self.ledger.mark(month, TRANSFERRED)

    def fill_buffer(
        self, cdrs: DataFrame, clear_codes: DataFrame, month: datetime
    ) -> None:
        month = start_of_month(month)
        month_df = cdrs.where(
            in_time_range("event_date", month, start_of_month(month, 1))
        )
        self.buffer.replace(call_quality(month_df, clear_codes), mmonth=month)

    def publish(self, month: datetime) -> None:
        """Overwrite the month's history partition with the staged one, even if empty, then drop the staged partition.

        A month with no staged partition is treated as already published, and its history is left unchanged.
        """
        month = start_of_month(month)
        if _has_month_partition(self.buffer, month):
            staged_df = self.buffer.read([month])
            self.history.replace(staged_df, mmonth=month)
            if self.remote:
                self.remote.replace(staged_df, "mmonth", month)
            self.buffer.drop([month])


class Restatement:
    """Corrects the published history for records that arrived after their month was closed.

    Restatements have sequential ids, and an interrupted one is retried under the same id. Changes are stored before
    any month is overwritten, and each month is written to the remote table first, so a retry can still detect the
    remaining work.
    """

    CHANGE_SCHEMA = """
        mmonth timestamp_ntz, msisdn string, cellid bigint, lac bigint, change_kind string,
        old_succ_calls bigint, old_drop_calls bigint, old_zero_calls bigint,
        succ_calls bigint, drop_calls bigint, zero_calls bigint, restatement bigint"""

    def __init__(self, store: Store, remote: RemoteTable | None = None):
        self.remote = remote
        self.history = _history_table(store)
        self.changes = Table(
            store, "call_quality_changes", self.CHANGE_SCHEMA, ["mmonth", "restatement"]
        )
        self.finished = Table(
            store, "restatements", "note string, restatement bigint", ["restatement"]
        )

    @temporary_stages()
    def run(
        self, cdrs: DataFrame, clear_codes: DataFrame, before: datetime | None = None
    ) -> DataFrame:
        """Republish changed months, optionally only those ``before`` a given month, and return the changes."""
        restatement_id = len(self.finished.partitions())
        in_scope = (
            col("mmonth") < timestamp_literal(start_of_month(before))
            if before
            else lit(True)
        )
        recomputed_df = materialize(call_quality(cdrs, clear_codes).where(in_scope))
        changes_df = diff_quality(self.history.read().where(in_scope), recomputed_df)
        for month, _ in sorted(
            self.changes.replace(changes_df, restatement=restatement_id)
        ):
            month_df = recomputed_df.where(isin_as_string("mmonth", [month]))
            if self.remote:
                self.remote.replace(month_df, "mmonth", datetime.fromisoformat(month))
            self.history.replace(month_df, mmonth=month)
        self.finished.register([restatement_id])
        return (
            self.changes.read()
            .where(col("restatement") == restatement_id)
            .drop("restatement")
        )


def _history_table(store: Store) -> Table:
    return Table(
        store.sibling("history"),
        "call_quality_history",
        QUALITY_SCHEMA,
        ["mmonth"],
        gather=False,
    )


def _has_month_partition(table: Table, month: datetime) -> bool:
    return (str(month),) in table.partitions()
