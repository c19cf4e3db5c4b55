"""Persistent ledger that tracks feed arrivals and merge status for each report window."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bitwise_not, bool_and, col, when

from mastline.functions.text import isin_as_string
from mastline.functions.windows import TumblingWindows
from mastline.operators.readiness import DONE, WAIT, compute_readiness
from mastline.primitives import union_all
from mastline.sources.store import VersionedTable, Store

ARRIVAL_SCHEMA = "report_name string, report_time timestamp_ntz, flag int"


class FeedLedger:
    """Tracks window status: ``WAIT`` until all three feeds arrive, then ``READY``, and ``DONE`` once merged."""

    def __init__(self, store: Store):
        self.table = VersionedTable(
            store, "feed_ledger", f"{ARRIVAL_SCHEMA}, status string"
        )

    def record(self, arrivals: DataFrame) -> None:
        """Upsert completed feeds. A merged window must be merged again if one of its feeds was recomputed."""

        def upsert(existing_df: DataFrame) -> DataFrame:
            all_done = bool_and(col("status").eqNullSafe(DONE)).alias("undisturbed")
            readiness_df = compute_readiness(
                union_all([existing_df, arrivals]), all_done
            )
            return readiness_df.withColumn(
                "status", when(col("undisturbed"), DONE).otherwise(col("status"))
            )

        self.table.update(upsert)

    def withdraw(
        self, report_name: str, times_by_flag: Mapping[int, Iterable[str]]
    ) -> None:
        """Clear the flags of feeds whose rows are about to be replaced, and reset their windows to ``WAIT``."""
        clear_mask = sum(
            _matches_entry(report_name, times).cast("int") * flag
            for flag, times in times_by_flag.items()
        )
        updates = {
            "flag": col("flag").bitwiseAND(bitwise_not(clear_mask)),
            "status": when(clear_mask > 0, WAIT).otherwise(col("status")),
        }
        self.table.update(lambda df: df.withColumns(updates))

    def mark_done(
        self, report_name: str, report_times: Iterable[datetime | str]
    ) -> None:
        status = when(_matches_entry(report_name, report_times), DONE).otherwise(
            col("status")
        )
        self.table.update(lambda df: df.withColumn("status", status))

    def forget(self, report_name: str, report_times: Iterable[datetime | str]) -> None:
        self.table.update(
            lambda df: df.where(~_matches_entry(report_name, report_times))
        )

    def entries(self, report_name: str, windows: TumblingWindows) -> list[Row]:
        """Return the existing ledger rows for the given windows, with ``report_time`` cast to string."""
        predicate = (col("report_name") == report_name) & windows.includes(
            "report_time"
        )
        entries_df = self.table.read().where(predicate)
        return entries_df.withColumn(
            "report_time", col("report_time").cast("string")
        ).collect()


def _matches_entry(report_name: str, report_times: Iterable[datetime | str]) -> Column:
    return (
        (col("report_name") == report_name)
        & isin_as_string("report_time", report_times)
    ).eqNullSafe(True)
