"""Feed monitoring: hourly counts of total and late records per feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit

from mastline.functions.clock import HOUR, from_seconds, truncate_to_month, to_seconds
from mastline.functions.windows import REPORT_STEP, is_late
from mastline.operators.audit import traffic
from mastline.sources.store import VersionedTable, Store
from mastline.streaming.base import StreamJob


class FeedArrivalStream(StreamJob):
    """Counts records per feed and arrival hour. Hours are never finalized, so any loader lag is tolerated."""

    SCHEMA = "feed string, loaded_hour timestamp_ntz, records bigint, late_records bigint, month timestamp_ntz"

    def __init__(self, store: Store, feeds: Mapping[str, DataFrame]):
        step_seconds = int(REPORT_STEP.total_seconds())
        records = traffic(feeds).withColumn(
            "report_time", _truncate_time("seen_at", step_seconds) + REPORT_STEP
        )
        arrivals = records.select(
            "feed",
            _truncate_time("loaded_at", HOUR).alias("loaded_hour"),
            lit(1).alias("records"),
            is_late().eqNullSafe(True).cast("int").alias("late_records"),
            truncate_to_month("loaded_at").alias("month"),
        )
        super().__init__(store, "feed_arrivals", arrivals)
        self.counts = VersionedTable(store, "feed_arrivals", self.SCHEMA, "month")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(updates_df).groupBy(
                "feed", "loaded_hour", "month"
            )
            return grouped.agg(
                F.sum("records").alias("records"),
                F.sum("late_records").alias("late_records"),
            )

        self.counts.merge(batch_df, merge_counts, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop("month")


def _truncate_time(time_col: str, step_seconds: int) -> Column:
    return from_seconds(floor(to_seconds(time_col) / step_seconds) * step_seconds)
