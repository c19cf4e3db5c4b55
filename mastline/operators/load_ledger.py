"""The daily load ledger, whose statuses determine whether the monthly close can run."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from mastline.functions.clock import (
    timestamp_literal,
    truncate_to_month,
    start_of_month,
)

OK = "Ok"
FEED_FIELDS = ("status_calls", "status_zerocalls")
MERGED = "is_stats_merged"
TRANSFERRED = "is_stats_transfered"
STATUS_FIELDS = (*FEED_FIELDS, MERGED, TRANSFERRED)


def count_incomplete_days(load_days: DataFrame) -> DataFrame:
    """Count the rows not marked exactly ``Ok`` per month and status column. Days missing from the ledger are ignored."""
    return (
        load_days.where(col("dday").isNotNull())
        .unpivot("dday", list(STATUS_FIELDS), "field_name", "status")
        .groupBy(truncate_to_month("dday").alias("mmonth"), "field_name")
        .agg(
            count_if(~col("status").eqNullSafe(OK)).alias("not_ok"),
            count_distinct(col("dday").cast("date")).alias("days_logged"),
        )
        .withColumn("is_complete", col("not_ok") == 0)
    )


def mark_months_ok(
    load_days: DataFrame, months: Iterable[datetime], field: str
) -> DataFrame:
    """Set one status column to ``Ok`` for every day in ``months``. Any timestamp within a month identifies it."""
    if field not in STATUS_FIELDS:
        raise ValueError(
            f"{field!r} is not a status column; choose from {', '.join(STATUS_FIELDS)}"
        )
    is_target_month = truncate_to_month("dday").isin(
        [timestamp_literal(start_of_month(month)) for month in months]
    )
    return load_days.withColumn(field, when(is_target_month, OK).otherwise(col(field)))
