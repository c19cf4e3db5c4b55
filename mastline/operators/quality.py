"""Call quality metrics: successful, dropped and zero-duration calls by month, subscriber, cell and handset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    month,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from mastline.functions.calls import (
    duration,
    is_dropped,
    is_successful,
    served_party,
    tac,
)
from mastline.functions.clock import truncate_to_month
from mastline.operators.lookups import (
    CELL_KEY,
    select_cell_inventory,
    filter_connected_calls,
    with_category,
)

QUALITY_KEY = ["mmonth", "msisdn", "cellid", "lac"]
QUALITY_COUNTS = ["succ_calls", "drop_calls", "zero_calls"]
QUALITY_SCHEMA = """
    mmonth timestamp_ntz, msisdn string, cellid bigint, lac bigint,
    succ_calls bigint, drop_calls bigint, zero_calls bigint"""


def call_quality(
    cdrs: DataFrame, clear_codes: DataFrame, by: Sequence[str] = tuple(QUALITY_KEY)
) -> DataFrame:
    """Count successful, dropped and zero-duration calls with a timestamp per month, subscriber and cell.

    ``zero_calls`` is null, not 0, for a group with no zero-duration calls. A call with a null subscriber
    produces a row for its group but is not counted.
    """
    calls = with_category(
        cdrs.where(col("event_date").isNotNull()), clear_codes
    ).withColumns(
        {
            "mmonth": truncate_to_month("event_date"),
            "succ": is_successful(),
            "drop": is_dropped(),
            "zero": duration() == 0,
        }
    )
    weight = col("msisdn").isNotNull().cast("long")
    return (
        calls.where(col("succ") | col("drop") | col("zero"))
        .groupBy(*by)
        .agg(
            F.sum(when(col("succ"), weight).otherwise(0)).alias("succ_calls"),
            F.sum(when(col("drop"), weight).otherwise(0)).alias("drop_calls"),
            F.sum(when(col("zero"), weight)).alias("zero_calls"),
        )
    )


def drop_rate() -> Column:
    """Return ``drop_calls / (succ_calls + drop_calls)``, or null if there are no calls."""
    return try_divide("drop_calls", col("succ_calls") + col("drop_calls"))


def rank_worst_cells(
    quality: DataFrame, cells: DataFrame, top: int = 20, min_calls: int = 10
) -> DataFrame:
    """Return the ``top`` inventory cells with the highest drop rate per month and radio technology."""
    by_cell = quality.groupBy("mmonth", *CELL_KEY).agg(
        *_call_count_aggregates(),
        count_if(col("drop_calls") > 0).alias("affected_subscribers"),
    )
    rank_window = Window.partitionBy("mmonth", "bs_type").orderBy(
        desc("drop_rate"), desc("drop_calls"), *CELL_KEY
    )
    return (
        by_cell.where(col("succ_calls") + col("drop_calls") >= min_calls)
        .join(select_cell_inventory(cells, "site_id", "bs_type"), CELL_KEY)
        .withColumn("drop_rate", drop_rate())
        .withColumn("drop_rank", row_number().over(rank_window))
        .where(col("drop_rank") <= top)
        .select(
            "mmonth",
            "bs_type",
            "drop_rank",
            "site_id",
            *CELL_KEY,
            "succ_calls",
            "drop_calls",
            "drop_rate",
            "affected_subscribers",
        )
    )


def compute_subscriber_trend(quality: DataFrame) -> DataFrame:
    """Compute each subscriber's monthly drop rate, with the previous month's rate and the cell with the most drops."""
    has_cell_drops = (
        (col("drop_calls") > 0) & col("lac").isNotNull() & col("cellid").isNotNull()
    )
    by_month = (
        quality.where(col("succ_calls") + col("drop_calls") > 0)
        .groupBy("mmonth", "msisdn")
        .agg(
            *_call_count_aggregates(),
            F.min(when(has_cell_drops, struct(-col("drop_calls"), *CELL_KEY))).alias(
                "worst"
            ),
        )
        .withColumn("drop_rate", drop_rate())
    )
    month_index = year("mmonth") * 12 + month("mmonth")
    prev_month_window = (
        Window.partitionBy("msisdn").orderBy(month_index).rangeBetween(-1, -1)
    )
    return by_month.withColumns(
        {
            "prev_drop_rate": first("drop_rate").over(prev_month_window),
            "worst_lac": col("worst.lac"),
            "worst_cellid": col("worst.cellid"),
        }
    ).drop("worst")


def compare_handset_drops(
    cdrs: DataFrame, clear_codes: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compare each handset model's dropped calls with the number expected from the drop rates of the cells it used."""
    calls = filter_connected_calls(cdrs, clear_codes).select(
        "record_id", *CELL_KEY, tac(served_party("imei")).alias("tac"), "dropped"
    )
    # Unmatched models share one null group, so a cell has at most one row per known model plus one.
    device_lookup = devices.select("tac", col("tac").alias("model"), "device_type")
    usage = (
        calls.distinct()
        .join(device_lookup, "tac", "left")
        .groupBy(*CELL_KEY, "model", "device_type")
        .agg(count("*").alias("calls"), count_if("dropped").alias("drops"))
    )
    cell_window = Window.partitionBy(*CELL_KEY)
    return (
        usage.withColumn(
            "expected",
            col("calls")
            * (F.sum("drops").over(cell_window) / F.sum("calls").over(cell_window)),
        )
        .where(col("model").isNotNull())
        .groupBy(col("model").alias("tac"), "device_type")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum("drops").alias("drop_calls"),
            F.sum("expected").alias("expected_drops"),
        )
        .withColumn("drop_ratio", try_divide("drop_calls", "expected_drops"))
    )


def _call_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("succ_calls", "drop_calls")]


def diff_quality(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the keys whose counts differ, with ``change_kind``, the old counts (prefixed ``old_``) and the new counts."""
    counts = struct(*QUALITY_COUNTS)
    combined = published.withColumn("old", counts).unionByName(
        recomputed.withColumn("new", counts), True
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("corrected")
    )
    return (
        combined.groupBy(*QUALITY_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(~old.eqNullSafe(new))
        .select(
            *QUALITY_KEY,
            change_kind.alias("change_kind"),
            *(old[n].alias(f"old_{n}") for n in QUALITY_COUNTS),
            "new.*",
        )
    )
