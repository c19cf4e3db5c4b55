"""Approximate aggregations using mergeable sketches, so shuffle size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from mastline.functions import all_not_null
from mastline.functions.calls import duration
from mastline.functions.clock import truncate_to_month
from mastline.operators.lookups import (
    CELL_KEY,
    select_cell_inventory,
    with_category,
    with_site,
)

# 2 ** 12 registers give distinct counts a standard error of 1.6%.
HLL_REGISTER_BITS = 12
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Tracking this many keys bounds the error in a frequent key's count to 0.05% of the total row count.
MAX_TRACKED_KEYS = 6000
# Top-k sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def estimate_site_subscribers(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per site from the feeds' traffic: by day, by month and overall.

    HLL sketches are built once at daily granularity, then merged for the monthly and overall estimates.
    """
    daily_sketches = (
        with_site(records.where(all_not_null("msisdn", "seen_at")), cells)
        .groupBy("site_id", col("seen_at").cast("date").alias("day"))
        .agg(hll_sketch_agg("msisdn", HLL_REGISTER_BITS).alias("sketch"))
    )
    periods = array(
        date_format("day", "yyyy-MM-dd"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        daily_sketches.withColumn("time_span", explode(periods))
        .groupBy("site_id", "time_span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("subscribers"))
    )


def estimate_duration_quantiles(
    cdrs: DataFrame,
    clear_codes: DataFrame,
    cells: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate duration percentiles of connected calls per month, termination category and radio technology."""
    calls = with_category(
        cdrs.where(all_not_null("event_date") & (duration() > 0)), clear_codes
    )
    quantiles = percentile_approx(
        duration(), [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        calls.join(select_cell_inventory(cells, "bs_type"), CELL_KEY, "left")
        .groupBy(truncate_to_month("event_date").alias("mmonth"), "category", "bs_type")
        .agg(
            count("*").alias("call_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find the subscribers and cells whose estimated share of a feed's traffic is at least ``min_share``."""
    keys = records.select(
        "feed",
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        col("msisdn").alias("subscriber"),
        concat("lac", lit("-"), "cellid").alias("cell"),
    ).unpivot(["feed", "merge_group"], ["subscriber", "cell"], "key_kind", "key_value")
    partial_sketches = keys.groupBy("feed", "key_kind", "merge_group").agg(
        count("*").alias("rows"),
        call_function(
            "approx_top_k_accumulate", col("key_value"), lit(MAX_TRACKED_KEYS)
        ).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("feed", "key_kind").agg(
        F.sum("rows").alias("feed_rows"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_KEYS)
        ).alias("sketch"),
    )
    # Upper bound on the number of keys that can reach min_share, even allowing for the null key.
    k = min(int(2 / min_share), MAX_TRACKED_KEYS)
    top_k = merged_sketches.select(
        "*", inline(call_function("approx_top_k_estimate", col("sketch"), lit(k)))
    )
    return top_k.where(
        col("item").isNotNull() & (col("count") >= col("feed_rows") * min_share)
    ).select(
        "feed",
        "key_kind",
        col("item").alias("key_value"),
        "feed_rows",
        col("count").alias("row_estimate"),
    )


def estimate_score_thresholds(
    best_scores: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the complaints' best scores ``e``, and count the complaints above each."""
    quantiles = percentile_approx(
        "e", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    thresholds = best_scores.agg(quantiles).first()[0] or [None] * len(percentiles)
    threshold_stats = (
        struct(
            lit(percentile).alias("pct"),
            count("*").alias("matched"),
            lit(threshold).cast("double").alias("threshold"),
            count_if(col("e") > lit(threshold)).alias("above"),
        )
        for percentile, threshold in zip(percentiles, thresholds)
    )
    return best_scores.agg(array(*threshold_stats).alias("rows")).select(inline("rows"))
