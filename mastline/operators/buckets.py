"""Reporting on a fact table's existing time buckets and those still to be added."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from mastline.functions.buckets import BucketLayout


def bucket_coverage(
    df: DataFrame, layout: BucketLayout, as_of: datetime, days_ahead: int
) -> DataFrame:
    """List existing buckets (``present``) with row counts, and upcoming ones (``to_add``) up to ``days_ahead``."""
    existing = df.groupBy(layout.bucket_start().alias("bucket_start")).agg(
        count("*").alias("row_count")
    )
    # Taking the max over a struct of both columns lets both sides of the union share one table scan.
    latest = existing.agg(
        F.max(struct("bucket_start", "row_count"))["bucket_start"].alias("newest")
    )
    upcoming = latest.select(
        explode(layout.upcoming(col("newest"), as_of, days_ahead)).alias("bucket_start")
    )
    return existing.unionByName(upcoming.withColumn("row_count", lit(0))).select(
        layout.label(col("bucket_start")).alias("bucket_label"),
        "bucket_start",
        when(col("row_count") > 0, "present").otherwise("to_add").alias("bucket_state"),
        "row_count",
    )
