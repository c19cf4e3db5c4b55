"""Joins to the lookup tables, each of which has one row per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastline.functions.calls import is_dropped, is_successful

CELL_KEY = ["lac", "cellid"]


def select_cell_inventory(cells: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from ``cells``, along with the join key renamed to match the feeds."""
    return cells.select("lac", col("cell_id").alias("cellid"), *columns)


def with_site(df: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``site_id`` of each row's cell."""
    return df.join(select_cell_inventory(cells, "site_id"), CELL_KEY, how)


def with_device_type(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the ``device_type`` of each row's ``tac``, null if it has no match in ``devices``."""
    return df.join(devices.select("tac", "device_type"), "tac", "left")


def with_category(cdrs: DataFrame, clear_codes: DataFrame, *columns: str) -> DataFrame:
    """Add the ``category`` of each record's termination cause, plus any extra ``columns`` from ``clear_codes``."""
    causes = clear_codes.select(
        col("clearcode").alias("cause_for_termination"), "category", *columns
    )
    return cdrs.join(causes, "cause_for_termination", "left")


def filter_connected_calls(cdrs: DataFrame, clear_codes: DataFrame) -> DataFrame:
    """Filter to successful and dropped calls, adding a ``dropped`` flag."""
    calls = with_category(cdrs, clear_codes).withColumn("dropped", is_dropped())
    return calls.where(col("dropped") | is_successful())
