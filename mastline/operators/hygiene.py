"""Phone number masking and validation of numeric string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from mastline.functions import all_not_null
from mastline.functions.clock import truncate_to_month
from mastline.functions.text import is_decimal, is_digits, mask_number, parse_decimal
from mastline.operators.history import PARTY_COLUMNS, deduplicate_calls

OK = "ok"


def mask_columns(
    df: DataFrame, columns: Sequence[str], subscriber_col: str
) -> DataFrame:
    """Mask the phone numbers in ``columns``, except where they equal the row's ``subscriber_col``."""
    return df.withColumns({name: mask_number(name, subscriber_col) for name in columns})


def call_statements(normalized: DataFrame) -> DataFrame:
    """Build itemised statements with one row per call.

    Handset and SIM identifiers are omitted, and every number except the subscriber's own is masked.
    """
    phone_cols = ["caller", "called_number", "number_c"]
    line_items = deduplicate_calls(normalized, PARTY_COLUMNS).withColumnRenamed(
        "msisdn", "caller"
    )
    return mask_columns(line_items, phone_cols, "subscriber").select(
        truncate_to_month("start_time").alias("mmonth"),
        "subscriber",
        "id",
        "start_time",
        "rec_type",
        "duration",
        *phone_cols,
    )


def numeric_flag_name(column: str) -> str:
    """Return the name of the flag column that :func:`flag_numeric` adds for ``column``."""
    return f"{column}_numeric"


def flag_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a flag per column: ``Y`` for a numeric or null value, ``N`` otherwise."""
    return df.withColumns(
        {
            numeric_flag_name(name): when(~is_decimal(name), "N").otherwise("Y")
            for name in columns
        }
    )


def count_numeric(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the values that passed the numeric check, failed it or were null."""
    column_counts = (
        struct(
            lit(name).alias("column_name"),
            count_if(col(numeric_flag_name(name)) == "Y").alias("y_count"),
            count_if(col(numeric_flag_name(name)) == "N").alias("n_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name in columns
    )
    return flagged.agg(array(*column_counts).alias("tallies")).select(inline("tallies"))


def with_coordinates(complaints: DataFrame) -> DataFrame:
    """Parse the free-text coordinates into numeric ``lat`` and ``lon`` columns, null where parsing fails."""
    return complaints.withColumns(
        {"lat": parse_decimal("latitude"), "lon": parse_decimal("longitude")}
    )


def has_valid_coordinates() -> Column:
    return (F.abs("lat") <= 90) & (F.abs("lon") <= 180)


def validate_coordinates(complaints: DataFrame) -> DataFrame:
    """Parse coordinates using :func:`with_coordinates` and add the validation result as ``verdict``."""
    validation_status = (
        when(has_valid_coordinates(), OK)
        .when(all_not_null("lat", "lon"), "out_of_range")
        .when(all_not_null("latitude", "longitude"), "not_numeric")
        .otherwise("missing")
    )
    return with_coordinates(complaints).withColumn("verdict", validation_status)


def validate_switch_records(cdrs: DataFrame) -> DataFrame:
    """Validate the timestamp and subscriber required by the voice table and add the result as ``verdict``."""
    validation_status = when(col("event_date").isNull(), "no_time").when(
        is_digits("msisdn"), OK
    )
    return cdrs.withColumn("verdict", validation_status.otherwise("bad_subscriber"))
