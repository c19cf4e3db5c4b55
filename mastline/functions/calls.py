"""Column expressions for call detail records (CDRs): record type, parties, device, duration and cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substr, substring, when

from mastline.functions import ColumnOrName, column

# Values of rec_type.
OUTGOING = 1
INCOMING = 2
FORWARDED = 3
INBOUND_LEG = 11
OUTBOUND_LEG = 12
FAILED_ATTEMPT = 17

# Clear-code categories of calls that ended normally, and of calls that the network dropped.
SUCCESS_CATEGORIES = ("Ok", "error_Sub", "error_Other")
DROP_CATEGORIES = ("error_Bss", "error_Nss", "error_Ext")

COUNTRY_PREFIX = "7"
NO_FALLBACK_CELL = 65535
TAC_LENGTH = 8


def has_record_type(*rec_types: int) -> Column:
    return col("rec_type").isin(*rec_types)


def duration() -> Column:
    """Return the call duration in seconds from whichever counter the switch populated, defaulting to 0."""
    return coalesce("mcz_duration", "az_duration", lit(0))


def national(number: ColumnOrName) -> Column:
    """Strip one leading country prefix from a phone number. Return null if the number is only the prefix."""
    number = column(number)
    return when(~number.startswith(COUNTRY_PREFIX), number).when(
        number != COUNTRY_PREFIX, substr(number, lit(len(COUNTRY_PREFIX) + 1))
    )


def served_party(identifier: str) -> Column:
    """Return the ``imei`` or ``imsi`` of the served party, based on the record type."""
    return (
        when(has_record_type(INCOMING), col(f"called_{identifier}"))
        .when(has_record_type(FORWARDED), col(f"forwarding_{identifier}"))
        .otherwise(col(f"calling_{identifier}"))
    )


def with_fallback(key_column: str, fallback_column: str) -> Column:
    """Return a component of the serving cell's key, falling back to the forwarding party's first cell."""
    return coalesce(
        key_column,
        when(col(fallback_column) == NO_FALLBACK_CELL, 0).otherwise(
            col(fallback_column)
        ),
    )


def tac(imei: ColumnOrName) -> Column:
    """Extract the Type Allocation Code (TAC), which identifies the device model, from an IMEI."""
    return substring(imei, 1, TAC_LENGTH)


def is_valid_imei(imei: ColumnOrName) -> Column:
    """Return whether the IMEI is exactly 15 digits and is not the all-zero placeholder."""
    return column(imei).rlike(r"\A(?!0{15})[0-9]{15}\z")


def is_successful() -> Column:
    """Return whether the call connected and ended normally. Requires the clear code's ``category`` column."""
    ended_normally = col("category").isin(*SUCCESS_CATEGORIES)
    return (
        (duration() > 0)
        & has_record_type(OUTGOING, INCOMING, FORWARDED)
        & ended_normally
    ).eqNullSafe(True)


def is_dropped() -> Column:
    """Return whether the network dropped the call. Requires the clear code's ``category`` column."""
    is_eligible_type = has_record_type(OUTGOING, INCOMING, FORWARDED, FAILED_ATTEMPT)
    return (
        (duration() > 0) & is_eligible_type & col("category").isin(*DROP_CATEGORIES)
    ).eqNullSafe(True)
