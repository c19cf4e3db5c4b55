"""Validation and masking for user-entered and switch-generated strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    left,
    length,
    lit,
    right,
    translate,
    when,
)

from mastline.functions import ColumnOrName, column

# An ASCII decimal with optional sign, decimal point, exponent and surrounding spaces. The quantifiers
# are possessive, so long non-numeric strings are rejected in linear time.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
MASKED_CHARACTERS = 3


def blank_to_null(text: ColumnOrName) -> Column:
    return when(column(text) != "", column(text))


def is_decimal(text: ColumnOrName) -> Column:
    """Return whether the string is an ASCII decimal of any magnitude, or null for null input."""
    return column(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal as a double, or return null if invalid. A plain cast would accept ``NaN`` and ``1d``."""
    return when(is_decimal(text), column(text).try_cast("double"))


def is_digits(text: ColumnOrName) -> Column:
    """Return whether the string is non-empty and contains only ASCII digits, or null for null input."""
    return column(text).rlike(r"\A[0-9]++\z")


def mask_number(number: ColumnOrName, own_number: ColumnOrName) -> Column:
    """Mask the digits in the last three characters with ``*``, unless the number equals ``own_number``."""
    number = column(number)
    prefix = left(number, length(number) - MASKED_CHARACTERS)
    masked_suffix = translate(
        right(number, lit(MASKED_CHARACTERS)), "0123456789", "*" * 10
    )
    return when(number == column(own_number), number).otherwise(
        concat(prefix, masked_suffix)
    )


def sql_string(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_as_string(expression: str, values: Iterable[object]) -> Column:
    """Return whether a SQL expression, cast to string, is in ``values``.

    Unlike ``Column.isin``, this makes a single JVM call regardless of the number of values.
    """
    literals = ", ".join(map(sql_string, values))
    return (
        expr(f"CAST({expression} AS STRING) IN ({literals})")
        if literals
        else lit(False)
    )
