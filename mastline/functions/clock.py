"""Date and time helpers. Timestamps are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_add, trunc

from mastline.functions import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
HOUR = 3600
DAY = 86400

# Day-first timestamp formats entered by the support desk.
INPUT_TIME_FORMATS = ("%d.%m.%Y %H:%M:%S", "%d.%m.%Y %H:%M", "%d.%m.%Y")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (column(end) - column(start)).cast("long")


def to_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds without time zone conversion."""
    return seconds_between(timestamp_literal(EPOCH), time)


def add_seconds(time: ColumnOrName, seconds: ColumnOrName) -> Column:
    return timestamp_add("SECOND", column(seconds), column(time))


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp. Inverse of :func:`to_seconds`."""
    return add_seconds(timestamp_literal(EPOCH), seconds)


def truncate_to_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(column(time).cast("date"), "month").cast("timestamp_ntz")


def in_time_range(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether ``time`` is in the half-open range ``[start, end)``."""
    return (column(time) >= timestamp_literal(start)) & (
        column(time) < timestamp_literal(end)
    )


def age_in_days(time: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the days from ``time`` to ``as_of``, rounded to the nearest integer with ties away from zero."""
    return F.round(seconds_between(time, as_of) / DAY).cast("long")


def day_number(day: str) -> int:
    """Convert a Spark date string to days since the Unix epoch. Supports years outside Python's date range."""
    return int(np.datetime64(day.lstrip("+"), "D").astype(np.int64))


def start_of_hour(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def start_of_day(dt: datetime) -> datetime:
    return start_of_hour(dt).replace(hour=0)


def start_of_month(dt: datetime, month_offset: int = 0) -> datetime:
    """Return the start of the month containing ``dt``, shifted by ``month_offset`` months (may be negative)."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)


def parse_input_time(text: str) -> datetime:
    """Parse ``DD.MM.YYYY [HH:MM[:SS]]``, raising ``ValueError`` for any other format."""
    for time_format in INPUT_TIME_FORMATS:
        try:
            return datetime.strptime(text.strip(), time_format)
        except ValueError:
            continue
    raise ValueError(f"{text!r} is not a time of the form DD.MM.YYYY [HH:MM[:SS]]")
