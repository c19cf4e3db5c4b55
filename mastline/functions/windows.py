"""Tumbling report windows: fixed-length, half-open intervals identified by their end time."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mastline.functions.clock import EPOCH, start_of_day, start_of_hour, in_time_range
from mastline.functions.text import isin_as_string

REPORT_STEP = timedelta(hours=3)
ALLOWED_LATENESS = timedelta(hours=1)

# A half-open time range: [start, end).
Period = tuple[datetime, datetime]


@dataclass(frozen=True)
class TumblingWindows:
    """Windows of length ``step`` ending at ``ends``. If ``ends`` is None, the set is unbounded and midnight-aligned."""

    step: timedelta = REPORT_STEP
    ends: tuple[datetime, ...] | None = None

    def __post_init__(self) -> None:
        if self.step < timedelta(seconds=1):
            raise ValueError("a window must last at least a second")
        if self.ends and any((end - self.ends[0]) % self.step for end in self.ends):
            raise ValueError("window ends must be a whole number of steps apart")

    @classmethod
    def covering(
        cls, start: datetime | None, end: datetime | None, step: timedelta = REPORT_STEP
    ) -> TumblingWindows:
        """Return the windows covering a range, which must be a multiple of ``step``, or all windows if it is unset."""
        if start is None and end is None:
            return cls(step)
        if start is None or end is None:
            raise ValueError("give both start and end, or neither")
        windows = cls(step)
        if end > start and (end - start) % step:
            raise ValueError(
                f"the range from {start} to {end} is not a whole number of windows of {step}"
            )
        return windows.only(
            start + step * i for i in range(1, (end - start) // step + 1)
        )

    @classmethod
    def ending_between(
        cls, start: datetime, end: datetime, step: timedelta = REPORT_STEP
    ) -> TumblingWindows:
        """Return the windows ending between ``start_of_day(start)`` and ``end``, inclusive."""
        midnight = start_of_day(start)
        return cls.covering(midnight - step, end - (end - midnight) % step, step)

    @classmethod
    def trailing(cls, as_of: datetime, hours: int, lag: int) -> TumblingWindows:
        """Return a single window of length ``hours`` ending ``lag`` hours before ``start_of_hour(as_of)``."""
        return cls(
            timedelta(hours=hours), (start_of_hour(as_of) - timedelta(hours=lag),)
        )

    @property
    def period(self) -> tuple[datetime, datetime] | None:
        """The range from the first window's start to the last window's end, or None if empty or unbounded."""
        return (min(self.ends) - self.step, max(self.ends)) if self.ends else None

    def only(self, ends: Iterable[datetime]) -> TumblingWindows:
        return TumblingWindows(self.step, tuple(sorted(set(ends))))

    def assign(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter to rows whose ``time_column`` falls in one of the windows, adding its end as ``report_time``."""
        offset = (self.ends[0] - EPOCH) % self.step if self.ends else timedelta()
        window = F.window(
            time_column, _format_duration(self.step), startTime=_format_duration(offset)
        )
        if self.ends:
            df = df.where(in_time_range(time_column, *self.period))
        df = df.withColumn("report_time", window.end)
        return df if self._has_no_gaps() else df.where(self.includes("report_time"))

    def among(self, timestamps: Iterable[str]) -> list[str]:
        """Return the window end times or, if unbounded, the ``timestamps`` that fall on a window boundary.

        Timestamps are strings because the data can contain years outside Python's datetime range.
        """
        if self.ends is not None:
            return list(map(str, self.ends))
        step = np.timedelta64(self.step)
        return [
            ts
            for ts in timestamps
            if not (np.datetime64(ts.lstrip("+")) - np.datetime64(EPOCH)) % step
        ]

    def includes(self, time_column: str) -> Column:
        """Return whether ``time_column`` matches a window end time. Always true if unbounded."""
        return (
            lit(True) if self.ends is None else isin_as_string(time_column, self.ends)
        )

    def _has_no_gaps(self) -> bool:
        return bool(self.ends) and max(self.ends) - min(self.ends) == self.step * (
            len(self.ends) - 1
        )


def split_into_periods(start: datetime, end: datetime, step: timedelta) -> list[Period]:
    """Split the range into periods of length ``step``. The last period may be shorter."""
    if step <= timedelta():
        raise ValueError("a period must have a positive length")
    period_starts = (start + step * i for i in range(-((start - end) // step)))
    return [
        (period_start, min(period_start + step, end)) for period_start in period_starts
    ]


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether a row was loaded more than ``allowed_lateness`` after its window end (``report_time``)."""
    return col("loaded_at") > col("report_time") + allowed_lateness


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"
