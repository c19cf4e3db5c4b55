"""Time bucket layouts and labels for partitioning fact tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    expr,
    hour,
    lit,
    lpad,
    sequence,
    timestamp_add,
    when,
)

from mastline.functions.clock import (
    timestamp_literal,
    truncate_to_month,
    start_of_day,
    start_of_hour,
    start_of_month,
)

# Format of the start time in a bucket label, by period.
LABEL_FORMATS = {
    "MONTH": "%Y%m",
    "DAY": "%Y%m%d",
    "HOUR": "%Y%m%d_%H",
    "MINUTE": "%Y%m%d_%H_%M",
}
# Label suffix of the bucket for rows with a null timestamp.
UNDATED_LABEL = "MAX"
COLD_TIER = "cold"
MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class BucketLayout:
    """Half-open time buckets of one month, one day, one hour or a number of ``minutes``, aligned to midnight.

    If ``lookup_column`` is set, files are sorted by it so that point lookups can skip most pages.
    Old buckets are archived to the database ``<database>_<cold_location>``.
    """

    time_column: str
    prefix: str
    period: str
    minutes: int | None = None
    lookup_column: str | None = field(default=None, compare=False)
    cold_location: str = COLD_TIER

    def __post_init__(self) -> None:
        if self.period not in LABEL_FORMATS:
            raise ValueError(
                f"{self.period!r} is not a period; choose from {', '.join(LABEL_FORMATS)}"
            )
        if self.period == "MINUTE" and (
            not self.minutes or self.minutes < 0 or MINUTES_PER_DAY % self.minutes
        ):
            raise ValueError(
                "minute buckets need a number of minutes that divides a day"
            )

    def bucket_start(self, time: Column | None = None) -> Column:
        """Return the start of the bucket containing ``time``, which defaults to ``time_column``."""
        time = col(self.time_column) if time is None else time
        if self.period == "MONTH":
            return truncate_to_month(time)
        minute = hour(time) * 60 + F.minute(time)
        return timestamp_add(
            "MINUTE",
            minute - minute % self._minutes,
            time.cast("date").cast("timestamp_ntz"),
        )

    def label(self, start: Column | None = None) -> Column:
        """Return the label of the bucket beginning at ``start``, which defaults to the row's bucket start."""
        start = self.bucket_start() if start is None else start
        parts = [
            date_format(
                start.cast("date"), "yyyyMM" if self.period == "MONTH" else "yyyyMMdd"
            )
        ]
        time_extractors = {"HOUR": [hour], "MINUTE": [hour, F.minute]}.get(
            self.period, []
        )
        parts += [
            concat(lit("_"), lpad(extract(start), 2, "0"))
            for extract in time_extractors
        ]
        return concat(
            lit(f"{self.prefix}_"), coalesce(concat(*parts), lit(UNDATED_LABEL))
        )

    def label_of(self, start: datetime) -> str:
        return f"{self.prefix}_{start.strftime(LABEL_FORMATS[self.period])}"

    def start_of(self, label: str) -> datetime | None:
        """Parse the start time from a bucket label, or return None for the undated bucket."""
        suffix = label.removeprefix(f"{self.prefix}_")
        return (
            None
            if suffix == UNDATED_LABEL
            else datetime.strptime(suffix, LABEL_FORMATS[self.period])
        )

    def end_of(self, start: datetime) -> datetime:
        return (
            start_of_month(start, 1)
            if self.period == "MONTH"
            else start + timedelta(minutes=self._minutes)
        )

    def upcoming(
        self, latest_start: Column, as_of: datetime, days_ahead: int
    ) -> Column:
        """Return the bucket starts after ``latest_start`` up to the ``days_ahead`` horizon, or null if there are none.

        If ``latest_start`` is null, the sequence begins with the bucket a month, a day or an hour after ``as_of``.
        """
        if self.period == "MONTH":
            step = expr("INTERVAL 1 MONTH")
            default_start = start_of_month(as_of, 1)
            now = start_of_day(as_of)
        elif self.period == "DAY":
            step = lit(timedelta(days=1))
            default_start = as_of + timedelta(days=1)
            now = start_of_day(as_of)
        else:
            step = lit(timedelta(minutes=self._minutes))
            default_start = as_of + timedelta(hours=1)
            now = start_of_hour(as_of)
        first_start = coalesce(
            latest_start + step, self.bucket_start(timestamp_literal(default_start))
        )
        horizon = timestamp_literal(now + timedelta(days=days_ahead))
        return when(first_start <= horizon, sequence(first_start, horizon, step))

    @property
    def _minutes(self) -> int:
        return {"DAY": MINUTES_PER_DAY, "HOUR": 60}.get(self.period, self.minutes)


VOICE_DAILY_LAYOUT = BucketLayout("event_date", "CV", "DAY", lookup_column="msisdn")
SESSION_HOURLY_LAYOUT = BucketLayout("open_time", "CD", "HOUR")
COMPLAINT_MONTHLY_LAYOUT = BucketLayout("registration_date", "CI", "MONTH")
