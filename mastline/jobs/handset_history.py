"""SCD Type 2 history of the handsets used by each subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, to_date, unix_date

from mastline.functions.calls import tac
from mastline.functions.clock import day_number
from mastline.functions.text import isin_as_string
from mastline.operators.lookups import with_device_type
from mastline.operators.mobility import compute_handset_periods, handset_sightings
from mastline.primitives import union_all
from mastline.runtime import materialize, temporary_stages
from mastline.sources.loads import LoadLog
from mastline.sources.store import VersionedTable, Store

OBSERVATION_SCHEMA = (
    "msisdn string, date_occurrence timestamp_ntz, record_id bigint, imei string"
)
PERIOD_SCHEMA = """
    msisdn string, period_no bigint, imei string, device_type string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, ended_in string"""
OPEN = "open"
DAYS_PER_PARTITION = 7


class HandsetHistory:
    """Stores handset validity periods, partitioned by end week, and their source observations.

    A late-arriving record can split a stored period, and only the observations show when the original handset was
    used again. Each load therefore replays all observations for the affected days. For any other day, the first
    observation and the stored periods are sufficient.
    """

    def __init__(self, store: Store):
        self.sightings = LoadLog(store, "handset_sightings", OBSERVATION_SCHEMA)
        self.openings = LoadLog(store, "handset_day_openings", OBSERVATION_SCHEMA)
        self.periods = VersionedTable(
            store, "handset_history", PERIOD_SCHEMA, "ended_in"
        )

    def read(self) -> DataFrame:
        return self.periods.read().drop("ended_in")

    @temporary_stages()
    def merge(self, locations: DataFrame, devices: DataFrame) -> None:
        """Merge a batch of location updates into the history. Replaying a batch leaves the periods unchanged."""
        partitions = self.sightings.add(
            handset_sightings(locations).withColumn("day", to_date("date_occurrence"))
        )
        if not partitions:
            return
        new_df = self.sightings.table.read(partitions)
        affected_days = {day for day, load_id in partitions}
        self.openings.add(_get_first_daily_observations(new_df))
        subscribers_df = materialize(new_df.select("msisdn").distinct())
        first_day = min(map(day_number, affected_days))
        other_days = [
            day
            for day in self.openings.days()
            if day not in affected_days and day_number(day) > first_day
        ]

        def rebuild_periods(existing_df: DataFrame) -> DataFrame:
            # On unaffected days, period numbers act as surrogate record ids and sort after the day's first observation.
            period_starts_df = existing_df.where(
                ~isin_as_string("to_date(valid_from)", affected_days)
            ).select(
                "msisdn",
                col("valid_from").alias("date_occurrence"),
                col("period_no").alias("record_id"),
                "imei",
            )
            daily_first_df = _get_first_daily_observations(
                self.openings.read(other_days)
            ).withColumn("record_id", lit(0))
            observations_df = union_all(
                [period_starts_df, daily_first_df, self.sightings.read(affected_days)]
            ).drop("day")
            rebuilt_df = compute_handset_periods(
                observations_df.join(subscribers_df, "msisdn", "left_semi")
            )
            offsets_df = materialize(
                existing_df.groupBy("msisdn").agg(
                    (F.min("period_no") - 1).alias("earlier")
                )
            )
            derived_cols = {
                "period_no": col("period_no") + coalesce("earlier", lit(0)),
                "ended_in": floor(
                    unix_date(to_date("valid_to")) / DAYS_PER_PARTITION
                ).cast("string"),
                "tac": tac("imei"),
            }
            rebuilt_df = (
                rebuilt_df.join(offsets_df, "msisdn", "left")
                .withColumns(derived_cols)
                .fillna({"ended_in": OPEN})
            )
            return union_all(
                [
                    existing_df.join(subscribers_df, "msisdn", "left_anti"),
                    with_device_type(rebuilt_df, devices),
                ]
            )

        # Prune older partitions: a period that ended before the first affected day cannot change.
        weeks = [
            week
            for week in self.periods.slices()
            if week == OPEN or int(week) >= first_day // DAYS_PER_PARTITION
        ]
        self.periods.update(rebuild_periods, weeks)


def _get_first_daily_observations(observations: DataFrame) -> DataFrame:
    first_observation = F.min(struct("date_occurrence", "record_id", "imei")).alias(
        "first"
    )
    return (
        observations.groupBy("msisdn", "day")
        .agg(first_observation)
        .select("msisdn", "first.*", "day")
    )
