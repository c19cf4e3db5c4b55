"""Subscriber behaviour: call correlation, mobility and handset usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastline.functions.clock import timestamp_literal, in_time_range
from mastline.functions.windows import TumblingWindows
from mastline.jobs.daily_experience import DailyExperienceJob
from mastline.jobs.handset_history import HandsetHistory
from mastline.operators import call_links, mobility, presence
from mastline.sources.store import Store
from mastline.sources.tables import Tables


def redial_after_drop(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Flag whether each dropped call was followed by a redial between the same parties within the time limit."""
    return call_links.redials(
        *Tables(spark, data_dir).each("cdrs", "clear_codes"), within_seconds
    )


def call_leg_pairing(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 5
) -> DataFrame:
    """Match each outgoing record to the callee's incoming record to link both legs of a call."""
    return call_links.pair_legs(Tables(spark, data_dir).read("cdrs"), within_seconds)


def call_last_known_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate calls with a missing cell using the subscriber's most recent location update."""
    return call_links.last_known_cells(
        *Tables(spark, data_dir).each("cdrs", "locations")
    )


def call_forwarding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscriber's call forwarding chain to its final destination, and detect forwarding loops."""
    return call_links.forwarding_chains(Tables(spark, data_dir).read("cdrs"))


def subscriber_cell_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's location updates into stays in a single cell."""
    return mobility.sessionize_cell_stays(Tables(spark, data_dir).read("locations"))


def cell_transition_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers' cell transitions between consecutive report windows, by time of day."""
    return mobility.count_cell_transitions(
        Tables(spark, data_dir).read("locations"), TumblingWindows()
    )


def handset_change_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: datetime,
    database: str | None = None,
) -> DataFrame:
    """Build the subscriber handset history from an initial load, then merge in the incremental load."""
    locations, devices = Tables(spark, data_dir).each("locations", "devices")
    history = HandsetHistory(Store.open(spark, database))
    is_initial_load = col("loaded_at") < timestamp_literal(first_load_until)
    for load_filter in (is_initial_load, ~is_initial_load):
        history.merge(locations.where(load_filter), devices)
    return history.read()


def merge_handset_load(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    loaded_from: datetime,
    loaded_until: datetime,
) -> DataFrame:
    """Merge the location updates loaded within a time range into the stored handset history."""
    locations, devices = Tables(spark, data_dir).each("locations", "devices")
    history = HandsetHistory(Store.open(spark, database))
    history.merge(
        locations.where(in_time_range("loaded_at", loaded_from, loaded_until)), devices
    )
    return history.read()


def shared_handset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers connected through shared handsets to detect multi-SIM users and SIM boxes."""
    return mobility.group_by_shared_handsets(Tables(spark, data_dir).read("locations"))


def subscriber_home_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subscriber's home and work site from all three feeds to distinguish residents from commuters."""
    tables = Tables(spark, data_dir)
    return presence.infer_home_and_work_sites(tables.feeds(), tables.read("cells"))


def subscriber_daily_experience(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_from: datetime = datetime.min,
    loaded_until: datetime = datetime.max,
    database: str | None = None,
) -> DataFrame:
    """Merge records loaded within a time range into the daily per-subscriber table of calls, data usage and sites."""
    tables = Tables(spark, data_dir)
    feeds = {
        name: df.where(in_time_range("loaded_at", loaded_from, loaded_until))
        for name, df in tables.feeds().items()
    }
    job = DailyExperienceJob(Store.open(spark, database))
    job.merge(
        presence.build_experience_records(
            feeds, *tables.each("cells", "clear_codes", "alarms")
        )
    )
    return job.days.read()
