"""Test physical plan properties that affect scalability: join strategies, shuffles, pushdown and pruning."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import to_date

from mastline.plans.statements import load_statements
from mastline.runtime import BROADCAST_ROWS, session_settings
from mastline.sources.schemas import FEED_TIMES
from mastline.sources.tables import Tables
from tests.support import PLANS, assert_matches_sql, at


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "alarm_call_impact",
        "call_history",
        "call_last_known_cell",
        "grid_complaint_heatmap",
        "network_activity_rollup",
        "outage_subscriber_fallback",
        "redial_after_drop",
        "report_gaps",
        "run_backlog",
        "site_daily_availability",
        "site_load_forecast",
        "site_score_asof",
        "site_score_weighted",
        "uncovered_complaint_nearest_site",
    ],
)
def test_joins_are_equi_joins_and_do_not_require_broadcast(spark, rough_dir, name):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_ROWS.key: "0"}
    ):
        plan = get_physical_plan(PLANS[name](spark, rough_dir))
    assert not re.findall(r"CartesianProduct|Broadcast\w+|\w*Python\w*", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("cdr_enrich", 0),
        ("sector_match_narrow", 0),
        ("monthly_call_quality", 1),
        ("call_sequence_features", 1),
        ("call_leg_pairing", 1),
        ("redial_after_drop", 1),
        ("subscriber_cell_stays", 1),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"\bExchange ", get_physical_plan(PLANS[name](spark, sample_dir))
            )
        )
        == shuffles
    )


def test_lookup_pushes_down_subscriber_filter(spark, sample_dir):
    plan = get_physical_plan(
        PLANS["subscriber_call_lookup"](spark, sample_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(msisdn,5000000000\)", plan)


def test_call_quality_prunes_number_imei_and_imsi_columns(spark, sample_dir):
    plan = get_physical_plan(
        PLANS["monthly_call_quality"](spark, sample_dir), "formatted"
    )
    assert "ReadSchema" in plan and not re.search(
        r"ReadSchema: .*(_number|_imei|_imsi)", plan
    )


def test_lookup_filters_alarms_by_time_range_and_site(spark, sample_dir):
    plan = get_physical_plan(
        PLANS["subscriber_call_lookup"](spark, sample_dir), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(alarm_time_start,2024-0[23]", plan
    )
    assert (
        re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(alarm_time_stop,2024-0[12]", plan
        )
        and "LeftSemi" in plan
    )


def test_trailing_window_report_prunes_date_partitions(spark, rough_dir, tmp_path):
    tables = Tables(spark, rough_dir)
    for name, time_col in FEED_TIMES.items():
        feed_df = tables.raw(name).withColumn("event_day", to_date(time_col))
        feed_df.write.parquet(f"{tmp_path}/{name}.parquet", partitionBy="event_day")
        # Corrupt the files in all other partitions so that the report fails if it reads any of them.
        for file in (tmp_path / f"{name}.parquet").glob("*/*.parquet"):
            if file.parent.name != "event_day=2024-03-08":
                file.write_text("not Parquet")
    for name in ("cells", "devices"):
        tables.raw(name).write.parquet(f"{tmp_path}/{name}.parquet")

    report = PLANS["trailing_window_report"](spark, str(tmp_path))
    assert assert_matches_sql(
        report, rough_dir, load_statements()["trailing_window_report"]
    )
    scan_plan = get_physical_plan(
        Tables(spark, str(tmp_path), (at(), at("03:00"))).read("cdrs"), "formatted"
    )
    assert re.search(r"PartitionFilters: .*event_day#\d+ >= 2024-02-01", scan_plan)
