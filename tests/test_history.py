"""Test the call history rules on handcrafted records. All phone numbers are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, spark_partition_id

from mastline.operators import history
from mastline.plans import examples
from mastline.plans import history as plans
from mastline.plans.statements import load_statements
from mastline.primitives import timeline
from mastline.runtime import session_settings
from tests.support import assert_matches_sql, at, create_dataframe, rows, write_tables

# Per subscriber: records as (start second, duration, type), and the ids expected after deduplication.
CASES = {
    "retry five seconds after a call": ([(0, 60, 1), (65, 0, 17)], [1]),
    "attempt six seconds after a call": ([(0, 60, 1), (66, 0, 17)], [1, 2]),
    "opening attempt that is over in time": ([(0, 10, 17), (10, 60, 1)], [1, 2]),
    "opening attempt that runs into the next call": ([(0, 11, 17), (10, 60, 1)], [2]),
    "opening attempt behind a leg of its second": (
        [(0, 9, 11), (0, 0, 17), (500, 9, 1)],
        [2, 3],
    ),
    "short last leg": ([(0, 60, 1), (900, 4, 11)], [1]),
    "last leg of exactly five seconds": ([(0, 60, 1), (900, 5, 11)], [1, 2]),
    "long last leg": ([(0, 60, 1), (900, 6, 12)], [1]),
    "leg far from both neighbours": (
        [(0, 60, 1), (900, 30, 12), (2000, 9, 2)],
        [1, 2, 3],
    ),
    "untyped record beside a call": (
        [(0, 60, 1), (900, 30, None), (903, 9, 2)],
        [1, 3],
    ),
}


def record(subscriber, start, duration=0, rec_type=1, **overrides):
    call = {
        "event_date": at(seconds=start),
        "mcz_duration": duration,
        "rec_type": rec_type,
    }
    return {
        "msisdn": subscriber,
        "called_number": "72001",
        "forwarding_number": "2002",
        **call,
        **overrides,
    }


def test_deduplicate_calls_removes_legs_and_retries(either_way):
    records = [
        record(name, *call, exchange_id=f"MSC{2 * n}")
        for name, (calls, ids) in CASES.items()
        for n, call in enumerate(calls)
    ]
    records.append(
        record("opening attempt behind a leg of its second", 0, exchange_id="MSC1")
    )
    deduplicated_df = history.deduplicate_calls(
        history.normalize(create_dataframe(either_way, "cdrs", *records))
    )
    assert rows(deduplicated_df, "subscriber", "id") == sorted(
        (name, n) for name, (calls, ids) in CASES.items() for n in ids
    )


def test_drops_only_second_switch_record_before_filtering_routing_numbers(spark):
    records = [
        *(
            record("a", 0, exchange_id=switch)
            for switch in ["MSC2", None, "MSC10", "MSC1"]
        ),
        record("b", 0, exchange_id="MSC1", called_number="7B12"),
        record("b", 0, exchange_id="MSC2"),
        *[record("c", 0, exchange_id="MSC1", called_number="b12", record_id=99)] * 3,
    ]
    deduplicated_df = history.drop_switch_duplicates(
        history.normalize(create_dataframe(spark, "cdrs", *records))
    )
    assert rows(deduplicated_df, "subscriber", "msc") == [
        ("a", None),
        ("a", "MSC1"),
        ("a", "MSC2"),
        ("c", "MSC1"),
        ("c", "MSC1"),
    ]


def test_sequence_features_preserve_null_counterparty(either_way):
    records = [
        record("a", 0, 60),
        record("a", 90, 900, 3),
        record("a", 400, 10, 2),
        record("a", 2000, 1),
    ]
    sequenced_df = history.sequence_calls(
        history.normalize(create_dataframe(either_way, "cdrs", *records))
    )
    expected = [
        (1, "2001", 10000),
        (2, "2001", -320),
        (3, None, 340),
        (4, history.UNKNOWN, 1010),
    ]
    assert rows(sequenced_df, "id", "prev_b_num", "weight") == expected


@pytest.mark.parametrize(("any_overlap", "flagged"), [(False, [1]), (True, [1, 2])])
def test_alarm_contained_in_call_is_flagged_only_with_any_overlap(
    spark, tmp_path, any_overlap, flagged
):
    intervals = {
        1: (at(seconds=600), at("01:00")),
        2: (at(seconds=120), at(seconds=300)),
        3: (at(), None),
    }
    data_dir = write_tables(
        tmp_path,
        cdrs=[record("a", 0, 600, lac=1, cellid=site) for site in intervals],
        cells=[{"site_id": site, "lac": 1, "cell_id": site} for site in intervals],
        alarms=[
            {"site_id": site, "alarm_time_start": start, "alarm_time_stop": stop}
            for site, (start, stop) in intervals.items()
        ],
    )
    calls = rows(
        plans.call_alarm_overlap(spark, data_dir, any_overlap=any_overlap),
        "site_id",
        "alarms",
    )
    assert calls == [
        (site, history.OUTAGE if site in flagged else history.NO_OUTAGE)
        for site in intervals
    ]


def test_call_history_matches_sql_on_dirty_data_without_hot_keys(spark, rough_dir):
    assert_matches_sql(
        examples.call_history(spark, rough_dir),
        rough_dir,
        load_statements()["call_history"],
    )


def test_call_history_is_independent_of_other_subscribers(spark, rough_dir):
    subscribers = ["5000000003", "unknown"]
    expected_df = examples.call_history(spark, rough_dir).where(
        col("subscriber").isin(subscribers)
    )
    assert (
        rows(
            plans.call_history(
                spark, rough_dir, subscribers=subscribers, **examples.PERIOD
            )
        )
        == rows(expected_df)
        != []
    )


def test_lookup_is_sorted_by_start_time(spark, rough_dir):
    start_times = [
        call.start_time
        for call in examples.subscriber_call_lookup(spark, rough_dir).collect()
    ]
    assert start_times == sorted(set(start_times)) != []


def test_lookup_rejects_malformed_date(spark, rough_dir):
    with pytest.raises(ValueError):
        plans.subscriber_call_lookup(
            spark,
            rough_dir,
            subscriber="1",
            time_from="01.02.2024",
            time_to="31.02.2024",
        )


def test_hot_key_records_are_materialized_only_twice(strained, rough_dir):
    with patch.object(
        timeline, "materialize", wraps=timeline.materialize
    ) as materialize_spy:
        plans.call_sequence_features(strained, rough_dir)
    assert materialize_spy.call_count == 2


def test_sequencing_parallelism_scales_with_row_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cdrs=[record(str(n % 2000), n) for n in range(6000)]
    )
    with session_settings(
        spark, {"spark.mastline.hotKeyRows": "200", "spark.mastline.taskRows": "200"}
    ):
        partition_sizes = rows(
            plans.call_sequence_features(spark, data_dir)
            .groupBy(spark_partition_id())
            .count()
        )
    assert sum(size for partition_id, size in partition_sizes) == 6000
    assert max(size for partition_id, size in partition_sizes) < 400
