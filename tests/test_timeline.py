"""Tests comparing ordered scans, as-of joins and interval joins with brute-force results."""

import random
from datetime import datetime

from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from mastline import primitives
from mastline.primitives import timeline
from mastline.primitives.asof import asof_join_nearest
from mastline.primitives.intervals import NUM_SLOTS, flag_covered, overlap_join
from mastline.runtime import session_settings, create_small_df
from tests.support import assert_same_rows, at, rows


def test_window_aggregates_span_block_boundaries(either_way):
    rng = random.Random(3)
    events = [
        (
            rng.choice([None, "hot", "hot", "warm", f"cold{n}"]),
            rng.randint(-2000, 4000) // 50 * 50,
            n,
            value,
        )
        for n in range(2000)
        for value in [rng.choice([None, None, None, rng.randint(-9, 9)])]
    ]
    aggregates = {
        name: getattr(timeline, name)("value")
        for name in ["previous", "following", "next_known", "sum_before", "max_before"]
    }
    scanned_df = timeline.apply_over_timelines(
        create_small_df(
            either_way, events, "key string, at bigint, n bigint, value bigint"
        ),
        ["key"],
        lambda df, key_timeline: key_timeline.scan(df, ["at", "n"], **aggregates),
    )

    expected = []
    for key in {event[0] for event in events}:
        key_events = sorted(event[1:] for event in events if event[0] == key)
        values = [value for *sort_key, value in key_events]
        for index, (time, n, value) in enumerate(key_events):
            before, after = values[:index][::-1], values[index + 1 :]
            non_null = [[x for x in side if x is not None] for side in (before, after)]
            nearest = [next(iter(side), None) for side in (before, after, non_null[1])]
            expected.append(
                (n, *nearest, sum(non_null[0]), max(non_null[0], default=None))
            )
    assert_same_rows(rows(scanned_df, "n", *aggregates), expected)


def test_hot_key_is_split_across_tasks_despite_tied_timestamps(spark):
    events_df = spark.range(1_500_000).select(
        when(col("id") % 3 > 0, col("id") % 5000).alias("key"), "id"
    )
    events_df = events_df.withColumn("second", greatest(col("id") - 1_400_000, lit(0)))

    def add_row_index(df, key_timeline):
        return key_timeline.scan(
            df, ["second", "id"], place=timeline.sum_before(lit(1))
        )

    indexed_df = timeline.apply_over_timelines(
        events_df, ["key"], add_row_index
    ).withColumn("task", spark_partition_id())
    hot_key_df = indexed_df.where(col("key").isNull())
    # At this data size, AQE would coalesce the small partitions and hide the row distribution.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        per_task = (
            hot_key_df.groupBy("task")
            .agg(count("*"), bool_and(col("place") * 3 == col("id")))
            .collect()
        )
    assert sum(row_count for task_id, row_count, is_correct in per_task) == 500_000
    assert all(
        is_correct and row_count < 200_000
        for task_id, row_count, is_correct in per_task
    )


def test_key_above_row_limit_is_split_regardless_of_row_share(spark):
    events_df = spark.range(3_000_000).select(
        when(col("id") % 10 > 0, col("id") % 5000).alias("key")
    )

    def flag_blocked(df, key_timeline):
        return df.withColumn(
            "blocked", lit(isinstance(key_timeline, timeline.BlockedTimeline))
        )

    assert rows(
        timeline.apply_over_timelines(events_df, ["key"], flag_blocked)
        .where("blocked")
        .distinct()
    ) == [(None, True)]


def test_hot_key_partial_aggregates_are_scanned_across_many_tasks(spark):
    events_df = create_small_df(
        spark, [("hot", n) for n in range(6000)], "key string, second bigint"
    )
    # With one row per second, each row inherits the ID of the task that scanned that second's partial aggregate.
    task_id_agg = timeline.WindowAggregate(
        lit(0),
        lambda name, window: coalesce(lag(name).over(window), spark_partition_id()),
        max_by,
    )
    with session_settings(
        spark, {"spark.mastline.hotKeyRows": "200", "spark.mastline.taskRows": "100"}
    ):
        scanned_df = timeline.apply_over_timelines(
            events_df,
            ["key"],
            lambda df, key_timeline: key_timeline.per("second").scan(
                df, ["second"], df, task=task_id_agg
            ),
        )
        per_task = rows(scanned_df.groupBy("task").count())
    assert sum(row_count for task_id, row_count in per_task) == 6000
    assert max(row_count for task_id, row_count in per_task) < 200


def test_all_hot_keys_are_split_when_count_exceeds_max_hot_keys(strained, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_HOT_KEYS", 2)
    events_df = strained.range(100).withColumn("key", col("id") % 5)
    indexed_df = timeline.apply_over_timelines(
        events_df,
        ["key"],
        lambda df, key_timeline: key_timeline.scan(
            df, ["id"], place=timeline.sum_before(lit(1))
        ),
    )
    assert rows(indexed_df, "id", "place") == [(n, n // 5) for n in range(100)]


def test_asof_join_selects_nearest_match_within_tolerance(either_way):
    rng = random.Random(4)
    probes = [
        (
            n,
            rng.choice("aab") if n % 20 else None,
            rng.randrange(900) if n % 23 else None,
        )
        for n in range(200)
    ]
    candidates = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(0, 900, 6), n)
        for n in range(200)
    ]
    events = [(*probe, True) for probe in probes] + [
        (n, key, time, False) for key, time, n in candidates
    ]
    schema = "record_id bigint, key string, at bigint, is_probe boolean"
    joined_df = asof_join_nearest(
        create_small_df(either_way, events * 2, schema), ["key"], back=7, ahead=3
    )

    def find_nearest(key, time):
        if key is None or time is None:
            return None, None
        matches = [
            (abs(ts - time), n, ts - time)
            for k, ts, n in candidates
            if k == key and -7 <= ts - time <= 3
        ]
        return min(matches)[1:] if matches else (None, None)

    expected = [(n, *find_nearest(key, time)) for n, key, time in probes]
    assert_same_rows(rows(joined_df, "record_id", "mark.record_id", "offset"), expected)


def generate_random_intervals(spark, seed, schema):
    rng = random.Random(seed)
    intervals = []
    for n in range(120):
        start = rng.choice([0, NUM_SLOTS * 3600]) + rng.randrange(-20, 60) * 900
        site = rng.choice([1, 1, 2, None])
        duration = rng.choice([-1, 0, 900, 8000])
        intervals.append((n, site, at(seconds=start), at(seconds=start + duration)))
    intervals += [
        (200, 2, datetime(1900, 1, 1), datetime(9999, 1, 1)),
        (201, 1, None, at()),
        (202, 1, at(), None),
    ]
    return intervals, create_small_df(spark, intervals, schema)


def is_whole(span):
    return None not in span and span[2] <= span[3]


def test_overlap_join_returns_each_overlapping_pair_once(either_way):
    calls, calls_df = generate_random_intervals(
        either_way,
        5,
        "call bigint, site bigint, began timestamp_ntz, ended timestamp_ntz",
    )
    alarms, alarms_df = generate_random_intervals(
        either_way,
        6,
        "alarm bigint, site bigint, start timestamp_ntz, stop timestamp_ntz",
    )
    expected = [
        (call[0], alarm[0])
        for call in filter(is_whole, calls)
        for alarm in filter(is_whole, alarms)
        if call[1] == alarm[1] and call[2] <= alarm[3] and alarm[2] <= call[3]
    ]
    joined_df = overlap_join(
        calls_df, ("began", "ended"), alarms_df, ("start", "stop"), "site"
    )
    assert_same_rows(rows(joined_df, "call", "alarm"), expected)


def test_flag_covered_does_not_duplicate_events(either_way):
    calls, calls_df = generate_random_intervals(
        either_way,
        7,
        "call bigint, site bigint, began timestamp_ntz, ended timestamp_ntz",
    )
    alarms, alarms_df = generate_random_intervals(
        either_way,
        8,
        "alarm bigint, site bigint, start timestamp_ntz, stop timestamp_ntz",
    )

    def is_covered(site, time):
        return any(
            alarm_site == site and start <= time <= stop
            for n, alarm_site, start, stop in filter(is_whole, alarms)
        )

    expected = [
        (n, any(is_covered(site, time) for time in times if time))
        for n, site, *times in calls
    ]
    flagged_df = flag_covered(
        calls_df,
        ["began", "ended"],
        alarms_df.union(alarms_df),
        ("start", "stop"),
        "site",
        "hit",
    )
    assert_same_rows(rows(flagged_df, "call", "hit"), expected)


def test_repeat_rows_produces_exact_counts_across_chunk_boundaries(spark):
    chunk_size = primitives.REPEAT_CHUNK_SIZE
    counts = list(
        enumerate(
            [1, 2, chunk_size, chunk_size + 1, 3 * chunk_size, 3 * chunk_size + 1]
        )
    )
    repeated_df = primitives.repeat_rows(
        create_small_df(spark, counts, "n bigint, copies bigint"), "copies"
    )
    assert rows(repeated_df.groupBy("n").count()) == counts
