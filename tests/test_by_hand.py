"""Small cases with hand-computed expected results, validating both the plans and their reference SQL."""

import pytest

from mastline.plans import activity, network, quality, subscribers
from tests.support import assert_same_rows, at, rows, write_tables

CELLS = [{"site_id": site, "lac": 1, "cell_id": site} for site in (1, 2, 3)]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, options=None, **tables):
        return rows(
            plan(
                spark, write_tables(tmp_path, cells=CELLS, **tables), **(options or {})
            )
        )

    return run_plan


def update(msisdn, cell, event_time, **overrides):
    return {
        "msisdn": msisdn,
        "lac": 1,
        "cellid": cell,
        "date_occurrence": event_time,
        **overrides,
    }


def alarm(site, start, stop):
    return {"site_id": site, "alarm_time_start": start, "alarm_time_stop": stop}


def test_silent_site_requires_five_prior_active_days(run):
    active_days = {1: range(1, 6), 2: range(2, 6), 3: range(1, 7)}
    locations = [
        update("a", site, at("10:00", day))
        for site, days in active_days.items()
        for day in days
    ]
    # Boundary cases: the first alarm ends at its window's start, and the second starts at its window's end.
    alarms = [
        alarm(1, at("08:00", 6), at("09:00", 6)),
        alarm(1, at("12:00", 7), at("13:00", 7)),
    ]
    actual = run(
        network.silent_site_windows,
        {"until": at("12:00", 7)},
        locations=locations,
        alarms=alarms,
    )
    assert actual == [
        (1, at("12:00", 6), 5, True),
        (1, at("12:00", 7), 5, False),
        (3, at("12:00", 7), 6, False),
    ]


def test_adjacent_alarms_merge_into_one_outage_across_midnight(run):
    intervals = [
        (at("22:00"), at("23:00")),
        (at("23:00"), at("06:00", 2)),
        (at("01:00", 2), at("02:00", 2)),
    ]
    intervals += [
        (at("12:00", 2), at("18:00", 2)),
        (at("09:00"), at("09:00")),
        (at("09:00"), None),
    ]
    period = {"start": at(day=1), "end": at(day=3)}
    actual = run(
        network.site_daily_availability,
        period,
        alarms=[alarm(1, *interval) for interval in intervals * 2],
    )
    assert_same_rows(
        [row[2:] for row in actual],
        [(1, 7200, 11 / 12), (2, 43200, 0.5), *[(0, 0, 1.0)] * 4],
    )


def test_lateness_profile_deduplicates_records(run):
    loads = [(1, "02:00:00"), (2, "04:00:00"), (3, "04:01:40"), (3, "04:01:40")]
    sessions = [
        {"record_id": record_id, "open_time": at("02:00"), "loaded_at": at(time)}
        for record_id, time in loads
    ]
    profile = run(network.feed_lateness_profile, sessions=[*sessions, {"record_id": 4}])
    assert_same_rows(profile, [("sessions", at("03:00"), 3, 1, 1, 7280.0, 7300)])


def test_handset_drop_rate_is_relative_to_cell_baseline(run):
    tac_a, tac_b = "11111111", "22222222"
    calls = [
        (tac_a, 1, "bad"),
        (tac_a, 1, "fine"),
        (tac_b, 1, "fine"),
        (tac_b, 1, "fine"),
        (tac_b, 2, "bad"),
    ]
    cdrs = [
        {
            "rec_type": 1,
            "mcz_duration": 9,
            "calling_imei": tac + "0" * 7,
            "cellid": cell,
            "cause_for_termination": code,
        }
        for tac, cell, code in calls
    ]
    codes = [
        {"clearcode": "fine", "category": "Ok"},
        {"clearcode": "bad", "category": "error_Bss"},
    ]
    rates = run(
        quality.handset_drop_rates,
        cdrs=cdrs,
        clear_codes=codes,
        devices=[{"tac": tac_a}, {"tac": tac_b}],
    )
    assert_same_rows(
        rates, [(tac_a, None, 2, 1, 0.5, 2.0), (tac_b, None, 3, 1, 1.5, 2 / 3)]
    )


def test_cell_transition_requires_consecutive_windows(run):
    locations = [
        update("a", 3, at("00:10")),
        update("c", 1, at("02:00")),
        update("c", 2, at("07:00")),
    ]
    for msisdn, day in [("a", 1), ("a", 3), ("b", 1)]:
        locations += [
            update(msisdn, 1, at("02:00", day)),
            update(msisdn, 2, at("03:00", day)),
        ]
    assert run(subscribers.cell_transition_flows, locations=locations) == [
        (3, 1, 1, 1, 2, 3, 2)
    ]


def test_late_update_marks_source_and_destination_cells_stale(run):
    on_time = [update("a", 1, at("01:00")), update("c", 3, at("01:00"))]
    late = [update(msisdn, 2, at("02:00"), loaded_at=at("04:00:01")) for msisdn in "ab"]
    assert run(activity.report_staleness, locations=on_time + late) == [
        ("location", at("03:00"), 2, 3, 2)
    ]


def test_first_update_during_outage_determines_fallback_outcome(run):
    histories = {
        "stays": [(1, "09:00"), (1, "10:00"), (2, "10:30")],
        "moves": [(1, "07:00"), (3, "11:59")],
        "ties": [(1, "09:59"), (2, "10:01")],
        "unseen": [(1, "09:00"), (2, "12:00")],
        "left before": [(1, "09:00"), (2, "09:30")],
        "too long ago": [(1, "06:59:59"), (2, "10:30")],
    }
    locations = [
        update(msisdn, cell, at(time))
        for msisdn, history in histories.items()
        for cell, time in history
    ]
    alarms = [alarm(1, at("10:00"), at("11:00")), alarm(1, at("11:00"), at("12:00"))]
    outcomes = run(
        network.outage_subscriber_fallback, locations=locations, alarms=alarms
    )
    assert outcomes == [(1, at("10:00"), at("12:00"), 4, 1, 2, 1, 2)]


def test_infers_home_from_distinct_nights_and_work_from_weekdays(run):
    single_night = [(1, at("21:00", 1)), (1, at("23:00", 1)), (1, at("05:59", 2))]
    two_nights = [(2, at("01:00", 1)), (2, at("22:00", 1))]
    weekend_and_friday = [(1, at("10:00", 3)), (1, at("10:00", 4)), (3, at("09:00", 2))]
    locations = [
        update("a", *event) for event in single_night + two_nights + weekend_and_friday
    ]
    actual = run(
        subscribers.subscriber_home_work,
        locations=[*locations, update("b", 1, at("18:00"))],
    )
    assert actual == [("a", 2, 2, 3, 1), ("b", None, 0, None, 0)]
