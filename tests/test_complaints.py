"""Check complaint jobs that have no SQL equivalent against brute force, and test their persisted state."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from math import floor, fsum

import pytest

from mastline.jobs.complaints import BacklogReviewJob, HotspotJob, SiteScoreStore
from mastline.operators.complaints import SCORE_SCHEMA
from mastline.plans import complaints as plans
from mastline.plans.examples import PERIOD, PERIOD_END, PERIOD_START, REVIEW_PERIODS
from mastline.plans.statements import load_statements
from mastline.runtime import create_small_df
from mastline.sources.tables import Tables
from tests.geometry import find_components, haversine_km
from tests.support import Stopped, assert_same_rows, at, query, rows, stop_at

WEEK = timedelta(days=7)
STATEMENTS = load_statements()


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_weekly_hotspots(data_dir, decile):
    matches = query(data_dir, STATEMENTS["sector_match_wide"]).df()
    assigned = []
    for start in (PERIOD_START + n * WEEK for n in range(7)):
        week_matches = [
            match
            for match in matches.itertuples()
            if start <= match.registration_date < start + WEEK
        ]
        weights = defaultdict(dict)
        for match in sorted(
            week_matches, key=lambda match: (match.radius, match.distance)
        ):
            age = (
                floor(
                    (start + WEEK - match.registration_date) / timedelta(days=1) + 0.5
                )
                + 1
            )
            weights[match.site_id].setdefault(
                match.inquiry_id, age * match.radius / max(match.distance, 0.001)
            )
        scores = {
            site: fsum(site_weights.values()) for site, site_weights in weights.items()
        }
        best = {}
        for match in sorted(
            week_matches,
            key=lambda m: (
                -scores[m.site_id],
                m.site_id,
                m.distance,
                m.radius,
                m.bearing,
            ),
        ):
            best.setdefault(match.inquiry_id, match)
        sites = [match.site_id for match in best.values()] + [
            site for complaint, site, *rest in assigned
        ]
        score_distribution = [scores[site] for site in sites if site in scores]
        if len(score_distribution) > 1:
            threshold = statistics.quantiles(
                score_distribution, n=10, method="inclusive"
            )[decile - 1] * (1 + 1e-14)
            hotspot_matches = (
                match for match in best.values() if scores[match.site_id] > threshold
            )
            assigned += [
                (m.inquiry_id, m.site_id, m.radius, m.distance, m.bearing, start)
                for m in hotspot_matches
            ]
    return assigned


def test_incremental_hotspots_resume_from_previous_run(
    spark, store, data_dir, rough_dir
):
    decile = 3 if data_dir == rough_dir else 9
    options = {
        "database": store.database,
        "percentile": decile / 10,
        "start": PERIOD_START,
    }
    initial_files = plans.hotspots_incremental(
        spark, data_dir, end=PERIOD_START + 3 * WEEK, **options
    ).inputFiles()
    result_df = plans.hotspots_incremental(spark, data_dir, end=PERIOD_END, **options)
    expected = compute_weekly_hotspots(data_dir, decile)
    assert expected and set(initial_files) < set(result_df.inputFiles())
    columns = [
        "inquiry_id",
        "site_id_agr",
        "radius",
        "distance",
        "bearing",
        "period_start",
    ]
    assert_same_rows(rows(result_df, *columns), expected)


def test_rejects_overlapping_periods(spark, store, empty_dir):
    with pytest.raises(ValueError, match="overlap"):
        periods = [(at(day=1), at(day=5)), (at(day=4), at(day=9))]
        HotspotJob(store).run(
            *Tables(spark, empty_dir).each("complaints", "cells"), periods
        )


def test_repair_plan_matches_greedy_set_cover(spark, data_dir):
    complaints_by_site = defaultdict(set)
    for complaint, site, *rest in query(
        data_dir, STATEMENTS["sector_match_wide"]
    ).fetchall():
        complaints_by_site[site].add(complaint)
    expected, covered = [], set()
    for pick_no in range(1, 11):
        site = min(
            complaints_by_site,
            key=lambda site: (-len(complaints_by_site[site] - covered), site),
        )
        if gain := len(complaints_by_site[site] - covered):
            covered |= complaints_by_site[site]
            expected.append((pick_no, site, gain, len(covered)))
    assert rows(plans.site_repair_plan(spark, data_dir, **PERIOD)) == expected


def test_proximity_clusters_match_brute_force(spark, data_dir):
    intake = query(data_dir, STATEMENTS["complaint_intake"]).fetchall()
    valid = {
        n: ((lat, lon), time)
        for n, status, lat, lon, time in intake
        if status == "ok" and time
    }
    edges = [
        (a, b)
        for a, (coords_a, time_a) in valid.items()
        for b, (coords_b, time_b) in valid.items()
        if a < b
        and abs(time_a - time_b) <= timedelta(days=1)
        and haversine_km(coords_a, coords_b) <= 0.2
    ]
    expected = [
        (n, min(members), len(members))
        for members in find_components(valid, edges)
        for n in members
    ]
    assert_same_rows(
        rows(plans.complaint_proximity_clusters(spark, data_dir)), expected
    )


def test_clustering_rerun_overwrites_all_three_tables(
    spark, store, rough_dir, empty_dir
):
    tables = [
        f"{store.database}.{name}"
        for name in ("sector_matches", "site_scores", "complaint_clusters")
    ]
    plans.complaint_clusters(
        spark, rough_dir, as_of=PERIOD_END, database=store.database
    )
    assert not any(spark.table(name).isEmpty() for name in tables)
    plans.complaint_clusters(
        spark, empty_dir, as_of=PERIOD_END, database=store.database
    )
    assert all(spark.table(name).isEmpty() for name in tables)


def test_complaint_is_assigned_at_most_once(spark, store, sample_dir):
    options = {"database": store.database, "percentile": 0.5, "end": PERIOD_END}
    first_ids = set(
        rows(
            plans.complaint_hotspots(spark, sample_dir, start=PERIOD_START, **options),
            "inquiry_id",
        )
    )
    second_ids = set(
        rows(
            plans.complaint_hotspots(spark, sample_dir, start=at(), **options),
            "inquiry_id",
        )
    )
    assert first_ids and second_ids and first_ids.isdisjoint(second_ids)


def test_score_batch_retry_is_idempotent(spark, store):
    score_store = SiteScoreStore(store)
    batches = [
        [(1, 1.0, 1), (2, None, 1), (3, 3.0, 3)],
        [(1, 0.5, 2), (2, 2.0, 1), (4, 4.0, 4)],
    ]
    for batch_id in (0, 0, 1, 1, 0):
        score_store.add(
            create_small_df(spark, batches[batch_id], SCORE_SCHEMA), batch_id
        )
    expected = [
        (1, 1.5, 3, "updated"),
        (2, None, 2, "updated"),
        (3, 3.0, 3, "kept"),
        (4, 4.0, 4, "inserted"),
    ]
    assert rows(score_store.table.read()) == expected


def test_score_store_handles_out_of_order_and_interrupted_batches(spark, store):
    score_store = SiteScoreStore(store)
    scores_df = create_small_df(spark, [(1, 1.0, 1)], SCORE_SCHEMA)
    score_store.add(scores_df, 0)
    with stop_at(score_store.table, "merge"), pytest.raises(Stopped):
        score_store.add(scores_df, 1)
    for batch_id in (2, 1, 2):
        score_store.add(scores_df, batch_id)
    assert rows(score_store.table.read(), "inquiries") == [(3,)]


def test_final_period_is_truncated_and_cannot_be_extended(spark, store, empty_dir):
    options = {"database": store.database, "start": at(day=1), "step": 2 * WEEK}
    plans.hotspots_incremental(spark, empty_dir, end=at(day=30), **options)
    assert max(HotspotJob(store).assignments.partitions()) == (
        str(at(day=29)),
        str(at(day=30)),
    )
    with pytest.raises(ValueError, match="another end"):
        plans.hotspots_incremental(spark, empty_dir, end=at(day=31), **options)


def compute_backlog_review(data_dir):
    matches = list(query(data_dir, STATEMENTS["sector_match_wide"]).df().itertuples())
    assigned, backlog = {}, []
    for period_no, (start, end) in enumerate(REVIEW_PERIODS, 1):
        unassigned = [
            m
            for m in matches
            if start <= m.registration_date < end and m.inquiry_id not in assigned
        ]
        weights = defaultdict(dict)
        for match in sorted(
            unassigned, key=lambda match: (match.radius, match.distance)
        ):
            age = floor((end - match.registration_date) / timedelta(days=1) + 0.5) + 1
            weights[match.site_id].setdefault(
                match.inquiry_id, age * match.radius / max(match.distance, 0.001)
            )
        scores = {
            site: fsum(site_weights.values()) for site, site_weights in weights.items()
        }
        best = {
            m.inquiry_id: m.site_id
            for m in sorted(unassigned, key=lambda m: (scores[m.site_id], -m.site_id))
        }
        score_distribution = [
            scores[site]
            for site in [*best.values(), *assigned.values()]
            if site in scores
        ]
        threshold = statistics.quantiles(score_distribution, n=10, method="inclusive")[
            -1
        ]
        newly_assigned = {
            complaint: site
            for complaint, site in best.items()
            if scores[site] > threshold * (1 + 1e-14)
        }
        existing = Counter(assigned.values())
        added = Counter(newly_assigned.values())
        for site in {*scores, *existing}:
            backlog.append(
                (
                    period_no,
                    site,
                    scores.get(site),
                    len(weights[site]),
                    existing[site],
                    added[site],
                    threshold,
                )
            )
        assigned |= newly_assigned
    return backlog, assigned


def test_backlog_review_resumes_and_matches_standalone_steps(spark, store, sample_dir):
    backlog, assigned = compute_backlog_review(sample_dir)
    plans.hotspot_backlog_review(
        spark, sample_dir, periods=REVIEW_PERIODS[:3], database=store.database
    )
    options = {
        "assignments_table": f"{store.database}.backlog_assignments",
        "start": PERIOD_START,
    }
    scores = rows(plans.site_score_asof(spark, sample_dir, as_of=PERIOD_END, **options))
    matches = rows(
        plans.sector_match_wide(spark, sample_dir, end=PERIOD_END, **options)
    )

    review_df = plans.hotspot_backlog_review(
        spark, sample_dir, periods=REVIEW_PERIODS, database=store.database
    )
    assert_same_rows(rows(review_df), backlog)
    assert rows(
        spark.table(options["assignments_table"]), "inquiry_id", "site_id_agr"
    ) == sorted(assigned.items())
    assert_same_rows(scores, [row[1:4] for row in backlog if row[0] == 4 and row[3]])
    assert matches == rows(
        BacklogReviewJob(store)
        .matches.read(REVIEW_PERIODS[3:])
        .drop("period_start", "period_end")
    )
