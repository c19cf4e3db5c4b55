"""Tests comparing spatial joins with brute-force results, including at the poles and the antimeridian."""

import random
from itertools import combinations

import pytest

from mastline.operators import complaints as scoring
from mastline.operators import coverage
from tests.geometry import find_components, haversine_km
from tests.support import assert_same_rows, at, create_dataframe, rows

CENTER_POINTS = [(48.0, 61.0), (0.0, 0.0), (-33.0, 180.0), (90.0, 0.0), (-89.99, 77.0)]


def generate_random_points(rng, count, spread):
    points = []
    for _ in range(count):
        latitude, longitude = rng.choice(CENTER_POINTS)
        lon_spread = 180 if abs(latitude) > 89 else spread
        latitude = max(-90.0, min(90.0, latitude + rng.uniform(-spread, spread)))
        points.append(
            (
                latitude,
                (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            )
        )
    return points


def create_complaints_df(spark, points, times=None):
    records = (
        {
            "inquiry_id": n,
            "latitude": str(point[0]),
            "longitude": str(point[1]),
            "registration_date": at(seconds=time),
        }
        for n, (point, time) in enumerate(zip(points, times or [0] * len(points)))
    )
    return create_dataframe(spark, "complaints", *records)


def sector(number, position, reach, azimuth=180.0, width=361.0):
    columns = [
        "site_id",
        "lac",
        "cell_id",
        "latitude",
        "longitude",
        "avg_ms_bs_distance",
        "azimuth",
        "width",
    ]
    return dict(zip(columns, [number, 1, number, *position, reach / 2, azimuth, width]))


def test_sectors_of_any_radius_match_all_complaints_in_range(either_way):
    rng = random.Random(1)
    points = generate_random_points(rng, 300, 0.1)
    sites = generate_random_points(rng, 80, 0.1)
    radii_km = [rng.choice([0.5, 3.0, 9.0, 400.0, 15000.0]) for _ in sites]
    cells_df = create_dataframe(
        either_way, "cells", *map(sector, range(len(sites)), sites, radii_km)
    )
    expected = [
        (n, site_id, haversine_km(point, site))
        for n, point in enumerate(points)
        for site_id, (site, radius_km) in enumerate(zip(sites, radii_km))
        if haversine_km(point, site) < radius_km
    ]
    matches_df = coverage.find_narrow_matches(
        create_complaints_df(either_way, points), cells_df, at()
    )
    assert_same_rows(rows(matches_df, "inquiry_id", "site_id", "distance"), expected)


@pytest.mark.parametrize(
    ("match", "wrap", "expected"),
    [
        ("narrow", False, [(0, 350), (1, 10)]),
        ("wide", False, [(0, 10), (0, 350), (1, 10)]),
        ("narrow", True, [(0, 10), (0, 350), (1, 10), (1, 350)]),
        ("wide", True, [(0, 10), (0, 350), (1, 10), (1, 350)]),
    ],
)
def test_beam_azimuth_wraparound(spark, match, wrap, expected):
    at_350_and_10_degrees = create_complaints_df(
        spark, [(0.00985, -0.00174), (0.00985, 0.00174)]
    )
    cells_df = create_dataframe(
        spark,
        "cells",
        *(
            sector(azimuth, (0.0, 0.0), 2.0, float(azimuth), 60.0)
            for azimuth in (10, 350)
        )
    )
    if match == "narrow":
        matches_df = coverage.find_narrow_matches(
            at_350_and_10_degrees, cells_df, at(), wrap
        )
    else:
        matches_df = coverage.find_wide_matches(at_350_and_10_degrees, cells_df, wrap)
    assert rows(matches_df, "inquiry_id", "site_id") == expected


def test_complaint_at_zero_distance_is_scored_as_one_metre_away(spark):
    cells_df = create_dataframe(
        spark, "cells", sector(7, (48.5, 61.5), 2.0, width=10.0)
    )
    matches_df = coverage.find_narrow_matches(
        create_complaints_df(spark, [(48.5, 61.5)]), cells_df, at(day=3)
    )
    assert rows(matches_df, "distance", "bearing", "age") == [(0.0, 180.0, 2)]
    bbox = {"lat1": 48.0, "lat2": 48.5, "lon1": 61.0, "lon2": 61.5, "color_priority": 3}
    north_bbox = bbox | {"lat1": 48.5, "lat2": 49.0, "color_priority": 5}
    priorities_df = coverage.compute_site_priorities(
        cells_df, create_dataframe(spark, "grid", bbox, north_bbox)
    )
    assert rows(scoring.compute_weighted_scores(matches_df, priorities_df)) == [
        (7, 12000.0, 1)
    ]


@pytest.mark.parametrize("mast_count", [0, 1, 150])
def test_finds_nearest_site_at_any_distance(spark, mast_count):
    rng = random.Random(2)
    sites = generate_random_points(rng, mast_count, 0.3)
    points = generate_random_points(rng, 200, 0.4) + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)
    ]
    colocated = [
        sector(site_id + offset, site, 0.0)
        for site_id, site in enumerate(sites)
        for offset in (1000, 0)
    ]
    expected = [
        (
            n,
            *min(
                (
                    (haversine_km(point, site), site_id)
                    for site_id, site in enumerate(sites)
                ),
                default=(None, None),
            ),
        )
        for n, point in enumerate(points)
    ]
    nearest_df = coverage.find_uncovered_with_nearest_site(
        create_complaints_df(spark, points),
        create_dataframe(spark, "cells", *colocated),
    )
    actual = rows(nearest_df, "inquiry_id", "distance", "site_id")
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    assert all(
        site_id is None or haversine_km(points[n], sites[site_id]) == pytest.approx(km)
        for n, km, site_id in actual
    )


def assert_clusters(spark, points, times):
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if abs(times[a] - times[b]) <= 86400
        and haversine_km(points[a], points[b]) <= 0.2
    ]
    expected = [
        (n, min(members), len(members))
        for members in find_components(range(len(points)), edges)
        for n in members
    ]
    assert_same_rows(
        rows(scoring.cluster_incidents(create_complaints_df(spark, points, times))),
        expected,
    )


def test_scattered_complaints_cluster_transitively(either_way):
    rng = random.Random(3)
    points = generate_random_points(rng, 700, 0.006) + [(10.0, 10.0)] * 60
    assert_clusters(
        either_way,
        points,
        [rng.randrange(60) * 28800 + rng.choice([0, 0, 1]) for _ in points],
    )


def test_dense_clusters_near_distance_threshold(spark):
    rng = random.Random(4)
    points, times = [], []
    for pair in range(12):
        for side in (0, 1):
            for _ in range(50):
                parallel_offset = rng.uniform(-0.0003, 0.0003)
                perpendicular_offset = side * (0.00126 + pair * 0.000004) + rng.uniform(
                    0, 0.00002
                )
                points.append(
                    (
                        perpendicular_offset + parallel_offset,
                        pair + perpendicular_offset - parallel_offset,
                    )
                )
                times.append(rng.randrange(2 * 86400))
    assert_clusters(spark, points, times)
