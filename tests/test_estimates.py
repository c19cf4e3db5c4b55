"""Check that approximate aggregates stay within their error bounds relative to the exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from mastline.operators.estimates import find_heavy_hitters
from mastline.plans import examples, network
from mastline.plans.statements import load_statements
from tests.support import query, rows

STATEMENTS = load_statements()


@pytest.fixture(params=["large_sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, name):
    return {
        tuple(key): value
        for *key, value in query(data_dir, STATEMENTS[name]).fetchall()
    }


def test_site_subscribers(spark, data_dir):
    exact = query_exact_values(data_dir, "exact_site_subscribers")
    estimates = {
        (site, span): count
        for site, span, count in rows(network.approx_site_subscribers(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.99
    assert all(error <= max(0.15 * count, 5) for error, count in errors)


def test_duration_quantiles(spark, data_dir):
    exact = query_exact_values(data_dir, "exact_call_durations")
    estimates = rows(network.approx_call_duration_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for month, category, technology, count, *quantiles in estimates:
        durations = np.array(exact[month, category, technology])
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert (
                (durations < value).mean() - 0.005
                <= probability
                <= (durations <= value).mean() + 0.005
            )


def test_heavy_hitters(spark, data_dir):
    exact = query_exact_values(data_dir, "exact_key_counts")
    approx = {
        tuple(key): (total, count)
        for *key, total, count in rows(network.approx_heavy_hitters(spark, data_dir))
    }
    assert approx.keys() >= {
        key
        for key, count in exact.items()
        if key[2] and count >= 0.005 * exact[key[0], "all", None]
    }
    for key, (total, count) in approx.items():
        assert total == exact[key[0], "all", None]
        assert exact[key] >= 0.0025 * total and abs(count - exact[key]) <= np.ceil(
            0.001 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    msisdn = (
        when(bucket < 5, "heavy")
        .when(bucket < 7, "light")
        .when(bucket < 900, col("id").cast("string"))
    )
    null_long = lit(None).cast("long")
    columns = {
        "feed": lit("cdrs"),
        "msisdn": msisdn,
        "lac": null_long,
        "cellid": null_long,
    }
    df = spark.range(500_000).withColumns(columns)
    assert rows(find_heavy_hitters(df)) == [
        ("cdrs", "subscriber", "heavy", 500_000, pytest.approx(2500, abs=500))
    ]


def test_hotspot_thresholds(spark, data_dir):
    scores = query(data_dir, STATEMENTS["best_wide_matches"]).df().e.to_numpy()
    estimates = rows(examples.approx_hotspot_threshold(spark, data_dir))
    assert [estimate[0] for estimate in estimates] == [50, 75, 90, 95, 99]
    for percentile, num_matched, threshold, num_above in estimates:
        low = threshold * (1 - 1e-9)
        high = threshold * (1 + 1e-9)
        assert (num_matched, num_above) == (len(scores), (scores > high).sum())
        assert (
            (scores < low).mean() - 0.005
            <= percentile / 100
            <= (scores <= high).mean() + 0.005
        )


def test_hotspot_thresholds_without_complaints(spark, empty_dir):
    expected = [(percentile, 0, None, 0) for percentile in (50, 75, 90, 95, 99)]
    assert rows(examples.approx_hotspot_threshold(spark, empty_dir)) == expected
