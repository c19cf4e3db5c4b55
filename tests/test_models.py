"""Test that the models outperform simple baselines on held-out data and have no target leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from mastline.functions.clock import timestamp_literal
from mastline.models.drop_risk import drop_risks
from mastline.models.load_forecast import forecast_load
from mastline.models.usage_profiles import usage_profiles
from mastline.plans import examples, learning
from mastline.plans.examples import MONTH_END, PERIOD_END, PERIOD_START
from mastline.plans.statements import load_statements
from mastline.sources.tables import Tables
from tests.support import assert_same_rows, at, create_dataframe, query, rows

STATEMENTS = load_statements()
WEEK = timedelta(days=7)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    labels = labels.astype(bool)
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_drop_risk_outperforms_site_average_baseline(spark, data_dir):
    calls = query(data_dir, STATEMENTS["labelled_calls"]).df().sort_values("record_id")
    train_df = calls[calls.event_date < MONTH_END]
    test_df = calls[calls.event_date >= MONTH_END]
    baseline_scores = test_df.site_id.map(
        train_df.groupby("site_id").dropped.mean()
    ).fillna(train_df.dropped.mean())

    risks = (
        examples.call_drop_risk_model(spark, data_dir)
        .toPandas()
        .sort_values("record_id")
    )
    assert list(zip(risks.record_id, risks.dropped)) == list(
        zip(test_df.record_id, test_df.dropped)
    )
    assert area_under_roc(risks.drop_risk, risks.dropped) > area_under_roc(
        baseline_scores, test_df.dropped
    )
    assert 0.8 < risks.drop_risk.mean() / train_df.dropped.mean() < 1.25


def test_drop_risk_has_no_target_leakage(spark, rough_dir):
    cdrs, *other_tables = Tables(spark, rough_dir).each(
        "cdrs", "clear_codes", "cells", "devices", "alarms", "site_problems"
    )
    is_scored = col("event_date") >= timestamp_literal(MONTH_END)
    outcome_overrides = {"mcz_duration": 777, "cause_for_termination": "3"}
    altered_cdrs = cdrs.withColumns(
        {
            name: when(is_scored, value).otherwise(col(name))
            for name, value in outcome_overrides.items()
        }
    )
    risks, altered_risks = (
        dict(rows(drop_risks(df, *other_tables, MONTH_END), "record_id", "drop_risk"))
        for df in (cdrs, altered_cdrs)
    )
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    assert {
        record_id: altered_risks[record_id] for record_id in risks
    } == pytest.approx(risks, rel=1e-6)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    loads = {
        (site, time): load
        for site, time, load in query(data_dir, STATEMENTS["site_loads"]).fetchall()
    }
    sites = {site for site, time in loads if PERIOD_START < time <= PERIOD_END - WEEK}

    forecasts = rows(examples.site_load_forecast(spark, data_dir))
    assert (
        len({forecast[:2] for forecast in forecasts})
        == len(forecasts)
        == 56 * len(sites)
    )
    assert all(
        actual == loads.get((site, time), 0) and forecast >= 0
        for site, time, actual, forecast in forecasts
    )
    model_mse = np.mean(
        [(actual - forecast) ** 2 for site, time, actual, forecast in forecasts]
    )
    baseline_mse = np.mean(
        [
            (actual - loads.get((site, time - WEEK), 0)) ** 2
            for site, time, actual, forecast in forecasts
        ]
    )
    assert np.sqrt(model_mse / baseline_mse) < 0.85


def test_forecast_ignores_rows_after_training_cutoff(spark, rough_dir):
    locations, cells = Tables(spark, rough_dir).each("locations", "cells")
    train_df = locations.where(
        col("date_occurrence") < timestamp_literal(PERIOD_END - WEEK)
    )
    period = PERIOD_START, PERIOD_END - WEEK
    forecasts = (
        forecast_load(df, cells, *period).drop("actual") for df in (locations, train_df)
    )
    assert_same_rows(*map(rows, forecasts))


def test_usage_profiles_form_compact_clusters(spark, data_dir):
    sites = sorted(query(data_dir, STATEMENTS["site_rhythms"]).fetchall())
    assignments = rows(learning.site_usage_profiles(spark, data_dir))
    assert [site[:2] for site in assignments] == [site[:2] for site in sites]

    profiles = np.array([site[2] for site in sites])
    cluster_ids = np.array([site[2] for site in assignments])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("hours", [[1], [1, 1, 1], [1, 1, 13], [1] * 30 + [4, 7, 10]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, hours):
    updates = (
        {"lac": 1, "cellid": site, "date_occurrence": at(f"{hour:02}:00")}
        for site, hour in enumerate(hours)
    )
    cells = ({"site_id": site, "lac": 1, "cell_id": site} for site in range(len(hours)))
    assignments = rows(
        usage_profiles(
            create_dataframe(spark, "locations", *updates),
            create_dataframe(spark, "cells", *cells),
            min_updates=1,
        )
    )
    cluster_by_hour = {
        hours[site]: cluster_id for site, count, cluster_id in assignments
    }
    assert len(assignments) == len(hours) and sorted(cluster_by_hour.values()) == list(
        range(len(set(hours)))
    )


def test_device_classifier_identifies_phones_in_test_split(spark, large_sample_dir):
    scores = (
        learning.device_class_inference(spark, large_sample_dir)
        .where("data_split = 'test'")
        .toPandas()
    )
    assert area_under_roc(scores.phone_score, scores.is_phone) > 0.85


def test_every_subscriber_with_a_handset_is_labelled_and_scored(spark, rough_dir):
    scores = rows(learning.device_class_inference(spark, rough_dir))
    assert_same_rows(
        [score[:3] for score in scores],
        query(rough_dir, STATEMENTS["labelled_subscribers"]).fetchall(),
    )
    assert all(0 <= score[3] <= 1 for score in scores)
