"""Models trained on network traffic. Each result includes the data needed to evaluate the model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastline.models.device_class import phone_scores
from mastline.models.drop_risk import drop_risks
from mastline.models.load_forecast import forecast_load
from mastline.models.usage_profiles import usage_profiles
from mastline.sources.tables import Tables

WEEK = timedelta(days=7)


def call_drop_risk_model(
    spark: SparkSession, data_dir: str, *, learn_until: datetime
) -> DataFrame:
    """Train a call drop probability model on site, handset, alarm and known-problem features, and score later calls."""
    inputs = Tables(spark, data_dir).each(
        "cdrs", "clear_codes", "cells", "devices", "alarms", "site_problems"
    )
    return drop_risks(*inputs, learn_until)


def site_load_forecast(
    spark: SparkSession, data_dir: str, *, learn_from: datetime, learn_until: datetime
) -> DataFrame:
    """Forecast each site's subscriber count per three-hour window for the week after ``learn_until``."""
    tables = Tables(spark, data_dir, (learn_from, learn_until + WEEK))
    return forecast_load(
        *tables.each("locations", "cells"), learn_from, learn_until, WEEK.days
    )


def site_usage_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster sites by their daily activity pattern."""
    return usage_profiles(*Tables(spark, data_dir).each("locations", "cells"), clusters)


def device_class_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from usage behaviour whether a subscriber's device is a phone, to classify unknown handsets."""
    tables = Tables(spark, data_dir)
    return phone_scores(tables.feeds(), tables.read("devices"))
