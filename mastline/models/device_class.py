"""Predict from usage alone whether a subscriber's device is a phone, for handsets missing from the inventory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    max_by,
    right,
    sqrt,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import tac
from mastline.models.classifier import fit_logistic_regression
from mastline.operators.activity import DEVICE_CLASSES
from mastline.operators.audit import traffic
from mastline.operators.lookups import CELL_KEY, with_device_type
from mastline.runtime import materialize

PHONE_TYPES = (*DEVICE_CLASSES["phones"], *DEVICE_CLASSES["smartphones"])
# Subscribers whose MSISDN ends in one of these digits are held out of training.
TEST_SPLIT_DIGITS = ("0", "1")


def phone_scores(feeds: Mapping[str, DataFrame], devices: DataFrame) -> DataFrame:
    """Return the ``is_phone`` label, ``data_split`` and ``phone_score`` for each subscriber with a handset."""
    handsets = (
        feeds["locations"]
        .where(all_not_null("msisdn", "date_occurrence", "imei"))
        .groupBy("msisdn")
        .agg(max_by(tac("imei"), struct("date_occurrence", "record_id")).alias("tac"))
    )
    is_phone = col("device_type").isin(*PHONE_TYPES)
    split = when(is_phone.isNull(), "unknown").when(
        right("msisdn", lit(1)).isin(*TEST_SPLIT_DIGITS), "test"
    )
    labels = with_device_type(handsets, devices).select(
        "msisdn",
        is_phone.alias("is_phone"),
        split.otherwise("train").alias("data_split"),
    )
    usage_features = _build_usage_features(feeds)
    subscribers = materialize(labels.join(usage_features, "msisdn"))
    training = subscribers.where(col("data_split") == "train")
    score = fit_logistic_regression(
        training, usage_features.drop("msisdn").columns, "is_phone", penalty=1e-2
    )
    return subscribers.select(*labels.columns, score.alias("phone_score"))


def _build_usage_features(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build per-subscriber features from each feed's record count and share, and the number of cells visited."""
    feed_counts = (count_if(col("feed") == name).alias(name) for name in feeds)
    visits = traffic(feeds).groupBy("msisdn", *CELL_KEY).agg(*feed_counts)
    total_records = sum(F.sum(name) for name in feeds)
    return visits.groupBy("msisdn").agg(
        *(log1p(F.sum(name)).alias(f"log_{name}") for name in feeds),
        *(sqrt(F.sum(name) / total_records).alias(f"share_{name}") for name in feeds),
        log(count("*")).alias("log_cells"),
    )
