"""Predict the probability that a call drops, using only features known at call start."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    pmod,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.calls import (
    INCOMING,
    OUTGOING,
    has_record_type,
    served_party,
    tac,
)
from mastline.functions.clock import timestamp_literal
from mastline.models.classifier import fit_logistic_regression
from mastline.operators.lookups import (
    CELL_KEY,
    select_cell_inventory,
    filter_connected_calls,
)
from mastline.operators.outages import ALARM_SPAN, get_alarm_intervals
from mastline.primitives.intervals import flag_covered
from mastline.runtime import materialize, materialize_with_metrics

# Categorical columns encoded by their historical drop rates.
TARGET_ENCODED_COLUMNS = ("site_id", "tac", "bs_type", "hour")
NUM_FOLDS = 5
# Pseudo-count of calls used to smooth each target encoding towards the overall drop rate.
PRIOR_CALLS = 30


def drop_risks(
    cdrs: DataFrame,
    clear_codes: DataFrame,
    cells: DataFrame,
    devices: DataFrame,
    alarms: DataFrame,
    site_problems: DataFrame,
    train_end: datetime,
) -> DataFrame:
    """Train on calls before ``train_end`` and return the ``drop_risk`` and actual label of each remaining call.

    To avoid label leakage, a call's cause and duration are used only for the label. Likewise, alarms are
    checked at call start, because using the end time would leak the duration.
    """
    call_cdrs = cdrs.where(
        has_record_type(OUTGOING, INCOMING) & all_not_null("event_date")
    )
    calls = filter_connected_calls(call_cdrs, clear_codes).select(
        "record_id",
        "event_date",
        *CELL_KEY,
        tac(served_party("imei")).alias("handset"),
        "dropped",
    )
    problem_sites = site_problems.select(
        col("site").alias("site_id"), lit(True).alias("has_problem")
    ).distinct()
    calls = (
        calls.distinct()
        .join(select_cell_inventory(cells, "site_id", "bs_type"), CELL_KEY, "left")
        .join(devices.select("tac"), col("handset") == col("tac"), "left")
        .join(problem_sites, "site_id", "left")
        .fillna({"has_problem": False})
    )
    calls = flag_covered(
        calls,
        ["event_date"],
        get_alarm_intervals(alarms),
        ALARM_SPAN,
        "site_id",
        "in_alarm",
    )
    fold = when(
        col("event_date") < timestamp_literal(train_end),
        pmod(F.hash("record_id"), lit(NUM_FOLDS)),
    )
    calls, metrics = materialize_with_metrics(
        calls.withColumn("hour", hour("event_date")).select(
            "record_id",
            "dropped",
            "in_alarm",
            "has_problem",
            *TARGET_ENCODED_COLUMNS,
            fold.alias("fold"),
        ),
        share=avg(when(all_not_null("fold"), col("dropped").cast("double"))),
    )

    encoded = _with_target_encodings(
        calls, TARGET_ENCODED_COLUMNS, metrics["share"] or 1.0
    )
    feature_cols = [
        "in_alarm",
        "has_problem",
        *(f"{column}_record" for column in TARGET_ENCODED_COLUMNS),
    ]
    risk = fit_logistic_regression(
        encoded.where(all_not_null("fold")), feature_cols, "dropped", penalty=1e-3
    )
    return encoded.where(col("fold").isNull()).select(
        "record_id", "dropped", risk.alias("drop_risk")
    )


def _with_target_encodings(
    calls: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> DataFrame:
    """Add a target encoding per column: the log ratio of the category's smoothed drop rate to ``base_rate``.

    Training calls are encoded out of fold to avoid label leakage.
    Calls to be scored have a null fold and are encoded using all training folds.
    """
    # Wrap the join keys in a struct so that nulls compare equal.
    join_keys = {
        column: struct(col(column).cast("string").alias("value"), "fold")
        for column in categorical_cols
    }
    fold_counts = (
        calls.withColumns(join_keys)
        .unpivot(["dropped", "fold"], list(categorical_cols), "trait", "key")
        .groupBy("trait", "key")
        .agg(
            count("fold").alias("calls"),
            count_if(col("dropped") & all_not_null("fold")).alias("drops"),
        )
    )
    category_window = Window.partitionBy("trait", "key.value")
    oof_calls, oof_drops = (
        F.sum(name).over(category_window) - col(name) for name in ("calls", "drops")
    )
    encoding = log((oof_drops / base_rate + PRIOR_CALLS) / (oof_calls + PRIOR_CALLS))
    encodings = materialize(
        fold_counts.select("trait", "key", encoding.alias("record"))
    )
    for column, join_key in join_keys.items():
        lookup = encodings.where(col("trait") == column).select(
            "key", col("record").alias(f"{column}_record")
        )
        calls = calls.join(lookup, join_key == col("key")).drop("key")
    return calls
