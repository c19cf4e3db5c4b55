"""An as-of join that merges both sides in time order to avoid generating candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, least, struct, when

from mastline.functions import all_not_null
from mastline.primitives.timeline import (
    Timeline,
    apply_over_timelines,
    max_before,
    next_known,
    previous,
)


def asof_join_nearest(
    events: DataFrame,
    join_keys: Sequence[str],
    *,
    back: int,
    ahead: int,
    highest_id_wins: bool = False,
) -> DataFrame:
    """Match each probe row to the reference row with the same join keys that is nearest in time.

    ``events`` holds both sides, distinguished by ``is_probe``. Each row has a ``record_id`` and a time in
    seconds, ``at``. A reference row is eligible from ``back`` seconds before the probe to ``ahead`` seconds
    after it. Ties go to the lowest id unless ``highest_id_wins`` is set.

    Returns one row per probe, with the reference row's columns in the struct ``mark`` and the signed time
    difference in seconds in ``offset``; both are null if there is no match.
    """
    rank = bitwise_not("record_id") if highest_id_wins else col("record_id")
    payload = struct(*events.drop(*join_keys, "at", "is_probe").columns).alias("mark")
    reference = when(
        ~col("is_probe"), struct("at", bitwise_not(rank).alias("merit"), payload)
    )

    def match_within_tolerance(candidate: Column) -> Column:
        offset = candidate["at"] - col("at")
        sort_keys = [
            F.abs(offset).alias("gap"),
            bitwise_not(candidate["merit"]).alias("rank"),
        ]
        ranked_match = struct(
            *sort_keys, candidate["mark"].alias("mark"), offset.alias("offset")
        )
        return when(offset.between(-back, ahead), ranked_match)

    def find_nearest(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.scan(
            timeline.tally(df).withColumn("_rank", rank),
            ["at", "is_probe", "_rank"],
            _before=max_before(reference),
            _after=next_known(reference),
            _probe_before=previous(when(col("is_probe"), col("record_id"))),
        )
        nearest = match_within_tolerance(col("_before"))
        nearest = (
            least(nearest, match_within_tolerance(col("_after"))) if ahead else nearest
        )
        probes = df.where(
            col("is_probe") & ~col("_probe_before").eqNullSafe(col("record_id"))
        )
        return probes.select(
            "record_id",
            *join_keys,
            "at",
            nearest["mark"].alias("mark"),
            nearest["offset"].alias("offset"),
        )

    # Salt unmatchable probes by record id, giving each its own timeline, so that null keys do not cause skew.
    is_matchable = all_not_null(*join_keys, "at")
    events = events.where(col("is_probe") | is_matchable).withColumn(
        "_stray", when(~is_matchable, col("record_id"))
    )
    return apply_over_timelines(events, [*join_keys, "_stray"], find_nearest)
