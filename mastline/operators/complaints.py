"""Scoring sites by nearby complaints, and assigning each complaint to a site.

A complaint adds ``age * radius / distance`` to the score of a site that covers it, so older and closer
complaints weigh more. Scores are compared exactly for ties and strict thresholds, so they are summed
as decimals to keep the result independent of task completion order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.clock import DAY, age_in_days, to_seconds
from mastline.functions.sphere import Position
from mastline.operators.coverage import filter_valid_coordinates, find_wide_matches
from mastline.operators.lookups import CELL_KEY, with_site
from mastline.operators.outages import ALARM_SPAN, get_alarm_intervals
from mastline.operators.quality import call_quality, drop_rate
from mastline.primitives.intervals import flag_covered
from mastline.primitives.proximity import cluster_by_proximity
from mastline.runtime import materialize, create_small_df

CLUSTER_PREFIX = "SP_"
HOTSPOT_PERCENTILE = 0.9
# Lower bound on distance, to avoid dividing by zero for a complaint located at the mast.
MIN_DISTANCE_KM = 0.001

MATCH_COLUMNS = ["radius", "distance", "bearing"]
SCORE_SCHEMA = "site_id bigint, e double, inquiries bigint"


def compute_weighted_scores(
    narrow_matches: DataFrame, priorities: DataFrame
) -> DataFrame:
    """Compute each matched site's score ``e``, weighted by map priority, and its number of sector matches.

    ``e`` is null for a site without a priority or without a dated complaint.
    """
    scores = narrow_matches.groupBy("site_id").agg(*_score_aggregates(col("age")))
    weighted = scores.join(priorities, "site_id", "left").withColumn(
        "e", col("e") * col("priority")
    )
    return weighted.drop("priority")


def match_with_assignments(
    complaints: DataFrame, cells: DataFrame, assignments: DataFrame, wrap: bool = False
) -> DataFrame:
    """Union the wide matches of unassigned complaints with existing assignments, which get a null cell key."""
    existing = assignments.selectExpr(
        "inquiry_id", "site_id_agr AS site_id", "registration_date", *MATCH_COLUMNS
    )
    unassigned = complaints.join(assignments, "inquiry_id", "left_anti")
    return find_wide_matches(unassigned, cells, wrap).unionByName(
        existing, allowMissingColumns=True
    )


def compute_scores_as_of(
    wide_matches: DataFrame, as_of: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute unweighted site scores from complaints registered before ``as_of``, grouped by ``per``.

    Each complaint counts once per site, using the smallest-radius matching sector, and has an age of at least one day.
    """
    smallest_sectors = (
        wide_matches.where(col("registration_date") < as_of)
        .groupBy(
            *per,
            "site_id",
            "inquiry_id",
            (age_in_days("registration_date", as_of) + 1).alias("age"),
        )
        .agg(F.min(struct("radius", "distance")).alias("sector"))
        .select("*", "sector.*")
    )
    return smallest_sectors.groupBy(*per, "site_id").agg(*_score_aggregates(col("age")))


def accumulate_scores(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of scores to the stored scores, recording each site's outcome in ``merge_action``.

    A null score on either side makes the sum null.
    """
    combined = stored.select(
        "site_id", "e", "inquiries", lit("kept").alias("alone")
    ).unionByName(batch.withColumn("alone", lit("inserted")))
    return combined.groupBy("site_id").agg(
        when(count("e") == count("*"), F.sum("e")).alias("e"),
        F.sum("inquiries").alias("inquiries"),
        when(count("*") > 1, "updated").otherwise(F.max("alone")).alias("merge_action"),
    )


def select_best_matches(
    matches: DataFrame, scores: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Select each complaint's match with the highest-scoring site, along with that score.

    Null scores rank first. Ties are broken by the lowest ``site_id``, then by the nearest sector.
    """
    sort_key = struct(
        (-col("e")).alias("rank"), "site_id", "distance", "radius", "bearing", "e"
    )
    scored = matches.join(scores, [*per, "site_id"])
    best_matches = scored.groupBy(*per, "inquiry_id").agg(F.min(sort_key).alias("best"))
    return best_matches.select(*per, "inquiry_id", "best.*").drop("rank")


def assign_clusters(complaints: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Assign each complaint to its best site's cluster; unmatched complaints get ``CLUSTER_PREFIX`` as the ID."""
    return _join_best_matches(complaints, best_matches, "left", [])


def compute_hotspot_threshold(
    best_matches: DataFrame, percentile: float = HOTSPOT_PERCENTILE
) -> Column:
    """Return the exact percentile of the complaints' best scores ``e`` as a scalar subquery.

    Complaints are counted per score first, so the percentile buffers at most one value per site.
    """
    return (
        best_matches.groupBy("e")
        .count()
        .agg(F.percentile("e", percentile, col("count")))
        .scalar()
    )


def find_hotspots(
    complaints: DataFrame, best_matches: DataFrame, threshold: Column
) -> DataFrame:
    """Return complaints whose best score is strictly above the threshold, with their cluster and match details."""
    return _join_best_matches(
        complaints, best_matches.where(col("e") > threshold), "inner", MATCH_COLUMNS
    )


def diagnose_sites(
    assignments: DataFrame,
    cells: DataFrame,
    alarms: DataFrame,
    cdrs: DataFrame,
    clear_codes: DataFrame,
    site_problems: DataFrame,
) -> DataFrame:
    """Summarize each cluster's complaints together with its site's alarms, dropped calls and known problems."""
    assigned = assignments.withColumnRenamed("site_id_agr", "site_id").where(
        all_not_null("site_id")
    )
    flagged = flag_covered(
        assigned,
        ["registration_date"],
        get_alarm_intervals(alarms),
        ALARM_SPAN,
        "site_id",
        "in_alarm",
    )
    complaint_stats = flagged.groupBy("site_id").agg(
        count("*").alias("complaint_count"),
        count_if(col("site_id_cms") == col("site_id")).alias("desk_agrees"),
        count_if("in_alarm").alias("during_alarm"),
    )
    call_stats = (
        with_site(call_quality(cdrs, clear_codes, by=CELL_KEY), cells)
        .groupBy("site_id")
        .agg(
            F.sum("succ_calls").alias("succ_calls"),
            F.sum("drop_calls").alias("drop_calls"),
        )
        .withColumn("drop_rate", drop_rate())
    )
    problem_counts = site_problems.groupBy(col("site").alias("site_id")).agg(
        count_distinct("problem_index").alias("known_problems")
    )
    diagnostics = complaint_stats.join(call_stats, "site_id", "left").join(
        problem_counts, "site_id", "left"
    )
    return diagnostics.fillna(0, ["succ_calls", "drop_calls", "known_problems"])


def cluster_incidents(
    complaints: DataFrame, max_km: float = 0.2, max_seconds: int = DAY
) -> DataFrame:
    """Cluster complaints that have a date and valid coordinates by transitive proximity in space and time."""
    return cluster_by_proximity(
        filter_valid_coordinates(complaints).where(all_not_null("registration_date")),
        "inquiry_id",
        Position.of("lat", "lon"),
        to_seconds("registration_date"),
        max_km=max_km,
        max_seconds=max_seconds,
    )


def build_repair_plan(wide_matches: DataFrame, max_sites: int = 10) -> DataFrame:
    """Greedily select up to ``max_sites`` sites, each covering the most complaints not yet covered.

    Complaints covered by the same set of sites are interchangeable, so they are pre-aggregated. Each
    iteration scans only those counts, whose size depends on the site layout rather than complaint volume.
    """
    covering_sites = wide_matches.groupBy("inquiry_id").agg(
        sort_array(collect_set("site_id")).alias("sites")
    )
    remaining = materialize(covering_sites.groupBy("sites").count())
    plan_rows, total_covered = [], 0
    for pick_no in range(1, max_sites + 1):
        candidates = remaining.select(explode("sites").alias("site_id"), "count")
        gains = candidates.groupBy("site_id").agg(F.sum("count").alias("gain"))
        best_site = gains.orderBy(desc("gain"), "site_id").first()
        if best_site is None:
            break
        total_covered += best_site.gain
        plan_rows.append((pick_no, best_site.site_id, best_site.gain, total_covered))
        remaining = remaining.where(~array_contains("sites", best_site.site_id))
    schema = "pick_no int, site_id bigint, new_complaints bigint, total_covered bigint"
    return create_small_df(wide_matches.sparkSession, plan_rows, schema)


def _score_aggregates(age: Column) -> list[Column]:
    score = age * col("radius") / greatest("distance", lit(MIN_DISTANCE_KM))
    return [
        F.sum(score.try_cast("decimal(38, 15)")).cast("double").alias("e"),
        count("*").alias("inquiries"),
    ]


def _join_best_matches(
    complaints: DataFrame,
    best_matches: DataFrame,
    how: str,
    extra_columns: Sequence[str],
) -> DataFrame:
    assignments = best_matches.select(
        "inquiry_id", col("site_id").alias("site_id_agr"), *extra_columns
    )
    return complaints.join(assignments, "inquiry_id", how).select(
        concat_ws("", lit(CLUSTER_PREFIX), col("site_id_agr").cast("string")).alias(
            "sp_id"
        ),
        "site_id_agr",
        col("site_id").alias("site_id_cms"),
        "inquiry_id",
        "latitude",
        "longitude",
        "registration_date",
        *extra_columns,
    )
