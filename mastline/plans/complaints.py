"""Geospatial analysis of customer complaints: sector matching, site scoring and clustering."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastline.functions.clock import DAY, timestamp_literal, in_time_range
from mastline.functions.windows import Period, split_into_periods
from mastline.jobs.complaints import (
    BacklogReviewJob,
    HotspotJob,
    SiteScoreStore,
    cluster_complaints,
)
from mastline.operators import complaints as scoring
from mastline.operators import coverage, estimates
from mastline.runtime import materialize
from mastline.sources.store import Store
from mastline.sources.tables import Tables


def sector_match_narrow(
    spark: SparkSession, data_dir: str, *, as_of: datetime, wrap: bool = False
) -> DataFrame:
    """Join complaints to the sectors whose radius and half beam width cover them."""
    return coverage.find_narrow_matches(
        *Tables(spark, data_dir).each("complaints", "cells"), as_of, wrap
    )


def sector_match_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    wrap: bool = False,
    assignments_table: str | None = None,
) -> DataFrame:
    """Join a period's complaints to sectors, with a capped radius and the full beam width on either side.

    Complaints already in ``assignments_table`` are not rematched; all rows of that table are included unchanged.
    """
    tables = Tables(spark, data_dir, (start, end))
    complaints = tables.read(
        "complaints", in_time_range("registration_date", start, end)
    )
    cells = tables.read("cells")
    if assignments_table:
        return scoring.match_with_assignments(
            complaints, cells, spark.table(assignments_table), wrap
        )
    return coverage.find_wide_matches(complaints, cells, wrap)


def sector_wrap_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-beam complaints per north-facing sector that the narrow match misses without azimuth wraparound."""
    return coverage.count_wraparound_misses(
        *Tables(spark, data_dir).each("complaints", "cells")
    )


def site_grid_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each outdoor site the highest business priority among the grid boxes that contain it."""
    return coverage.compute_site_priorities(
        *Tables(spark, data_dir).each("cells", "grid")
    )


def site_score_weighted(
    spark: SparkSession, data_dir: str, *, as_of: datetime
) -> DataFrame:
    """Score each site by the age and proximity of the complaints it covers, weighted by grid priority."""
    matches = sector_match_narrow(spark, data_dir, as_of=as_of)
    return scoring.compute_weighted_scores(matches, site_grid_priority(spark, data_dir))


def site_score_accumulate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime,
    as_of: datetime,
    database: str | None = None,
) -> DataFrame:
    """Store site scores for complaints registered before ``first_run``, then upsert scores for the rest."""
    complaints, cells = Tables(spark, data_dir).each("complaints", "cells")
    priorities = materialize(site_grid_priority(spark, data_dir))
    in_first_batch = (
        col("registration_date") < timestamp_literal(first_run)
    ).eqNullSafe(True)
    score_store = SiteScoreStore(Store.open(spark, database))
    for batch, (batch_filter, scored_at) in enumerate(
        [(in_first_batch, first_run), (~in_first_batch, as_of)]
    ):
        matches = coverage.find_narrow_matches(
            complaints.where(batch_filter), cells, scored_at
        )
        score_store.add(scoring.compute_weighted_scores(matches, priorities), batch)
    return score_store.table.read()


def add_site_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    batch: int,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Upsert site scores for one period under the given batch ID, measuring complaint age as of ``end``."""
    tables = Tables(spark, data_dir, (start, end))
    complaints = tables.read(
        "complaints", in_time_range("registration_date", start, end)
    )
    matches = coverage.find_narrow_matches(complaints, tables.read("cells"), end)
    score_store = SiteScoreStore(Store.open(spark, database))
    score_store.add(
        scoring.compute_weighted_scores(matches, site_grid_priority(spark, data_dir)),
        batch,
    )
    return score_store.table.read()


def site_score_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    as_of: datetime,
    assignments_table: str | None = None,
) -> DataFrame:
    """Score sites as of a date, ignoring grid priority and counting each unassigned complaint once per site."""
    matches = sector_match_wide(spark, data_dir, start=start, end=as_of)
    if assignments_table:
        matches = matches.join(
            spark.table(assignments_table), "inquiry_id", "left_anti"
        )
    return scoring.compute_scores_as_of(matches, timestamp_literal(as_of))


def complaint_clusters(
    spark: SparkSession, data_dir: str, *, as_of: datetime, database: str | None = None
) -> DataFrame:
    """Match complaints to sectors, score the sites, and assign each complaint to its highest-scoring site."""
    inputs = Tables(spark, data_dir).each("complaints", "cells", "grid")
    return cluster_complaints(Store.open(spark, database), *inputs, as_of)


def complaint_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    percentile: float = scoring.HOTSPOT_PERCENTILE,
    database: str | None = None,
) -> DataFrame:
    """Assign each complaint in a period to its best site only if that site scores above the percentile threshold."""
    job = HotspotJob(Store.open(spark, database), percentile)
    job.run(
        *Tables(spark, data_dir, (start, end)).each("complaints", "cells"),
        [(start, end)],
    )
    return job.read([(start, end)]).drop("period_start")


def hotspots_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(days=7),
    percentile: float = scoring.HOTSPOT_PERCENTILE,
    database: str | None = None,
) -> DataFrame:
    """Incrementally assign new complaints to hotspot sites. A restart resumes after the last completed period."""
    periods = split_into_periods(start, end, step)
    return hotspots_by_period(
        spark, data_dir, periods=periods, percentile=percentile, database=database
    )


def hotspots_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: list[Period],
    percentile: float = scoring.HOTSPOT_PERCENTILE,
    database: str | None = None,
) -> DataFrame:
    """Assign new complaints to hotspot sites over the given periods, which may vary in length but must not overlap."""
    job = HotspotJob(Store.open(spark, database), percentile)
    job.run(
        *_tables_for_periods(spark, data_dir, periods).each("complaints", "cells"),
        periods,
    )
    return job.read()


def hotspot_backlog_review(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: list[Period],
    percentile: float = scoring.HOTSPOT_PERCENTILE,
    database: str | None = None,
) -> DataFrame:
    """Retry unassigned complaints and report the backlog per site and period. Periods may overlap."""
    job = BacklogReviewJob(Store.open(spark, database), percentile)
    return job.run(
        *_tables_for_periods(spark, data_dir, periods).each("complaints", "cells"),
        periods,
    )


def approx_hotspot_threshold(
    spark: SparkSession, data_dir: str, *, start: datetime, end: datetime
) -> DataFrame:
    """Estimate the hotspot threshold at several percentiles, and how many complaints each would assign."""
    matches = materialize(sector_match_wide(spark, data_dir, start=start, end=end))
    best_matches = scoring.select_best_matches(
        matches, scoring.compute_scores_as_of(matches, timestamp_literal(end))
    )
    return estimates.estimate_score_thresholds(materialize(best_matches.select("e")))


def uncovered_complaint_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the complaints that no sector covers and the nearest site to each, for coverage planning."""
    return coverage.find_uncovered_with_nearest_site(
        *Tables(spark, data_dir).each("complaints", "cells")
    )


def complaint_site_diagnosis(
    spark: SparkSession, data_dir: str, *, as_of: datetime
) -> DataFrame:
    """Diagnose each complaint cluster using its site's alarms, dropped calls and known problems."""
    diagnostic_inputs = Tables(spark, data_dir).each(
        "cells", "alarms", "cdrs", "clear_codes", "site_problems"
    )
    return scoring.diagnose_sites(
        complaint_clusters(spark, data_dir, as_of=as_of), *diagnostic_inputs
    )


def grid_complaint_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of complaints per thousand subscribers on the priority grid."""
    return coverage.build_complaint_heatmap(
        *Tables(spark, data_dir).each("grid", "complaints", "cells", "locations")
    )


def complaint_proximity_clusters(
    spark: SparkSession, data_dir: str, *, max_km: float = 0.2, max_seconds: int = DAY
) -> DataFrame:
    """Cluster complaints into incidents by spatial and temporal proximity, independently of radio sites."""
    return scoring.cluster_incidents(
        Tables(spark, data_dir).read("complaints"), max_km, max_seconds
    )


def site_repair_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    sites: int = 10,
) -> DataFrame:
    """Greedily select the sites whose repair would resolve the most remaining complaints."""
    return scoring.build_repair_plan(
        sector_match_wide(spark, data_dir, start=start, end=end), sites
    )


def _tables_for_periods(
    spark: SparkSession, data_dir: str, periods: list[Period]
) -> Tables:
    bounds = [bound for period in periods for bound in period]
    return Tables(spark, data_dir, (min(bounds), max(bounds)) if bounds else None)
