"""Complaint jobs that persist their stages: full clustering, cumulative scores and incremental hotspot detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from mastline.functions.clock import timestamp_literal, in_time_range
from mastline.functions.windows import Period
from mastline.operators import complaints as scoring
from mastline.operators.coverage import (
    find_narrow_matches,
    compute_site_priorities,
    find_wide_matches,
)
from mastline.primitives import union_all
from mastline.runtime import materialize, create_small_df, temporary_stages
from mastline.sources.store import VersionedTable, Store, Table

PERIOD_COLUMNS = ["period_start", "period_end"]
PERIOD_SCHEMA = "period_start timestamp_ntz, period_end timestamp_ntz"
HOTSPOT_SCHEMA = """
    sp_id string, site_id_agr bigint, site_id_cms bigint, inquiry_id bigint, latitude string, longitude string,
    registration_date timestamp_ntz, radius double, distance double, bearing double"""
MATCH_SCHEMA = """
    inquiry_id bigint, site_id bigint, lac bigint, cell_id bigint, radius double, distance double,
    registration_date timestamp_ntz, bearing double"""
BACKLOG_SCHEMA = (
    f"{scoring.SCORE_SCHEMA}, carried bigint, assigned bigint, threshold double"
)


def cluster_complaints(
    store: Store,
    complaints: DataFrame,
    cells: DataFrame,
    grid: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Match, score and assign all complaints, overwriting the output table of each step."""
    matches = store.save(
        "sector_matches", find_narrow_matches(complaints, cells, as_of)
    )
    scores = store.save(
        "site_scores",
        scoring.compute_weighted_scores(matches, compute_site_priorities(cells, grid)),
    )
    return store.save(
        "complaint_clusters",
        scoring.assign_clusters(
            complaints, scoring.select_best_matches(matches, scores)
        ),
    )


class SiteScoreStore:
    """Accumulates site scores from numbered batches, in any order. Retrying a batch is idempotent."""

    def __init__(self, store: Store):
        self.table = VersionedTable(
            store,
            "accumulated_site_scores",
            f"{scoring.SCORE_SCHEMA}, merge_action string",
        )
        schema = "note string, batch bigint, revision bigint"
        self.applied = Table(
            store, "accumulated_batches", schema, ["batch", "revision"]
        )

    def add(self, scores: DataFrame, batch_id: int) -> None:
        """Upsert a batch of scores. The batch reserves a revision first and counts as applied once that is committed."""
        revision = self.table.last_revision() + 1
        self.applied.drop(
            partition
            for partition in self.applied.partitions()
            if int(partition[1]) >= revision
        )
        if all(
            int(applied_id) != batch_id for applied_id, _ in self.applied.partitions()
        ):
            self.applied.register([(batch_id, revision)])
            self.table.merge(scores, scoring.accumulate_scores, revision)


class HotspotJob:
    """Assigns each period's complaints to sites scoring above the hotspot threshold. Assignments are never updated.

    A period is complete once its partition exists in the assignment table, even if the partition is empty.
    """

    def __init__(self, store: Store, percentile: float = scoring.HOTSPOT_PERCENTILE):
        self.percentile = percentile
        self.assignments = _period_partitioned_table(
            store, "hotspot_assignments", HOTSPOT_SCHEMA
        )

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read the assignments for the given periods (all by default), including ``period_start``."""
        return self.assignments.read(periods).drop("period_end")

    @temporary_stages()
    def run(
        self, complaints: DataFrame, cells: DataFrame, periods: Sequence[Period]
    ) -> None:
        """Process the pending periods in order.

        A period's matches and scores depend only on its own complaints, so they are computed for all
        periods together, keyed by period. Only the threshold depends on earlier periods.
        """
        if any(start >= end for start, end in periods) or any(
            prev[1] > curr[0] for prev, curr in pairwise(periods)
        ):
            raise ValueError("periods must be in order and must not overlap")
        completed = self.assignments.partitions()
        pending = [
            (start, end)
            for start, end in periods
            if (str(start), str(end)) not in completed
        ]
        if conflicts := {str(start) for start, end in pending} & {
            start for start, end in completed
        }:
            raise ValueError(
                f"the period from {min(conflicts)} was finished with another end; go on from that end"
            )
        if not pending:
            return

        period = _assign_period(pending)
        in_range = complaints.where(
            in_time_range("registration_date", pending[0][0], pending[-1][1])
            & period.isNotNull()
        )
        if completed:
            in_range = in_range.join(self.assignments.read(), "inquiry_id", "left_anti")
        period_bounds = {name: period[name] for name in ("period_start", "period_end")}
        matches = materialize(
            find_wide_matches(in_range, cells).withColumns(period_bounds)
        )
        scores = materialize(
            scoring.compute_scores_as_of(
                matches, col("period_end"), per=["period_start"]
            )
        )
        best_matches = materialize(
            scoring.select_best_matches(matches, scores, per=["period_start"])
        )
        for start, end in pending:
            in_period = col("period_start") == timestamp_literal(start)
            prior_assignments = self.assignments.read().select(
                col("site_id_agr").alias("site_id")
            )
            rescored = prior_assignments.join(scores.where(in_period), "site_id")
            score_distribution = (
                best_matches.where(in_period).select("e").union(rescored.select("e"))
            )
            new_assignments = scoring.find_hotspots(
                complaints.where(in_time_range("registration_date", start, end)),
                best_matches.where(in_period),
                scoring.compute_hotspot_threshold(score_distribution, self.percentile),
            )
            self.assignments.replace(
                new_assignments, period_start=start, period_end=end
            )


class BacklogReviewJob:
    """Variant of :class:`HotspotJob` that allows overlapping periods, so unassigned complaints are reprocessed.

    Each period writes its matches, then its per-site backlog, and finally its new assignments.
    """

    def __init__(self, store: Store, percentile: float = scoring.HOTSPOT_PERCENTILE):
        self.percentile = percentile
        self.matches = _period_partitioned_table(store, "backlog_matches", MATCH_SCHEMA)
        self.backlog = _period_partitioned_table(
            store, "backlog_site_scores", BACKLOG_SCHEMA
        )
        self.assignments = _period_partitioned_table(
            store, "backlog_assignments", HOTSPOT_SCHEMA
        )

    def run(
        self, complaints: DataFrame, cells: DataFrame, periods: Sequence[Period]
    ) -> DataFrame:
        """Process the pending periods in order and return the backlog for all ``periods``, keyed by ``period_no``."""
        if any(start >= end for start, end in periods) or len(set(periods)) < len(
            periods
        ):
            raise ValueError("every period must end after its start and be listed once")
        completed = self.assignments.partitions()
        for start, end in periods:
            if (str(start), str(end)) not in completed:
                self._review(
                    complaints.where(in_time_range("registration_date", start, end)),
                    cells,
                    start,
                    end,
                )
        period_rows = [
            (period_no, *period) for period_no, period in enumerate(periods, 1)
        ]
        periods_df = create_small_df(
            complaints.sparkSession, period_rows, f"period_no int, {PERIOD_SCHEMA}"
        )
        return periods_df.join(self.backlog.read(periods), PERIOD_COLUMNS).drop(
            *PERIOD_COLUMNS
        )

    @temporary_stages()
    def _review(
        self, complaints: DataFrame, cells: DataFrame, start: datetime, end: datetime
    ) -> None:
        partition_spec = dict(zip(PERIOD_COLUMNS, (start, end)))
        prior_assignments = self.assignments.read()
        self.matches.replace(
            scoring.match_with_assignments(complaints, cells, prior_assignments),
            **partition_spec,
        )
        matches = self.matches.read([(start, end)])
        unassigned_matches = matches.where("cell_id IS NOT NULL")
        carried_over = matches.where("cell_id IS NULL")
        scores = materialize(
            scoring.compute_scores_as_of(unassigned_matches, timestamp_literal(end))
        )
        best_matches = materialize(
            scoring.select_best_matches(unassigned_matches, scores)
        )
        score_distribution = best_matches.select("e").union(
            carried_over.join(scores, "site_id").select("e")
        )
        threshold = scoring.compute_hotspot_threshold(
            score_distribution, self.percentile
        )
        new_assignments = scoring.find_hotspots(complaints, best_matches, threshold)

        site_metrics = [
            scores,
            carried_over.select("site_id", lit(1).alias("carried")),
            best_matches.where(col("e") > threshold).select(
                "site_id", lit(1).alias("assigned")
            ),
        ]
        count_exprs = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("inquiries", "carried", "assigned")
        )
        backlog = (
            union_all(site_metrics)
            .groupBy("site_id")
            .agg(F.max("e").alias("e"), *count_exprs)
        )
        self.backlog.replace(
            backlog.withColumn("threshold", threshold), **partition_spec
        )
        self.assignments.replace(new_assignments, **partition_spec)


def _period_partitioned_table(store: Store, name: str, schema: str) -> Table:
    return Table(store, name, f"{schema}, {PERIOD_SCHEMA}", PERIOD_COLUMNS)


def _assign_period(periods: Sequence[Period]) -> Column:
    """Return a struct of the complaint's ``period_start`` and ``period_end``, or null if no period contains it."""
    return coalesce(
        *(
            when(
                in_time_range("registration_date", start, end),
                struct(
                    timestamp_literal(start).alias("period_start"),
                    timestamp_literal(end).alias("period_end"),
                ),
            )
            for start, end in periods
        )
    )
