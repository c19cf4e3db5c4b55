"""Single-linkage clustering of points in space and time, without enumerating all close pairs.

Space and time are divided into boxes small enough that all points in a box are linked to each other.
Each box becomes one graph node, regardless of its point count, with a bounded number of neighbours. Two
boxes are linked if their extreme points are, and cannot be linked if their bounds are too far apart.
Pairs that neither check resolves are subdivided into smaller boxes until one does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
)

from mastline.functions.sphere import EARTH_RADIUS_KM, Position, to_cartesian
from mastline.primitives import union_all, with_group_totals
from mastline.primitives.graph import connected_components
from mastline.runtime import materialize, materialize_with_metrics, release

SPATIAL_AXES = ("x", "y", "z")
AXES = (*SPATIAL_AXES, "t")

# Linked boxes are at most this many boxes apart on a spatial axis. They are joined on regions that
# are 2 ** REGION_BITS boxes wide.
NEIGHBOUR_RADIUS_BOXES = 2
REGION_BITS = 3


@dataclass(frozen=True)
class _LinkThresholds:
    """Maximum straight-line distance and time difference between linked points."""

    km: float
    seconds: int

    def box_key(self, depth: int) -> Column:
        """Return a point's box key after ``depth`` halvings. At depth 0 the box diagonal is just under ``km``."""
        side_lengths = dict.fromkeys(
            SPATIAL_AXES, self.km / math.sqrt(3) * (1 - 1e-6)
        ) | {"t": self.seconds}
        return struct(
            *(
                floor(col(axis) / side_lengths[axis] * 2.0**depth).alias(axis)
                for axis in AXES
            )
        )

    def spans(self, deltas: dict[str, Column]) -> Column:
        squared_distance = sum(deltas[axis] * deltas[axis] for axis in SPATIAL_AXES)
        return (deltas["t"] <= self.seconds) & (squared_distance <= self.km**2)


def cluster_by_proximity(
    points: DataFrame,
    id_column: str,
    position: Position,
    seconds: Column,
    *,
    max_km: float,
    max_seconds: int,
) -> DataFrame:
    """Return each point's ``cluster_id`` (the minimum id in its cluster) and ``cluster_size``."""
    thresholds = _LinkThresholds(
        2 * EARTH_RADIUS_KM * math.sin(max_km / (2 * EARTH_RADIUS_KM)), max_seconds
    )
    points = points.withColumns(
        {"id": col(id_column), **to_cartesian(position), "t": seconds}
    )
    points = materialize(points.select("id", *AXES))
    boxes = materialize(_summarize_boxes(points, thresholds, 0).drop("parent"))

    components = connected_components(_build_box_edges(points, boxes, thresholds))
    nodes = boxes.select("box.key", "box.size", col("box.id").alias("node")).join(
        components, "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", coalesce("component", "node")))
    aggregates = F.min("node").alias("cluster_id"), F.sum("size").alias("cluster_size")
    clustered = points.withColumn("key", thresholds.box_key(0)).join(
        with_group_totals(nodes, "component", *aggregates), "key"
    )
    return clustered.select(col("id").alias(id_column), "cluster_id", "cluster_size")


def _summarize_boxes(
    points: DataFrame, thresholds: _LinkThresholds, depth: int
) -> DataFrame:
    """Return a fixed-size summary of each non-empty box: minimum id, point count, bounds and extreme points."""
    point = struct(*AXES)
    extreme_points = [
        agg_func(point, axis) for axis in AXES for agg_func in (min_by, max_by)
    ]
    summary = struct(
        col("key"),
        F.min("id").alias("id"),
        F.count("*").alias("size"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        array_distinct(array(*extreme_points)).alias("outermost"),
    )
    boxes = (
        points.withColumn("key", thresholds.box_key(depth))
        .groupBy("key")
        .agg(summary.alias("box"))
    )
    parent_key = struct(*(shiftright(f"key.{axis}", 1).alias(axis) for axis in AXES))
    return boxes.select(parent_key.alias("parent"), "box")


def _find_neighbour_pairs(boxes: DataFrame) -> DataFrame:
    """Return each candidate pair of neighbouring boxes once, in the columns ``one`` and ``other``."""
    left = boxes.select(col("box").alias("one"))
    for axis in SPATIAL_AXES:
        bounds = (
            col(f"one.key.{axis}") + offset
            for offset in (-NEIGHBOUR_RADIUS_BOXES, NEIGHBOUR_RADIUS_BOXES)
        )
        left = left.withColumn(
            axis,
            explode(sequence(*(shiftright(bound, REGION_BITS) for bound in bounds))),
        )
    left = left.withColumn("t", explode(array("one.key.t", col("one.key.t") + 1)))
    region_keys = (
        shiftright(f"box.key.{axis}", REGION_BITS).alias(axis) for axis in SPATIAL_AXES
    )
    right = boxes.select(col("box").alias("other"), *region_keys, "box.key.t")
    is_ordered = (col("one.key.t") < col("other.key.t")) | (
        col("one.id") < col("other.id")
    )
    pairs = left.join(right, list(AXES)).where(is_ordered)
    return pairs.select(
        col("one.id").alias("a"), col("other.id").alias("b"), "one", "other"
    )


def _build_box_edges(
    points: DataFrame, boxes: DataFrame, thresholds: _LinkThresholds
) -> DataFrame:
    """Return the edges ``(a, b)`` between linked boxes, each identified by its minimum point id."""
    left, right = col("one"), col("other")
    bounds_in_range = thresholds.spans(
        {
            axis: greatest(
                left.low[axis] - right.high[axis],
                right.low[axis] - left.high[axis],
                lit(0),
            )
            for axis in AXES
        }
    )
    is_linked = exists(
        left.outermost,
        lambda p: exists(
            right.outermost,
            lambda q: thresholds.spans(
                {axis: F.abs(p[axis] - q[axis]) for axis in AXES}
            ),
        ),
    )
    has_inner_points = (left["size"] > size(left.outermost)) | (
        right["size"] > size(right.outermost)
    )

    pairs = _find_neighbour_pairs(boxes)
    edges = []
    previous_stages = []
    for depth in count():
        candidates = (
            pairs.where(bounds_in_range)
            .withColumn("linked", is_linked)
            .where(col("linked") | has_inner_points)
        )
        candidates, metrics = materialize_with_metrics(
            candidates.select(
                "a",
                "b",
                "linked",
                left.key.alias("one_key"),
                right.key.alias("other_key"),
            ),
            unsettled=count_if(~col("linked")),
        )
        edges.append(candidates.where("linked").select("a", "b"))
        if not metrics["unsettled"]:
            break
        unresolved_pairs = candidates.where("NOT linked").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        unresolved_keys = unresolved_pairs.select(
            explode(array("one_key", "other_key")).alias("key")
        ).distinct()
        points = materialize(
            points.join(
                unresolved_keys, thresholds.box_key(depth) == col("key"), "left_semi"
            )
        )
        release(*previous_stages)
        previous_stages = [points]
        child_boxes = _summarize_boxes(points, thresholds, depth + 1)
        pairs = unresolved_pairs.join(child_boxes.toDF("one_key", "one"), "one_key")
        pairs = pairs.join(child_boxes.toDF("other_key", "other"), "other_key")
    return union_all(edges)
