"""Exact nearest-neighbour search on the sphere, at any distance.

Space is recursively subdivided into cubes, and only cubes that contain a point are expanded. Each
cube inherits its parent's candidate targets and prunes those that its best candidate dominates across
the whole cube (the filtering step of Kanungo et al., 2002). The pruning cost depends on the area the
points cover rather than on their count, and each point ends up with only a few candidates.
"""

from __future__ import annotations

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    max_by,
    shiftleft,
    shiftright,
    struct,
)

from mastline.functions.sphere import Position, to_cartesian

# A cube's key encodes its minimum corner in whole kilometres: AXIS_BITS bits per axis, with the
# Earth's centre in the middle of the range.
AXIS_BITS = 14
CENTRE_KM = 2 ** (AXIS_BITS - 1)
AXIS_SHIFTS = {"x": 2 * AXIS_BITS, "y": AXIS_BITS, "z": 0}
CUBE_SIDES_KM = (CENTRE_KM, 512, 32, 8, 2)

# Tolerance in square kilometres, so that floating-point error never prunes a valid candidate.
TOLERANCE = 1e-5


def find_nearest_candidates(
    points: DataFrame,
    point_position: Position,
    targets: DataFrame,
    target_position: Position,
) -> DataFrame:
    """Join each point to a small set of candidates that includes all of its nearest targets.

    If there are no targets, each point keeps one row with null target columns. ``points`` is read
    more than once, so materialize it if it is expensive to compute.
    """
    packed_corner = sum(
        shiftleft(floor(km + CENTRE_KM), AXIS_SHIFTS[axis])
        for axis, km in to_cartesian(point_position).items()
    )
    points = points.withColumn(
        "_cube", _enclosing_cube(packed_corner, CUBE_SIDES_KM[-1])
    )
    occupied_cubes = points.select("_cube").distinct()

    octants = [
        _pack_coordinates(*corner_km) for corner_km in product((0, CENTRE_KM), repeat=3)
    ]
    target_xyz = struct(
        *(km.alias(axis) for axis, km in to_cartesian(target_position).items())
    )
    candidates = targets.withColumn("_target", target_xyz).withColumn(
        "_cube", explode(lit(octants).cast("array<bigint>"))
    )
    for parent_side_km, side_km in pairwise(CUBE_SIDES_KM):
        cubes = occupied_cubes.select(
            _enclosing_cube(col("_cube"), side_km).alias("_cube")
        ).distinct()
        cubes = cubes.withColumn(
            "_parent", _enclosing_cube(col("_cube"), parent_side_km)
        )
        inherited_candidates = cubes.join(
            candidates.withColumnRenamed("_cube", "_parent"), "_parent"
        ).drop("_parent")
        candidates = _prune_dominated(inherited_candidates, side_km)
    return points.join(candidates.drop("_target"), "_cube", "left").drop("_cube")


def _pack_coordinates(x: int, y: int, z: int) -> int:
    return x << AXIS_SHIFTS["x"] | y << AXIS_SHIFTS["y"] | z << AXIS_SHIFTS["z"]


def _enclosing_cube(packed_corner: Column, side_km: int) -> Column:
    axis_mask = 2**AXIS_BITS - side_km
    return packed_corner.bitwiseAND(_pack_coordinates(axis_mask, axis_mask, axis_mask))


def _prune_dominated(candidates: DataFrame, side_km: int) -> DataFrame:
    """Drop a target if the whole cube lies on the best target's side of their bisecting plane.

    On a sphere, the nearer of two targets is the one with the greater dot product.
    """
    centre = {
        axis: shiftright("_cube", shift).bitwiseAND(2**AXIS_BITS - 1)
        + (side_km / 2 - CENTRE_KM)
        for axis, shift in AXIS_SHIFTS.items()
    }
    dot_product = sum(km * col("_target")[axis] for axis, km in centre.items())
    delta = {axis: col("_target")[axis] - col("_best")[axis] for axis in centre}
    max_margin = sum(
        centre[axis] * delta[axis] + F.abs(delta[axis]) * (side_km / 2)
        for axis in centre
    )
    with_best = candidates.withColumn(
        "_best", max_by("_target", dot_product).over(Window.partitionBy("_cube"))
    )
    return with_best.where(max_margin >= -TOLERANCE).drop("_best")
