"""A point-in-box spatial join, implemented as an equi-join on map tiles.

Each tile level is four times finer than the previous one. A box is indexed at the level where it
spans at most five tiles per axis, so a thirty-kilometre rural sector produces no more rows than a
small urban one. Each point probes its own tile at every level used by any box. Tile indices wrap
at 360 degrees, which handles the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
)

from mastline.functions import all_not_null
from mastline.functions.sphere import BoundingBox, Position
from mastline.runtime import broadcast_if_small

FINEST_LEVEL = 8
FINEST_TILES_PER_AXIS = 4**FINEST_LEVEL

# Invalid coordinates are clamped to this many degrees so that tile indices fit in a long.
MAX_ABS_DEGREES = 1e6


def join_candidate_boxes(
    points: DataFrame, position: Position, boxes: DataFrame, box: BoundingBox
) -> DataFrame:
    """Join points to nearby boxes, returning each candidate pair at most once.

    The result includes every point inside a box or on its boundary; the caller applies the exact predicate.
    Box bounds must be numbers, with south <= north and west <= east.
    """
    bounds = {f"_{name}": _clamp(bound) for name, bound in box._asdict().items()}
    extent = greatest(
        col("_north") - col("_south"), col("_east") - col("_west"), lit(1e-9)
    )
    level = greatest(
        least(floor(log(4.0, 360 * 4 / extent)), lit(FINEST_LEVEL)), lit(0)
    )
    boxes = boxes.withColumns(bounds).withColumn(
        "_per_axis", F.pow(4, level).cast("long")
    )
    tile_rows = _tile_range("_south", "_north")
    tile_columns = _tile_range("_west", "_east")
    tiles_by_level = dict(
        boxes.groupBy("_per_axis")
        .agg(F.sum(size(tile_rows) * size(tile_columns)))
        .collect()
    )

    box_index = (
        boxes.withColumn("_row", explode(tile_rows))
        .withColumn("_column", explode(tile_columns))
        .withColumn("_tile", _tile(col("_row"), col("_column")))
        .drop("_per_axis", "_row", "_column", *bounds)
    )
    probes = (
        points.where(all_not_null(*position))
        .withColumn(
            "_per_axis", explode(lit(sorted(tiles_by_level)).cast("array<bigint>"))
        )
        .withColumn(
            "_tile", _tile(*(_tile_index(_clamp(degrees)) for degrees in position))
        )
        .drop("_per_axis")
    )
    return probes.join(
        broadcast_if_small(box_index, sum(tiles_by_level.values())), "_tile"
    ).drop("_tile")


def _clamp(degrees: Column) -> Column:
    return greatest(least(degrees, lit(MAX_ABS_DEGREES)), lit(-MAX_ABS_DEGREES))


def _tile_index(degrees: Column) -> Column:
    return floor(degrees * col("_per_axis") / 360)


def _tile_range(min_column: str, max_column: str) -> Column:
    first_index = _tile_index(col(min_column))
    return sequence(
        first_index,
        least(_tile_index(col(max_column)), first_index + col("_per_axis") - 1),
    )


def _tile(row: Column, column: Column) -> Column:
    tiles_per_axis = col("_per_axis")
    level_and_row = tiles_per_axis * FINEST_TILES_PER_AXIS + pmod(row, tiles_per_axis)
    return level_and_row * FINEST_TILES_PER_AXIS + pmod(column, tiles_per_axis)
