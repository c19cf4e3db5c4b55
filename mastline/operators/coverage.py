"""Spatial joins of complaints and sites to antenna sectors and map boxes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from mastline.functions import all_not_null
from mastline.functions.clock import age_in_days, timestamp_literal
from mastline.functions.sphere import (
    BoundingBox,
    Position,
    circle_bounding_box,
    distance_km,
    initial_bearing,
    is_finite,
    nan_to_null,
)
from mastline.operators.hygiene import has_valid_coordinates, with_coordinates
from mastline.operators.lookups import CELL_KEY, select_cell_inventory
from mastline.primitives import union_all
from mastline.primitives.nearest import find_nearest_candidates
from mastline.primitives.tiles import join_candidate_boxes
from mastline.runtime import materialize

# Sector radius as a multiple of the average user distance from the mast.
RADIUS_FACTOR = 2
WIDE_RADIUS_CAP_KM = 4.0
# Indoor sites have IDs of at least this many characters, and no map priority.
INDOOR_ID_LENGTH = 6


def filter_valid_coordinates(complaints: DataFrame) -> DataFrame:
    """Keep complaints with valid coordinates, adding them as numeric ``lat`` and ``lon`` columns."""
    # Generate zero or one row instead of filtering, since predicate pushdown would duplicate the parsing.
    position = when(has_valid_coordinates(), array(struct("lat", "lon")))
    return with_coordinates(complaints).select(*complaints.columns, inline(position))


def find_narrow_matches(
    complaints: DataFrame, cells: DataFrame, as_of: datetime, wrap: bool = False
) -> DataFrame:
    """Return complaint-sector pairs where the complaint is within the sector's radius and half its beam width.

    Angles do not wrap around at north unless ``wrap`` is set, so by default bearing 350 does not match azimuth 10.
    """
    matches = _match_within_beam(filter_valid_coordinates(complaints), cells, wrap)
    age = age_in_days("registration_date", timestamp_literal(as_of)).alias("age")
    return matches.select(
        "inquiry_id",
        "site_id",
        "cell_id",
        "lac",
        "width",
        "azimuth",
        "radius",
        "distance",
        age,
        "bearing",
    )


def find_wide_matches(
    complaints: DataFrame, cells: DataFrame, wrap: bool = False
) -> DataFrame:
    """Return complaint-sector pairs using a capped radius and the full beam width on either side of the azimuth.

    Unless ``wrap`` is set, angles wrap at north in one direction only, so bearing 10 does not match azimuth 350.
    """
    radius = when(_sector_radius() > WIDE_RADIUS_CAP_KM, WIDE_RADIUS_CAP_KM).otherwise(
        _sector_radius()
    )
    angle_diff = (
        _wrapped_angle_diff()
        if wrap
        else F.abs((col("bearing") - col("azimuth") + 180) % 360 - 180)
    )
    return (
        _join_candidate_sectors(filter_valid_coordinates(complaints), cells, radius)
        .where((col("distance") <= col("radius")) & (angle_diff <= col("width")))
        .select(
            "inquiry_id",
            "site_id",
            "lac",
            "cell_id",
            "radius",
            "distance",
            "registration_date",
            "bearing",
        )
    )


def count_wraparound_misses(complaints: DataFrame, cells: DataFrame) -> DataFrame:
    """Count, per affected sector, the complaints :func:`find_narrow_matches` misses by not wrapping at north."""
    crosses_north = F.abs(col("bearing") - col("azimuth")) >= col("width") / 2
    return (
        _match_within_beam(filter_valid_coordinates(complaints), cells, wrap=True)
        .groupBy("site_id", "lac", "cell_id")
        .agg(count("*").alias("covered"), count_if(crosses_north).alias("missed"))
        .where(col("missed") > 0)
    )


def find_uncovered_with_nearest_site(
    complaints: DataFrame, cells: DataFrame
) -> DataFrame:
    """Find the nearest site, with no distance limit, for each complaint not covered by any sector's beam."""
    points = filter_valid_coordinates(complaints).select("inquiry_id", "lat", "lon")
    covered = (
        _match_within_beam(points, cells, wrap=True).select("inquiry_id").distinct()
    )
    uncovered = materialize(points.join(covered, "inquiry_id", "left_anti"))
    masts = (
        cells.where(_has_coordinates())
        .groupBy("latitude", "longitude")
        .agg(F.min("site_id").alias("site_id"))
    )
    complaint_pos = Position.of("lat", "lon")
    mast_pos = Position.of("latitude", "longitude")
    nearest = F.min(
        struct(distance_km(complaint_pos, mast_pos).alias("distance"), "site_id")
    )
    return (
        find_nearest_candidates(uncovered, complaint_pos, masts, mast_pos)
        .groupBy("inquiry_id")
        .agg(nearest["site_id"].alias("site_id"), nearest["distance"].alias("distance"))
    )


def compute_site_priorities(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each outdoor site's highest priority among map boxes containing any of its cells, defaulting to 0."""
    outdoor_cells = cells.where(
        length(col("site_id").cast("string")) < INDOOR_ID_LENGTH
    )
    cell_boxes = _join_containing_boxes(
        outdoor_cells, Position.of("latitude", "longitude"), grid
    )
    priorities = cell_boxes.select(
        "site_id", coalesce("color_priority", lit(0)).alias("priority")
    )
    return (
        union_all([priorities, outdoor_cells.select("site_id")])
        .groupBy("site_id")
        .agg(coalesce(F.max("priority"), lit(0)).alias("priority"))
    )


def build_complaint_heatmap(
    grid: DataFrame, complaints: DataFrame, cells: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count complaints, distinct subscribers ever seen and complaints per thousand subscribers for each map label."""
    labelled_boxes = grid.where(all_not_null("box_label")).drop("color_priority")
    point_counts = filter_valid_coordinates(complaints).groupBy("lat", "lon").count()
    complaint_counts = (
        _join_containing_boxes(point_counts, Position.of("lat", "lon"), labelled_boxes)
        .select("box_label", *point_counts.columns)
        .distinct()
        .groupBy("box_label")
        .agg(F.sum("count").alias("complaint_count"))
    )
    inventory = select_cell_inventory(cells, "latitude", "longitude")
    cell_labels = _join_containing_boxes(
        inventory, Position.of("latitude", "longitude"), labelled_boxes
    ).select(*CELL_KEY, "box_label")
    subscriber_counts = (
        locations.where(all_not_null("msisdn"))
        .join(materialize(cell_labels.distinct()), CELL_KEY)
        .groupBy("box_label")
        .agg(count_distinct("msisdn").alias("subscribers"))
    )
    return (
        labelled_boxes.select("box_label")
        .distinct()
        .join(complaint_counts, "box_label", "left")
        .join(subscriber_counts, "box_label", "left")
        .fillna(0)
        .withColumn(
            "per_thousand", try_divide(1000 * col("complaint_count"), "subscribers")
        )
    )


def _has_coordinates() -> Column:
    return is_finite("latitude") & is_finite("longitude")


def _sector_radius() -> Column:
    return RADIUS_FACTOR * nan_to_null("avg_ms_bs_distance")


def _wrapped_angle_diff() -> Column:
    angle_diff = F.abs(col("bearing") - col("azimuth")) % 360
    return least(angle_diff, 360 - angle_diff)


def _join_candidate_sectors(
    points: DataFrame, cells: DataFrame, radius: Column
) -> DataFrame:
    """Join points to candidate sectors by bounding box, adding the ``distance`` and ``bearing`` from the mast."""
    sectors = cells.select(
        "site_id",
        "lac",
        "cell_id",
        "latitude",
        "longitude",
        "azimuth",
        nan_to_null("width").alias("width"),
        radius.alias("radius"),
    )
    sectors = sectors.where(
        _has_coordinates()
        & is_finite("azimuth")
        & (col("width") >= 0)
        & (col("radius") >= 0)
    )
    point_pos = Position.of("lat", "lon")
    mast_pos = Position.of("latitude", "longitude")
    points = points.drop("site_id", "latitude", "longitude")
    return join_candidate_boxes(
        points, point_pos, sectors, circle_bounding_box(mast_pos, "radius")
    ).withColumns(
        {
            "distance": distance_km(point_pos, mast_pos),
            "bearing": (initial_bearing(point_pos, mast_pos) + 180) % 360,
        }
    )


def _match_within_beam(points: DataFrame, cells: DataFrame, wrap: bool) -> DataFrame:
    angle_diff = (
        _wrapped_angle_diff() if wrap else F.abs(col("bearing") - col("azimuth"))
    )
    candidates = _join_candidate_sectors(
        points, cells.where(col("width") > 0), _sector_radius()
    )
    return candidates.where(
        (col("distance") < col("radius")) & (angle_diff < col("width") / 2)
    )


def _join_containing_boxes(
    points: DataFrame, position: Position, grid: DataFrame
) -> DataFrame:
    """Join points to the map boxes that contain them. Only the north and east edges are inclusive."""
    box = BoundingBox(*map(nan_to_null, ("lat1", "lat2", "lon1", "lon2")))
    boxes = grid.where((box.south < box.north) & (box.west < box.east)).distinct()
    latitude, longitude = position
    is_inside = (
        (box.south < latitude)
        & (latitude <= box.north)
        & (box.west < longitude)
        & (longitude <= box.east)
    )
    return join_candidate_boxes(points, position, boxes, box).where(is_inside)
