"""Geometry on a spherical Earth. Positions are in degrees and distances in kilometres."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from mastline.functions import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0

# Degrees added to a bounding box so that floating-point error cannot exclude a point on its edge.
BOX_MARGIN = 1e-6


class Position(NamedTuple):
    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, latitude: ColumnOrName, longitude: ColumnOrName) -> Position:
        return cls(column(latitude), column(longitude))


class BoundingBox(NamedTuple):
    south: Column
    north: Column
    west: Column
    east: Column


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would wrongly pass lower-bound filters."""
    return nanvl(column(number), lit(None))


def is_finite(number: ColumnOrName) -> Column:
    return F.abs(number) < float("inf")


def distance_km(origin: Position, target: Position) -> Column:
    """Compute the great-circle distance using the haversine formula, which stays accurate at short range."""
    sin_half_dlat = sin(radians(target.latitude - origin.latitude) / 2)
    sin_half_dlon = sin(radians(target.longitude - origin.longitude) / 2)
    cos_lat_product = cos(radians(origin.latitude)) * cos(radians(target.latitude))
    half_chord = sqrt(
        F.abs(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    has_coordinates = (
        origin.latitude + origin.longitude + target.latitude + target.longitude
    ).isNotNull()
    return when(
        has_coordinates, 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))
    )


def initial_bearing(origin: Position, target: Position) -> Column:
    """Compute the initial bearing from origin to target, from -180 to 180 degrees, or 0 if they coincide."""
    origin_lat = radians(origin.latitude)
    target_lat = radians(target.latitude)
    dlon = radians(target.longitude - origin.longitude)
    east = sin(dlon) * cos(target_lat)
    north = cos(origin_lat) * sin(target_lat) - sin(origin_lat) * cos(target_lat) * cos(
        dlon
    )
    return degrees(atan2(east, north))


def circle_bounding_box(centre: Position, radius_km: ColumnOrName) -> BoundingBox:
    """Return a bounding box for the circle. It may extend past the poles or the antimeridian."""
    angular_radius = column(radius_km) / EARTH_RADIUS_KM
    half_height = degrees(angular_radius) + BOX_MARGIN
    half_width = when(
        F.abs(centre.latitude) + half_height < 90,
        degrees(asin(sin(angular_radius) / cos(radians(centre.latitude)))) + BOX_MARGIN,
    ).otherwise(360.0)
    return BoundingBox(
        centre.latitude - half_height,
        centre.latitude + half_height,
        centre.longitude - half_width,
        centre.longitude + half_width,
    )


def to_cartesian(position: Position) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in kilometres.

    Euclidean distance preserves the ordering of great-circle distance and needs no special handling
    at the poles or the antimeridian.
    """
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }
