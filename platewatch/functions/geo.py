"""Geospatial expressions for distances, map tiles and bounding boxes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, expr, floor, radians, tan

EARTH_RADIUS_M = 6_371_000.0

# Padding added to each side of a map's bounding box, as a fraction of its span.
MAP_PADDING = 0.2


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and nonzero (zero means unknown)."""
    return expr(
        "latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )


def distance_m(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Return the haversine distance in meters between two points, given as column names."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_lng} - {lng}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_M}D * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"
    )


def cartesian_coordinates(lat: str, lng: str) -> list[Column]:
    """Return geocentric ``x``, ``y``, ``z`` in meters, avoiding pole and antimeridian issues."""
    return [
        expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lng})) AS x"),
        expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lng})) AS y"),
        expr(f"{EARTH_RADIUS_M}D * sin(radians({lat})) AS z"),
    ]


def tile_x(lng: Column, zoom: int) -> Column:
    """Return the x index of the Web Mercator tile containing a longitude."""
    return floor(2**zoom * (lng + 180) / 360)


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the y index of the Web Mercator tile containing a latitude."""
    return floor(2**zoom * (1 - asinh(tan(radians(lat))) / math.pi) / 2)


def padded_extent(
    lat: Column | str, lng: Column | str, padding: float = MAP_PADDING
) -> list[Column]:
    """Return ``south``, ``north``, ``west`` and ``east`` aggregates for a padded bounding box."""
    bounds = []
    for axis, min_alias, max_alias in ((lat, "south", "north"), (lng, "west", "east")):
        axis_min, axis_max = F.min(axis), F.max(axis)
        margin = padding * (axis_max - axis_min)
        bounds += [
            (axis_min - margin).alias(min_alias),
            (axis_max + margin).alias(max_alias),
        ]
    return bounds
