"""Distances and web map tile indexes from latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.functions.numbers import finite_or_null

EARTH_RADIUS_KM = 6371.0
# The Mercator projection is undefined at the poles, so latitudes are clamped to this limit.
MAX_TILE_LATITUDE = 85.0


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null or non-finite."""
    lat_term = F.sin(F.radians(to_lat - from_lat) / 2) ** 2
    lon_term = F.sin(F.radians(to_lon - from_lon) / 2) ** 2
    haversine = finite_or_null(
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lon_term
    )
    central_angle = 2 * F.asin(F.sqrt(_clamp(haversine, 0.0, 1.0)))
    return F.when(haversine.isNotNull(), EARTH_RADIUS_KM * central_angle)


def tile_x(longitude: Column, zoom: Column) -> Column:
    """Return the x index of the tile containing ``longitude``, starting at 0 in the west."""
    return _tile_index((longitude + 180) / 360, zoom)


def tile_y(latitude: Column, zoom: Column) -> Column:
    """Return the y index of the tile containing ``latitude``, starting at 0 in the north."""
    lat_radians = F.radians(_clamp(latitude, -MAX_TILE_LATITUDE, MAX_TILE_LATITUDE))
    return _tile_index(
        (1 - F.ln(F.tan(lat_radians) + 1 / F.cos(lat_radians)) / math.pi) / 2, zoom
    )


def _tile_index(normalized_coord: Column, zoom: Column) -> Column:
    num_tiles = F.pow(2.0, zoom)
    return _clamp(num_tiles * normalized_coord, 0.0, num_tiles - 1).cast("int")


def _clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
