"""Distances and web map tiles for coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

from epiloom.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371
KM_PER_DEGREE = 111.195
_MAX_TILE_LATITUDE = 85


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in kilometres, assuming a spherical Earth."""
    lat_a, lon_a, lat_b, lon_b = (
        radians(angle) for angle in (lat_a, lon_a, lat_b, lon_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(_clamp(haversine, 0, 1)))


def tile_x(lon: ColumnOrName, zoom: ColumnOrName) -> Column:
    """Return the x index of the Web Mercator tile containing a longitude."""
    return _tile_index((as_column(lon) + 180) / 360, zoom)


def tile_y(lat: ColumnOrName, zoom: ColumnOrName) -> Column:
    """Return the y index, counted from the north, of the Web Mercator tile containing a latitude."""
    lat_rad = radians(_clamp(as_column(lat), -_MAX_TILE_LATITUDE, _MAX_TILE_LATITUDE))
    return _tile_index((1 - asinh(tan(lat_rad)) / math.pi) / 2, zoom)


def _tile_index(fraction: Column, zoom: ColumnOrName) -> Column:
    n_tiles = F.pow(lit(2), zoom)
    return floor(_clamp(fraction * n_tiles, 0, n_tiles - 1)).cast("int")


def _clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
