"""Geospatial expressions for coordinates, distances and map tiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range, bounds included. NaN fails because it sorts above every number."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, nearest: bool = False
) -> Column:
    """Return the great-circle distance in whole metres, or null if any coordinate is null.

    Unless ``nearest`` is set, the distance in kilometres is rounded to three decimals, converted to metres and
    truncated, so floating-point error turns 1.001 km into 1000.
    """

    def haversine(degrees: Column) -> Column:
        sin_half_angle = sin(radians(degrees) / 2)
        return sin_half_angle * sin_half_angle

    hav_angle = haversine(lat_b - lat_a) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * haversine(lon_b - lon_a)
    # Clamp to 1, which rounding can exceed for antipodal points. least() skips nulls, so the inputs are checked below.
    kilometres = 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_angle, lit(1.0))))
    metres = floor(kilometres * 1000 + 0.5)
    if not nearest:
        metres = metres / 1000.0 * 1000.0
    return when(F.abs(lat_a + lon_a + lat_b + lon_b) < float("inf"), metres.cast("int"))


def tile_index(degrees: Column, tiles_per_degree: int) -> Column:
    """Return the tile index of a coordinate, rounding down to the nearest grid line."""
    return floor(degrees * float(tiles_per_degree)).cast("int")
