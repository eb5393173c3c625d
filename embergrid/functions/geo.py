"""Planar and spherical geometry helpers for longitude and latitude in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


class Box(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def contains(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.min_lon, self.max_lon) & lat.between(
            self.min_lat, self.max_lat
        )


NATIONAL_BOX = Box(-125.0, 24.0, -66.0, 50.0)
GLOBAL_BOX = Box(-180.0, -90.0, 180.0, 90.0)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [low, high]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def pixel(coord_col: str, pixels_per_degree: int) -> Column:
    """Return the pixel index of a coordinate on a global raster with the given resolution."""
    return F.floor(F.col(coord_col) * pixels_per_degree)


def mercator_mid_latitude(south: Column, north: Column) -> Column:
    """Return the midpoint of two latitudes in the Web (spherical) Mercator projection."""
    mid_y = (F.asinh(F.tan(F.radians(south))) + F.asinh(F.tan(F.radians(north)))) / 2
    return F.degrees(F.atan(F.sinh(mid_y)))


def within_km(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column, max_km: float
) -> Column:
    """Check whether the haversine distance between two points is at most `max_km`. Angles are in degrees."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = (
        F.sin(F.radians(delta_lat) / 2) ** 2
        + cos_lat_product * F.sin(F.radians(delta_lon) / 2) ** 2
    )
    return haversine <= math.sin(max_km / EARTH_RADIUS_KM / 2) ** 2


def box_ring() -> Column:
    """Build a closed counter-clockwise ring from a row's bounding box, starting at the southeast corner."""
    south_east = F.array("max_lon", "min_lat")
    north_east = F.array("max_lon", "max_lat")
    north_west = F.array("min_lon", "max_lat")
    south_west = F.array("min_lon", "min_lat")
    return F.array(south_east, north_east, north_west, south_west, south_east)
