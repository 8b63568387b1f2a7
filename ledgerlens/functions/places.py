"""Distances between places on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres between points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(lat: Column, lng: Column, edge_m: float) -> Column:
    """The cube ``(x, y, z)`` around a point, in coordinates from the earth's centre.

    Unlike squares of degrees, cubes are of one size everywhere and have no
    seam at the date line or the poles.
    """
    a, b = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    return F.struct(*[F.floor(v * EARTH_RADIUS_M / edge_m).alias(k) for k, v in axes.items()])
