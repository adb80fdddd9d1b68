"""Great-circle geometry as Spark column expressions.

``haversine_h`` is the haversine of the central angle, ``h = sin²(Δφ/2) +
cos φ1 · cos φ2 · sin²(Δλ/2)``; the distance is ``2·R·atan2(√h, √(1−h))``
with ``h`` clamped to [0, 1] so that rounding at the antipode cannot push it
outside the domain of the square roots.

``h`` also equals a quarter of the squared chord between the two points'
unit vectors, for any finite latitude and longitude, in or out of range.
The nearest-place join ranks candidates by that chord, computed from unit
vectors, which keeps full precision for places metres apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_h(lat1, lon1, lat2, lon2) -> Column:
    """Haversine of the central angle between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    return F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)


def clamp_unit(h: Column) -> Column:
    """Clamp to [0, 1]; null and NaN pass through (``least`` would hide them)."""
    return F.when(h.isNull() | F.isnan(h), h).otherwise(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres; null or non-finite input gives null."""
    h = clamp_unit(haversine_h(lat1, lon1, lat2, lon2))
    d = F.lit(2.0 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))
    finite = [F.abs(_c(c)) < F.lit(float("inf")) for c in (lat1, lon1, lat2, lon2)]
    ok = finite[0] & finite[1] & finite[2] & finite[3]
    return F.when(ok & ~F.isnan(d), d)


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Unit vector (x, y, z) of a point given in degrees."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def canonical_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Latitude in [-90, 90] and longitude in [-180, 180] of a unit vector.

    Maps out-of-range input (a latitude of 95 is the point at 85 on the
    opposite meridian) onto the sphere, for grid cell assignment.
    """
    zc = F.least(F.greatest(z, F.lit(-1.0)), F.lit(1.0))
    return F.degrees(F.asin(zc)), F.degrees(F.atan2(y, x))


def locality_label(name, province) -> Column:
    """``"<name>, <province>"``; a null part and its separator are left out.

    Both null gives an empty string.
    """
    return F.concat_ws(", ", _c(name), _c(province))


def km_per_degree(radius_km: float = EARTH_RADIUS_KM) -> float:
    """Length of one degree of arc on a great circle."""
    return radius_km * math.pi / 180.0
