"""Column-level helpers: strict number parsing, great-circle distance, labels."""

from vialake.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_h,
    haversine_km,
    locality_label,
    unit_vector,
)
from vialake.functions.numbers import parse_plain_number, strip_white_space

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_h",
    "haversine_km",
    "locality_label",
    "parse_plain_number",
    "strip_white_space",
    "unit_vector",
]
