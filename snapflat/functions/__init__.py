"""Column expressions shared by every job (keys, normalisation, geometry)."""

from snapflat.functions.keys import ENTITY_KEY_MARKER, short_key, tail_after
from snapflat.functions.geo import EARTH_RADIUS_KM, great_circle_km
from snapflat.functions.time import epoch_seconds, utc_day

__all__ = [
    "ENTITY_KEY_MARKER",
    "short_key",
    "tail_after",
    "EARTH_RADIUS_KM",
    "great_circle_km",
    "epoch_seconds",
    "utc_day",
]
