"""Column expressions: geometry, time and event classification."""

from geomarts.functions.events import actor, event_flags, event_kind
from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    parse_decimal_comma,
)
from geomarts.functions.time import (
    event_time,
    local_time,
    message_time,
    month_start,
    stay_days,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "actor",
    "event_flags",
    "event_kind",
    "event_time",
    "haversine_km",
    "local_time",
    "message_time",
    "month_start",
    "parse_decimal_comma",
    "stay_days",
    "week_start",
]
