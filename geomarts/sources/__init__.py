"""Readers for the event log, city dictionary and event feed; mart writers."""

from geomarts.sources.cities import (
    city_timezones,
    city_timezones_capitals,
    load_cities,
    read_cities,
)
from geomarts.sources.events import (
    EVENT_FIELDS,
    FLAT_COLUMNS,
    flatten_events,
    scan_event_range,
    scan_events,
)
from geomarts.sources.sinks import write_mart, write_mart_single_file

__all__ = [
    "EVENT_FIELDS",
    "FLAT_COLUMNS",
    "city_timezones",
    "city_timezones_capitals",
    "flatten_events",
    "load_cities",
    "read_cities",
    "scan_event_range",
    "scan_events",
    "write_mart",
    "write_mart_single_file",
]
