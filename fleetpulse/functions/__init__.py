"""Column expressions shared by batch and streaming jobs.

Every function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
Calendar fields are computed from epoch seconds, which makes them UTC
values whatever the session time zone is.
"""
from fleetpulse.functions.labels import (
    LINE_TYPE_NAMES,
    coordinate_label,
    direction_name,
    double_text,
    full_sign,
    headsign,
    line_type_name,
    route_label,
    yes_no,
)
from fleetpulse.functions.time import (
    WEEKDAY_NAMES,
    clock_time,
    day_period,
    hour_minute,
    ingest_date_parts,
    load_stamp,
    parse_update_time,
    utc_date,
    utc_hour,
    utc_minute,
    utc_second,
    weekday_name,
)

__all__ = [
    "LINE_TYPE_NAMES", "WEEKDAY_NAMES", "clock_time", "coordinate_label", "day_period",
    "direction_name", "double_text", "full_sign", "headsign",
    "hour_minute", "ingest_date_parts", "line_type_name", "load_stamp", "parse_update_time",
    "route_label", "utc_date", "utc_hour", "utc_minute", "utc_second", "weekday_name",
    "yes_no",
]
