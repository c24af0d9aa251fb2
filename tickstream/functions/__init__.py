"""Column expressions shared by the jobs: parsing, formatting and file-name labels."""

from tickstream.functions.parsing import (
    LOCAL_TIME_PATTERN,
    NUMBER_PATTERN,
    landing_day,
    landing_label_time,
    object_id,
    parse_local_time,
    parse_number,
    string_value,
    text_value,
)
from tickstream.functions.formatting import (
    iso_micros_text,
    landing_label_text,
    percent_change,
    percent_text,
    price_text,
    utc_wall_clock,
)

__all__ = [
    "LOCAL_TIME_PATTERN",
    "NUMBER_PATTERN",
    "iso_micros_text",
    "landing_day",
    "landing_label_text",
    "landing_label_time",
    "object_id",
    "parse_local_time",
    "parse_number",
    "percent_change",
    "percent_text",
    "price_text",
    "string_value",
    "text_value",
    "utc_wall_clock",
]
