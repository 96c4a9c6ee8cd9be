"""Column expressions used by the pipelines; all run inside the JVM."""

from talkreach.functions.dates import iso_event_date, month_start, parse_utc_text, utc_date
from talkreach.functions.labels import censor_range, fill_position, join_lines, na_text
from talkreach.functions.numbers import floor_at, plain_decimal, plain_double
from talkreach.functions.text import (
    address_key,
    blank_to_null,
    county_id,
    title_case,
    trim_blank,
    trim_text,
    zip5,
)

__all__ = [
    "address_key",
    "blank_to_null",
    "censor_range",
    "county_id",
    "fill_position",
    "floor_at",
    "iso_event_date",
    "join_lines",
    "month_start",
    "na_text",
    "parse_utc_text",
    "plain_decimal",
    "plain_double",
    "title_case",
    "trim_blank",
    "trim_text",
    "utc_date",
    "zip5",
]
