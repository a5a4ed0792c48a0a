"""Column functions shared by batch and streaming jobs.

All of them give the same answer with ANSI mode on or off: dirty text is converted with
``try_cast`` behind a pattern check, and divisions use ``try_divide``.
"""

from reelstat.functions.numbers import (
    decimal_or_null,
    engagement_rate,
    first_number,
    to_count,
    to_long_count,
    to_year,
    unit_price,
    whole_number_text,
)
from reelstat.functions.text import (
    decode_utf8,
    default_if_missing,
    format_wall_clock,
    is_json_object,
    json_objects,
    parse_json,
    utc_instant,
)
from reelstat.functions.timeparts import utc_day, utc_hour, utc_stamp

__all__ = [
    "decimal_or_null", "engagement_rate", "first_number", "to_count", "to_long_count", "to_year",
    "unit_price", "whole_number_text", "decode_utf8", "default_if_missing", "format_wall_clock",
    "is_json_object", "json_objects", "parse_json", "utc_instant", "utc_day", "utc_hour", "utc_stamp",
]
