"""Decoding and JSON helpers for landed messages and API responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 UTC text with milliseconds, as written by the collectors.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(col) -> Column:
    """Bytes to UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(col).cast("string"))


def json_objects(col, schema: T.StructType) -> Column:
    """The text's JSON object as an array of one struct; an empty array for NULL, empty or
    truncated text, arrays, scalars, and an object with anything after it.

    Unknown members are ignored, and numbers read into text fields keep their digits. The parser
    stops after the first value, so the text is parsed as the only element of an array. The
    parsed value is referred to once, which keeps the optimizer from parsing it again.
    """
    text = F.concat(F.lit("["), _col(col), F.lit("]"))
    parsed = F.from_json(text, T.ArrayType(schema), {"allowSingleQuotes": "false"})
    whole = F.flatten(F.filter(F.array(parsed), lambda values: F.size(values) == 1))
    return F.filter(whole, lambda value: value.isNotNull())


def parse_json(col, schema: T.StructType) -> Column:
    """The text's JSON object as a struct, NULL if it isn't exactly one; see
    :func:`json_objects`."""
    return F.try_element_at(json_objects(col, schema), F.lit(1))


def is_json_object(col) -> Column:
    """True when the text is one JSON object and nothing else."""
    return F.size(json_objects(F.coalesce(_col(col), F.lit("")), T.StructType([T.StructField("_", T.StringType())]))) == 1


def default_if_missing(col, default) -> Column:
    """Substitute ``default`` for an absent or JSON-null value."""
    return F.coalesce(_col(col), F.lit(default))


def utc_instant(col, pattern: str = ISO_MILLIS_UTC) -> Column:
    """Parse ISO-8601 UTC text to an instant; unreadable text gives NULL."""
    return F.try_to_timestamp(_col(col), F.lit(pattern))


def format_wall_clock(col) -> Column:
    """Render ISO-8601 text as ``yyyy-MM-dd HH:mm:ss`` with the same wall-clock time.

    The value is read as a zone-less timestamp, so neither the session time zone nor a
    daylight-saving gap moves it; the fraction of a second is dropped.
    """
    return F.substring(_col(col).try_cast("timestamp_ntz").cast("string"), 1, 19)
