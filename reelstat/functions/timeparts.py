"""UTC calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.functions.text import _col

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3_600


def utc_day(col) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(col) -> Column:
    """The instant truncated to the start of its UTC hour."""
    seconds = F.unix_seconds(_col(col))
    return F.timestamp_seconds(F.floor(seconds / F.lit(_SECONDS_PER_HOUR)) * F.lit(_SECONDS_PER_HOUR))


def utc_stamp(col) -> Column:
    """An instant as UTC text ``yyyyMMdd_HHmmss``."""
    second = F.pmod(F.unix_seconds(_col(col)), F.lit(86_400))
    clock = [F.floor(second / 3600), F.floor(second % 3600 / 60), second % 60]
    parts = [F.lpad(part.cast("string"), 2, "0") for part in clock]
    return F.concat(F.replace(utc_day(col).cast("string"), F.lit("-"), F.lit("")), F.lit("_"), *parts)
