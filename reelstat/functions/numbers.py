"""Lenient numeric conversions of landed text.

Counts arrive as text with junk such as ``"N/A"``, ``""``, ``"12.7"`` or ``" 123 "``.
A plain cast would throw under ANSI mode and accepts forms we do not want (``"NaN"``,
``"1.5d"``), so every conversion first matches a pattern and then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.functions.text import _col

# An optional sign and ASCII digits, white space around it ignored.
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"
# An optional sign, digits with an optional fraction (or a bare fraction), white space around it ignored.
DECIMAL_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# The first run of ASCII digits.
FIRST_DIGITS = r"([0-9]+)"


def whole_number_text(col) -> Column:
    """The digits of a whole-number text, or NULL when the text is not one."""
    c = _col(col)
    return F.when(c.rlike(WHOLE_NUMBER), F.regexp_extract(c, WHOLE_NUMBER, 1))


def to_count(col, dtype: str = "int") -> Column:
    """Text to an integer count; junk, fractions and values outside ``dtype`` give NULL."""
    return whole_number_text(col).try_cast(dtype)


def to_long_count(col) -> Column:
    """Text to a 64-bit count; junk and overflow give NULL."""
    return to_count(col, "bigint")


def decimal_or_null(col) -> Column:
    """Text that reads as a decimal number, as a double; anything else gives NULL."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_NUMBER), F.regexp_extract(c, DECIMAL_NUMBER, 1)).try_cast("double")


def first_number(col) -> Column:
    """The first run of ASCII digits as a float (``"1 200 m²"`` is 1, ``"100.5 m²"`` is 100).

    Text without an ASCII digit, including text written with other digits, gives NULL.
    """
    c = _col(col)
    return F.when(c.rlike(FIRST_DIGITS), F.regexp_extract(c, FIRST_DIGITS, 1)).try_cast("float")


def to_year(col) -> Column:
    """A year held as a double, fraction cut off toward zero, as an integer."""
    return _col(col).try_cast("int")


def engagement_rate(likes, views) -> Column:
    """likes / views as a double; zero or NULL views give NULL."""
    return F.try_divide(_col(likes).cast("double"), _col(views).cast("double"))


def unit_price(price, area) -> Column:
    """price / area where area > 0, otherwise NULL."""
    a = _col(area)
    return F.when(a > 0, F.try_divide(_col(price).cast("double"), a.cast("double")))
