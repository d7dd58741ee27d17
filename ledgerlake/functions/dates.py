"""Date expressions for the extracts' integer and text dates.

Sales dates arrive as ``yyyyMMdd`` integers.  They are validated with integer
arithmetic (month range, month length, leap years) and only then turned into a
``DATE`` with ``make_date``, so the whole conversion stays inside generated JVM
code and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(y: Column) -> Column:
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_month(y: Column, m: Column) -> Column:
    return (
        F.when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(is_leap_year(y), F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31))
    )


def is_calendar_day(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) names a real day of the proleptic Gregorian calendar."""
    return (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m))


def _compact_parts(c: Column) -> tuple[Column, Column, Column]:
    v = c.cast("int")
    return (F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int"))


def has_eight_digits(c: Column) -> Column:
    """Positive integer of exactly eight decimal digits."""
    return c.between(10000000, 99999999)


def is_invalid_compact_date(c: Column) -> Column:
    """Eight digits that name no calendar day, such as 20230231."""
    y, m, d = _compact_parts(c)
    return has_eight_digits(c) & ~is_calendar_day(y, m, d)


def compact_to_date(c: Column) -> Column:
    """``yyyyMMdd`` integer to DATE; NULL for NULL, 0, other lengths and impossible days."""
    y, m, d = _compact_parts(c)
    return F.when(has_eight_digits(c) & is_calendar_day(y, m, d), F.make_date(y, m, d))


def compact_text_length(c: Column) -> Column:
    """Length of the integer written in decimal (a sign counts)."""
    return F.length(c.cast("string"))


def format_compact_as_dmy(c: Column) -> Column:
    """Rearrange the decimal text t of ``c`` as last 2 chars / chars 5-6 / first 4 chars.

    The text is not validated, so 0 becomes ``'0//0'``; NULL stays NULL.
    """
    t = c.cast("string")
    return F.concat(F.substring(t, -2, 2), F.lit("/"), F.substring(t, 5, 2), F.lit("/"), F.substring(t, 1, 4))


def iso_text_to_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL unless the text is exactly that shape and a real day."""
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    y = F.substring(c, 1, 4).cast("int")
    m = F.substring(c, 6, 2).cast("int")
    d = F.substring(c, 9, 2).cast("int")
    return F.when(shaped, F.when(is_calendar_day(y, m, d), F.make_date(y, m, d)))


def calendar_year_difference(later: Column, earlier: Column) -> Column:
    """Year boundaries crossed between two dates (year of later minus year of earlier)."""
    return (F.year(later) - F.year(earlier)).cast("int")
