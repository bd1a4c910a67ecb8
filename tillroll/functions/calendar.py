"""Calendar expressions: integer date keys and ISO 8601 week numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date (or timestamp) as the integer yyyymmdd, e.g. 2023-02-01 -> 20230201."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(_col(d))


def iso_year(d: Column | str) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    d = _col(d)
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def iso_day_of_week(d: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def month_start(d: Column | str) -> Column:
    """First day of the month as a date."""
    return F.trunc(_col(d), "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
