"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(name: str | Column) -> Column:
    """Month number 1..12 of a lower-case Portuguese month abbreviation ('jan'..'dez'); NULL otherwise."""
    from salesflow.datasets import MONTHS
    pairs = [x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))]
    return F.try_element_at(F.create_map(*pairs), _col(name))


def year_month(year: str | Column, month: str | Column) -> Column:
    """First day of the month; NULL when a part is NULL or the year is outside 1000..9999."""
    y, m = _col(year), _col(month)
    return F.when(y.between(1000, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``, computed from microseconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_DAY))
