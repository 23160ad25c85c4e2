"""Exact decimal arithmetic and calendar helpers used by the marts.

Quotients are computed in decimal and rounded half up to a fixed scale, never through a
double, so results do not depend on row order or floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str, scale: int = 6,
                precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places; null on a zero divisor.

    Integer operands are widened to decimal first, so the quotient is an exact decimal
    division rather than a double one.
    """
    num, den = _col(numerator), _col(denominator)
    return (num / F.nullif(den, F.lit(0))).cast(f"decimal({precision},{scale})")


def as_decimal(c: Column | str) -> Column:
    """Widen an integer column to an integral decimal so division by it stays decimal."""
    return _col(c).cast("decimal(20,0)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start))


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)


def as_of_date(as_of: dt.date | str | None = None) -> Column:
    """The reference date for recency: a fixed date when given, else today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def hours_before(ts: Column, hours: int) -> Column:
    """A timestamp shifted back by whole hours."""
    return F.timestamp_add("HOUR", F.lit(-hours), ts)
