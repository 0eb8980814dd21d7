"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Time helpers work on the UTC calendar
whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The general-ledger account of goods received but not yet invoiced.
GOODS_RECEIVED_ACCOUNT = "   300002"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonzero(c: str | Column) -> Column:
    """``c`` when it is non-zero and not null, else null."""
    c = col(c)
    return F.when(c != 0, c)


def nonzero_or_one(c: str | Column) -> Column:
    """A safe divisor: ``c`` when non-zero, else 1 (null stays null)."""
    c = col(c)
    return F.when(c != 0, c).when(c.isNotNull(), F.lit(1.0))


def unit_factor(line_factor: str | Column, pack_size: str | Column) -> Column:
    """Units per pack: the order line's factor if non-zero, else the supplier's
    pack size if non-zero, else 1.  Null counts as zero."""
    return F.coalesce(nonzero(line_factor), nonzero(pack_size), F.lit(1.0))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null instead of failing on a zero or null divisor."""
    return F.try_divide(col(num), nonzero(den))


def round3(c: str | Column) -> Column:
    """Round to 3 decimals, half away from zero."""
    return F.round(col(c), 3)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant; naive values and strings are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_day(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, as a date (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def day_text(c: str | Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day."""
    return F.date_format(utc_day(c), "yyyy-MM-dd")


def month_text(c: str | Column) -> Column:
    """``yyyy-MM`` of the UTC day."""
    return F.date_format(utc_day(c), "yyyy-MM")


def utc_year(c: str | Column) -> Column:
    return F.year(utc_day(c))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Exact days from ``start`` to ``end`` as a double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_DAY


def whole_days_floor(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(days_between(start, end)).cast("int")


def whole_days_trunc(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return days_between(start, end).cast("int")


def signed_units_by_origin(units: str | Column, origin: str | Column, returns: bool) -> Column:
    """Invoice units that count as invoiced (``returns=False``) or as invoiced
    returns (``returns=True``).

    Invoiced: units >= 0 with origin other than R, or units < 0 with origin R.
    Returns: the two other cases.  A null origin counts in neither.
    """
    u, o = col(units), col(origin)
    normal = ((u >= 0) & (o != "R")) | ((u < 0) & (o == "R"))
    reverse = ((u < 0) & (o != "R")) | ((u >= 0) & (o == "R"))
    return F.when(reverse if returns else normal, u).otherwise(F.lit(0.0))
