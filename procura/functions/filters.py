"""Optional report filters.

A filter value of ``None`` means "not set" and leaves the rows alone.  All set
filters are AND-ed.  A null column value fails any filter on that column.

Range rule of the reports: both bounds set means an inclusive BETWEEN; only
one bound set means EQUALITY with that bound (not an open-ended range).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.functions.exprs import col, ts_literal


def _lit(value: Any) -> Column:
    if isinstance(value, (dt.datetime, dt.date)):
        return ts_literal(value)
    return F.lit(value)


def range_or_point(c: str | Column, low: Any = None, high: Any = None) -> Column | None:
    """BETWEEN low AND high; ``== low`` or ``== high`` when only one is set; None when neither."""
    c = col(c)
    if low is not None and high is not None:
        return c.between(_lit(low), _lit(high))
    if low is not None:
        return c == _lit(low)
    if high is not None:
        return c == _lit(high)
    return None


def eq(c: str | Column, value: Any = None) -> Column | None:
    """Exact equality when ``value`` is set."""
    return None if value is None else col(c) == _lit(value)


def prefix(c: str | Column, value: str | None = None) -> Column | None:
    """``c`` starts with ``value``; wildcard characters in ``value`` are literal."""
    return None if value is None else col(c).startswith(F.lit(value))


def all_of(*conditions: Column | None) -> Column | None:
    """AND of the set conditions; None when no condition is set."""
    out = None
    for cond in conditions:
        if cond is not None:
            out = cond if out is None else (out & cond)
    return out


def apply(df, *conditions: Column | None):
    cond = all_of(*conditions)
    return df if cond is None else df.where(cond)


@dataclasses.dataclass(frozen=True)
class InvoiceFilter:
    """Optional filters of the captured-invoice list."""

    invoice_id_from: str | None = None
    invoice_id_to: str | None = None
    date_from: dt.datetime | None = None
    date_to: dt.datetime | None = None
    amount_from: int | None = None
    amount_to: int | None = None
    creditor_name: str | None = None
    register_status: int | None = None


@dataclasses.dataclass(frozen=True)
class ReceiptFilter:
    """Optional filters of the open-receipts reports.

    ``date_from``/``date_to`` restrict the listed receipts by doc_date, never
    the totals that decide openness.  ``creditor`` also narrows the totals.
    """

    creditor: str | None = None
    order_no: str | None = None
    date_from: dt.datetime | None = None
    date_to: dt.datetime | None = None
    doc_prefix: str | None = None
    invoice_prefix: str | None = None
    currency: str | None = None


def from_request(cls, request: Mapping[str, Any]):
    """Build a filter dataclass from a request mapping where ``''`` and ``0`` mean unset."""
    names = {f.name for f in dataclasses.fields(cls)}
    clean = {}
    for key, value in request.items():
        if key not in names or value is None or value == "" or (value == 0 and not isinstance(value, bool)):
            continue
        if key.startswith("date_") and isinstance(value, str):
            value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        clean[key] = value
    return cls(**clean)
