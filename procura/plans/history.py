"""The ledger as it stood at past moments: open order items as of a date,
at every month end, and the change between two reporting moments.

A version of a ledger line is *known* at moment t when it was modified no
later than t and its document date lies before t; the line's state at t is
its latest known version.  Later corrections therefore never change a
report for an earlier moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, round3, ts_literal
from procura.operators.joins import null_safe_join
from procura.operators.ledger import is_invoice, is_receipt, latest_per_key

CO = "company_code"
ITEM_KEY = [CO, "order_no", "item"]

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_T2 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def ledger_as_of(ledger: DataFrame, as_of: dt.datetime, strict: bool = False) -> DataFrame:
    """Per id the latest version known at ``as_of`` (modified at or before it,
    strictly before when ``strict``; document date strictly before it)."""
    t = ts_literal(as_of)
    known = (F.col("modified_at") < t) if strict else (F.col("modified_at") <= t)
    return latest_per_key(ledger.where(known & (F.col("doc_date") < t)), ["id"])


def _open_contribution(account: str) -> F.Column:
    """A line's contribution to received-minus-invoiced units: -units for
    receipts and invoices alike (receipts are stored negated), else null."""
    return F.when((is_receipt(account) | is_invoice(account)) & F.col("order_no").isNotNull(), -F.col("units"))


def open_items(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Order items whose received units differ from their invoiced units (at 3 decimals)."""
    rows = current.where(F.col("order_no").isNotNull() & (is_receipt(account) | is_invoice(account)))
    # Exact decimal sums: whether an item is open must not depend on the
    # order in which Spark happens to add its lines.
    dec = "decimal(38,10)"
    agg = rows.groupBy(*ITEM_KEY).agg(
        F.sum(F.when(is_receipt(account), -F.col("units")).cast(dec)).alias("_r"),
        F.sum(F.when(is_invoice(account), F.col("units")).cast(dec)).alias("_i"),
    )
    zero = F.lit(0).cast(dec)
    open_dec = F.coalesce(F.col("_r"), zero) - F.coalesce(F.col("_i"), zero)
    return agg.where(F.round(open_dec, 3) != 0).select(
        *ITEM_KEY,
        F.coalesce(F.col("_r"), zero).cast("double").alias("received_units"),
        F.coalesce(F.col("_i"), zero).cast("double").alias("invoiced_units"),
        open_dec.cast("double").alias("open_units"),
    )


def open_items_as_of(
    ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, account: str = GOODS_RECEIVED_ACCOUNT
) -> DataFrame:
    """Order items received but not fully invoiced as the ledger stood at ``as_of``."""
    return open_items(ledger_as_of(ledger, as_of), account)


def open_items_run_diff(
    ledger: DataFrame,
    t1: dt.datetime = DEFAULT_T1,
    t2: dt.datetime = DEFAULT_T2,
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """New, closed and changed open order items between two reporting moments."""
    a = open_items_as_of(ledger, t1, account).select(*ITEM_KEY, F.col("open_units").alias("open_units_t1"))
    b = open_items_as_of(ledger, t2, account).select(*ITEM_KEY, F.col("open_units").alias("open_units_t2"))
    j = null_safe_join(a, b, ITEM_KEY, "full_outer")
    change = (
        F.when(F.col("open_units_t1").isNull(), "new")
        .when(F.col("open_units_t2").isNull(), "closed")
        .when(round3("open_units_t1") != round3("open_units_t2"), "changed")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *ITEM_KEY, "change", "open_units_t1", "open_units_t2"
    )


def _month_index(ts: F.Column, first_year: int) -> F.Column:
    """Months since January of ``first_year`` of the UTC month of ``ts``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
    return (F.year(day) - first_year) * 12 + F.month(day) - 1


def month_end_open_snapshots(
    ledger: DataFrame,
    first_month: str = "2019-01",
    last_month: str = "2026-12",
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """Count and units of open order items at every month end, per company.

    Month k's cut is the first instant of month k+1.  Instead of recomputing
    the ledger once per cut, each version of a line is turned into the range
    of cuts at which it is the line's state: from the first cut after both
    its modification and its document date, up to the first cut at which a
    later version is known.  The ranges become +/- deltas per order item and
    cut; running sums over the cuts give each item's balance, and a second
    pair of deltas counts open items per company and cut.  The work grows
    with the number of versions and item-months with activity, not with
    (rows x months).  Decimal sums keep the running balances exact.
    """
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    n_cuts = (y1 - y0) * 12 + (m1 - m0) + 1
    base = (m0 - 1)
    dec = "decimal(38,12)"

    versions = latest_per_key(ledger, ["id", "modified_at"], "modified_at")
    versions = versions.withColumn("_eff", F.greatest("modified_at", "doc_date"))
    # A later version w ends version v at the first cut after w's own start.
    later = Window.partitionBy("id").orderBy("modified_at").rowsBetween(1, Window.unboundedFollowing)
    versions = versions.withColumn("_end", F.min("_eff").over(later))
    start = _month_index(F.col("_eff"), y0) - base
    end = F.coalesce(_month_index(F.col("_end"), y0) - base, F.lit(n_cuts))
    v = (
        versions.select(*ITEM_KEY, _open_contribution(account).cast(dec).alias("_u"),
                        F.greatest(start, F.lit(0)).alias("_s"), F.least(end, F.lit(n_cuts)).alias("_e"))
        .where(F.col("_u").isNotNull() & (F.col("_s") < F.col("_e")) & (F.col("_s") < n_cuts))
    )
    deltas = v.select(*ITEM_KEY, F.col("_s").alias("k"), F.col("_u").alias("d")).unionByName(
        v.where(F.col("_e") < n_cuts).select(*ITEM_KEY, F.col("_e").alias("k"), (-F.col("_u")).alias("d"))
    )
    per_item_cut = deltas.groupBy(*ITEM_KEY, "k").agg(F.sum("d").alias("d"))
    w_item = Window.partitionBy(*ITEM_KEY).orderBy("k")
    balances = per_item_cut.withColumn("bal", F.sum("d").over(w_item.rowsBetween(Window.unboundedPreceding, 0)))
    balances = balances.withColumn("next_k", F.coalesce(F.lead("k").over(w_item), F.lit(n_cuts)))
    is_open = F.round(F.col("bal"), 3) != 0
    spans = balances.where(is_open)
    company_deltas = spans.select(CO, "k", F.lit(1).alias("n"), F.col("bal").alias("u")).unionByName(
        spans.where(F.col("next_k") < n_cuts).select(
            CO, F.col("next_k").alias("k"), F.lit(-1).alias("n"), (-F.col("bal")).alias("u"))
    )
    per_company_cut = company_deltas.groupBy(CO, "k").agg(F.sum("n").alias("n"), F.sum("u").alias("u"))
    w_co = Window.partitionBy(CO).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    running = per_company_cut.select(
        CO, "k", F.sum("n").over(w_co).alias("open_items"), F.sum("u").over(w_co).alias("open_units")
    )
    # Each company-level row holds until the company's next change; expand
    # it over those months (at most one row per company and month).
    w_next = Window.partitionBy(CO).orderBy("k")
    held = running.withColumn("_to", F.coalesce(F.lead("k").over(w_next), F.lit(n_cuts)) - 1)
    out = held.where(F.col("open_items") > 0).select(
        CO, F.explode(F.sequence(F.col("k"), F.col("_to"))).alias("k"), "open_items",
        F.col("open_units").cast("double").alias("open_units"),
    )
    month = F.date_format(F.add_months(F.make_date(F.lit(y0), F.lit(m0), F.lit(1)), F.col("k")), "yyyy-MM")
    return out.select(CO, month.alias("month"), F.col("open_items").cast("bigint").alias("open_items"),
                      "open_units")
