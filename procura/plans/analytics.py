"""Purchasing analytics over the current ledger.

Most reports here are one grouped aggregate over the current ledger,
occasionally joined to a one-row-per-key master (order header currency,
order-line delivery date).  Aggregates are partial (map-side), so a hot
company, creditor or order item only adds one row per map task to the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import (
    GOODS_RECEIVED_ACCOUNT,
    MICROS_PER_DAY,
    month_text,
    round3,
    safe_div,
    ts_literal,
    utc_day,
    utc_year,
    whole_days_floor,
    whole_days_trunc,
)
from procura.operators.blocks import unsettled_terms
from procura.operators.ledger import is_approved_order, is_invoice, is_order, is_receipt

CO = "company_code"
ITEM_KEY = [CO, "order_no", "item"]

# Reference moment of the ageing reports.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _sum_when(cond, value):
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0.0))


def item_balances(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Per (company, order, item): ordered, received and invoiced units and the
    values around them, over order, receipt and invoice rows with an order number.

    Only items with at least one such row appear.  Empty sums are 0.
    """
    order, receipt, invoice = is_order(account), is_receipt(account), is_invoice(account)
    rows = current.where(F.col("order_no").isNotNull() & (order | receipt | invoice)).select(
        *ITEM_KEY, "units", "amount", "amount_cur", "doc_date", "subtype",
        order.alias("_o"), receipt.alias("_r"), invoice.alias("_i"),
    )
    u = -F.col("units")
    return rows.groupBy(*ITEM_KEY).agg(
        _sum_when(F.col("_o"), u).alias("ordered_units"),
        _sum_when(F.col("_r"), u).alias("received_units"),
        _sum_when(F.col("_i"), F.col("units")).alias("invoiced_units"),
        _sum_when(F.col("_i"), F.col("amount")).alias("invoiced_amount"),
        _sum_when(F.col("_r"), -F.col("amount_cur")).alias("received_value"),
        F.sum(F.when(F.col("_o"), F.col("amount_cur"))).alias("_order_amount_cur"),
        F.sum(F.when(F.col("_o"), F.col("units"))).alias("_order_units"),
        F.sum(F.when(F.col("_i"), F.col("amount_cur"))).alias("_invoice_amount_cur"),
        F.sum(F.when(F.col("_i"), F.col("units"))).alias("_invoice_units"),
        F.min(F.when(F.col("_r") & (F.col("subtype") == "A"), F.col("doc_date"))).alias("first_receipt"),
        F.min(F.when(F.col("_i"), F.col("doc_date"))).alias("first_invoice"),
    )


def three_way_match_status(balances: DataFrame) -> DataFrame:
    """State of the ordered / received / invoiced match per order item."""
    o, r, i = round3("ordered_units"), round3("received_units"), round3("invoiced_units")
    receipt_status = (
        F.when(r == 0, "none").when(F.abs(r) < F.abs(o), "partial").when(F.abs(r) == F.abs(o), "complete")
        .otherwise("over")
    )
    invoice_status = (
        F.when((i == 0) & (r == 0), "none").when(i == 0, "not_invoiced").when(r == 0, "not_received")
        .when(i == r, "matched").when(F.abs(i) < F.abs(r), "partly_invoiced").otherwise("over_invoiced")
    )
    return balances.select(*ITEM_KEY, "ordered_units", "received_units", "invoiced_units",
                           receipt_status.alias("receipt_status"), invoice_status.alias("invoice_status"))


def over_invoiced_items(balances: DataFrame) -> DataFrame:
    """Order items invoiced for more units than were received."""
    return balances.where(round3("invoiced_units") > round3("received_units")).select(
        *ITEM_KEY, "received_units", "invoiced_units",
        (F.col("invoiced_units") - F.col("received_units")).alias("excess_units"),
        F.col("invoiced_amount"),
    )


def over_received_items(balances: DataFrame) -> DataFrame:
    """Order items with more units received than ordered."""
    return balances.where(
        (round3("ordered_units") != 0) & (round3("received_units") > round3("ordered_units"))
    ).select(*ITEM_KEY, "ordered_units", "received_units",
             (F.col("received_units") - F.col("ordered_units")).alias("excess_units"))


def currency_exposure_open(balances: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Value of received-not-invoiced goods per company and order currency."""
    open_items = balances.where(
        (F.col("received_units") != 0) & (round3(F.col("received_units") - F.col("invoiced_units")) != 0)
    ).withColumn(
        "open_value",
        (F.col("received_units") - F.col("invoiced_units")) * F.col("received_value") / F.col("received_units"),
    )
    headers = order_headers.select(CO, "order_no", "currency")
    return (
        open_items.join(headers, [CO, "order_no"], "left")
        .groupBy(CO, "currency")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("open_value").alias("open_value"))
    )


def days_to_invoice(balances: DataFrame) -> DataFrame:
    """Days from the first goods receipt to the first invoice per order item."""
    return balances.where(F.col("first_receipt").isNotNull() & F.col("first_invoice").isNotNull()).select(
        *ITEM_KEY, "first_receipt", "first_invoice",
        whole_days_trunc("first_receipt", "first_invoice").alias("days"),
    )


def invoice_price_variance(balances: DataFrame) -> DataFrame:
    """Invoiced against ordered price per unit, per order item."""
    order_price = F.col("_order_amount_cur") / F.col("_order_units")
    invoice_price = F.col("_invoice_amount_cur") / F.col("_invoice_units")
    b = balances.where((F.col("_order_units") != 0) & (F.col("_invoice_units") != 0)).select(
        *ITEM_KEY, order_price.alias("order_price"), invoice_price.alias("invoice_price")
    )
    variance = F.col("invoice_price") - F.col("order_price")
    return b.select(*ITEM_KEY, "order_price", "invoice_price", variance.alias("variance"),
                    safe_div(100 * variance, "order_price").alias("variance_pct"))


def order_fill_rate(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Share of ordered units received, per company and creditor (subtype A rows)."""
    rows = current.where((F.col("account") == account) & (F.col("subtype") == "A")
                         & F.col("kind").isin("B", "N", "X"))
    u = -F.col("units")
    agg = rows.groupBy(CO, "creditor").agg(
        _sum_when(F.col("kind") == "B", u).alias("ordered_units"),
        _sum_when(F.col("kind").isin("N", "X"), u).alias("received_units"),
    )
    return agg.withColumn("fill_rate", safe_div("received_units", "ordered_units"))


def unreceived_order_lines(
    current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Approved order rows whose order item has no goods movement yet, with their age."""
    received = current.where(is_receipt(account)).select(*ITEM_KEY).distinct()
    approved = current.where(is_approved_order(account))
    return approved.join(received, ITEM_KEY, "left_anti").select(
        "id", *ITEM_KEY, "creditor", (-F.col("units")).alias("ordered_units"), "doc_date",
        whole_days_floor("doc_date", ts_literal(as_of)).alias("days_open"),
    )


def _invoices(current: DataFrame, account: str) -> DataFrame:
    return current.where(is_invoice(account))


def creditor_spend_by_year(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Invoiced spend per company, creditor and year."""
    return (
        _invoices(current, account)
        .withColumn("year", utc_year("doc_date"))
        .groupBy(CO, "creditor", "year")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"),
             F.countDistinct("order_no").alias("orders"))
    )


def spend_rollup(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Invoiced spend at four levels: company-creditor-year, company-creditor, company, all.

    ``level`` tells a rolled-up null from a null creditor in the data.
    """
    agg = (
        _invoices(current, account)
        .withColumn("year", utc_year("doc_date"))
        .rollup(CO, "creditor", "year")
        .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    )
    level = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), CO, "creditor", "year", "lines", "amount")


def vat_purchase_summary(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Purchase VAT per company, month and VAT code from the invoice lines."""
    return (
        _invoices(current, account)
        .withColumn("month", month_text("doc_date"))
        .groupBy(CO, "month", "vat_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").alias("amount"),
            F.sum("vat_amount").alias("vat_amount"),
            F.sum(safe_div("vat_amount", "rate")).alias("vat_home"),
        )
    )


def item_price_history(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Lowest, highest and unit-weighted invoiced price per unit, per company, item and year."""
    rows = _invoices(current, account).where(F.col("units") != 0)
    price = F.col("amount_cur") / F.col("units")
    return (
        rows.withColumn("year", utc_year("doc_date"))
        .groupBy(CO, "item", "year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.sum("amount_cur").alias("_a"),
            F.sum("units").alias("_u"),
        )
        .select(CO, "item", "year", "lines", "min_price", "max_price", safe_div("_a", "_u").alias("avg_price"))
    )


def late_postings(current: DataFrame, lag_days: int = 30) -> DataFrame:
    """Ledger lines booked more than ``lag_days`` after their document date, per company and month."""
    late = (F.unix_micros("created_at") - F.unix_micros("doc_date")) > F.lit(lag_days * MICROS_PER_DAY)
    return (
        current.withColumn("month", month_text("doc_date"))
        .groupBy(CO, "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late"))
        .withColumn("share", F.col("late") / F.col("rows"))
    )


def payment_terms_due_calendar(payment_terms: DataFrame) -> DataFrame:
    """Unsettled payment terms due per company and week (Monday), with the blocked count."""
    day = utc_day("due_date")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return (
        unsettled_terms(payment_terms)
        .withColumn("week", F.date_format(monday, "yyyy-MM-dd"))
        .groupBy(CO, "week")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.sum("amount").alias("amount"),
            F.count(F.when(F.col("blocked") >= 1, 1)).alias("blocked_terms"),
        )
    )


def supplier_on_time_rate(
    current: DataFrame, order_lines: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT
) -> DataFrame:
    """Share of goods receipts delivered on or before the order line's delivery date."""
    receipts = current.where(is_receipt(account) & (F.col("subtype") == "A"))
    lines = order_lines.select(F.col("line_guid").alias("linked_guid"), "delivery_date")
    day = utc_day("doc_date")
    quarter = F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    on_time = utc_day("doc_date") <= utc_day("delivery_date")
    return (
        receipts.join(lines, "linked_guid", "inner")
        .withColumn("quarter", quarter)
        .groupBy(CO, "creditor", "quarter")
        .agg(F.count(F.lit(1)).alias("receipts"), F.count(F.when(on_time, 1)).alias("on_time"))
        .withColumn("rate", F.col("on_time") / F.col("receipts"))
    )


# --- reports over the open receipt lines -------------------------------------

AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))


def open_receipts_aging(open_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age profile of open receipt lines per company and direction."""
    age = whole_days_floor("doc_date", ts_literal(as_of))
    bucket = F.lit("181+")
    for limit, label in reversed(AGE_BUCKETS):
        bucket = F.when(age <= limit, label).otherwise(bucket)
    return (
        open_lines.withColumn("bucket", bucket)
        .groupBy(CO, "direction", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("received_units").alias("received_units"))
    )


def top_creditors_open_units(open_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` creditors per company with most units on open receipt lines.

    Aggregated per (company, creditor) first; the ranking window then sees
    one row per creditor, and Spark's group-limit pushes ``rank <= k`` below
    the window's shuffle.
    """
    per = open_lines.groupBy(CO, "creditor").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("received_units").alias("received_units")
    )
    w = Window.partitionBy(CO).orderBy(F.col("received_units").desc(), F.col("creditor").asc_nulls_last())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(CO, F.col("rank").cast("int").alias("rank"), "creditor", "lines", "received_units")
    )


def blocked_orders_open_receipts(open_lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """Orders with blocked payment terms that still have open receipt lines."""
    per_order = open_lines.groupBy(CO, "order_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("received_units").alias("received_units")
    )
    return (
        per_order.join(blocked.where(F.col("blocked") >= 1), [CO, "order_no"], "inner")
        .select(CO, "order_no", "blocked", "lines", "received_units")
    )


def audit_sample_open_receipts(open_lines: DataFrame, n: int = 25, seed: int = 17) -> DataFrame:
    """A reproducible sample of ``n`` open receipt lines per company, without repeats.

    Each line gets a seeded hash of its id as a random key; the lowest ``n``
    keys per company are drawn.  The same seed always draws the same lines,
    and Spark's group-limit keeps only ``n`` candidates per map task before
    the shuffle, so a large company costs no more than a small one.
    """
    key = F.xxhash64(F.lit(seed), F.col("receipt_id"))
    w = Window.partitionBy(CO).orderBy(key, F.col("receipt_id"))
    return (
        open_lines.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(CO, "receipt_id", "order_no", "item", "received_units")
    )


def sourcing_savings(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Per company, item and year with several creditors: what buying all from the cheapest would have saved."""
    item = [CO, "item", "year"]
    prices = (
        current.where(is_invoice(account) & F.col("creditor").isNotNull() & F.col("item").isNotNull())
        .groupBy(CO, "item", utc_year("doc_date").alias("year"), "creditor")
        .agg(F.sum("units").alias("units"), F.sum("amount").alias("spend"))
        .where((F.round("units", 3) > 0) & (F.round("spend", 2) > 0))
        .withColumn("price", F.col("spend") / F.col("units")))
    best = F.min(F.struct(F.round("price", 6).alias("rounded"), "creditor", "price"))
    return (
        prices.groupBy(*item)
        .agg(F.count("*").alias("creditors"), F.sum("units").alias("units"), F.sum("spend").alias("spend"), best.alias("best"))
        .where("creditors > 1")
        .select(*item, "creditors", "units", "spend", F.col("best.creditor").alias("best_creditor"),
                F.col("best.price").alias("best_price"), (F.col("spend") - F.col("best.price") * F.col("units")).alias("saving")))
