"""Accounting controls: clearing of the goods-received account, release of
payments, the course orders really take, changes to booked lines, and the
archive of finished orders.

All but the change log take the current ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, round3, ts_literal, utc_day, utc_year
from procura.operators.blocks import blocked_terms, unsettled_terms
from procura.operators.ledger import is_invoice, is_order, is_receipt
from procura.plans.analytics import item_balances, three_way_match_status

CO = "company_code"
ORDER_KEY = [CO, "order_no"]
ITEM_KEY = [*ORDER_KEY, "item"]

# Orders whose lines are all older than this are archived once they are settled.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# The steps of an order, in the sequence they are told in when booked on one day.
STEPS = ("order", "receipt", "return", "invoice")


def goods_received_clearing(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Per order item: received against invoiced units and value, the balance left and why it is left.

    Lines without an order number or item form groups of their own, so a
    company's balances add up to what the account holds.
    """
    receipt, invoice = is_receipt(account), is_invoice(account)

    def total(rows, value):
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0.0))

    items = current.where(receipt | invoice).groupBy(*ITEM_KEY).agg(
        total(receipt, -F.col("units")).alias("received_units"),
        total(receipt, -F.col("amount")).alias("received_amount"),
        total(invoice, F.col("units")).alias("invoiced_units"),
        total(invoice, F.col("amount")).alias("invoiced_amount"),
        F.count_if(receipt).alias("receipts"),
        F.count_if(invoice).alias("invoices"),
    ).withColumn("balance", F.col("received_amount") - F.col("invoiced_amount"))
    status = (
        F.when(F.col("order_no").isNull(), "no_order")
        .when(F.col("invoices") == 0, "not_invoiced")
        .when(F.col("receipts") == 0, "not_received")
        .when(round3("received_units") != round3("invoiced_units"), "quantity")
        .when(F.round("balance", 2) != 0, "value")
        .otherwise("cleared")
    )
    return items.withColumn("status", status).drop("receipts", "invoices")


def payment_release_check(payment_terms: DataFrame, current: DataFrame) -> DataFrame:
    """Whether each unsettled payment term may be paid, and if not, why.

    The order's items are reduced to one row per order first, so every term
    stays one row.
    """
    received, invoiced = round3("received_units"), round3("invoiced_units")
    orders = item_balances(current).groupBy(*ORDER_KEY).agg(
        F.bool_or(received != 0).alias("received"), F.bool_or(invoiced > received).alias("over_invoiced"))
    decision = (
        F.when(F.col("blocked") > 0, "blocked")
        .when(~F.coalesce("received", F.lit(False)), "not_received")
        .when(F.col("over_invoiced"), "over_invoiced")
        .otherwise("release")
    )
    return unsettled_terms(payment_terms).join(orders, ORDER_KEY, "left").select(
        "id", CO, "creditor", "order_no", "amount", "due_date", decision.alias("decision"))


def order_process_variants(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Which sequences of steps purchase orders follow, how often, and their mean length in days.

    Lines are first reduced to an order's distinct steps per day, so an order
    is never larger than its calendar.
    """
    receipt = is_receipt(account)
    step = (
        F.when(is_order(account), 0)
        .when(receipt & (F.col("subtype") == "A"), 1)
        .when(receipt, 2)
        .when(is_invoice(account), 3)
    )
    steps = (
        current.where(F.col("order_no").isNotNull())
        .select(*ORDER_KEY, utc_day("doc_date").alias("day"), step.alias("step"))
        .where(F.col("step").isNotNull())
        .distinct()
    )
    course = F.array_sort(F.collect_list(F.struct("day", "step")))
    orders = steps.groupBy(*ORDER_KEY).agg(
        course.alias("course"), F.datediff(F.max("day"), F.min("day")).alias("days"))
    names = F.array(*map(F.lit, STEPS))
    turns = F.filter(
        F.transform("course", lambda s, i: F.when(
            (i == 0) | (s["step"] != F.get(F.col("course"), i - 1)["step"]), F.get(names, s["step"]))),
        lambda name: name.isNotNull(),
    )
    return orders.groupBy(CO, F.array_join(turns, " > ").alias("variant")).agg(
        F.count("*").alias("orders"), F.avg("days").alias("mean_days"))


def ledger_change_log(ledger: DataFrame) -> DataFrame:
    """Every later version of a booked line that changed it: when, which columns, units and approval.

    Takes the ledger as delivered.  Each row is compared with the one before
    it in a single window per id; a repeated delivery has the same
    ``modified_at`` as its predecessor and is no version.
    """
    compared = sorted(c for c in ledger.columns if c not in ("id", "modified_at"))
    versions = Window.partitionBy("id").orderBy("modified_at")
    was = F.col("was")
    changed = F.filter(
        F.array(*(F.when(~F.col(c).eqNullSafe(was[c]), F.lit(c)) for c in compared)), lambda c: c.isNotNull())

    def approved(checked, reviewed):
        return F.coalesce((checked == 1) & (reviewed == 1), F.lit(False))

    return (
        ledger.withColumn("was", F.lag(F.struct("modified_at", *compared)).over(versions))
        .where(was["modified_at"] < F.col("modified_at"))
        .select(
            "id", CO, F.col("modified_at").alias("changed_at"), was["modified_at"].alias("previous_at"),
            changed.alias("changed"), was["units"].alias("units_before"), F.col("units").alias("units_after"),
            approved(was["checked"], was["reviewed"]).alias("approved_before"),
            approved(F.col("checked"), F.col("reviewed")).alias("approved_after"),
        )
        .where(F.size("changed") > 0)
    )


def finished_orders(current: DataFrame, payment_terms: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Orders with no line since ``cutoff``, every item fully invoiced and no payment outstanding."""
    old = (
        current.where(F.col("order_no").isNotNull()).groupBy(*ORDER_KEY)
        .agg(F.max("doc_date").alias("last")).where(F.col("last") < ts_literal(cutoff))
    )
    matched = (
        three_way_match_status(item_balances(current)).groupBy(*ORDER_KEY)
        .agg(F.bool_and(F.col("invoice_status") == "matched").alias("matched")).where("matched")
    )
    return (
        old.join(matched, ORDER_KEY, "left_semi").join(blocked_terms(payment_terms), ORDER_KEY, "left_anti")
        .select(*ORDER_KEY)
    )


def archive_finished_orders(current: DataFrame, payment_terms: DataFrame, path: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Split the current ledger under ``path`` into ``part=archive`` and ``part=active``.

    One write by part, company and year sends every line to exactly one of
    the two tables, and the count of lines and ids read back is compared with
    the ledger's.  Returns the lines of each table per company and year.
    """
    finished = finished_orders(current, payment_terms, cutoff).withColumn("_finished", F.lit(True))
    (
        current.join(finished, ORDER_KEY, "left")
        .withColumns({"part": F.when(F.col("_finished"), "archive").otherwise("active"),
                      "company": F.col(CO), "year": utc_year("doc_date")})
        .drop("_finished")
        .write.mode("errorifexists").partitionBy("part", "company", "year").parquet(path)
    )
    stored = current.sparkSession.read.parquet(path)
    lines = current.count()
    found = stored.agg(F.count("*").alias("lines"), F.count_distinct("id").alias("ids")).first()
    if not lines == found.lines == found.ids:
        raise RuntimeError(f"{lines} ledger lines, but {found.lines} lines with {found.ids} ids under {path}")
    return stored.groupBy(CO, "year").agg(
        F.count_if(F.col("part") == "archive").alias("archived_lines"),
        F.count_if(F.col("part") == "active").alias("active_lines"),
    )
