"""Payments against payment terms, and month-end accruals for goods not yet invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, round3, utc_day
from procura.operators.ledger import is_invoice, is_receipt
from procura.plans.maintenance import write_partitioned

CO = "company_code"
EXACT = "decimal(38,10)"


class UnbalancedError(RuntimeError):
    """What was written doesn't add up to what was read."""


def reconciled_terms(payment_terms: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment term (type W) with what was paid on it and whether its recorded status agrees."""
    paid = payments.groupBy(CO, F.col("term_id").alias("id")).agg(
        F.count("*").alias("payments"), F.sum(F.col("amount").cast(EXACT)).cast("double").alias("sum"),
        F.max("paid_at").alias("last_paid"))
    terms = payment_terms.where("type = 'W'").join(paid, [CO, "id"], "left").withColumns({
        "payments": F.coalesce("payments", F.lit(0)).cast("long"),
        "paid": F.round(F.coalesce("sum", F.lit(0.0)), 2),
        "open_amount": F.round(F.col("amount") - F.coalesce("sum", F.lit(0.0)), 2)})
    state = (F.when(F.col("open_amount") == 0, "settled").when(F.col("paid") == 0, "unpaid")
             .when(F.col("open_amount") > 0, "part_paid").otherwise("overpaid"))
    return terms.withColumn("state", state).select(
        "id", CO, "creditor", "order_no", "amount", "due_date", "payments", "paid", "last_paid", "open_amount", "state",
        (F.coalesce(F.col("status") == "V", F.lit(False)) != F.col("state").isin("settled", "overpaid")).alias("status_differs"))


def reconcile_payments(payment_terms: DataFrame, payments: DataFrame, root: str) -> DataFrame:
    """Write the reconciled terms under ``root/terms`` and payments of no such term under ``root/unassigned``.

    Fails if a payment is in neither table or counts twice.
    """
    spark = payments.sparkSession
    terms = reconciled_terms(payment_terms, payments)
    write_partitioned(terms, f"{root}/terms")
    known = payment_terms.where("type = 'W'").select(CO, F.col("id").alias("term_id"))
    write_partitioned(payments.join(known, [CO, "term_id"], "left_anti").select(*payments.columns), f"{root}/unassigned")
    written = spark.read.schema(terms.schema).parquet(f"{root}/terms").select(*terms.columns)
    counted = written.agg(F.coalesce(F.sum("payments"), F.lit(0))).first()[0]
    apart = spark.read.schema(payments.schema).parquet(f"{root}/unassigned").count()
    if counted + apart != payments.count():
        raise UnbalancedError(f"{counted} payments assigned and {apart} set aside are not all payments once")
    return written


def month_number(at) -> F.Column:
    return F.year(utc_day(at)) * 12 + F.month(utc_day(at)) - 1


def month_end_accruals(ledger: DataFrame, first: str = "2019-01", last: str = "2026-12",
                       account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Per company, creditor and month: order items received but not fully invoiced, their value, and the last month's taken back.

    Every month end sees the ledger as it was known then.  A line's version
    counts from the month in which it and its document date are past until a
    newer one does, so each adds one change and takes back another; sums run
    over these changes, never over the ledger once a month.
    """
    low, high = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last))
    newer = Window.partitionBy("id").orderBy(F.desc("modified_at")).rowsBetween(Window.unboundedPreceding, -1)
    receipt, invoice = is_receipt(account), is_invoice(account)
    versions = (
        ledger.dropDuplicates(["id", "modified_at"])
        .withColumn("start", F.greatest(month_number("modified_at"), month_number("doc_date"), F.lit(low)))
        .withColumn("end", F.min("start").over(newer))
        .where((receipt | invoice) & F.col("order_no").isNotNull() & (F.col("start") < F.coalesce("end", F.lit(high + 1)))))
    values = {"received": F.when(receipt, -F.col("units")), "value": F.when(receipt, -F.col("amount")),
              "invoiced": F.when(invoice, F.col("units"))}
    changes = versions.select(
        CO, "creditor", "order_no", "item", *(F.coalesce(v, F.lit(0.0)).cast(EXACT).alias(c) for c, v in values.items()),
        F.explode(F.array(F.struct(F.col("start").alias("month"), F.lit(1).alias("sign")),
                          F.struct(F.col("end").alias("month"), F.lit(-1).alias("sign")))).alias("at"))
    key = [CO, "creditor", "order_no", "item"]
    by_item = changes.where(F.col("at.month") <= high).groupBy(*key, F.col("at.month").alias("month")).agg(
        *(F.sum(F.col(c) * F.col("at.sign")).cast(EXACT).alias(c) for c in values))
    months = Window.partitionBy(*key).orderBy("month")
    known = by_item.withColumns({c: F.sum(c).over(months).cast("double") for c in values})
    left = F.col("received") - F.col("invoiced")
    is_open = (round3("received") != 0) & (round3(left) != 0)
    states = known.withColumns({"open": is_open.cast("long"),
                                "accrues": F.when(is_open, F.col("value") * left / F.col("received")).otherwise(0.0)})
    steps = states.select(CO, "creditor", "month", *(
        (F.col(c) - F.coalesce(F.lag(c).over(months), F.lit(0))).alias(c) for c in ("open", "accrues")))

    creditor = Window.partitionBy(CO, "creditor").orderBy("month")
    totals = steps.groupBy(CO, "creditor", "month").agg(F.sum("open").alias("open"), F.sum("accrues").alias("accrues")).select(
        CO, "creditor", F.sum("open").over(creditor).alias("items"), F.sum("accrues").over(creditor).alias("sum"),
        "month", F.coalesce(F.lead("month").over(creditor) - 1, F.lit(high)).alias("until"))
    totals = totals.select(CO, "creditor", "items", "sum", F.explode(F.sequence("month", "until")).alias("month"))
    posted = totals.withColumn("accrual", F.when(F.col("items") > 0, F.col("sum")).otherwise(0.0))
    return (posted.withColumns({"before": F.coalesce(F.lag("items").over(creditor), F.lit(0)),
                                "reversal": -F.coalesce(F.lag("accrual").over(creditor), F.lit(0.0))})
            .where("items > 0 OR before > 0")
            .select(CO, "creditor", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
                    "items", "accrual", "reversal"))


def post_accruals(accruals: DataFrame, path: str) -> DataFrame:
    """Write the postings in folders by company and month; fails unless every accrual is reversed in the next month."""
    accruals.hint("rebalance", CO, "month").write.partitionBy(CO, "month").parquet(path)
    written = accruals.sparkSession.read.schema(accruals.schema).parquet(path).select(*accruals.columns)
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    last = written.agg(F.max("month")).first()[0]
    sides = (written.where(F.col("month") < last).select(CO, "creditor", following.alias("month"), "accrual")
             .unionByName(written.select(CO, "creditor", "month", F.col("reversal").alias("accrual"))))
    left = sides.groupBy(CO, "creditor", "month").agg(F.sum("accrual").alias("left")).where("abs(left) > 0.005")
    if not left.isEmpty():
        raise UnbalancedError(f"accruals not reversed in the next month: {left.first()}")
    return written
