"""Which open order or delivery a captured supplier invoice settles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import utc_day
from procura.plans.invoices import employee_company

CO = "company_code"
TOLERANCE = 0.505  # invoices are captured in whole units of currency


def open_candidates(open_lines: DataFrame) -> DataFrame:
    """Open orders, and open deliveries (one delivery note of an order), with their value and latest receipt."""
    value = F.sum(F.col("outstanding_incl_vat").cast("decimal(38,10)")).alias("value")
    received = F.max("doc_date").alias("received_at")
    # Deliveries first: the orders' totals are sums over them.
    notes = open_lines.groupBy(CO, "order_no", "doc_no").agg(value, received)
    orders = notes.groupBy(CO, "order_no").agg(F.sum("value").alias("value"), F.max("received_at").alias("received_at"))
    columns = [CO, F.col("match"), "order_no", "doc_no", F.col("value").cast("double").alias("value"), "received_at"]
    return (
        orders.withColumns({"match": F.lit("order"), "doc_no": F.lit(None).cast("string")}).select(*columns)
        .unionByName(notes.where("doc_no IS NOT NULL").withColumn("match", F.lit("delivery")).select(*columns))
        .where("value IS NOT NULL"))


def invoice_proposals(captured_invoices: DataFrame, employee_companies: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Per captured invoice the open order or delivery of its company and amount that was received last before it.

    An order goes before a delivery received at the same time, then the least
    order number and delivery note.  Invoices without a company, an amount or
    a fitting candidate are left out.

    Candidates are first reduced to the best one per company, whole amount and
    day of receipt, and these to one list per company and amount, no longer
    than the calendar.  So an invoice meets one row, however common its amount.
    """
    whole = F.floor("value").cast("long")
    rank = F.struct((-F.unix_micros("received_at")).alias("later"), (F.col("match") != "order").alias("part"), "order_no", "doc_no",
                    "match", "value", "received_at", utc_day("received_at").alias("day"))
    by_amount = (
        open_candidates(open_lines)
        .withColumn("amount", F.explode(F.array(whole, whole + 1)))
        .where((F.abs(F.col("value") - F.col("amount")) < TOLERANCE) & (F.col("amount") != 0))
        .groupBy(CO, "amount", utc_day("received_at").alias("day")).agg(F.min(rank).alias("best"))
        .groupBy(CO, "amount").agg(F.collect_list("best").alias("candidates")))
    invoices = captured_invoices.join(employee_company(employee_companies), "employee").select(
        "id", CO, "invoice_id", "amount", utc_day(F.coalesce("invoice_date", "captured_at")).alias("invoice_day"))
    return (
        invoices.join(by_amount, [CO, "amount"])
        .withColumn("best", F.array_min(F.filter("candidates", lambda c: c.day <= F.col("invoice_day"))))
        .where("best IS NOT NULL")
        .select("id", CO, "invoice_id", "amount", "best.match", "best.order_no", "best.doc_no", "best.value", "best.received_at"))
