"""Tables that follow the ledger: the board of purchase orders, the spend cube, daily activity and units per order item."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, month_text
from procura.operators.ledger import is_approved_order, is_invoice, is_order, is_receipt
from procura.streaming.folded import Totals, apply_delivery, read_totals
from procura.streaming.ledger_stream import (
    ACTIVITY_KEYS,
    ORDER_ITEM_KEYS,
    daily_activity_contribution,
    order_item_contribution,
)

CO = "company_code"
EXACT = "decimal(38,10)"  # sums that leave nothing behind when a share is taken back


def order_values(root: str, account: str = GOODS_RECEIVED_ACCOUNT, buckets: int = 16) -> Totals:
    """Per purchase order, how many lines of each stage have each amount or date.

    Counting values, rather than keeping the greatest, lets the next one return
    when the greatest is withdrawn.
    """

    def share(rows: DataFrame) -> DataFrame:
        stage = (F.when(is_approved_order(account), "approved").when(is_order(account), "requested")
                 .when(is_receipt(account), "received").when(is_invoice(account), "invoiced"))
        return (rows.withColumn("stage", F.when(F.col("order_no").isNotNull(), stage)).select(
            "id", "modified_at", CO, F.pmod(F.xxhash64("order_no"), F.lit(buckets)).cast("int").alias("bucket"), "order_no", "stage",
            F.when(F.col("stage") == "approved", -F.col("amount_cur")).alias("amount"),
            F.when(F.col("stage").isin("received", "invoiced"), F.col("doc_date")).alias("at"),
            F.col("stage").isNotNull().cast("long").alias("n")))

    return Totals(root, ("bucket",), (CO, "bucket", "order_no", "stage", "amount", "at"), share)


def order_board(spark: SparkSession, values: Totals) -> DataFrame:
    """Stage, approved amount, greatest approved line, latest receipt and latest invoice of every order."""
    stage = F.col("stage")
    return (
        read_totals(spark, values).groupBy(CO, "order_no").agg(
            F.collect_set("stage").alias("stages"),
            F.coalesce(F.sum(F.col("amount") * F.col("n")), F.lit(0.0)).alias("approved_amount"),
            F.max("amount").alias("top_amount"),
            F.max(F.when(stage == "received", F.col("at"))).alias("last_receipt"),
            F.max(F.when(stage == "invoiced", F.col("at"))).alias("last_invoice"))
        .select(CO, "order_no",
                F.filter(F.array(*map(F.lit, ("invoiced", "received", "approved", "requested"))),
                         lambda s: F.array_contains("stages", s))[0].alias("stage"),
                "approved_amount", "top_amount", "last_receipt", "last_invoice"))


def spend_cube(root: str, account: str = GOODS_RECEIVED_ACCOUNT) -> Totals:
    """Invoiced lines, units and amount per company, month, creditor and item, stored by company and month."""

    def share(rows: DataFrame) -> DataFrame:
        counts = F.coalesce(is_invoice(account), F.lit(False))
        return rows.select(
            "id", "modified_at", CO, month_text("doc_date").alias("month"), "creditor", "item", counts.cast("long").alias("n"),
            *(F.when(counts, F.col(c)).otherwise(0).cast(EXACT).alias(c) for c in ("units", "amount")))

    return Totals(root, (CO, "month"), (CO, "month", "creditor", "item"), share, small=True)


def read_spend_cube(spark: SparkSession, cube: Totals) -> DataFrame:
    return read_totals(spark, cube).select(CO, "month", "creditor", "item", F.col("n").alias("lines"),
                                           F.col("units").cast("double").alias("units"),
                                           F.col("amount").cast("double").alias("amount"))


def _in_buckets(root: str, keys: list[str], share: Callable[[DataFrame], DataFrame], buckets: int = 4) -> Totals:
    """Totals by ``keys`` in parts of about the same size."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    return Totals(root, ("bucket",), ("bucket", *keys), lambda rows: share(rows).withColumn("bucket", bucket))


def daily_activity(root: str) -> Totals:
    """Lines and units booked per company, day and line class."""
    return _in_buckets(root, ACTIVITY_KEYS, daily_activity_contribution)


def read_daily_activity(spark: SparkSession, activity: Totals) -> DataFrame:
    return read_totals(spark, activity).select(*ACTIVITY_KEYS, F.col("n").alias("lines"), F.col("units").cast("double").alias("units"))


def order_item_units(root: str) -> Totals:
    """Ordered, received and invoiced units per order item."""
    return _in_buckets(root, ORDER_ITEM_KEYS, order_item_contribution)


def read_order_item_units(spark: SparkSession, units: Totals) -> DataFrame:
    return read_totals(spark, units).select(
        *ORDER_ITEM_KEYS, *(F.col(c).cast("double").alias(c) for c in ("ordered_units", "received_units", "invoiced_units")))


def folding_step(totals: Totals) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings ``totals`` up to date; running a batch again changes nothing."""
    return lambda batch, _: apply_delivery(totals, batch)
