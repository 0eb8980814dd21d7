"""Order lines and goods bookings stored by order item, so that joining them moves no rows.

Both tables are cut into the same buckets by company, order and item.  What
is ordered, received and invoiced per order item then comes together bucket
by bucket, as often as it is asked for, without another shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.operators.ledger import is_invoice, is_receipt

KEY = ("company_code", "order_no", "item")
ROWS_PER_BUCKET = 4_000_000  # some hundred MB of the stored columns
LEAST_BUCKETS, MOST_BUCKETS = 8, 65_536  # Spark allows 100,000 by default; beyond, buckets only grow
SIDES = ("receipt", "invoice")


@dataclass(frozen=True)
class OrderItemStore:
    """Names of the two bucketed tables."""

    order_lines: str
    bookings: str


def bucket_count(rows: int) -> int:
    """Buckets for the larger table: a power of two, so that stores of different sizes still fit together."""
    buckets = LEAST_BUCKETS
    while buckets * ROWS_PER_BUCKET < rows and buckets < MOST_BUCKETS:
        buckets *= 2
    return buckets


def _write(df: DataFrame, table: str, path: str, buckets: int) -> None:
    # Partitioned like the buckets, every bucket is one file.
    (df.dropna(subset=list(KEY)).repartition(buckets, *KEY)
     .write.bucketBy(buckets, *KEY).sortBy(*KEY).mode("errorifexists").option("path", path).saveAsTable(table))


def write_store(order_lines: DataFrame, current: DataFrame, path: str, name: str, buckets: int,
                account: str = GOODS_RECEIVED_ACCOUNT) -> OrderItemStore:
    """Store the order lines, and the receipts and invoices of ``account``, under ``path``.

    The tables are called ``name`` with an ending each.  Rows without an
    order or an item belong to no order item and are left out.
    """
    store = OrderItemStore(f"{name}_lines", f"{name}_bookings")
    _write(order_lines.select(*KEY, "line_no", "packs", "price", "net", "delivery_date"),
           store.order_lines, os.path.join(path, "order_lines"), buckets)
    side = F.when(is_receipt(account), SIDES[0]).when(is_invoice(account), SIDES[1])
    booked = current.withColumn("side", side).where("side IS NOT NULL")
    _write(booked.select(*KEY, "id", "side", "units", "amount", "doc_date"),
           store.bookings, os.path.join(path, "bookings"), buckets)
    return store


def positions(spark: SparkSession, store: OrderItemStore) -> DataFrame:
    """Per order item what is ordered, received and invoiced, and the value received but not yet invoiced.

    Receipts are stored with negated sign and come out positive.  An item
    that was never ordered, received or invoiced has 0 there, and null dates.
    """
    ordered = spark.table(store.order_lines).groupBy(*KEY).agg(
        F.count("*").alias("order_lines"), F.sum("net").alias("ordered_amount"), F.max("delivery_date").alias("delivery_date"))
    receipt = F.col("side") == SIDES[0]

    def total(column: str, received: bool):
        return F.sum(F.when(receipt, -F.col(column)) if received else F.when(~receipt, F.col(column)))

    booked = spark.table(store.bookings).groupBy(*KEY).agg(
        total("units", True).alias("received_units"), total("amount", True).alias("received_amount"),
        total("units", False).alias("invoiced_units"), total("amount", False).alias("invoiced_amount"),
        F.max(F.when(receipt, F.col("doc_date"))).alias("last_receipt"),
        F.max(F.when(~receipt, F.col("doc_date"))).alias("last_invoice"))
    amounts = ["ordered_amount", "received_units", "received_amount", "invoiced_units", "invoiced_amount"]
    joined = ordered.join(booked, list(KEY), "full").fillna(0.0, amounts).fillna(0, ["order_lines"])
    return joined.select(*KEY, "order_lines", *amounts, (F.col("received_amount") - F.col("invoiced_amount")).alias("uninvoiced_amount"),
                         "delivery_date", "last_receipt", "last_invoice")
