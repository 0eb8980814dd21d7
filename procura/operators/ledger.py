"""The current ledger and its row classes.

The raw extract may deliver a line twice, and a line may come again with a
later ``modified_at`` carrying changed values.  Every report works on the
*current* ledger: per ``id`` the row with the greatest ``modified_at``
(rows equal in id and modified_at are copies, so the choice is unique).

Row classes on the goods-received account:

* order   - kind B, subtype A (ordered) or J (return ordered)
* receipt - kind N or X, subtype A (goods received) or J (goods returned)
* invoice - kind N or X, subtype T or Q
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "modified_at") -> DataFrame:
    """Keep per key the row with the greatest ``order_col``.

    One shuffle on the key.  ``row_number() == 1`` lets Spark insert a partial
    group-limit before the exchange, so repeated deliveries are dropped map
    side.  Keys are unique lines, so no key can be hot.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_ledger(ledger: DataFrame) -> DataFrame:
    """Per id the row with the greatest modified_at."""
    return latest_per_key(ledger, ["id"])


def is_order(account: str = GOODS_RECEIVED_ACCOUNT) -> Column:
    return (F.col("kind") == "B") & F.col("subtype").isin("A", "J") & (F.col("account") == account)


def is_receipt(account: str = GOODS_RECEIVED_ACCOUNT) -> Column:
    return (
        F.col("kind").isin("N", "X") & F.col("subtype").isin("A", "J") & (F.col("account") == account)
    )


def is_invoice(account: str = GOODS_RECEIVED_ACCOUNT) -> Column:
    return (
        F.col("kind").isin("N", "X") & F.col("subtype").isin("T", "Q") & (F.col("account") == account)
    )


def is_approved_order(account: str = GOODS_RECEIVED_ACCOUNT) -> Column:
    """Approved purchase-order row: approval class B/D/L, MRP version, checked and reviewed."""
    return (
        is_order(account)
        & F.col("free_field").isin("B", "D", "L")
        & (F.col("version") == "MRP")
        & (F.col("checked") == 1)
        & (F.col("reviewed") == 1)
    )


def row_class(account: str = GOODS_RECEIVED_ACCOUNT) -> Column:
    """'order', 'receipt', 'invoice' or 'other' (also for every other account)."""
    return (
        F.when(is_order(account), "order")
        .when(is_receipt(account), "receipt")
        .when(is_invoice(account), "invoice")
        .otherwise("other")
    )


def row_class_any_account() -> Column:
    """Row class from kind and subtype alone, whatever the account."""
    return (
        F.when((F.col("kind") == "B") & F.col("subtype").isin("A", "J"), "order")
        .when(F.col("kind").isin("N", "X") & F.col("subtype").isin("A", "J"), "receipt")
        .when(F.col("kind").isin("N", "X") & F.col("subtype").isin("T", "Q"), "invoice")
        .otherwise("other")
    )


def classify(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Add ``row_class`` and ``direction`` (subtype for orders and receipts, else null)."""
    rc = row_class(account)
    return current.withColumn("row_class", rc).withColumn(
        "direction",
        F.when(F.col("row_class").isin("order", "receipt"), F.col("subtype")),
    )
