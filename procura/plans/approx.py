"""Statistics that may be approximate: quantiles, distinct counts and heavy items.

``percentile_approx`` (a Greenwald-Khanna style summary) merges partial
sketches map side, so a company or creditor with a third of all rows adds one
sketch per map task to the shuffle, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, days_between
from procura.operators.ledger import is_receipt

CO = "company_code"


def lead_time_quantiles(
    current: DataFrame, order_headers: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of days from order to goods receipt.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size.
    """
    receipts = current.where(is_receipt(account) & (F.col("subtype") == "A"))
    headers = order_headers.select(CO, "order_no", "order_date")
    lead = days_between("order_date", "doc_date")
    return (
        receipts.join(headers, [CO, "order_no"], "inner")
        .withColumn("lead", lead)
        .groupBy(CO, "creditor")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.percentile_approx("lead", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(CO, "creditor", "receipts", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))
    )


def distinct_items_per_creditor(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Number of distinct items each creditor delivered, per company.

    A sketch within a hundredth takes 13 KB for every creditor in every task,
    more than the few items of most creditors.  So items are made distinct
    first, in rows that spill, and then counted: the number is exact.
    """
    receipts = current.where(is_receipt(account) & F.col("item").isNotNull())
    return (receipts.select(CO, "creditor", "item").distinct()
            .groupBy(CO, "creditor").agg(F.count("item").cast("double").alias("items")))


def heavy_items(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT, min_share: float = 0.01) -> DataFrame:
    """Items that make up at least ``min_share`` of their company's received units.

    One partial aggregation per (company, item) gives exact sums (tighter
    than the report needs); the company total is a window over that small
    per-item table, not over ledger rows.
    """
    receipts = current.where(is_receipt(account) & (F.col("subtype") == "A") & (F.col("units") < 0))
    per_item = receipts.groupBy(CO, "item").agg((-F.sum("units")).alias("units"))
    # Company totals as a one-row-per-company aggregate joined back, so no
    # task has to hold all items of a large company.
    totals = receipts.groupBy(CO).agg((-F.sum("units")).alias("_total"))
    return (
        per_item.join(totals, CO)
        .where(F.col("units") >= F.lit(min_share) * F.col("_total"))
        .select(CO, "item", "units")
    )
