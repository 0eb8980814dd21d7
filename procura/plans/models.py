"""Learned estimates: when will an open receipt be invoiced, and which
receipt and invoice lines look unusual.

Both models are grouped statistics that Spark computes with partial
aggregation (quantile sketches), so training is one pass over the ledger
and scoring is a join against one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT, days_between, ts_literal
from procura.operators.ledger import is_invoice, is_receipt

CO = "company_code"
ITEM_KEY = [CO, "order_no", "item"]

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# --- invoice delay ----------------------------------------------------------------

def invoice_delay_examples(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    """Training examples: per order item with a goods receipt and an invoice,
    the days from the first receipt to the first invoice, with its creditor."""
    rows = current.where(F.col("order_no").isNotNull() & (is_receipt(account) | is_invoice(account)))
    r = is_receipt(account) & (F.col("subtype") == "A")
    per_item = rows.groupBy(*ITEM_KEY).agg(
        F.min(F.when(r, F.col("doc_date"))).alias("first_receipt"),
        F.min(F.when(is_invoice(account), F.col("doc_date"))).alias("first_invoice"),
        F.max(F.when(r, F.col("creditor"))).alias("creditor"),
    )
    return per_item.where(
        F.col("first_receipt").isNotNull() & F.col("first_invoice").isNotNull()
    ).withColumn("days", days_between("first_receipt", "first_invoice"))


QUANTILES = [i / 100 for i in range(101)]


def fit_invoice_delay(examples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quantiles of the delay per (company, creditor), per company and overall.

    One row per level key: ``level`` ('creditor', 'company', 'global'),
    ``company_code``, ``creditor``, ``n`` and ``days`` (the 0th to 100th
    percentile).  The number of examples decides how much a level counts.
    """
    days = F.percentile_approx("days", QUANTILES, accuracy).cast("array<double>").alias("days")
    n = F.count(F.lit(1)).alias("n")
    none = F.lit(None).cast("string")
    return (
        examples.groupBy(CO, "creditor").agg(n, days).select(F.lit("creditor").alias("level"), CO, "creditor", "n", "days")
        .unionByName(examples.groupBy(CO).agg(n, days).select(
            F.lit("company").alias("level"), CO, none.alias("creditor"), "n", "days"))
        .unionByName(examples.agg(n, days).select(
            F.lit("global").alias("level"), none.alias(CO), none.alias("creditor"), "n", "days"))
    )


def _blend(own: Column, n: Column, wider: Column, support: float) -> Column:
    """Quantiles of a group leaning on the wider group's where it has few examples."""
    mixed = F.zip_with(own, wider, lambda a, b: (n * a + support * b) / (n + support))
    return F.coalesce(mixed, wider)


def predict_invoice_delay(
    lines: DataFrame, model: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF, support: float = 20.0
) -> DataFrame:
    """Predicted days from receipt to invoice for each line still waiting at ``as_of``.

    The prediction is the median of those delays that are longer than the
    line has waited; a line that has waited longer than any is due now.
    Without ``as_of`` lines are judged at their receipt.
    """
    cred = model.where(F.col("level") == "creditor").select(
        CO, "creditor", F.col("days").alias("_c"), F.col("n").alias("_cn"))
    comp = model.where(F.col("level") == "company").select(CO, F.col("days").alias("_k"), F.col("n").alias("_kn"))
    # The overall quantiles are one row: an uncorrelated scalar subquery.
    glob = model.where(F.col("level") == "global").select(F.max("days")).scalar()
    waited = F.greatest(days_between("doc_date", ts_literal(as_of)), F.lit(0)) if as_of else F.lit(0)
    level = F.when(F.col("_c").isNotNull(), "creditor").when(F.col("_k").isNotNull(), "company").otherwise("global")
    j = (
        lines.withColumn("_global", glob).join(cred, [CO, "creditor"], "left").join(comp, CO, "left")
        .withColumn("_company", _blend(F.col("_k"), F.col("_kn"), F.col("_global"), support))
        .withColumn("_days", _blend(F.col("_c"), F.col("_cn"), F.col("_company"), support))
        .withColumn("_waited", waited.cast("double"))
        .withColumn("_longer", F.filter("_days", lambda d: d > F.col("_waited")) if as_of else F.col("_days"))
        .withColumn("_middle", F.try_element_at("_longer", F.greatest(F.lit(1), F.ceil(F.size("_longer") / 2)).cast("int")))
        .withColumn("predicted_days", F.when(F.col("_days").isNotNull(), F.coalesce("_middle", "_waited")))
    )
    return j.select(
        *lines.columns,
        "predicted_days",
        level.alias("model_level"),
        F.timestamp_micros(F.unix_micros("doc_date") + (F.col("predicted_days") * 86_400_000_000).cast("long")).alias(
            "expected_invoice_date"),
        (F.col("predicted_days") - F.col("_waited")).alias("remaining_days"),
    )


def held_out_error(examples: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Mean absolute error on held-out order items of the model and of the
    single global median, for judging whether the grouping helps."""
    bucket = (F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in ITEM_KEY])) % 1000) / 1000.0
    tagged = examples.withColumn("_test", bucket < test_share)
    model = fit_invoice_delay(tagged.where(~F.col("_test")))
    test = tagged.where(F.col("_test")).select(*ITEM_KEY, "creditor", "days",
                                               F.col("first_receipt").alias("doc_date"))
    scored = predict_invoice_delay(test, model, as_of=None)
    glob = F.element_at(model.where(F.col("level") == "global").select(F.max("days")).scalar(), 51)
    return scored.withColumn("_g", glob).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_days") - F.col("days"))).alias("model_mae"),
        F.avg(F.abs(F.col("_g") - F.col("days"))).alias("global_mae"),
    )


# --- anomaly scores -----------------------------------------------------------------

FEATURES = ("quantity", "price", "timing")


def _features(current: DataFrame, account: str) -> DataFrame:
    lines = current.where((is_receipt(account) | is_invoice(account)) & (F.col("units") != 0))
    return lines.select(
        "id", CO, "creditor", "item", "doc_date",
        F.when(is_receipt(account), "receipt").otherwise("invoice").alias("row_class"),
        F.log1p(F.abs("units")).alias("quantity"),
        F.log1p(F.abs(F.col("amount") / F.col("units"))).alias("price"),
        days_between("doc_date", "created_at").alias("timing"),
    )


# Spreads below these say nothing: 5% of units or price, and one day.
LEAST_SPREAD = {"quantity": 0.05, "price": 0.05, "timing": 1.0}


def receipt_anomaly_scores(
    current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT, support: float = 2.0, accuracy: int = 1000
) -> DataFrame:
    """Robust z-scores of quantity, unit price and booking delay per line.

    Each line is compared with the lines of its (company, row class,
    creditor, item).  The median and spread of such a group lean on those of
    the (company, row class, item) group, and these on the company's, as if
    ``support`` of the wider group's lines belonged to the narrower one.
    Medians and median absolute deviations come from quantile sketches (two
    passes: medians, then deviations).  ``score`` is the largest of the three
    z-scores; ``group_lines`` is the size of the line's own group.
    """
    f = _features(current, account)
    levels = [
        ("company", [CO, "row_class"]),
        ("item", [CO, "row_class", "item"]),
        ("pair", [CO, "row_class", "creditor", "item"]),
    ]
    scored = f
    for name, keys in levels:
        med = f.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_{name}_n"),
            *[F.percentile_approx(x, 0.5, accuracy).alias(f"_{name}_med_{x}") for x in FEATURES],
        )
        dev = f.join(med, keys, "inner").groupBy(*keys).agg(
            *[F.percentile_approx(F.abs(F.col(x) - F.col(f"_{name}_med_{x}")), 0.5, accuracy).alias(
                f"_{name}_mad_{x}") for x in FEATURES]
        )
        scored = scored.join(med, keys, "left").join(dev, keys, "left")
    for x in FEATURES:
        for what in ("med", "mad"):
            value = F.col(f"_company_{what}_{x}")
            for name in ("item", "pair"):
                n = F.col(f"_{name}_n")
                value = F.coalesce((n * F.col(f"_{name}_{what}_{x}") + support * value) / (n + support), value)
            scored = scored.withColumn(f"_{what}_{x}", value)
    z = [(F.abs(F.col(x) - F.col(f"_med_{x}")) / F.greatest(1.4826 * F.col(f"_mad_{x}"), F.lit(LEAST_SPREAD[x]))).alias(
        f"z_{x}") for x in FEATURES]
    result = scored.select("id", CO, "row_class", "creditor", "item", "doc_date",
                           F.coalesce("_pair_n", F.lit(1)).alias("group_lines"), *z)
    return result.withColumn("score", F.greatest(*[F.col(f"z_{x}") for x in FEATURES]))
