"""Data-quality checks: what the purchasing reports cannot use, and why.

Each check is an anti-join or a grouped count against the master tables;
none of them collects anything to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.operators.ledger import is_invoice, is_order, is_receipt, row_class_any_account

CO = "company_code"


def _reasons(*pairs) -> F.Column:
    """Array of the reason labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in pairs]))


def orphan_receipt_links(current: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Receipt lines whose order-line link is missing or points at another order or item."""
    receipts = current.where(
        (row_class_any_account() == "receipt") & F.col("linked_guid").isNotNull()
    ).select("id", CO, "order_no", "item", "linked_guid")
    lines = order_lines.select(
        F.col("line_guid").alias("linked_guid"), F.col(CO).alias("_co"), F.col("order_no").alias("_po"),
        F.col("item").alias("_item"), F.lit(True).alias("_found"),
    )
    j = receipts.join(lines, "linked_guid", "left")
    same_order = F.coalesce((F.col("_co") == F.col(CO)) & (F.col("_po") == F.col("order_no")), F.lit(False))
    same_item = F.coalesce(F.col("_item") == F.col("item"), F.lit(False))
    status = (
        F.when(F.col("_found").isNull(), "missing")
        .when(~same_order, "other_order")
        .when(~same_item, "other_item")
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "id", CO, "order_no", "item", "linked_guid", "status"
    )


def unknown_vat_codes(
    current: DataFrame, order_lines: DataFrame, supplier_items: DataFrame, vat_codes: DataFrame
) -> DataFrame:
    """VAT codes used on ledger lines, order lines or supplier terms that the company does not define."""
    known = vat_codes.select(CO, F.col("code").alias("vat_code")).distinct()
    uses = (
        current.select(F.lit("ledger").alias("source"), CO, "vat_code")
        .unionByName(order_lines.select(F.lit("order_lines").alias("source"), CO, "vat_code"))
        .unionByName(supplier_items.select(F.lit("supplier_items").alias("source"), CO,
                                           F.col("purchase_vat_code").alias("vat_code")))
        .where(F.col("vat_code").isNotNull())
    )
    # Count first (partial aggregation), then drop the known codes.
    counted = uses.groupBy("source", CO, "vat_code").agg(F.count(F.lit(1)).alias("uses"))
    return counted.join(known, [CO, "vat_code"], "left_anti").select("source", CO, "vat_code", "uses")


def supplier_item_conflicts(supplier_items: DataFrame) -> DataFrame:
    """Item and creditor pairs with several supplier-terms rows."""
    return (
        supplier_items.groupBy(CO, "item", "creditor")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.sort_array(F.collect_set("supplier_item")).alias("codes"),
            F.sort_array(F.collect_set("pack_size")).alias("pack_sizes"),
        )
        .where(F.col("terms") >= 2)
    )


def duplicate_order_numbers(order_headers: DataFrame) -> DataFrame:
    """Order numbers used by more than one company."""
    pairs = order_headers.select("order_no", CO).distinct()
    return (
        pairs.groupBy("order_no")
        .agg(F.sort_array(F.collect_list(CO)).alias("companies"), F.count(F.lit(1)).alias("n_companies"))
        .where(F.col("n_companies") >= 2)
    )


def order_header_line_gaps(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders with lines but no header, and headers without lines."""
    lines = order_lines.groupBy(CO, "order_no").agg(F.count(F.lit(1)).alias("_n"))
    headers = order_headers.select(CO, "order_no").distinct().withColumn("_h", F.lit(True))
    j = lines.join(headers, [CO, "order_no"], "full_outer")
    return j.where(F.col("_n").isNull() | F.col("_h").isNull()).select(
        CO, "order_no",
        F.when(F.col("_h").isNull(), "no_header").otherwise("no_lines").alias("issue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("lines"),
    )


def ledger_version_report(ledger: DataFrame) -> DataFrame:
    """Per company: rows delivered, exact repeats, superseded versions and current lines.

    Three partial aggregations (per version, per line, per company) instead
    of exact distinct counts over the whole company.
    """
    versions = ledger.groupBy(CO, "id", "modified_at").agg(F.count(F.lit(1)).alias("_rows"))
    lines = versions.groupBy(CO, "id").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return lines.groupBy(CO).agg(
        F.sum("_rows").alias("delivered"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated"),
        (F.sum("_versions") - F.count(F.lit(1))).alias("superseded"),
        F.count(F.lit(1)).alias("current"),
    )


def ledger_validation(
    current: DataFrame, companies: DataFrame, vat_codes: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT
) -> tuple[DataFrame, DataFrame]:
    """Split the checked ledger lines into (flagged, passed).

    Checked lines are order, receipt and invoice rows on the account.
    ``flagged`` carries the reasons in a fixed order; ``passed`` holds every
    other current line unchanged (unchecked lines included).
    """
    known_co = companies.select(CO).distinct().withColumn("_co_ok", F.lit(True))
    known_vat = vat_codes.select(CO, F.col("code").alias("vat_code")).distinct().withColumn("_vat_ok", F.lit(True))
    checked = is_order(account) | is_receipt(account) | is_invoice(account)
    j = current.join(known_co, CO, "left").join(known_vat, [CO, "vat_code"], "left")
    reasons = _reasons(
        ("unknown_company", F.col("_co_ok").isNull()),
        ("no_creditor", F.col("creditor").isNull()),
        ("no_order", F.col("order_no").isNull()),
        ("no_rate", F.col("rate").isNull() | (F.col("rate") == 0)),
        ("unknown_vat", F.col("vat_code").isNull() | F.col("_vat_ok").isNull()),
    )
    tagged = j.withColumn("reasons", F.when(checked, reasons).otherwise(F.array().cast("array<string>")))
    flagged = tagged.where(F.size("reasons") > 0).select("id", CO, "kind", "subtype", "reasons")
    passed = tagged.where(F.size("reasons") == 0).select(*current.columns)
    return flagged, passed


def receipt_drop_reasons(
    current: DataFrame,
    order_headers: DataFrame,
    articles: DataFrame,
    supplier_items: DataFrame,
    vat_codes: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """Why receipt lines never reach the open-receipts reports."""
    from procura.plans.open_receipts import terms_per_pair

    receipts = current.where(is_receipt(account)).select("id", CO, "order_no", "item", "creditor")
    headers = order_headers.select(CO, "order_no").distinct().withColumn("_h", F.lit(True))
    arts = articles.select(CO, "item").distinct().withColumn("_a", F.lit(True))
    terms = terms_per_pair(supplier_items, vat_codes).select(CO, "item", "creditor", "known_vat")
    j = (
        receipts.join(headers, [CO, "order_no"], "left")
        .join(arts, [CO, "item"], "left")
        .join(terms, [CO, "item", "creditor"], "left")
    )
    reasons = _reasons(
        ("no_order", F.col("order_no").isNull()),
        ("no_header", F.col("order_no").isNotNull() & F.col("_h").isNull()),
        ("no_article", F.col("_a").isNull()),
        ("no_terms", F.col("known_vat").isNull()),
        ("no_vat", F.col("known_vat").isNotNull() & ~F.col("known_vat")),
    )
    return (
        j.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("id", CO, "order_no", "item", "creditor", "reasons")
    )


# Which columns refer to which table's key.
REFERENCES = {
    ("order_headers", "order_no"): {"ledger": "order_no", "order_lines": "order_no", "payment_terms": "order_no"},
    ("articles", "item"): {"ledger": "item", "order_lines": "item", "supplier_items": "item"},
    ("vat_codes", "code"): {"ledger": "vat_code", "order_lines": "vat_code", "supplier_items": "purchase_vat_code"},
    ("order_lines", "line_guid"): {"ledger": "linked_guid"},
    ("journals", "journal"): {"journal_entries": "journal"},
    ("employee_companies", "employee"): {"captured_invoices": "employee"},
}


def reference_link_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference and company: values used, found exactly, found only loosely, and missing.

    Loosely, case and trailing blanks don't count.  ``tables`` holds the
    current ledger.  References stay within the company, except for employees,
    who have none.  Sources and targets are only counted by value, never joined.
    """
    found = []
    for name, table in tables.items():
        company = F.lit(None).cast("string") if name in ("captured_invoices", "employee_companies") else F.col(CO)
        values = [(f"{name}.{by[name]}", by[name], 1, False) for by in REFERENCES.values() if name in by]
        values += [(f"{source}.{column}", key, 0, True) for (target, key), by in REFERENCES.items() if target == name
                   for source, column in by.items()]
        found.append(table.select(company.alias(CO), F.inline(F.array(*(
            F.struct(F.lit(link).alias("link"), F.col(c).alias("value"), F.lit(n).alias("n"), F.lit(exists).alias("exists"))
            for link, c, n, exists in values)))).where("value IS NOT NULL"))
    by_text = reduce(DataFrame.unionByName, found).groupBy("link", CO, "value").agg(
        F.sum("n").alias("used"), F.max("exists").alias("exists"))
    loosely = by_text.groupBy("link", CO, F.lower(F.rtrim("value")).alias("text")).agg(
        F.sum("used").alias("used"), F.sum(F.when(F.col("exists"), F.col("used")).otherwise(0)).alias("exact"),
        F.max("exists").alias("exists"))
    return loosely.groupBy("link", CO).agg(
        F.sum("used").alias("used"), F.sum("exact").alias("exact"),
        F.sum(F.when(F.col("exists"), F.col("used") - F.col("exact")).otherwise(0)).alias("loose"),
        F.sum(F.when(F.col("exists"), 0).otherwise(F.col("used"))).alias("missing")).where("used > 0")
