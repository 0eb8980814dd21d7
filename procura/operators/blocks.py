"""Building blocks of the three-way match.

Each block takes the *current* ledger (see :mod:`procura.operators.ledger`)
and the master tables, and returns a lazy DataFrame.  Every join and group
key starts with ``company_code``: companies never match each other's orders,
items or codes.  Aggregates are written before joins wherever the result
allows it, so joins see one row per key instead of one per ledger line.

Skew: the big keys are (company, order, item).  Aggregations are partial
(map-side combine), so a hot key only costs one row per map task in the
shuffle; joins of a hot key against a one-row-per-key aggregate are split
by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import filters
from procura.functions.exprs import (
    GOODS_RECEIVED_ACCOUNT,
    safe_div,
    signed_units_by_origin,
    unit_factor,
)
from procura.operators.ledger import is_approved_order, is_invoice, is_order, is_receipt

CO = "company_code"


def unsettled_terms(payment_terms: DataFrame) -> DataFrame:
    """Payment terms (type W) that are neither settled, matched nor batched."""
    return payment_terms.where(
        (F.col("type") == "W")
        & F.col("status").isNotNull()
        & (F.col("status") != "V")
        & F.col("order_no").isNotNull()
        & F.col("entry_no").isNull()
        & F.col("invoice_no").isNull()
        & F.col("match_id").isNull()
        & (F.col("batch_no") == 0)
    )


def blocked_terms(payment_terms: DataFrame, creditor: str | None = None) -> DataFrame:
    """Per company and order: the highest blocked flag among its unsettled terms."""
    terms = filters.apply(unsettled_terms(payment_terms), filters.eq("creditor", creditor))
    return terms.groupBy(CO, "order_no").agg(F.max("blocked").alias("blocked"))


def approved_order_lines(
    current: DataFrame,
    order_lines: DataFrame,
    vat_codes: DataFrame,
    supplier_items: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
    creditor: str | None = None,
) -> DataFrame:
    """Approved purchase-order rows with their order line, VAT code and supplier terms, in packs.

    One row per approved row and matching supplier-terms row.
    """
    approved = filters.apply(current.where(is_approved_order(account)), filters.eq("creditor", creditor))
    orders = approved.select(
        "id", CO, "order_no", "line_no", "item", "creditor", "subtype", "entry_guid",
        "units", "amount_cur", "vat_amount", "vat_code", "currency", "rate",
    )
    lines = order_lines.select(CO, "order_no", "line_no", "unit_factor", "price")
    vat = vat_codes.select(CO, F.col("code").alias("vat_code"), F.col("percent").alias("vat_percent"),
                           F.col("kind").alias("vat_kind"))
    terms = supplier_items.select(CO, "item", "creditor", "supplier_item", "pack_size")
    joined = (
        orders.join(lines, [CO, "order_no", "line_no"], "inner")
        .join(vat, [CO, "vat_code"], "inner")
        .join(terms, [CO, "item", "creditor"], "inner")
    )
    factor = unit_factor("unit_factor", "pack_size")
    return joined.select(
        "id", CO, "order_no", "item",
        F.col("subtype").alias("direction"),
        "entry_guid", "supplier_item",
        factor.alias("factor"),
        (-F.col("units")).alias("ordered_units"),
        (-F.col("units") / factor).alias("ordered_packs"),
        (-F.col("amount_cur")).alias("amount"),
        "vat_amount",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        "vat_code", "vat_percent", "vat_kind", "currency", "rate",
    )


def order_totals(approved: DataFrame) -> DataFrame:
    """Approved ordered quantities, amounts and VAT per company, order, item and supplier item code."""
    return approved.groupBy(CO, "order_no", "item", "supplier_item").agg(
        F.max("factor").alias("factor"),
        F.sum("ordered_packs").alias("ordered_packs"),
        F.sum("ordered_units").alias("ordered_units"),
        F.sum("amount").alias("amount"),
        F.sum("vat_amount").alias("vat_amount"),
        F.max("price").alias("price"),
        F.max("vat_code").alias("vat_code"),
        F.max("currency").alias("currency"),
        F.max("rate").alias("rate"),
    )


def linked_line(order_lines: DataFrame, prefix: str = "ll_") -> DataFrame:
    """Order lines keyed by company and line GUID for the receipt -> order line link.

    A line GUID is unique, so the link never multiplies rows; whether the
    linked line belongs to the same order is a data-quality question (see the
    orphan-link check).
    """
    cols = ["unit_factor", "packs", "price", "net", "gross", "vat_code", "line_text", "delivery_date",
            "order_no", "item", "id"]
    return order_lines.select(CO, F.col("line_guid").alias("linked_guid"), *[F.col(c).alias(prefix + c) for c in cols])


def receipt_details(
    current: DataFrame,
    order_headers: DataFrame,
    supplier_items: DataFrame,
    order_lines: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """Each goods-receipt line with header, supplier terms and linked order line, in packs."""
    receipts = current.where(is_receipt(account)).select(
        "id", CO, "order_no", "item", "creditor", "subtype", "units", "linked_guid"
    )
    headers = order_headers.select(CO, "order_no", F.col("currency").alias("h_currency"),
                                   F.col("rate").alias("h_rate"))
    terms = supplier_items.select(CO, "item", "creditor", "supplier_item", "pack_size")
    joined = (
        receipts.join(headers, [CO, "order_no"], "inner")
        .join(terms, [CO, "item", "creditor"], "inner")
        .join(linked_line(order_lines), [CO, "linked_guid"], "left")
    )
    factor = unit_factor("ll_unit_factor", "pack_size")
    packs = -F.col("units") / factor
    return joined.select(
        "id", CO, "order_no", "item", "supplier_item",
        factor.alias("factor"),
        F.when(F.col("subtype") == "A", packs).otherwise(F.lit(0.0)).alias("received_packs"),
        F.when(F.col("subtype") == "J", packs).otherwise(F.lit(0.0)).alias("returned_packs"),
        safe_div("ll_net", "ll_packs").alias("net_per_pack"),
        safe_div(F.col("ll_gross") - F.col("ll_net"), "ll_packs").alias("vat_per_pack"),
        safe_div("ll_gross", "ll_packs").alias("gross_per_pack"),
        F.col("h_currency").alias("currency"),
        F.col("h_rate").alias("rate"),
        F.col("ll_price").alias("price"),
        F.col("ll_vat_code").alias("vat_code"),
    )


def invoice_rows(current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT) -> DataFrame:
    return current.where(is_invoice(account))


def _invoiced_aggs(with_total: bool) -> list:
    aggs = []
    if with_total:
        aggs.append(F.sum("units").alias("total_units"))
    aggs += [
        F.sum(signed_units_by_origin("units", "origin", returns=False)).alias("invoiced_units"),
        F.sum(signed_units_by_origin("units", "origin", returns=True)).alias("returns_units"),
        F.sum("amount_cur").alias("amount_cur"),
        F.sum(safe_div("vat_amount", "rate")).alias("vat_home"),
    ]
    return aggs


def invoiced_by_creditor(
    current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT, creditor: str | None = None,
    order_no: str | None = None,
) -> DataFrame:
    """Invoiced and returned units, amount and VAT per company, order, creditor and item."""
    inv = filters.apply(invoice_rows(current, account), filters.eq("creditor", creditor),
                        filters.eq("order_no", order_no))
    return inv.groupBy(CO, "order_no", "creditor", "item").agg(*_invoiced_aggs(False))


def invoiced_by_item(
    current: DataFrame, account: str = GOODS_RECEIVED_ACCOUNT, creditor: str | None = None
) -> DataFrame:
    """Invoiced, returned and all units, amount and VAT per company, order and item."""
    inv = filters.apply(invoice_rows(current, account), filters.eq("creditor", creditor))
    return inv.groupBy(CO, "order_no", "item").agg(*_invoiced_aggs(True))


def order_receipt_totals(
    current: DataFrame,
    supplier_items: DataFrame,
    order_lines: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
    creditor: str | None = None,
) -> DataFrame:
    """Ordered, received and returned quantities per company, order and item, in packs and units.

    Each ledger row finds its order line by its own GUID (order rows) or its
    link (receipts), within the same company and order; line GUIDs are
    unique, so neither join multiplies rows.  Supplier-terms rows do multiply
    (one combination per terms row), as the line-level open test expects.
    """
    rows = filters.apply(
        current.where((is_order(account) | is_receipt(account))),
        filters.eq("creditor", creditor),
    ).select(CO, "order_no", "item", "creditor", "kind", "subtype", "units", "entry_guid", "linked_guid")
    by_entry = order_lines.select(CO, "order_no", F.col("line_guid").alias("entry_guid"),
                                  F.col("unit_factor").alias("f_entry"), F.lit(True).alias("_by_entry"))
    by_link = order_lines.select(CO, "order_no", F.col("line_guid").alias("linked_guid"),
                                 F.col("unit_factor").alias("f_link"))
    terms = supplier_items.select(CO, "item", "creditor", "pack_size")
    joined = (
        rows.join(terms, [CO, "item", "creditor"], "inner")
        .join(by_entry, [CO, "order_no", "entry_guid"], "left")
        .join(by_link, [CO, "order_no", "linked_guid"], "left")
    )
    # The line matched by the row's own GUID wins over the linked one.
    line_factor = F.when(F.col("_by_entry").isNotNull(), F.col("f_entry")).otherwise(F.col("f_link"))
    factor = unit_factor(line_factor, "pack_size")
    units = -F.col("units")
    goods = F.col("kind").isin("N", "X")
    ordered = F.col("kind") == "B"
    zero = F.lit(0.0)

    def s(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), zero)

    return joined.groupBy(CO, "order_no", "item").agg(
        s(goods & (F.col("subtype") == "A"), units / factor).alias("received_packs"),
        s(goods & (F.col("subtype") == "J"), units / factor).alias("returned_packs"),
        s(goods & (F.col("subtype") == "A"), units).alias("received_units"),
        s(goods & (F.col("subtype") == "J"), units).alias("returned_units"),
        s(ordered, units / factor).alias("ordered_packs"),
        s(ordered, units).alias("ordered_units"),
    )


def received_units(
    current: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
    date_from=None,
    date_to=None,
    creditor: str | None = None,
) -> DataFrame:
    """Total received units (receipts and returns alike) per company, order and item."""
    rec = filters.apply(
        current.where(is_receipt(account)),
        filters.range_or_point("doc_date", date_from, date_to),
        filters.eq("creditor", creditor),
    )
    return rec.groupBy(CO, "order_no", "item").agg((-F.sum("units")).alias("total_received_units"))


LATEST_LINE_FIELDS = ["id", "unit_factor", "packs", "price", "net", "gross", "vat_code", "line_text"]


def latest_order_line(order_lines: DataFrame, order_headers: DataFrame, creditor: str | None = None) -> DataFrame:
    """Per company, order, item and direction the order line with the highest id.

    ``max_by`` picks the row inside the aggregate, so no second join back to
    the order lines is needed.  ``creditor`` keeps the orders of that
    creditor's headers.
    """
    headers = filters.apply(order_headers, filters.eq("creditor", creditor)).select(CO, "order_no").distinct()
    lines = order_lines.where(F.col("packs") != 0).join(headers, [CO, "order_no"], "left_semi")
    lines = lines.withColumn("direction", F.when(F.col("packs") < 0, "J").otherwise("A"))
    picked = lines.groupBy(CO, "order_no", "item", "direction").agg(
        F.max_by(F.struct(*LATEST_LINE_FIELDS), "id").alias("l")
    )
    return picked.select(CO, "order_no", "item", "direction", *[F.col("l." + c).alias(c) for c in LATEST_LINE_FIELDS])


def receipt_group_rows(
    current: DataFrame,
    order_lines: DataFrame,
    order_headers: DataFrame,
    articles: DataFrame,
    supplier_items: DataFrame,
    vat_codes: DataFrame,
    account: str = GOODS_RECEIVED_ACCOUNT,
    creditor: str | None = None,
    date_from=None,
    date_to=None,
    other_company_links: bool = False,
) -> DataFrame:
    """Receipts of the item-level report with header, article, VAT code,
    latest and linked order line attached, one row per receipt key and
    supplier-terms row.

    Every measure of the item-level report is a sum, or a maximum, over the
    receipts of a (company, order, direction, item) group of values that are
    constant for a given (creditor, VAT code, linked order line).  So the
    receipts are first reduced to those keys with a partial aggregation;
    the joins then run over one row per key instead of one per receipt.
    ``units``, ``amount`` and ``vat_amount`` are the key's sums; dates,
    references and texts its maxima; ``lines`` counts its receipts.
    ``other_company_links`` follows links to another company's order line too.
    """
    receipts = filters.apply(
        current.where(is_receipt(account) & (F.col("units") != 0)),
        filters.eq("creditor", creditor),
        filters.range_or_point("doc_date", date_from, date_to),
    ).withColumnRenamed("subtype", "direction")
    keyed = receipts.groupBy(CO, "order_no", "direction", "item", "creditor", "vat_code", "linked_guid").agg(
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
        F.sum("vat_amount").alias("vat_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.max("doc_date").alias("doc_date"),
        F.max("due_date").alias("due_date"),
        F.max("doc_no").alias("doc_no"),
        F.max(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
        F.max("account").alias("account"),
        F.max("project").alias("project"),
    )
    headers = order_headers.select(CO, "order_no", F.col("currency").alias("h_currency"),
                                   F.col("rate").alias("h_rate"), F.col("creditor").alias("h_creditor"))
    # articles and vat_codes hold one row per key (repeats are exact copies,
    # and no row is stored twice), so these joins never multiply receipts.
    arts = articles.select(CO, "item", F.col("description").alias("item_description"))
    vat = vat_codes.select(CO, F.col("code").alias("vat_code"), F.col("percent").alias("r_vat_percent"),
                           F.col("kind").alias("r_vat_kind"))
    latest = latest_order_line(order_lines, order_headers, creditor)
    latest = latest.select(CO, "order_no", "item", "direction",
                           *[F.col(c).alias("lt_" + c) for c in LATEST_LINE_FIELDS])
    terms = supplier_items.select(CO, "item", "creditor", "supplier_item", "pack_size",
                                  "purchase_vat_code")
    linked, link = linked_line(order_lines), [CO, "linked_guid"]
    if other_company_links:
        linked, link = linked.drop(CO), ["linked_guid"]
    return (
        keyed.join(headers, [CO, "order_no"], "inner")
        .join(arts, [CO, "item"], "inner")
        .join(vat, [CO, "vat_code"], "inner")
        .join(latest, [CO, "order_no", "item", "direction"], "inner")
        .join(terms, [CO, "item", "creditor"], "inner")
        .join(linked, link, "left")
        .withColumn("factor", unit_factor("ll_unit_factor", "pack_size"))
    )


def receipt_groups(rows: DataFrame) -> DataFrame:
    """Received packs, units and unit-weighted order price per company, order, direction and item."""
    units = -F.col("units")
    price = F.coalesce(F.col("ll_price"), F.col("lt_price"))
    return (
        rows.groupBy(CO, "order_no", "direction", "item")
        .agg(
            F.sum(units / F.col("factor")).alias("received_packs"),
            F.sum(units).alias("received_units"),
            F.sum(price * units).alias("_pw"),
            F.sum("units").alias("_units"),
        )
        .where(F.col("_units") != 0)
        .select(CO, "order_no", "direction", "item", "received_packs", "received_units",
                safe_div("_pw", "received_units").alias("item_price"))
    )
