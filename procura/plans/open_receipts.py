"""Goods received but not (fully) invoiced: the open-receipts reports.

Two granularities:

* per receipt line (:func:`open_receipt_lines`, :func:`open_receipts_by_line`):
  a receipt or return line is listed while its order item is not fully
  invoiced.  Openness is judged per (company, order, item) in units: the
  creditor's invoiced units (or invoiced returns) against the receipts of
  the same direction, any creditor, over all time;
* per (company, order, direction, item) (:func:`open_receipt_groups`,
  :func:`open_receipts_by_item`): received units of the group against the
  item's invoiced units, scaled by the number of order-total rows.

Both are assembled from the blocks in :mod:`procura.operators.blocks`.
Every aggregate is computed before it is joined to the receipt rows, so no
join ever pairs receipt rows with order rows of the same item: the order
side is first reduced to one row per (company, order, item, direction) or
per order line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import filters
from procura.functions.exprs import (
    GOODS_RECEIVED_ACCOUNT,
    day_text,
    nonzero,
    nonzero_or_one,
    round3,
    safe_div,
    unit_factor,
)
from procura.functions.filters import ReceiptFilter
from procura.operators import blocks
from procura.operators.ledger import is_receipt

CO = "company_code"
ITEM_KEY = [CO, "order_no", "item"]

OPEN_LINE_COLUMNS = [
    CO, "receipt_id", "order_no", "item", "creditor", "direction", "doc_date",
    "received_units", "invoiced_units", "total_received_units",
]


def terms_per_pair(supplier_items: DataFrame, vat_codes: DataFrame) -> DataFrame:
    """Supplier terms reduced to one row per (company, item, creditor).

    ``n_terms`` counts all terms rows of the pair (receipt totals count once
    per row); ``known_vat`` tells whether any row has a purchase VAT code the
    company's VAT table defines, which a listed receipt needs.  The supplier
    item code and VAT of a pair come from such rows; the pack size (for
    units per pack) from any row.
    """
    vat = vat_codes.select(CO, F.col("code").alias("purchase_vat_code"),
                           F.col("percent").alias("t_vat_percent"), F.lit(True).alias("_known"))
    terms = supplier_items.join(vat, [CO, "purchase_vat_code"], "left")
    return terms.groupBy(CO, "item", "creditor").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.max("_known"), F.lit(False)).alias("known_vat"),
        F.max(F.when(F.col("_known"), F.col("supplier_item"))).alias("supplier_item"),
        F.max("pack_size").alias("pack_size"),
        F.min(nonzero_or_one(F.coalesce("pack_size", F.lit(0.0)))).alias("least_pack"),
        F.max(nonzero_or_one(F.coalesce("pack_size", F.lit(0.0)))).alias("greatest_pack"),
        F.max(F.when(F.col("_known"), F.col("t_vat_percent"))).alias("t_vat_percent"),
        F.min(F.when(F.col("_known"), F.col("t_vat_percent"))).alias("least_vat_percent"),
        F.max(F.when(F.col("_known"), F.col("purchase_vat_code"))).alias("purchase_vat_code"),
    )


def _approved_currency_match(
    current: DataFrame, receipts: DataFrame, masters: Mapping[str, DataFrame], currency: str, account: str
) -> DataFrame:
    """Receipts whose order currency equals ``currency``.

    A receipt's currencies are those of its matching approved order lines
    (same order, item and direction; the linked one when the receipt is
    linked); only where none of them has a currency does the header's count.
    Matches are found through two one-row-per-key aggregates, never through
    receipt x order-row pairs.
    """
    approved = blocks.approved_order_lines(
        current, masters["order_lines"], masters["vat_codes"], masters["supplier_items"], account
    ).where(F.col("currency").isNotNull())
    group_key = [CO, "order_no", "item", "direction"]
    match = F.max(F.col("currency") == F.lit(currency))
    by_group = approved.groupBy(*group_key).agg(match.alias("_m_group"))
    by_line = approved.groupBy(*group_key, F.col("entry_guid").alias("linked_guid")).agg(match.alias("_m_line"))
    r = receipts.join(by_group, group_key, "left").join(by_line, group_key + ["linked_guid"], "left")
    own = F.when(F.col("linked_guid").isNull(), F.col("_m_group")).otherwise(F.col("_m_line"))
    return r.where(F.coalesce(own, F.col("h_currency") == F.lit(currency), F.lit(False))).drop("_m_group", "_m_line")


RECEIPT_KEY = [CO, "order_no", "creditor", "item", "direction"]


def _receipts(current: DataFrame, flt: ReceiptFilter, account: str) -> DataFrame:
    """Receipt and return rows with an order number, under the creditor and order filters."""
    rows = current.where(is_receipt(account) & F.col("order_no").isNotNull())
    rows = filters.apply(rows, filters.eq("creditor", flt.creditor), filters.eq("order_no", flt.order_no))
    return rows.withColumnRenamed("subtype", "direction")


def open_receipt_keys(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """One row per open (company, order, creditor, item, direction) of the receipts.

    Openness depends only on this key: the creditor's invoiced units (A) or
    invoiced returns (J) of the order item against the units received (A)
    or returned (J) on the order item by any creditor over all time, each
    receipt counted once per supplier-terms row.  So the receipts are first
    reduced to their keys (a partial aggregation), every keyed table is
    joined at key level, and the receipt lines meet the result in one join.
    """
    headers = masters["order_headers"].select(
        CO, "order_no", F.col("currency").alias("h_currency"), F.col("rate").alias("h_rate")
    )
    articles = masters["articles"].select(CO, "item", F.col("description").alias("item_description"))
    terms = terms_per_pair(masters["supplier_items"], masters["vat_codes"])

    keys = _receipts(current, flt, account).groupBy(*RECEIPT_KEY).agg(F.sum(-F.col("units")).alias("_u"))
    with_terms = keys.join(terms, [CO, "item", "creditor"], "inner")
    totals = with_terms.groupBy(*ITEM_KEY, "direction").agg(
        F.sum(F.col("_u") * F.col("n_terms")).alias("total_received_units")
    )
    inv = blocks.invoiced_by_creditor(current, account, creditor=flt.creditor, order_no=flt.order_no).select(
        CO, "order_no", "creditor", "item",
        F.col("invoiced_units").alias("_inv_a"), F.col("returns_units").alias("_inv_j"),
    )
    k = (
        with_terms.where(F.col("known_vat"))
        .join(totals, [*ITEM_KEY, "direction"], "inner")
        .join(headers, [CO, "order_no"], "inner")
        .join(articles, [CO, "item"], "inner")
        .join(inv, [CO, "order_no", "creditor", "item"], "left")
        .withColumn(
            "invoiced_units",
            F.coalesce(F.when(F.col("direction") == "A", F.col("_inv_a")).otherwise(F.col("_inv_j")), F.lit(0.0)),
        )
    )
    is_open = F.when(
        F.col("direction") == "A", round3("invoiced_units") < round3("total_received_units")
    ).otherwise(F.abs(round3("invoiced_units")) < F.abs(round3("total_received_units")))
    return k.where(is_open).drop("_inv_a", "_inv_j", "_u", "known_vat")


def open_receipt_line_rows(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Open receipt lines with every receipt attribute the reports need.

    One row per receipt id.  ``received_units`` is the line's own (-units),
    ``invoiced_units`` and ``total_received_units`` those of its key (see
    :func:`open_receipt_keys`; pass ``keys`` to reuse an extended key table).
    Date and reference filters restrict the listed lines only, never the
    totals.
    """
    if keys is None:
        keys = open_receipt_keys(current, masters, flt, account)
    listed = filters.apply(
        _receipts(current, flt, account),
        filters.range_or_point("doc_date", flt.date_from, flt.date_to),
        filters.prefix("doc_no", flt.doc_prefix),
        filters.prefix("invoice_no", flt.invoice_prefix),
    )
    rows = listed.join(keys, RECEIPT_KEY, "inner")
    if flt.currency is not None:
        rows = _approved_currency_match(current, rows, masters, flt.currency, account)
    return rows.withColumns({"received_units": -F.col("units"), "receipt_id": F.col("id")})


def open_receipt_lines(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """Receipt and return lines of order items not yet fully invoiced, with the deciding totals."""
    return open_receipt_line_rows(current, masters, flt, account).select(*OPEN_LINE_COLUMNS)


def _order_side_per_line(approved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Approved order rows reduced to per-pack values, once per order line
    (for linked receipts) and once per order item and direction (unlinked)."""
    packs = nonzero_or_one("ordered_packs")
    vals = approved.select(
        CO, "order_no", "item", "direction", "entry_guid", "price", "currency", "rate", "vat_code",
        "vat_percent", "vat_kind",
        F.try_divide(F.col("amount"), packs).alias("net_pp"),
        F.try_divide(F.col("vat_amount"), packs).alias("vat_pp"),
        F.try_divide(F.col("amount") + F.col("vat_amount"), packs).alias("gross_pp"),
    )
    aggs = [F.max(c).alias("po_" + c) for c in
            ["price", "currency", "rate", "vat_code", "vat_percent", "vat_kind", "net_pp", "vat_pp", "gross_pp"]]
    aggs.append(F.lit(True).alias("po_found"))
    key = [CO, "order_no", "item", "direction"]
    per_line = vals.groupBy(*key, F.col("entry_guid").alias("linked_guid")).agg(*aggs)
    # The item level is the maximum over its lines: aggregate the (small)
    # per-line table again instead of the approved rows.
    po_cols = [c for c in per_line.columns if c.startswith("po_")]
    per_item = per_line.groupBy(*key).agg(*[F.max(c).alias(c) for c in po_cols])
    return per_line, per_item


def _lines_with_order_side(current: DataFrame, masters: Mapping[str, DataFrame], flt: ReceiptFilter,
                           account: str) -> DataFrame:
    """Open receipt lines with the values of their order line (``ll_``), approved order rows (``po_``),
    supplier terms, order totals and payment terms."""
    approved = blocks.approved_order_lines(
        current, masters["order_lines"], masters["vat_codes"], masters["supplier_items"], account,
        creditor=flt.creditor,
    )
    approved = filters.apply(approved, filters.eq("order_no", flt.order_no))
    per_line, per_item = _order_side_per_line(approved)
    key = [CO, "order_no", "item", "direction"]
    po_cols = [c for c in per_item.columns if c.startswith("po_")]
    totals = blocks.order_receipt_totals(
        current, masters["supplier_items"], masters["order_lines"], account, creditor=flt.creditor
    ).select(*ITEM_KEY, "ordered_packs", "ordered_units")
    terms_blocked = blocks.blocked_terms(masters["payment_terms"], creditor=flt.creditor)

    # Everything that depends only on the receipt key is attached to the
    # (small) key table, so the receipt lines are joined to it once.
    keys = (
        open_receipt_keys(current, masters, flt, account)
        .join(per_item.select(*key, *[F.col(c).alias("i_" + c) for c in po_cols]), key, "left")
        .join(totals, ITEM_KEY, "left")
        .join(terms_blocked, [CO, "order_no"], "left")
    )
    lines = open_receipt_line_rows(current, masters, flt, account, keys=keys)
    r = (
        lines.join(blocks.linked_line(masters["order_lines"]), [CO, "linked_guid"], "left")
        .join(per_line.select(*key, "linked_guid", *[F.col(c).alias("l_" + c) for c in po_cols]),
              key + ["linked_guid"], "left")
    )
    # The matching approved rows: the linked order line's, else the item's.
    # One projection for all derived columns keeps the (large) plan from
    # being re-analysed once per column.
    derived = {c: F.when(F.col("linked_guid").isNull(), F.col("i_" + c)).otherwise(F.col("l_" + c))
               for c in po_cols}
    derived["factor"] = unit_factor("ll_unit_factor", "pack_size")
    return r.withColumns(derived)


def open_receipts_by_line(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """The line-level open-receipts report with quantities in packs, price, VAT and amounts outstanding.

    Per open receipt line: ordered packs and units of the order item, the
    line's factor (its order line's units per pack, else the supplier's pack
    size, else 1), received and invoiced packs, and the amount outstanding
    = received packs x per-pack amount, where the per-pack amount is taken
    from the linked order line, else the approved order, else the receipt's
    own amount.  VAT and the amount including VAT follow the same fallbacks.
    Order-side values of a receipt are the maxima over its matching approved
    order rows.  Divisions by zero yield null and fall through to the next
    source.  Sorted by item.
    """
    r = _lines_with_order_side(current, masters, flt, account)
    packs = -F.col("units") / F.col("factor")
    vat_pct = F.coalesce(F.col("po_vat_percent"), F.col("t_vat_percent"))
    rate = F.col("h_rate")
    item_price = F.coalesce(
        F.col("ll_price"),
        F.col("po_price"),
        F.try_divide(
            F.try_divide(
                F.when(F.col("po_vat_kind") == "I", F.col("amount") * (1 + F.col("po_vat_percent") / 100))
                .otherwise(F.col("amount")),
                rate,
            ),
            nonzero_or_one(F.col("units") / F.col("factor")),
        ),
    )
    net_pp = F.coalesce(
        safe_div("ll_net", "ll_packs"), F.col("po_net_pp"),
        safe_div(F.try_divide(-F.col("amount"), rate), packs),
    )
    vat_pp = F.coalesce(
        safe_div(F.col("ll_gross") - F.col("ll_net"), "ll_packs"), F.col("po_vat_pp"),
        F.try_divide(F.try_divide(-F.col("amount") * vat_pct / 100, rate), nonzero_or_one(packs)),
    )
    gross_pp = F.coalesce(
        safe_div("ll_gross", "ll_packs"), F.col("po_gross_pp"),
        safe_div(F.try_divide(-F.col("amount") * (1 + vat_pct / 100), rate), packs),
    )
    invoiced_packs = F.coalesce(F.try_divide(F.col("invoiced_units"), F.col("factor")), F.lit(0.0))
    out = r.select(
        CO,
        F.col("blocked"),
        "doc_date",
        "due_date",
        "order_no",
        F.coalesce(F.col("text"), F.lit("")).alias("description"),
        "ordered_packs",
        "ordered_units",
        "factor",
        packs.alias("received_packs"),
        invoiced_packs.alias("invoiced_packs"),
        "received_units",
        F.col("invoice_no").alias("invoice_ref"),
        F.col("doc_no").alias("supplier_ref"),
        "entry_no",
        "item",
        "item_description",
        "supplier_item",
        "serial",
        "receipt_id",
        "project",
        F.when(F.col("po_currency").isNull(), F.col("h_currency")).otherwise(F.col("po_currency")).alias("currency"),
        F.coalesce(F.col("po_rate"), F.col("h_rate")).alias("rate"),
        item_price.alias("item_price"),
        (packs * net_pp).alias("outstanding"),
        (packs * vat_pp).alias("vat"),
        F.coalesce(F.col("ll_vat_code"), F.col("po_vat_code"), F.col("purchase_vat_code")).alias("vat_code"),
        (packs * gross_pp).alias("outstanding_incl_vat"),
        "account",
    )
    return out.orderBy("item", "receipt_id")


def _item_unit_checks(current: DataFrame, masters: Mapping[str, DataFrame], flt: ReceiptFilter,
                      account: str) -> DataFrame:
    """Per (company, order, item): order-total row count, invoiced and returned
    units, all invoiced units and all received units, for the group open test."""
    approved = blocks.approved_order_lines(
        current, masters["order_lines"], masters["vat_codes"], masters["supplier_items"], account,
        creditor=flt.creditor,
    )
    otot = blocks.order_totals(approved)
    k = otot.groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("k"))
    inv = blocks.invoiced_by_item(current, account, creditor=flt.creditor)
    rec_all = blocks.received_units(current, account, flt.date_from, flt.date_to, flt.creditor)
    return otot, k, inv, rec_all


def _open_groups(groups: DataFrame, k: DataFrame, inv: DataFrame, rec_all: DataFrame) -> DataFrame:
    g = (
        groups.where(F.col("order_no").isNotNull())
        .join(k, ITEM_KEY, "left")
        .join(inv.select(*ITEM_KEY, F.col("invoiced_units").alias("_inv"), F.col("returns_units").alias("_ret"),
                         F.col("total_units").alias("_tot"), F.col("amount_cur").alias("_inv_amount"),
                         F.col("vat_home").alias("_inv_vat")), ITEM_KEY, "left")
        .join(rec_all, ITEM_KEY, "left")
        .withColumns({
            "k": F.coalesce(F.col("k"), F.lit(1)),
            "_inv": F.coalesce(F.col("_inv"), F.lit(0.0)),
            "_ret": F.coalesce(F.col("_ret"), F.lit(0.0)),
            "_tot": F.coalesce(F.col("_tot"), F.lit(0.0)),
        })
    )
    r = round3("received_units")
    is_open = (
        ((F.col("direction") == "A") & (round3("_inv") < F.col("k") * r))
        | ((F.col("direction") == "J") & (round3("_ret") > F.col("k") * r))
    ) & (round3("total_received_units") != round3("_tot"))
    inv_units = F.when(F.col("direction") == "A", F.col("_inv")).otherwise(F.col("_ret"))
    return g.where(is_open).withColumns({
        "invoiced_units": inv_units,
        "open_units": F.col("received_units") - inv_units,
    })


def open_receipt_groups(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """(company, order, direction, item) groups the item-level report lists as open."""
    rows = blocks.receipt_group_rows(
        current, masters["order_lines"], masters["order_headers"], masters["articles"],
        masters["supplier_items"], masters["vat_codes"], account,
        creditor=flt.creditor, date_from=flt.date_from, date_to=flt.date_to,
        other_company_links=True,
    )
    groups = blocks.receipt_groups(rows)
    _, k, inv, rec_all = _item_unit_checks(current, masters, flt, account)
    out = _open_groups(groups, k, inv, rec_all)
    out = filters.apply(out, filters.eq("order_no", flt.order_no))
    return out.select(CO, "order_no", "direction", "item", "received_units", "invoiced_units", "open_units")


def open_receipts_by_item(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """The item-level open-receipts report: per open (company, order, direction, item)
    ordered, received, invoiced and open packs, with price, VAT and amounts outstanding.

    Order-side values come from the approved order totals of the item (all
    supplier item codes together), receipt-side values from the receipt
    group: received packs and unit-weighted prices of the linked order lines
    (else the item's latest order line).  When nothing is left open in packs
    the amount is the ordered amount minus the invoiced amount; otherwise
    open packs x per-pack amount with the usual fallbacks.  Divisions by
    zero yield null and fall through to the next source.
    """
    rows = blocks.receipt_group_rows(
        current, masters["order_lines"], masters["order_headers"], masters["articles"],
        masters["supplier_items"], masters["vat_codes"], account,
        creditor=flt.creditor, date_from=flt.date_from, date_to=flt.date_to,
    )
    # VAT of the order line the prices come from (linked line, else latest line).
    vat2 = masters["vat_codes"].select(CO, F.col("code").alias("_g_vat_code"), F.col("percent").alias("g_vat_percent"),
                                       F.col("kind").alias("g_vat_kind"))
    rows = (
        rows.withColumn("_g_vat_code", F.coalesce(F.col("ll_vat_code"), F.col("lt_vat_code")))
        .join(vat2, [CO, "_g_vat_code"], "left")
    )
    lf = F.coalesce(F.col("ll_unit_factor"), F.col("lt_unit_factor"))
    factor2 = unit_factor(lf, "pack_size")
    units = -F.col("units")
    packs = units / F.col("factor")
    packs2 = units / factor2
    net_pp = F.coalesce(safe_div("ll_net", "ll_packs"), safe_div("lt_net", "lt_packs"))
    vat_pp = F.coalesce(safe_div(F.col("ll_gross") - F.col("ll_net"), "ll_packs"),
                        safe_div(F.col("lt_gross") - F.col("lt_net"), "lt_packs"))
    price = F.coalesce(F.col("ll_price"), F.col("lt_price"))
    groups = (
        rows.groupBy(CO, "order_no", "direction", "item")
        .agg(
            F.max("doc_date").alias("doc_date"),
            F.max("due_date").alias("due_date"),
            F.max("doc_no").alias("doc_no"),
            F.max(F.coalesce(F.col("text"), F.lit(""))).alias("description"),
            F.max(F.coalesce(F.col("ll_line_text"), F.col("item_description"))).alias("item_description"),
            F.max("supplier_item").alias("supplier_item"),
            F.max("factor").alias("r_factor"),
            F.max("account").alias("account"),
            F.max("project").alias("project"),
            F.max("vat_code").alias("r_vat_code"),
            F.max("r_vat_percent").alias("r_vat_percent"),
            F.max("_g_vat_code").alias("g_vat_code"),
            F.max("g_vat_percent").alias("g_vat_percent"),
            F.max("g_vat_kind").alias("g_vat_kind"),
            F.max("h_currency").alias("h_currency"),
            F.max("h_rate").alias("h_rate"),
            F.sum(packs).alias("received_packs"),
            F.sum(units).alias("received_units"),
            F.sum(-F.col("amount")).alias("r_amount"),
            F.sum(-F.col("vat_amount")).alias("r_vat_amount"),
            F.sum(price * units).alias("_pw"),
            F.sum(net_pp * packs2).alias("_nw"),
            F.sum(vat_pp * packs2).alias("_vw"),
            F.sum(packs2).alias("_p2"),
            F.sum("units").alias("_units"),
        )
        .where(F.col("_units") != 0)
        .withColumns({
            "g_price": safe_div("_pw", "received_units"),
            "g_net_pp": safe_div("_nw", "_p2"),
            "g_vat_pp": safe_div("_vw", "_p2"),
        })
    )
    otot, k, inv, rec_all = _item_unit_checks(current, masters, flt, account)
    open_g = _open_groups(groups, k, inv, rec_all)
    order_side = otot.groupBy(*ITEM_KEY).agg(
        F.max("factor").alias("o_factor"),
        F.max("ordered_packs").alias("o_packs"),
        F.max("ordered_units").alias("o_units"),
        F.max("amount").alias("o_amount"),
        F.max("vat_amount").alias("o_vat"),
        F.max(F.col("amount") + F.col("vat_amount")).alias("o_gross"),
        F.max("price").alias("o_price"),
        F.max("vat_code").alias("o_vat_code"),
        F.max("currency").alias("o_currency"),
        F.max("rate").alias("o_rate"),
    )
    g = open_g.join(order_side, ITEM_KEY, "left").join(
        blocks.blocked_terms(masters["payment_terms"], creditor=flt.creditor), [CO, "order_no"], "left"
    )
    g = filters.apply(g, filters.eq("order_no", flt.order_no))

    factor = F.coalesce(F.col("o_factor"), F.col("r_factor"))
    inv_units = F.when(F.col("direction") == "J", F.col("_ret")).otherwise(F.col("_inv"))
    inv_packs = F.coalesce(F.try_divide(inv_units, factor), F.lit(0.0))
    open_packs = F.col("received_packs") - inv_packs
    rate1 = nonzero_or_one("h_rate")
    rpacks1 = nonzero_or_one("received_packs")
    o_packs1 = nonzero_or_one("o_packs")
    vat_pct = F.coalesce(F.col("g_vat_percent"), F.col("r_vat_percent"))
    inv_amount = F.coalesce(F.col("_inv_amount"), F.lit(0.0))
    inv_vat = F.coalesce(F.col("_inv_vat"), F.lit(0.0))
    inv_gross = F.coalesce(F.col("_inv_amount") + F.col("_inv_vat"), F.lit(0.0))
    closed = F.round(open_packs, 9) == 0
    amount = F.when(
        closed, F.coalesce(F.col("o_amount"), F.col("r_amount") * F.col("h_rate")) - inv_amount
    ).otherwise(open_packs * F.coalesce(
        F.col("g_net_pp"), F.try_divide(F.col("o_amount"), o_packs1),
        F.try_divide(F.try_divide(F.col("r_amount"), rate1), rpacks1)))
    vat = F.when(
        closed, F.coalesce(F.col("o_vat"), F.try_divide(F.col("r_vat_amount"), rate1)) - inv_vat
    ).otherwise(open_packs * F.coalesce(
        F.col("g_vat_pp"), F.try_divide(F.col("o_vat"), o_packs1),
        F.try_divide(F.try_divide(F.col("r_amount"), rate1) * (vat_pct / 100), rpacks1)))
    gross = F.when(
        closed, F.coalesce(F.col("o_gross"), F.try_divide(F.col("r_amount"), rate1)) - inv_gross
    ).otherwise(open_packs * F.coalesce(
        F.col("g_net_pp") + F.col("g_vat_pp"), F.try_divide(F.col("o_gross"), o_packs1),
        F.try_divide(F.try_divide(F.col("r_amount"), rate1) * (1 + vat_pct / 100), rpacks1)))
    item_price = F.coalesce(
        F.col("g_price"), F.col("o_price"),
        F.try_divide(
            F.try_divide(
                F.when(F.col("g_vat_kind") == "I", F.col("r_amount") * (1 + F.col("g_vat_percent") / 100))
                .otherwise(F.col("r_amount")),
                rate1,
            ),
            rpacks1,
        ),
    )
    vat_code = F.when(
        F.col("o_amount").isNull() | ((F.col("o_amount") == 0) & (F.col("r_amount") != 0)),
        F.coalesce(F.col("g_vat_code"), F.col("r_vat_code")),
    ).otherwise(F.col("o_vat_code"))
    return g.select(
        CO,
        "blocked",
        day_text("doc_date").alias("doc_date"),
        day_text("due_date").alias("due_date"),
        "order_no",
        "description",
        "doc_no",
        F.coalesce(F.col("o_packs"), F.lit(0.0)).alias("ordered_packs"),
        F.coalesce(F.col("o_units"), F.lit(0.0)).alias("ordered_units"),
        factor.alias("factor"),
        "received_packs",
        inv_packs.alias("invoiced_packs"),
        open_packs.alias("open_packs"),
        (F.col("received_units") - F.coalesce(inv_units, F.lit(0.0))).alias("open_units"),
        "item",
        "item_description",
        "supplier_item",
        item_price.alias("item_price"),
        F.coalesce(F.col("o_currency"), F.col("h_currency")).alias("currency"),
        F.coalesce(F.col("o_rate"), F.col("h_rate")).alias("rate"),
        "project",
        amount.alias("outstanding"),
        vat_code.alias("vat_code"),
        vat.alias("vat"),
        gross.alias("outstanding_incl_vat"),
        F.when(F.col("direction") == "A", "Receipt").otherwise("Return").alias("direction"),
        "account",
    )


def open_receipts_by_line_rows(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """The line-level report for accounting: every value is the greatest that the receipt's matches allow.

    A receipt matches its supplier's terms for the item and its approved order
    rows.  Where terms differ in pack size or VAT, the values follow from the
    least and the greatest of them, so matches are never paired up.  Per-pack
    amounts come from the linked order line, else the approved order, else
    the receipt's own amount.
    """
    r = _lines_with_order_side(current, masters, flt, account)
    factors = [unit_factor("ll_unit_factor", c) for c in ("least_pack", "greatest_pack")]
    packs = [-F.col("units") / f for f in factors]
    own = [F.try_divide(F.try_divide(-F.col("amount"), F.col("h_rate")), nonzero(p)) for p in packs]
    shares = [F.coalesce("po_vat_percent", c) / 100 for c in ("least_vat_percent", "t_vat_percent")]
    r = r.withColumns({
        "received_packs": F.greatest(*packs),
        "_net": F.coalesce(safe_div("ll_net", "ll_packs"), "po_net_pp", F.greatest(*own)),
        "_vat": F.coalesce(safe_div(F.col("ll_gross") - F.col("ll_net"), "ll_packs"), "po_vat_pp",
                           F.greatest(*(b * v for b in own for v in shares))),
        "_gross": F.coalesce(safe_div("ll_gross", "ll_packs"), "po_gross_pp",
                             F.greatest(*(b * (1 + v) for b in own for v in shares))),
    })
    return r.select(
        CO, "receipt_id", "blocked", "doc_date", "due_date", "order_no",
        F.coalesce("text", F.lit("")).alias("text"),
        "ordered_packs", "ordered_units",
        F.greatest(*factors).alias("factor"),
        "received_packs",
        F.greatest(*(F.col("invoiced_units") / f for f in factors)).alias("invoiced_packs"),
        "received_units", "invoice_no", "doc_no", "entry_no", "item",
        F.col("item_description").alias("description"),
        "supplier_item", "serial", "project",
        F.coalesce("po_currency", "h_currency").alias("currency"),
        F.coalesce("po_rate", "h_rate").alias("rate"),
        F.coalesce("ll_price", "po_price", F.greatest(*own)).alias("item_price"),
        (F.col("received_packs") * F.col("_net")).alias("outstanding"),
        (F.col("received_packs") * F.col("_vat")).alias("vat"),
        F.coalesce("ll_vat_code", "po_vat_code", "purchase_vat_code").alias("vat_code"),
        (F.col("received_packs") * F.col("_gross")).alias("outstanding_incl_vat"),
        "account",
    )


def _group_values(current: DataFrame, masters: Mapping[str, DataFrame], flt: ReceiptFilter,
                  account: str) -> DataFrame:
    rows = blocks.receipt_group_rows(
        current, masters["order_lines"], masters["order_headers"], masters["articles"],
        masters["supplier_items"], masters["vat_codes"], account,
        creditor=flt.creditor, date_from=flt.date_from, date_to=flt.date_to,
    )
    units = -F.col("units")
    packs = units / unit_factor(F.coalesce("ll_unit_factor", "lt_unit_factor"), "pack_size")
    net = F.coalesce(safe_div("ll_net", "ll_packs"), safe_div("lt_net", "lt_packs"))
    vat = F.coalesce(safe_div(F.col("ll_gross") - F.col("ll_net"), "ll_packs"),
                     safe_div(F.col("lt_gross") - F.col("lt_net"), "lt_packs"))
    return (
        rows.groupBy(CO, "order_no", "direction", "item")
        .agg(
            F.max("factor").alias("factor"),
            F.sum(units / F.col("factor")).alias("received_packs"),
            F.sum(units).alias("received_units"),
            F.sum(-F.col("amount")).alias("amount"),
            F.sum(-F.col("vat_amount")).alias("vat_amount"),
            safe_div(F.sum(F.coalesce("ll_price", "lt_price") * units), F.sum(units)).alias("item_price"),
            safe_div(F.sum(net * packs), F.sum(packs)).alias("net_per_pack"),
            safe_div(F.sum(vat * packs), F.sum(packs)).alias("vat_per_pack"),
            F.max(F.coalesce("ll_vat_code", "lt_vat_code")).alias("vat_code"),
            F.max("h_currency").alias("currency"),
            F.max("h_rate").alias("rate"),
            day_text(F.max("doc_date")).alias("doc_date"),
            day_text(F.max("due_date")).alias("due_date"),
            F.max("doc_no").alias("doc_no"),
            F.max("text").alias("text"),
            F.max(F.coalesce("ll_line_text", "item_description")).alias("description"),
            F.max("supplier_item").alias("supplier_item"),
            F.max("project").alias("project"),
            F.max("account").alias("account"),
        )
        .where(F.col("received_units") != 0)
    )


def receipt_group_values(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """Received goods per order, direction and item at order-line prices: booked amounts, net value and VAT per pack."""
    return _group_values(current, masters, flt, account).drop("received_units")


def open_receipts_by_item_rows(
    current: DataFrame,
    masters: Mapping[str, DataFrame],
    flt: ReceiptFilter = ReceiptFilter(),
    account: str = GOODS_RECEIVED_ACCOUNT,
) -> DataFrame:
    """The item-level report for accounting: open packs at order-line prices.

    A group with no packs left open (to 9 decimals) but still listed shows
    what was ordered, else received, less what was invoiced.
    """
    totals, k, invoiced, received = _item_unit_checks(current, masters, flt, account)
    ordered = totals.groupBy(*ITEM_KEY).agg(
        *(F.max(c).alias("o_" + c) for c in
          ("factor", "ordered_packs", "ordered_units", "amount", "vat_amount", "vat_code", "currency", "rate")),
        F.max(F.col("amount") + F.col("vat_amount")).alias("o_gross"),
    )
    g = (
        _open_groups(_group_values(current, masters, flt, account), k, invoiced, received)
        .join(ordered, ITEM_KEY, "left")
        .join(blocks.blocked_terms(masters["payment_terms"], creditor=flt.creditor), [CO, "order_no"], "left")
    )
    g = filters.apply(g, filters.eq("order_no", flt.order_no))
    g = g.withColumn("factor", F.coalesce("o_factor", "factor"))
    g = g.withColumn("invoiced_packs", F.col("invoiced_units") / F.col("factor"))
    g = g.withColumn("open_packs", F.col("received_packs") - F.col("invoiced_packs"))
    rate = F.coalesce(nonzero("rate"), F.lit(1.0))
    inv_amount, inv_vat = (F.coalesce(c, F.lit(0.0)) for c in ("_inv_amount", "_inv_vat"))
    net, vat = F.col("net_per_pack"), F.col("vat_per_pack")

    def value(settled, per_pack):
        return F.when(F.round("open_packs", 9) == 0, settled).otherwise(F.col("open_packs") * per_pack)

    from_receipt = F.col("o_amount").isNull() | ((F.col("o_amount") == 0) & (F.col("amount") != 0))
    return g.select(
        CO, "order_no", F.when(F.col("direction") == "A", "Receipt").otherwise("Return").alias("direction"), "item",
        "blocked", "doc_date", "due_date", "text", "doc_no",
        F.coalesce("o_ordered_packs", F.lit(0.0)).alias("ordered_packs"),
        F.coalesce("o_ordered_units", F.lit(0.0)).alias("ordered_units"),
        "factor", "received_packs", "invoiced_packs", "open_packs", "open_units",
        "description", "supplier_item", "item_price",
        F.coalesce("o_currency", "currency").alias("currency"),
        F.coalesce("o_rate", "rate").alias("rate"),
        "project",
        value(F.coalesce("o_amount", F.col("amount") * F.col("rate")) - inv_amount, net).alias("outstanding"),
        F.when(from_receipt, F.col("vat_code")).otherwise(F.col("o_vat_code")).alias("vat_code"),
        value(F.coalesce("o_vat_amount", F.col("vat_amount") / rate) - inv_vat, vat).alias("vat"),
        value(F.coalesce("o_gross", F.col("amount") / rate) - inv_amount - inv_vat, net + vat)
        .alias("outstanding_incl_vat"),
        "account",
    )
