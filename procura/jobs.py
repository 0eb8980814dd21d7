"""Runnable jobs: each takes a Spark session and the folder holding the
purchasing tables, and returns the job's lazy result DataFrame.

These are the entry points a scheduler calls.  Each one reads the tables it
needs with their declared schemas and runs one report over all of them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.functions.filters import InvoiceFilter, ReceiptFilter
from procura.operators import blocks
from procura.operators.ledger import current_ledger
from procura.plans import (
    analytics,
    approx,
    controls,
    forecast,
    history,
    invoices,
    journals,
    lookup_store,
    maintenance,
    models,
    names,
    open_receipts,
    order_items,
    payments,
    proposals,
    quality,
    sequence,
)
from procura.sources.schemas import LEDGER
from procura.sources.storage import checkpoint_root, run_dir
from procura.sources.tables import check_company_codes, load_table

# The company used by single-company jobs when none is given: the largest one.
DEFAULT_COMPANY = "110"


def schema_of(df: DataFrame):
    """The schema of ``df`` (to read a written table back with the same columns)."""
    return df.schema


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, base, n) for n in names]


CO = "company_code"

def _current(spark: SparkSession, base: str, companies=None) -> DataFrame:
    """The current ledger as it stands now: one shuffle on id of the columns that a job uses.

    A line belongs to one company for good, so a company restriction applies
    to the extract itself and reaches its scan.
    """
    ledger = load_table(spark, base, "ledger")
    return current_ledger(ledger if companies is None else ledger.where(F.col(CO).isin(companies)))


def _goods_ledger(spark: SparkSession, base: str, companies=None) -> DataFrame:
    """The current lines of the goods-received account.

    A newer version may have moved a line to another account, so all lines
    are compared; those of other accounts bring only their id and time along.
    """
    ledger = load_table(spark, base, "ledger")
    if companies is not None:
        ledger = ledger.where(F.col(CO).isin(companies))
    own = F.col("account") == GOODS_RECEIVED_ACCOUNT
    kept = ("id", "modified_at", "account")
    return current_ledger(ledger.select(*(c if c in kept else F.when(own, F.col(c)).alias(c) for c in LEDGER.names))).where(own)


def _stored_goods_ledger(spark: SparkSession, base: str, companies=None) -> DataFrame:
    """The same lines, written once for one run of a report that reads many columns of them many times."""
    path = run_dir(spark, "goods_ledger")
    _goods_ledger(spark, base, companies).write.parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


# --- captured invoices -------------------------------------------------------

def employee_company(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's company for the invoice lists: the greatest of its company codes."""
    return invoices.employee_company(load_table(spark, base, "employee_companies"))


def invoice_list(spark: SparkSession, base: str, company: str = DEFAULT_COMPANY,
                 flt: InvoiceFilter = InvoiceFilter()) -> DataFrame:
    """One company's captured invoices (company 110 unless given), under optional filters.

    The reply is written as JSON objects, nulls included, and read back.
    """
    ci, ec = _t(spark, base, "captured_invoices", "employee_companies")
    df = invoices.invoice_list(ci, ec, company, flt)
    path = run_dir(spark, "invoice_list")
    maintenance.export_json(df, path, by=None)
    return maintenance.read_json_export(spark, path, df.schema)


def invoice_list_all_companies(spark: SparkSession, base: str) -> DataFrame:
    """Every company's invoice list, written with one folder per company and read back."""
    ci, ec = _t(spark, base, "captured_invoices", "employee_companies")
    df = invoices.invoice_list_all_companies(ci, ec)
    path = run_dir(spark, "invoice_list_all_companies")
    maintenance.write_partitioned(df, path)
    return maintenance.read_partitioned(spark, path, schema_of(df))


def captured_invoice_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Captured invoices no company list shows: no employee, or an employee without company."""
    return invoices.captured_invoice_orphans(*_t(spark, base, "captured_invoices", "employee_companies"))


def captured_invoices_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Captured invoices per company, month and register status, with credit notes."""
    return invoices.captured_invoices_monthly(*_t(spark, base, "captured_invoices", "employee_companies"))


def employee_invoice_workload(spark: SparkSession, base: str) -> DataFrame:
    """Per employee: invoices captured, their amount, unregistered ones and the period."""
    return invoices.employee_invoice_workload(load_table(spark, base, "captured_invoices"))


def captured_invoice_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Invoices captured twice: same normalised supplier name, date and amount."""
    return invoices.captured_invoice_duplicates(load_table(spark, base, "captured_invoices"))


def creditor_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Supplier names written in several raw spellings."""
    return invoices.creditor_name_variants(load_table(spark, base, "captured_invoices"))


# --- journals ----------------------------------------------------------------

def journal_list(spark: SparkSession, base: str) -> DataFrame:
    """Per company and purchase journal: qualifying entries, last entry date and total."""
    return journals.journal_list(*_t(spark, base, "journals", "journal_entries"))


def journal_list_custom_types(spark: SparkSession, base: str) -> DataFrame:
    """The journal summary with balance-type journals included (closing minus opening)."""
    jr, je = _t(spark, base, "journals", "journal_entries")
    return journals.journal_list(
        jr, je,
        entry_journals=(" 10", " 20", " 60", " 64", " 67"),
        excluded_types=("W", "T", "R", "V", "M"),
    )


def journal_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Posted journal entries and amount per company, journal and month."""
    return journals.journal_monthly_totals(load_table(spark, base, "journal_entries"))


def journal_entries_unknown_journal(spark: SparkSession, base: str) -> DataFrame:
    """Journal entries booked in journals the company does not define."""
    return journals.journal_entries_unknown_journal(*_t(spark, base, "journal_entries", "journals"))


# --- three-way-match blocks --------------------------------------------------

def blocked_terms(spark: SparkSession, base: str) -> DataFrame:
    """Per company and order, the highest blocked flag of its unsettled payment terms."""
    return blocks.blocked_terms(load_table(spark, base, "payment_terms"))


def approved_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Approved purchase-order lines with order line, VAT code and supplier terms, in packs."""
    ol, vc, si = _t(spark, base, "order_lines", "vat_codes", "supplier_items")
    return blocks.approved_order_lines(_current(spark, base), ol, vc, si)


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Approved ordered quantities, amounts and VAT per order item and supplier item code."""
    return blocks.order_totals(approved_order_lines(spark, base))


def receipt_details(spark: SparkSession, base: str) -> DataFrame:
    """Each goods-receipt line with header, supplier terms and linked order line, in packs."""
    oh, si, ol = _t(spark, base, "order_headers", "supplier_items", "order_lines")
    return blocks.receipt_details(_current(spark, base), oh, si, ol)


def invoiced_by_creditor(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced and returned units, amount and VAT per order, creditor and item."""
    return blocks.invoiced_by_creditor(_current(spark, base))


def invoiced_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced, returned and all units, amount and VAT per order item, any creditor."""
    return blocks.invoiced_by_item(_current(spark, base))


def order_receipt_totals(spark: SparkSession, base: str) -> DataFrame:
    """Ordered, received and returned packs and units per order item."""
    si, ol = _t(spark, base, "supplier_items", "order_lines")
    return blocks.order_receipt_totals(_current(spark, base), si, ol)


def received_units(spark: SparkSession, base: str) -> DataFrame:
    """Received units (receipts and returns alike) per order item."""
    return blocks.received_units(_current(spark, base))


def latest_order_line(spark: SparkSession, base: str) -> DataFrame:
    """Per order, item and direction the order line with the highest id."""
    return blocks.latest_order_line(*_t(spark, base, "order_lines", "order_headers"))


def receipt_groups(spark: SparkSession, base: str) -> DataFrame:
    """Received packs, units and unit-weighted order price per order, direction and item."""
    ol, oh, ar, si, vc = _t(spark, base, "order_lines", "order_headers", "articles", "supplier_items", "vat_codes")
    return blocks.receipt_groups(blocks.receipt_group_rows(
        _current(spark, base), ol, oh, ar, si, vc, other_company_links=True))


# --- open receipts -------------------------------------------------------------

MASTER_TABLES = ("order_lines", "order_headers", "supplier_items", "articles", "vat_codes", "payment_terms")

# Filters of the narrowed open-receipts jobs: the receipts of 2023 to 2024
# in EUR orders, and one creditor's order items.
FILTERED_LINES = ReceiptFilter(
    date_from=dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
    date_to=dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc),
    currency="EUR",
)
FILTERED_ITEMS = ReceiptFilter(
    creditor="   50000",
    date_from=dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
    date_to=dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc),
)


def _masters(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, base, n) for n in MASTER_TABLES}


def _for_companies(spark: SparkSession, base: str, companies, ledger=_goods_ledger) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Current ledger (as ``ledger`` reads it) and master tables, restricted to ``companies`` when given.

    The restriction is applied to every input (an ``IN`` filter that reaches
    each scan), after checking the codes against the company registry.
    """
    masters = _masters(spark, base)
    if companies is None:
        return ledger(spark, base), masters
    wanted = check_company_codes(load_table(spark, base, "companies"), companies)
    return ledger(spark, base, wanted), {n: df.where(F.col(CO).isin(wanted)) for n, df in masters.items()}


def open_receipt_lines(spark: SparkSession, base: str) -> DataFrame:
    """Receipt and return lines of order items not yet fully invoiced, with the deciding totals."""
    return open_receipts.open_receipt_lines(_goods_ledger(spark, base), _masters(spark, base))


def open_receipt_lines_filtered(spark: SparkSession, base: str, flt: ReceiptFilter = FILTERED_LINES) -> DataFrame:
    """The open receipt lines of 2023-2024 receipts in EUR orders."""
    return open_receipts.open_receipt_lines(_goods_ledger(spark, base), _masters(spark, base), flt)


FILTERED_GROUPS = ReceiptFilter(
    creditor="   50000",
    date_from=dt.datetime(2000, 12, 24, tzinfo=dt.timezone.utc),
    date_to=dt.datetime(2023, 6, 24, tzinfo=dt.timezone.utc),
)


def open_receipt_groups_filtered(spark: SparkSession, base: str, flt: ReceiptFilter = FILTERED_GROUPS) -> DataFrame:
    """The open item-level groups of one creditor's receipts up to mid-2023."""
    return open_receipts.open_receipt_groups(_goods_ledger(spark, base), _masters(spark, base), flt)


def open_receipts_by_line(spark: SparkSession, base: str, flt: ReceiptFilter = ReceiptFilter(),
                          companies=None) -> DataFrame:
    """The line-level open-receipts report: packs, price, VAT and amounts outstanding
    (for the given company codes only, when given)."""
    return open_receipts.open_receipts_by_line(*_for_companies(spark, base, companies, _stored_goods_ledger), flt)


def open_receipt_groups(spark: SparkSession, base: str) -> DataFrame:
    """The (order, direction, item) groups the item-level report lists as open."""
    return open_receipts.open_receipt_groups(_goods_ledger(spark, base), _masters(spark, base))


def open_receipts_by_item(spark: SparkSession, base: str, flt: ReceiptFilter = ReceiptFilter(),
                          companies=None) -> DataFrame:
    """The item-level open-receipts report: ordered, received, invoiced and open packs with amounts
    (for the given company codes only, when given)."""
    return open_receipts.open_receipts_by_item(*_for_companies(spark, base, companies), flt)


def open_receipts_by_item_creditor(spark: SparkSession, base: str) -> DataFrame:
    """The item-level report for one creditor's receipts of 2021 to 2025."""
    return open_receipts_by_item(spark, base, FILTERED_ITEMS)


def open_receipts_by_item_filtered(spark: SparkSession, base: str, order_no: str | None = None) -> DataFrame:
    """The same report for one of the creditor's orders: the given one, else the greatest number with open receipts."""
    if order_no is None:
        order_no = open_receipt_groups_filtered(spark, base, FILTERED_ITEMS).agg(F.max("order_no")).first()[0]
    return open_receipts_by_item(spark, base, dataclasses.replace(FILTERED_ITEMS, order_no=order_no))


def open_receipts_by_line_rows(spark: SparkSession, base: str) -> DataFrame:
    """The line-level report for accounting, with the greatest values that a receipt's matches allow."""
    return open_receipts.open_receipts_by_line_rows(_stored_goods_ledger(spark, base), _masters(spark, base))


def captured_invoice_proposals(spark: SparkSession, base: str) -> DataFrame:
    """The open order or delivery that each captured supplier invoice probably settles."""
    return proposals.invoice_proposals(
        *_t(spark, base, "captured_invoices", "employee_companies"), open_receipts_by_line_rows(spark, base))


def receipt_group_values(spark: SparkSession, base: str) -> DataFrame:
    """Received goods per order, direction and item, valued at order-line prices."""
    return open_receipts.receipt_group_values(_current(spark, base), _masters(spark, base))


def open_receipts_by_item_rows(spark: SparkSession, base: str) -> DataFrame:
    """The item-level report for accounting: open packs at order-line prices."""
    return open_receipts.open_receipts_by_item_rows(_goods_ledger(spark, base), _masters(spark, base))


# --- analytics over the current ledger -----------------------------------------

def _balances(spark: SparkSession, base: str) -> DataFrame:
    return analytics.item_balances(_current(spark, base))


def three_way_match_status(spark: SparkSession, base: str) -> DataFrame:
    """Receipt and invoice status of the three-way match per order item."""
    return analytics.three_way_match_status(_balances(spark, base))


def over_invoiced_items(spark: SparkSession, base: str) -> DataFrame:
    """Order items invoiced for more units than were received."""
    return analytics.over_invoiced_items(_balances(spark, base))


def over_received_items(spark: SparkSession, base: str) -> DataFrame:
    """Order items with more units received than ordered."""
    return analytics.over_received_items(_balances(spark, base))


def currency_exposure_open(spark: SparkSession, base: str) -> DataFrame:
    """Value of received-not-invoiced goods per company and order currency."""
    return analytics.currency_exposure_open(_balances(spark, base), load_table(spark, base, "order_headers"))


def days_to_invoice(spark: SparkSession, base: str) -> DataFrame:
    """Days from the first goods receipt to the first invoice per order item."""
    return analytics.days_to_invoice(_balances(spark, base))


def invoice_price_variance(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced against ordered price per unit, per order item."""
    return analytics.invoice_price_variance(_balances(spark, base))


def order_fill_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of ordered units received, per company and creditor."""
    return analytics.order_fill_rate(_current(spark, base))


def unreceived_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Approved order lines with no goods received yet, with their age."""
    return analytics.unreceived_order_lines(_current(spark, base))


def creditor_spend_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced spend per company, creditor and year."""
    return analytics.creditor_spend_by_year(_current(spark, base))


def spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced spend at company-creditor-year, company-creditor, company and overall level."""
    return analytics.spend_rollup(_current(spark, base))


def vat_purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    """Purchase VAT per company, month and VAT code for the VAT return."""
    return analytics.vat_purchase_summary(_current(spark, base))


def item_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Lowest, highest and unit-weighted invoiced price per company, item and year."""
    return analytics.item_price_history(_current(spark, base))


def late_postings(spark: SparkSession, base: str) -> DataFrame:
    """Ledger lines booked more than 30 days after their document date, per company and month."""
    return analytics.late_postings(_current(spark, base))


def payment_terms_due_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Unsettled payment terms due per company and week, with the blocked count."""
    return analytics.payment_terms_due_calendar(load_table(spark, base, "payment_terms"))


def supplier_on_time_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of receipts delivered by the order line's delivery date per creditor and quarter."""
    return analytics.supplier_on_time_rate(_current(spark, base), load_table(spark, base, "order_lines"))


def open_receipts_aging(spark: SparkSession, base: str) -> DataFrame:
    """Age buckets of the open receipt lines per company and direction."""
    return analytics.open_receipts_aging(open_receipt_lines(spark, base))


def top_creditors_open_units(spark: SparkSession, base: str) -> DataFrame:
    """The ten creditors per company with most units on open receipt lines."""
    return analytics.top_creditors_open_units(open_receipt_lines(spark, base))


def blocked_orders_open_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Orders with blocked payment terms that still have open receipt lines."""
    return analytics.blocked_orders_open_receipts(open_receipt_lines(spark, base), blocked_terms(spark, base))


def audit_sample_open_receipts(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible sample of 25 open receipt lines per company."""
    return analytics.audit_sample_open_receipts(open_receipt_lines(spark, base))


def receipt_fifo_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced units allocated to receipts oldest first, per order item."""
    return sequence.receipt_fifo_allocation(_current(spark, base))


def late_arrivals_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Lines accepted and dropped behind a seven-day arrival watermark, per company and day."""
    return sequence.late_arrivals_by_day(sequence.watermark_arrivals(load_table(spark, base, "ledger")))


# --- accounting controls -------------------------------------------------------

def goods_received_clearing(spark: SparkSession, base: str) -> DataFrame:
    """Received against invoiced value per order item, the balance left and why it is left."""
    return controls.goods_received_clearing(_current(spark, base))


def payment_release_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each unsettled payment term may be paid, from its block and the order's match."""
    return controls.payment_release_check(load_table(spark, base, "payment_terms"), _current(spark, base))


def payment_date_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each payment term unpaid at the start of 2025 will be paid, learned from the payments before."""
    return forecast.forecast_payments(*_t(spark, base, "payment_terms", "payments"), run_dir(spark, "payment_date_forecast"))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What was paid on every payment term, and where its recorded status says otherwise."""
    return payments.reconcile_payments(*_t(spark, base, "payment_terms", "payments"), run_dir(spark, "payment_reconciliation"))


def month_end_accruals(spark: SparkSession, base: str) -> DataFrame:
    """Month-end postings for goods received but not yet invoiced, and their reversals."""
    return payments.post_accruals(
        payments.month_end_accruals(load_table(spark, base, "ledger")), run_dir(spark, "month_end_accruals"))


def sourcing_savings(spark: SparkSession, base: str) -> DataFrame:
    """What buying each item from its cheapest creditor of the year would have saved."""
    return analytics.sourcing_savings(_current(spark, base))


def order_process_variants(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of ordering, receiving, returning and invoicing, how often and how long."""
    return controls.order_process_variants(_current(spark, base))


def ledger_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail of booked lines changed after their first delivery."""
    return controls.ledger_change_log(load_table(spark, base, "ledger"))


def ledger_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the lines of orders finished before 2024; lines archived and kept per company and year."""
    return controls.archive_finished_orders(
        _current(spark, base), load_table(spark, base, "payment_terms"), run_dir(spark, "ledger_archive"))


# --- approximate statistics ----------------------------------------------------

def lead_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of order-to-receipt days per creditor."""
    return approx.lead_time_quantiles(_current(spark, base), load_table(spark, base, "order_headers"))


def distinct_items_per_creditor(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct items each creditor delivered."""
    return approx.distinct_items_per_creditor(_current(spark, base))


def heavy_items(spark: SparkSession, base: str) -> DataFrame:
    """Items with at least 1% of their company's received units."""
    return approx.heavy_items(_current(spark, base))


# --- history ---------------------------------------------------------------------

def open_items_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Open order items as the ledger stood on 2025-01-01."""
    return history.open_items_as_of(load_table(spark, base, "ledger"))


def month_end_open_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Count and units of open order items at every month end, per company."""
    return history.month_end_open_snapshots(load_table(spark, base, "ledger"))


def open_items_run_diff(spark: SparkSession, base: str) -> DataFrame:
    """New, closed and changed open order items between 2024-01-01 and 2025-01-01."""
    return history.open_items_run_diff(load_table(spark, base, "ledger"))


# --- data quality ------------------------------------------------------------------

def orphan_receipt_links(spark: SparkSession, base: str) -> DataFrame:
    """Receipt lines whose order-line link is missing or points elsewhere."""
    return quality.orphan_receipt_links(_current(spark, base), load_table(spark, base, "order_lines"))


def unknown_vat_codes(spark: SparkSession, base: str) -> DataFrame:
    """VAT codes in use that the company's VAT table does not define."""
    ol, si, vc = _t(spark, base, "order_lines", "supplier_items", "vat_codes")
    return quality.unknown_vat_codes(_current(spark, base), ol, si, vc)


def supplier_item_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Item and creditor pairs with several supplier-terms rows."""
    return quality.supplier_item_conflicts(load_table(spark, base, "supplier_items"))


def duplicate_order_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Order numbers used by more than one company."""
    return quality.duplicate_order_numbers(load_table(spark, base, "order_headers"))


def order_header_line_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Orders with lines but no header, and headers without lines."""
    return quality.order_header_line_gaps(*_t(spark, base, "order_headers", "order_lines"))


def reference_link_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many links between the tables hold exactly, only loosely, or not at all."""
    names = {name for target, sources in quality.REFERENCES.items() for name in (target[0], *sources)}
    return quality.reference_link_audit({
        name: _current(spark, base) if name == "ledger" else load_table(spark, base, name) for name in sorted(names)})


def ledger_version_report(spark: SparkSession, base: str) -> DataFrame:
    """Per company: ledger rows delivered, repeated, superseded and current."""
    return quality.ledger_version_report(load_table(spark, base, "ledger"))


def receipt_drop_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Why receipt lines never reach the open-receipts reports."""
    oh, ar, si, vc = _t(spark, base, "order_headers", "articles", "supplier_items", "vat_codes")
    return quality.receipt_drop_reasons(_current(spark, base), oh, ar, si, vc)


# --- stored tables and exports ----------------------------------------------------

def ledger_current(spark: SparkSession, base: str) -> DataFrame:
    """Write the current ledger partitioned by company and read it back."""
    path = run_dir(spark, "ledger_current")
    maintenance.write_partitioned(current_ledger(load_table(spark, base, "ledger")), path)
    return maintenance.read_partitioned(spark, path, LEDGER)


def ledger_lookup_store(spark: SparkSession, base: str) -> DataFrame:
    """Store the current ledger for searches; what each search by creditor, month or delivery note has to read."""
    path = run_dir(spark, "ledger_lookup_store")
    lookup_store.write_lookup_store(_current(spark, base), path)
    return lookup_store.search_costs(spark.read.schema(LEDGER).parquet(path))


def order_item_store(spark: SparkSession, base: str) -> DataFrame:
    """Store order lines and goods bookings by order item; what each item has ordered, received and invoiced."""
    path = run_dir(spark, "order_item_store")
    buckets = order_items.bucket_count(load_table(spark, base, "ledger").count())
    store = order_items.write_store(load_table(spark, base, "order_lines"), _goods_ledger(spark, base), path,
                                    f"order_items_{os.path.basename(path)}", buckets)
    return order_items.positions(spark, store)


def ledger_classified(spark: SparkSession, base: str) -> DataFrame:
    """Write the classified current ledger partitioned by company and read it back."""
    df = maintenance.ledger_classified(_current(spark, base))
    path = run_dir(spark, "ledger_classified")
    maintenance.write_partitioned(df, path)
    return maintenance.read_partitioned(spark, path, df.schema)


def ledger_validation(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine unusable ledger lines with their reasons; store the rest unchanged.

    Returns the quarantine table as written.
    """
    companies, vat = _t(spark, base, "companies", "vat_codes")
    flagged, passed = quality.ledger_validation(_current(spark, base), companies, vat)
    root = run_dir(spark, "ledger_validation")
    maintenance.write_partitioned(flagged, root + "/quarantine")
    maintenance.write_partitioned(passed, root + "/usable")
    return maintenance.read_partitioned(spark, root + "/quarantine", flagged.schema)


def open_receipts_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the open receipt lines as JSON, one folder per company, and parse them back."""
    df = open_receipt_lines(spark, base)
    path = run_dir(spark, "open_receipts_json_export")
    maintenance.export_json(df, path)
    return maintenance.read_json_export(spark, path, df.schema)


def report_replies_export(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write every company's four purchasing reports as JSON replies under ``root`` and count their objects.

    A new run under the same ``root`` replaces the replies of the last one.
    """
    goods, masters = _stored_goods_ledger(spark, base), _masters(spark, base)
    reports = {
        "invoices": invoices.invoice_list_all_companies(*_t(spark, base, "captured_invoices", "employee_companies")),
        "journals": journal_list(spark, base),
        "receipts_by_line": open_receipts.open_receipts_by_line_rows(goods, masters),
        "receipts_by_item": open_receipts.open_receipts_by_item_rows(goods, masters),
    }
    return maintenance.export_replies(
        reports, load_table(spark, base, "companies"), root or run_dir(spark, "report_replies"))


def load_companies(spark: SparkSession, base: str, codes=None) -> DataFrame:
    """The current ledger of the requested companies (all registered ones by default)."""
    ledger, companies = _t(spark, base, "ledger", "companies")
    return maintenance.load_company_ledger(ledger, companies, codes).select(
        "id", "company_code", "kind", "subtype", "order_no", "item", "units"
    )


def creditor_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of supplier names one edit apart, labelled by their smallest name."""
    checkpoint_root(spark)
    return names.creditor_name_clusters(load_table(spark, base, "captured_invoices"))


def invoice_delay_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the delay model on all matched order items and predict it for every open receipt line."""
    current = _current(spark, base)
    model = models.fit_invoice_delay(models.invoice_delay_examples(current))
    lines = open_receipt_lines(spark, base).select(
        "company_code", "receipt_id", "order_no", "item", "creditor", "doc_date"
    )
    return models.predict_invoice_delay(lines, model)


def receipt_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Robust z-scores of quantity, unit price and booking delay of receipt and invoice lines."""
    return models.receipt_anomaly_scores(_current(spark, base))


# --- captured-invoice lists under the optional filters -------------------------------

INVOICE_LIST_FILTERS = {
    "amount_range": InvoiceFilter(amount_from=1000, amount_to=5000),
    "amount_single_bound": InvoiceFilter(amount_to=0),
    "id_range": InvoiceFilter(invoice_id_from="2020/", invoice_id_to="2022/99999"),
    "date_range": InvoiceFilter(date_from=dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
                                date_to=dt.datetime(2022, 12, 31, tzinfo=dt.timezone.utc)),
    "creditor_status": InvoiceFilter(creditor_name="Polgendor AG", register_status=1),
}


def invoice_list_amount_range(spark: SparkSession, base: str) -> DataFrame:
    """Company 110's invoices of 1,000 to 5,000 (inclusive)."""
    return invoice_list(spark, base, flt=INVOICE_LIST_FILTERS["amount_range"])


def invoice_list_amount_single_bound(spark: SparkSession, base: str) -> DataFrame:
    """Company 110's invoices of amount exactly 0 (one bound set means equality)."""
    return invoice_list(spark, base, flt=INVOICE_LIST_FILTERS["amount_single_bound"])


def invoice_list_id_range(spark: SparkSession, base: str) -> DataFrame:
    """Company 110's invoices whose number sorts between '2020/' and '2022/99999'."""
    return invoice_list(spark, base, flt=INVOICE_LIST_FILTERS["id_range"])


def invoice_list_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Company 110's invoices dated in 2022 (the upper bound is midnight of 31 December)."""
    return invoice_list(spark, base, flt=INVOICE_LIST_FILTERS["date_range"])


def invoice_list_creditor_status(spark: SparkSession, base: str) -> DataFrame:
    """Company 110's invoices of one supplier name (exact spelling) in register status 1."""
    return invoice_list(spark, base, flt=INVOICE_LIST_FILTERS["creditor_status"])


def open_receipts_by_line_filtered(spark: SparkSession, base: str) -> DataFrame:
    """The line-level report for one creditor's receipts of 2021 to 2025 whose
    delivery note starts with 'DN1'."""
    flt = ReceiptFilter(
        creditor="   50000",
        date_from=dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
        date_to=dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc),
        doc_prefix="DN1",
    )
    return open_receipts_by_line(spark, base, flt)


def open_receipts_by_line_export(spark: SparkSession, base: str) -> DataFrame:
    """The full line-level report exported as JSON objects, one folder per company, parsed back."""
    df = open_receipts_by_line(spark, base)
    path = run_dir(spark, "open_receipts_by_line_export")
    maintenance.export_json(df, path)
    return maintenance.read_json_export(spark, path, df.schema)


def open_receipt_lines_creditor(spark: SparkSession, base: str) -> DataFrame:
    """Open receipt lines of one creditor; its receipts alone decide the totals."""
    return open_receipt_lines_filtered(spark, base, ReceiptFilter(creditor="   50000"))


def open_receipt_lines_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """Open receipt lines whose delivery note starts with 'DN1' and reference with 'IN1'."""
    return open_receipt_lines_filtered(spark, base, ReceiptFilter(doc_prefix="DN1", invoice_prefix="IN1"))
