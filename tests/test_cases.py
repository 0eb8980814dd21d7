"""Hand-made cases: each rule of the reports on a few made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from procura import jobs
from procura.functions import exprs, filters
from procura.functions.filters import InvoiceFilter, ReceiptFilter, from_request
from procura.operators import blocks
from procura.operators.ledger import current_ledger
from procura.plans import analytics, controls, history, invoices, journals, maintenance, open_receipts
from procura.sources import schemas, versioned

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
ACC = exprs.GOODS_RECEIVED_ACCOUNT


def frame(spark, schema, rows):
    """DataFrame of ``schema`` from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ledger_row(**kw):
    base = dict(company_code="100", account=ACC, creditor="  740001", order_no="PO1", item="P1", line_no=1,
                amount=0.0, amount_cur=0.0, checked=0, reviewed=0, doc_date=T0, created_at=T0, modified_at=T0,
                rate=1.0, currency="EUR", vat_code="1", origin="F")
    base.update(kw)
    return base


# --- invoice list ------------------------------------------------------------------

def _invoices(spark):
    inv = frame(spark, schemas.CAPTURED_INVOICES, [
        dict(id=1, invoice_id="A1", creditor_name="X", invoice_date=T0, amount=50, register_status=1,
             employee="E1", captured_at=T0),
        dict(id=2, invoice_id="A2", creditor_name="X", invoice_date=T0, amount=100, register_status=1,
             employee="E1", captured_at=T0),
        dict(id=3, invoice_id="A3", creditor_name="X", invoice_date=T0, amount=150, register_status=1,
             employee="E1", captured_at=T0),
        dict(id=4, invoice_id="A4", creditor_name="X", invoice_date=T0, amount=100, register_status=1,
             employee="E2", captured_at=T0),
        dict(id=5, invoice_id="A5", creditor_name="X", invoice_date=T0, amount=100, register_status=1,
             employee=None, captured_at=T0),
    ])
    emp = frame(spark, schemas.EMPLOYEE_COMPANIES, [
        dict(employee="E1", company_code="100"), dict(employee="E1", company_code="101"),
        dict(employee="E1", company_code="101"),
    ])
    return inv, emp


def test_single_bound_means_equality(spark):
    inv, emp = _invoices(spark)
    got = invoices.invoice_list(inv, emp, "101", InvoiceFilter(amount_from=100)).collect()
    assert [r.id for r in got] == [2]


def test_request_zero_means_unset(spark):
    inv, emp = _invoices(spark)
    flt = from_request(InvoiceFilter, {"amount_from": 0, "amount_to": 100, "creditor_name": ""})
    assert flt == InvoiceFilter(amount_to=100)
    assert [r.id for r in invoices.invoice_list(inv, emp, "101", flt).collect()] == [2]


def test_employee_listed_under_greatest_company_only(spark):
    inv, emp = _invoices(spark)
    assert invoices.invoice_list(inv, emp, "100").count() == 0
    assert sorted(r.id for r in invoices.invoice_list(inv, emp, "101").collect()) == [1, 2, 3]
    orphans = {r.id: r.reason for r in invoices.captured_invoice_orphans(inv, emp).collect()}
    assert orphans == {4: "unknown_employee", 5: "no_employee"}


def test_upper_bound_at_midnight_excludes_later_times(spark):
    inv, emp = _invoices(spark)
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    got = invoices.invoice_list(inv, emp, "101", InvoiceFilter(date_from=day - dt.timedelta(days=1), date_to=day))
    assert got.count() == 0  # T0 is 12:00 on the last day


# --- journals ------------------------------------------------------------------------

def test_journal_defaults_and_balance_types(spark):
    jr = frame(spark, schemas.JOURNALS, [
        dict(company_code="100", journal=" 60", abbreviation="A", name="inv", type="I"),
        dict(company_code="100", journal=" 61", abbreviation="B", name="empty", type="I"),
        dict(company_code="100", journal=" 64", abbreviation="C", name="bank", type="K"),
        dict(company_code="100", journal=" 67", abbreviation="D", name="untyped", type=None),
    ])
    je = frame(spark, schemas.JOURNAL_ENTRIES, [
        dict(id=1, company_code="100", journal=" 60", entry_no=1, doc_date=T0, status="P", entry_type="N",
             amount=10.0, opening=0.0, closing=0.0),
        dict(id=2, company_code="100", journal=" 60", entry_no=None, doc_date=T0, status="E", entry_type="N",
             amount=5.0, opening=0.0, closing=0.0),
        dict(id=3, company_code="100", journal=" 60", entry_no=3, doc_date=T0, status="P", entry_type=None,
             amount=99.0, opening=0.0, closing=0.0),
        dict(id=4, company_code="100", journal=" 64", entry_no=4, doc_date=T0, status="P", entry_type="N",
             amount=1.0, opening=2.0, closing=7.0),
    ])
    got = {r.journal: r for r in journals.journal_list(jr, je).collect()}
    assert set(got) == {" 60", " 61"}
    assert (got[" 60"].entries, got[" 60"].total, got[" 60"].last_entry) == (1, 15.0, "2024-03-01")
    assert (got[" 61"].entries, got[" 61"].total, got[" 61"].last_entry) == (0, 0.0, "1900-01-01")
    custom = {r.journal: r for r in journals.journal_list(jr, je, excluded_types=("W",)).collect()}
    assert custom[" 64"].total == 5.0


# --- expressions ------------------------------------------------------------------------

def test_unit_factor_levels(spark):
    cases = [(0.0, 0.0, 1.0), (0.0, 4.0, 4.0), (None, 0.0, 1.0), (None, 4.0, 4.0), (2.0, 0.0, 2.0), (2.0, 4.0, 2.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "f double, p double")
    got = [r.u for r in df.select(exprs.unit_factor("f", "p").alias("u")).collect()]
    assert got == [c for _, _, c in cases]


def test_prefix_takes_wildcards_literally(spark):
    df = spark.createDataFrame([("A%1",), ("AB1",), (None,)], "doc string")
    assert [r.doc for r in df.where(filters.prefix("doc", "A%")).collect()] == ["A%1"]


# --- current ledger and invoiced totals ------------------------------------------------

def test_current_ledger_keeps_latest_version(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [ledger_row(id=1, kind="N", subtype="A", units=-4.0),
            ledger_row(id=1, kind="N", subtype="A", units=-4.0),
            ledger_row(id=1, kind="N", subtype="A", units=-8.0, modified_at=later)]
    got = current_ledger(frame(spark, schemas.LEDGER, rows)).collect()
    assert [(r.id, r.units) for r in got] == [(1, -8.0)]


def test_invoiced_units_by_origin_and_rate(spark):
    rows = [
        ledger_row(id=1, kind="N", subtype="T", units=4.0, origin="R", vat_amount=2.0, rate=0.0),
        ledger_row(id=2, kind="N", subtype="T", units=4.0, origin=None, vat_amount=2.0, rate=2.0),
        ledger_row(id=3, kind="N", subtype="Q", units=6.0, origin="F", vat_amount=None, rate=None),
    ]
    r = blocks.invoiced_by_item(frame(spark, schemas.LEDGER, rows)).first()
    assert (r.total_units, r.invoiced_units, r.returns_units, r.vat_home) == (14.0, 6.0, 4.0, 1.0)


# --- blocked terms --------------------------------------------------------------------------

def test_settled_or_batched_terms_do_not_block(spark):
    terms = frame(spark, schemas.PAYMENT_TERMS, [
        dict(id=1, company_code="100", type="W", status="V", order_no="PO1", batch_no=0, blocked=1, amount=1.0,
             due_date=T0),
        dict(id=2, company_code="100", type="W", status="O", order_no="PO1", batch_no=1, blocked=1, amount=1.0,
             due_date=T0),
        dict(id=3, company_code="100", type="W", status="O", order_no="PO1", batch_no=0, entry_no="E", blocked=1,
             amount=1.0, due_date=T0),
        dict(id=4, company_code="100", type="W", status="O", order_no="PO2", batch_no=0, blocked=None,
             amount=1.0, due_date=T0),
    ])
    got = {r.order_no: r.blocked for r in blocks.blocked_terms(terms).collect()}
    assert got == {"PO2": None}


# --- open receipt lines -----------------------------------------------------------------------

def _masters(spark, companies=("100",)):
    def rows(f):
        return [f(c) for c in companies]

    return {
        "order_lines": frame(spark, schemas.ORDER_LINES, rows(lambda c: dict(
            id=1, company_code=c, order_no="PO1", line_no=1, line_guid="G1", item="P1", packs=4.0, price=1.0,
            gross=1.0, net=1.0, vat_code="1"))),
        "order_headers": frame(spark, schemas.ORDER_HEADERS, rows(lambda c: dict(
            order_no="PO1", company_code=c, creditor="  740001", currency="EUR", rate=1.0, order_date=T0,
            status="O"))),
        "articles": frame(spark, schemas.ARTICLES, rows(lambda c: dict(
            item="P1", company_code=c, description="part", unit="pc", created_at=T0))),
        "supplier_items": frame(spark, schemas.SUPPLIER_ITEMS, rows(lambda c: dict(
            item="P1", company_code=c, creditor="  740001", supplier_item="S1", pack_size=4.0,
            purchase_vat_code="1"))),
        "vat_codes": frame(spark, schemas.VAT_CODES, rows(lambda c: dict(
            company_code=c, code="1", percent=21.0, kind="E"))),
    }


@pytest.mark.parametrize("received,invoiced,listed", [
    (8.0, 8.0, False),        # fully invoiced
    (8.0, 7.9996, False),     # difference below rounding
    (8.0, 4.0, True),         # half invoiced
])
def test_open_test_on_receipts(spark, received, invoiced, listed):
    rows = [ledger_row(id=1, kind="N", subtype="A", units=-received),
            ledger_row(id=2, kind="N", subtype="T", units=invoiced)]
    got = open_receipts.open_receipt_lines(frame(spark, schemas.LEDGER, rows), _masters(spark)).collect()
    assert (len(got) == 1) == listed


def test_return_with_smaller_invoiced_return_is_open(spark):
    rows = [ledger_row(id=1, kind="N", subtype="J", units=8.0),
            ledger_row(id=2, kind="N", subtype="T", units=-4.0)]
    got = open_receipts.open_receipt_lines(frame(spark, schemas.LEDGER, rows), _masters(spark)).collect()
    assert [(r.direction, r.invoiced_units, r.total_received_units) for r in got] == [("J", -4.0, -8.0)]


def test_receipt_without_order_is_dropped_and_companies_never_mix(spark):
    rows = [ledger_row(id=1, kind="N", subtype="A", units=-8.0, order_no=None),
            ledger_row(id=2, kind="N", subtype="A", units=-8.0, company_code="100"),
            # an invoice of the same order number in another company must not close company 100's receipt
            ledger_row(id=3, kind="N", subtype="T", units=8.0, company_code="200")]
    got = open_receipts.open_receipt_lines(frame(spark, schemas.LEDGER, rows), _masters(spark, ("100", "200")))
    assert [r.receipt_id for r in got.collect()] == [2]


def test_filters_only_remove_rows(spark):
    rows = [ledger_row(id=i, kind="N", subtype="A", units=-8.0, doc_no=f"YR{i}", invoice_no=f"OR{i}",
                       doc_date=T0 + dt.timedelta(days=i)) for i in range(1, 6)]
    ledger = frame(spark, schemas.LEDGER, rows)
    masters = _masters(spark)
    everything = {r.receipt_id for r in open_receipts.open_receipt_lines(ledger, masters).collect()}
    for flt in [ReceiptFilter(order_no="PO1"), ReceiptFilter(doc_prefix="YR2"), ReceiptFilter(invoice_prefix="OR3"),
                ReceiptFilter(date_from=T0 + dt.timedelta(days=2), date_to=T0 + dt.timedelta(days=4)),
                ReceiptFilter(currency="EUR"), ReceiptFilter(currency="USD")]:
        got = {r.receipt_id for r in open_receipts.open_receipt_lines(ledger, masters, flt).collect()}
        assert got <= everything
    one_day = ReceiptFilter(date_from=T0 + dt.timedelta(days=3))
    assert [r.receipt_id for r in open_receipts.open_receipt_lines(ledger, masters, one_day).collect()] == [3]


def test_header_currency_counts_only_where_no_order_line_has_one(spark):
    approved = dict(kind="B", subtype="A", units=-8.0, free_field="B", version="MRP", checked=1, reviewed=1)
    receipt = ledger_row(id=1, kind="N", subtype="A", units=-8.0)

    def listed(currency, *order_currencies):
        orders = [ledger_row(id=10 + i, entry_guid=f"E{i}", **approved) | {"currency": c} for i, c in enumerate(order_currencies)]
        ledger = frame(spark, schemas.LEDGER, [receipt, *orders])
        return open_receipts.open_receipt_lines(ledger, _masters(spark), ReceiptFilter(currency=currency)).count()

    # The header's currency is EUR.
    assert listed("EUR", "USD", None) == 0
    assert listed("USD", "USD", None) == 1
    assert listed("EUR", None) == 1
    assert listed("EUR") == 1


def test_creditor_reaches_the_latest_order_line(spark):
    lines, headers = (_masters(spark)[t] for t in ("order_lines", "order_headers"))
    assert blocks.latest_order_line(lines, headers, "  740001").count() == 1
    assert blocks.latest_order_line(lines, headers, "  999999").count() == 0


def test_new_delivery_shows_in_the_next_report(spark, tmp_path):
    rows = [ledger_row(id=i, kind="N", subtype="T", units=1.0, amount=10.0) for i in range(3)]
    for n in (2, 3):
        frame(spark, schemas.LEDGER, rows[:n]).write.mode("overwrite").parquet(str(tmp_path / "ledger.parquet"))
        assert max(r.lines for r in jobs.spend_rollup(spark, str(tmp_path)).collect()) == n


# --- latest order line ------------------------------------------------------------------------

def test_latest_order_line_per_direction(spark):
    lines = frame(spark, schemas.ORDER_LINES, [
        dict(id=1, company_code="100", order_no="PO1", line_no=1, line_guid="G1", item="P1", packs=4.0, price=1.0,
             gross=1.0, net=1.0, vat_code="1"),
        dict(id=2, company_code="100", order_no="PO1", line_no=2, line_guid="G2", item="P1", packs=4.0, price=2.0,
             gross=1.0, net=1.0, vat_code="1"),
        dict(id=3, company_code="100", order_no="PO1", line_no=3, line_guid="G3", item="P1", packs=-4.0, price=3.0,
             gross=1.0, net=1.0, vat_code="1"),
        dict(id=9, company_code="100", order_no="PO1", line_no=9, line_guid="G9", item="P1", packs=0.0, price=9.0,
             gross=1.0, net=1.0, vat_code="1"),
    ])
    headers = _masters(spark)["order_headers"]
    got = {r.direction: r.id for r in blocks.latest_order_line(lines, headers).collect()}
    assert got == {"A": 2, "J": 3}


# --- history and roll-up laws ---------------------------------------------------------------------

def test_changes_after_as_of_do_not_alter_the_past(spark):
    as_of = T0 + dt.timedelta(days=10)
    rows = [ledger_row(id=1, kind="N", subtype="A", units=-8.0),
            ledger_row(id=1, kind="N", subtype="A", units=-2.0, modified_at=as_of + dt.timedelta(days=1)),
            ledger_row(id=2, kind="N", subtype="T", units=4.0)]
    df = frame(spark, schemas.LEDGER, rows)
    got = history.open_items_as_of(df, as_of).collect()
    assert [(r.received_units, r.invoiced_units, r.open_units) for r in got] == [(8.0, 4.0, 4.0)]
    trimmed = df.where(F.col("modified_at") <= F.lit(as_of))
    assert history.open_items_as_of(trimmed, as_of).collect() == got


def test_spend_rollup_levels_add_up(spark):
    rows = [ledger_row(id=i, kind="N", subtype="T", units=1.0, amount=float(i), creditor=c)
            for i, c in enumerate(["A", "A", "B", None], start=1)]
    got = analytics.spend_rollup(frame(spark, schemas.LEDGER, rows)).collect()
    totals = {}
    for r in got:
        totals[r.level] = totals.get(r.level, 0.0) + r.amount
    assert totals == {0: 10.0, 1: 10.0, 2: 10.0, 3: 10.0}
    assert {(r.level, r.creditor) for r in got if r.level == 2} == {(2, "A"), (2, "B"), (2, None)}


# --- merges ---------------------------------------------------------------------------------------------

def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    later = T0 + dt.timedelta(days=1)
    base_rows = [ledger_row(id=1, kind="N", subtype="A", units=-1.0), ledger_row(id=2, kind="B", subtype="A",
                                                                                   units=-5.0)]
    batch_rows = [ledger_row(id=1, kind="N", subtype="A", units=-3.0, modified_at=later),
                  ledger_row(id=3, kind="N", subtype="T", units=2.0, modified_at=later),
                  ledger_row(id=3, kind="N", subtype="T", units=2.0, modified_at=later)]
    base = frame(spark, schemas.LEDGER, base_rows)
    batch = frame(spark, schemas.LEDGER, batch_rows)

    def run(root, batches):
        maintenance.create_ledger_table(root, base)
        for b in batches:
            maintenance.upsert_ledger(spark, root, b)
        return sorted((r.id, r.units) for r in maintenance.read_ledger_table(spark, root).collect())

    once = run(str(tmp_path / "a"), [batch])
    twice = run(str(tmp_path / "b"), [batch, batch])
    pieces = run(str(tmp_path / "c"), [batch.where("id = 3"), batch.where("id = 1")])
    assert once == twice == pieces == [(1, -3.0), (2, -5.0), (3, 2.0)]


def test_unknown_company_fails(spark):
    ledger = frame(spark, schemas.LEDGER, [ledger_row(id=1, kind="N", subtype="A", units=-1.0)])
    companies = frame(spark, schemas.COMPANIES, [dict(company_code="100", company_name="x", database_name="x",
                                                      home_currency="EUR", active=1)])
    from procura.sources.tables import UnknownCompanyError

    with pytest.raises(UnknownCompanyError):
        maintenance.load_company_ledger(ledger, companies, ["100", "999"])
    assert maintenance.load_company_ledger(ledger, companies, ["100"]).count() == 1


# --- fallbacks of the full line-level report -------------------------------------------------

def test_line_report_price_and_amount_fallbacks(spark):
    lines = frame(spark, schemas.ORDER_LINES, [
        dict(id=1, company_code="100", order_no="PO1", line_no=1, line_guid="G1", item="P1", unit_factor=1.0,
             packs=10.0, price=5.0, gross=60.5, net=50.0, vat_code="1"),
        dict(id=2, company_code="100", order_no="PO1", line_no=2, line_guid="G2", item="P2", unit_factor=1.0,
             packs=10.0, price=7.0, gross=84.7, net=70.0, vat_code="1"),
    ])
    headers = frame(spark, schemas.ORDER_HEADERS, [
        dict(order_no="PO1", company_code="100", creditor="  740001", currency="EUR", rate=1.0, order_date=T0,
             status="O"),
        dict(order_no="PO2", company_code="100", creditor="  740001", currency="EUR", rate=0.0, order_date=T0,
             status="O"),
    ])
    items = ["P1", "P2", "P3"]
    masters = {
        "order_lines": lines,
        "order_headers": headers,
        "articles": frame(spark, schemas.ARTICLES, [dict(item=i, company_code="100", description=i, unit="pc",
                                                          created_at=T0) for i in items]),
        "supplier_items": frame(spark, schemas.SUPPLIER_ITEMS, [
            dict(item=i, company_code="100", creditor="  740001", supplier_item="S" + i, pack_size=1.0,
                 purchase_vat_code="1") for i in items]),
        "vat_codes": frame(spark, schemas.VAT_CODES, [dict(company_code="100", code="1", percent=21.0, kind="E")]),
        "payment_terms": frame(spark, schemas.PAYMENT_TERMS, []),
    }
    ledger = frame(spark, schemas.LEDGER, [
        # approved order row of P2 (line 2): 10 units for 70.00
        ledger_row(id=10, kind="B", subtype="A", item="P2", line_no=2, units=-10.0, amount_cur=-70.0,
                   vat_amount=14.7, free_field="B", version="MRP", checked=1, reviewed=1, entry_guid="G2"),
        ledger_row(id=1, kind="N", subtype="A", item="P1", units=-4.0, amount=-20.0, linked_guid="G1"),
        ledger_row(id=2, kind="N", subtype="A", item="P2", units=-4.0, amount=-28.0),
        ledger_row(id=3, kind="N", subtype="A", item="P3", units=-4.0, amount=-36.0),
        # header rate 0: the amount-based fallbacks give null instead of failing
        ledger_row(id=4, kind="N", subtype="A", item="P3", order_no="PO2", units=-4.0, amount=-36.0),
    ])
    got = {r.receipt_id: r for r in open_receipts.open_receipts_by_line(ledger, masters).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].item_price, got[1].outstanding) == (5.0, 20.0)      # linked order line
    assert (got[2].item_price, got[2].outstanding) == (7.0, 28.0)      # approved order
    assert (got[3].item_price, got[3].outstanding) == (9.0, 36.0)      # the receipt's own amount
    assert got[4].item_price is None and got[4].outstanding is None
    assert got[1].vat == pytest.approx(4 * 1.05)                       # (gross - net) / packs of the line
    assert got[3].vat == pytest.approx(36.0 * 0.21)                    # supplier terms' VAT percent


def test_json_export_writes_nulls_and_round_trips(spark, tmp_path):
    import glob
    import json

    df = spark.createDataFrame(
        [("100", 1, None, T0), ("200", 2, "x", None)],
        "company_code string, id long, text string, doc_date timestamp",
    )
    path = str(tmp_path / "export")
    maintenance.export_json(df, path)
    folders = sorted(p.rsplit("/", 1)[-1] for p in glob.glob(path + "/company=*"))
    assert folders == ["company=100", "company=200"]
    objects = [json.loads(line) for f in glob.glob(path + "/company=*/*.json") for line in open(f)]
    assert all(set(o) == {"company_code", "id", "text", "doc_date"} for o in objects)
    by_id = {o["id"]: o for o in objects}
    assert by_id[1]["text"] is None and by_id[2]["doc_date"] is None
    assert by_id[1]["doc_date"].startswith("2024-03-01T12:00:00") and by_id[1]["doc_date"].endswith("Z")
    back = maintenance.read_json_export(spark, path, df.schema).collect()
    assert sorted(back) == sorted(df.collect())


def test_partitioned_writes_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([("100", 1)], "company_code string, id long")
    path = str(tmp_path / "t")
    maintenance.write_partitioned(df, path)
    with pytest.raises(Exception):
        maintenance.write_partitioned(df, path)


# --- accounting controls -----------------------------------------------------------

def test_change_log_compares_each_version_with_the_one_before(spark):
    later, last = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    first = ledger_row(id=1, kind="B", subtype="A", units=-5.0, text=None)
    changed = dict(first, units=-6.0, text="", checked=1, reviewed=1, modified_at=later)
    ledger = frame(spark, schemas.LEDGER, [
        changed, first, first, changed, dict(changed, modified_at=last), ledger_row(id=2, units=1.0)])
    rows = controls.ledger_change_log(ledger).collect()
    assert [(r.id, r.changed, r.units_before, r.units_after, r.approved_before, r.approved_after) for r in rows] == [
        (1, ["checked", "reviewed", "text", "units"], -5.0, -6.0, False, True)]


def test_order_variant_merges_repeated_steps(spark):
    def line(i, kind, subtype, day):
        return ledger_row(id=i, kind=kind, subtype=subtype, units=1.0, doc_date=T0 + dt.timedelta(days=day))

    ledger = frame(spark, schemas.LEDGER, [
        line(1, "N", "T", 0), line(2, "B", "A", 0), line(3, "N", "A", 1), line(4, "X", "A", 3), line(5, "N", "J", 3),
        line(6, "N", "A", 4)])
    assert [tuple(r) for r in controls.order_process_variants(ledger).collect()] == [
        ("100", "order > invoice > receipt > return > receipt", 1, 4.0)]


def test_archive_keeps_orders_with_recent_lines_whole(spark, tmp_path):
    new = dt.datetime(2025, 1, 1, tzinfo=UTC)
    old = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = [ledger_row(id=3 * i + k, order_no=order, kind="N", subtype=s, units=u, doc_date=day)
            for i, (order, day) in enumerate([("PO1", old), ("PO2", old), (None, old)])
            for k, (s, u) in enumerate([("A", -2.0), ("T", 2.0)])]
    rows.append(ledger_row(id=99, order_no="PO2", account="other", kind="Z", subtype="Z", units=0.0, doc_date=new))
    got = controls.archive_finished_orders(
        frame(spark, schemas.LEDGER, rows), frame(spark, schemas.PAYMENT_TERMS, []), str(tmp_path / "ledger"))
    assert sorted(map(tuple, got.collect())) == [("100", 2020, 2, 4), ("100", 2025, 0, 1)]


def test_replies_are_replaced_and_read_back_unchanged(spark, tmp_path):
    companies = frame(spark, schemas.COMPANIES, [dict(company_code="010"), dict(company_code="200")])
    root = str(tmp_path / "replies")
    schema = "company_code string, note string, at timestamp, units double"
    for rows in ([("010", " Ünit ", T0, 1.5), ("010", None, None, None), ("999", "not registered", T0, 1.0)],
                 [("010", " Ünit ", None, 2.5)]):
        counts = maintenance.export_replies({"lines": spark.createDataFrame(rows, schema)}, companies, root)
        kept = [r for r in rows if r[0] == "010"]
        assert sorted(map(tuple, counts.collect())) == [("010", "lines", len(kept)), ("200", "lines", 0)]
        folder = versioned.version_path(spark, root, versioned.latest_version(spark, root)) + "/reply=lines/company=010"
        texts = [json.loads(r.value) for r in spark.read.text(folder).collect()]
        assert all(set(t) == {"company_code", "note", "at", "units"} for t in texts)
        assert sorted((t["note"] or "", t["units"] or 0) for t in texts) == sorted((r[1] or "", r[3] or 0) for r in kept)
