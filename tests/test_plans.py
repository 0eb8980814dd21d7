"""Plan-level properties of the main reports, and the per-company law."""

import pytest

from helpers import data_dir, rows_equal
from procura import jobs
from procura.operators.ledger import current_ledger
from procura.plans import invoices, open_receipts
from procura.sources.tables import load_companies, load_tables

REPORTS = ["invoice_list", "journal_list", "open_receipts_by_line", "open_receipts_by_item",
           "open_receipt_lines", "open_receipt_groups", "month_end_open_snapshots", "receipt_fifo_allocation"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_pairs_and_no_python_in_reports(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_invoice_list_is_an_inner_join_with_pushed_filters(spark):
    from procura.functions.filters import InvoiceFilter

    tables = load_tables(spark, data_dir("sf0.001"))
    df = invoices.invoice_list(tables["captured_invoices"], tables["employee_companies"], "110",
                               InvoiceFilter(amount_from=100, amount_to=200))
    plan = _plan(df)
    assert "LeftOuter" not in plan
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,100), LessThanOrEqual(amount,200)" in plan


def test_per_company_runs_add_up_to_one_run(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    masters = {n: tables[n] for n in jobs.MASTER_TABLES}
    whole = open_receipts.open_receipt_lines(current_ledger(tables["ledger"]), masters)
    codes = [r.company_code for r in tables["companies"].select("company_code").collect()]
    parts = []
    for code in codes:
        t = load_companies(tables, [code])
        m = {n: t[n] for n in jobs.MASTER_TABLES}
        parts.extend(open_receipts.open_receipt_lines(current_ledger(t["ledger"]), m).collect())
    assert sorted(r.receipt_id for r in parts) == sorted(r.receipt_id for r in whole.collect())


def test_company_restricted_report_equals_its_share_of_the_full_one(spark):
    from pyspark.sql import functions as F

    from procura.sources.tables import UnknownCompanyError

    folder = data_dir("sf0.001")
    for report in (jobs.open_receipts_by_line, jobs.open_receipts_by_item):
        full = report(spark, folder).where(F.col("company_code") == "110")
        one = report(spark, folder, companies=["110"])
        ok, message = rows_equal(one.collect(), full.collect())
        assert ok, message
    one = jobs.open_receipts_by_line(spark, folder, companies=["110"])
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    assert plan.count("EqualTo(company_code,110)") >= 10
    with pytest.raises(UnknownCompanyError):
        jobs.open_receipts_by_item(spark, folder, companies=["999"])


def test_report_of_one_order_equals_its_share_of_the_full_one(spark):
    folder = data_dir("sf0.01")
    whole = jobs.open_receipts_by_item_creditor(spark, folder).collect()
    one = jobs.open_receipts_by_item_filtered(spark, folder).collect()
    order = max(r.order_no for r in whole)
    ok, message = rows_equal(one, [r for r in whole if r.order_no == order])
    assert one and ok, message
