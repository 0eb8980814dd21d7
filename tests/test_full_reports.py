"""The full open-receipts reports list exactly what their open tests decide,
and their measures follow the documented fallbacks."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from procura import jobs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_line_report_lists_the_open_lines(spark, dataset):
    folder = data_dir(dataset)
    report = jobs.open_receipts_by_line(spark, folder)
    lines = jobs.open_receipt_lines(spark, folder)
    assert sorted(r.receipt_id for r in report.select("receipt_id").collect()) == sorted(
        r.receipt_id for r in lines.select("receipt_id").collect()
    )
    rows = report.collect()
    for r in rows:
        assert r.factor is not None and r.factor != 0
        assert abs(r.received_packs * r.factor - r.received_units) < 1e-6 * max(1.0, abs(r.received_units))
    items = [r.item for r in rows]
    assert items == sorted(items)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_item_report_lists_the_open_groups(spark, dataset):
    folder = data_dir(dataset)
    report = jobs.open_receipts_by_item(spark, folder)
    groups = jobs.open_receipt_groups(spark, folder)
    label = F.when(F.col("direction") == "A", "Receipt").otherwise("Return")
    want = sorted(tuple(r) for r in groups.select("company_code", "order_no", label, "item").collect())
    got = sorted(tuple(r) for r in report.select("company_code", "order_no", "direction", "item").collect())
    assert got == want
    for r in report.collect():
        assert abs(r.open_packs - (r.received_packs - r.invoiced_packs)) < 1e-9 * max(1.0, abs(r.received_packs))


def test_filtered_line_report_is_a_subset_for_non_creditor_filters(spark):
    import datetime as dt

    from procura.functions.filters import ReceiptFilter

    folder = data_dir("sf0.01")
    everything = {r.receipt_id for r in jobs.open_receipts_by_line(spark, folder).select("receipt_id").collect()}
    flt = ReceiptFilter(date_from=dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
                        date_to=dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc), doc_prefix="DN1", currency="EUR")
    narrowed = {r.receipt_id for r in jobs.open_receipts_by_line(spark, folder, flt).select("receipt_id").collect()}
    assert narrowed and narrowed <= everything
