"""Totals that follow the ledger delivery by delivery, on made-up ledger lines."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.sources.schemas import LEDGER
from procura.streaming import folded, live_tables

DAY = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def line(number, version=0, **columns):
    row = {"id": number, "company_code": "100", "account": GOODS_RECEIVED_ACCOUNT, "order_no": "PO1", "item": "P1", "kind": "N",
           "subtype": "T", "units": 1.0, "amount": 10.0, "amount_cur": -10.0, "doc_date": DAY,
           "modified_at": DAY + dt.timedelta(days=version)} | columns
    return tuple(row.get(name) for name in LEDGER.names)


def approved(number, amount, version=0, **columns):
    order = {"kind": "B", "subtype": "A", "free_field": "B", "version": "MRP", "checked": 1, "reviewed": 1, "amount_cur": -amount}
    return tuple((order | columns).get(name, value) for name, value in zip(LEDGER.names, line(number, version)))


def files(root):
    return set(Path(root).rglob("totals/**/*.parquet"))


def test_withdrawn_maximum_gives_way_to_the_next(spark, tmp_path):
    values = live_tables.order_values(str(tmp_path))

    def deliver(*rows):
        folded.apply_delivery(values, spark.createDataFrame(list(rows), LEDGER))
        return {(r.company_code, r.order_no): tuple(r)[2:5] for r in live_tables.order_board(spark, values).collect()}

    assert deliver(approved(1, 50.0), approved(2, 70.0), approved(2, 70.0)) == {("100", "PO1"): ("approved", 120.0, 70.0)}
    assert deliver(approved(2, 70.0, 1, checked=0)) == {("100", "PO1"): ("approved", 50.0, 50.0)}
    assert deliver(approved(2, 70.0)) == {("100", "PO1"): ("approved", 50.0, 50.0)}  # an older version, late
    assert deliver(approved(1, 50.0, 2, order_no="PO2"), line(3)) == {
        ("100", "PO1"): ("invoiced", 0.0, None), ("100", "PO2"): ("approved", 50.0, 50.0)}
    assert deliver(line(3, 1, account="other"), approved(2, 70.0, 2, order_no=None)) == {("100", "PO2"): ("approved", 50.0, 50.0)}


def test_only_touched_parts_of_the_spend_cube_are_replaced(spark, tmp_path):
    cube = live_tables.spend_cube(str(tmp_path))
    first = spark.createDataFrame([line(1), line(2, company_code="200", creditor=None), line(3, subtype="A")], LEDGER)
    folded.apply_delivery(cube, first)
    before = files(tmp_path)
    folded.apply_delivery(cube, first)
    assert files(tmp_path) == before
    folded.apply_delivery(cube, spark.createDataFrame([line(1, 1, amount=0.1), line(4, amount=0.2)], LEDGER))
    assert len(before) == 2 and len(before & files(tmp_path)) == 1
    assert sorted(tuple(r)[:1] + tuple(r)[4:] for r in live_tables.read_spend_cube(spark, cube).collect()) == [
        ("100", 2, 2.0, 0.3), ("200", 1, 1.0, 10.0)]
    # The last line of a cell moves to another month.
    folded.apply_delivery(cube, spark.createDataFrame([line(2, 1, company_code="200", doc_date=DAY + dt.timedelta(days=40))], LEDGER))
    assert sorted((r.company_code, r.month, r.lines) for r in live_tables.read_spend_cube(spark, cube).collect()) == [
        ("100", "2024-01", 2), ("200", "2024-02", 1)]


def test_small_parts_of_a_delivery_share_a_task(spark, tmp_path):
    cube = live_tables.spend_cube(str(tmp_path))
    months = [line(n, doc_date=DAY + dt.timedelta(days=31 * n)) for n in range(8)]
    folded.apply_delivery(cube, spark.createDataFrame(months, LEDGER))
    written = files(tmp_path)
    tasks = {path.name.split("-")[1] for path in written}  # part-TASK-...
    assert len(written) == 8 and len(tasks) == 1


def test_a_delivery_that_died_half_way_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    cube = live_tables.spend_cube(str(tmp_path))
    folded.apply_delivery(cube, spark.createDataFrame([line(1)], LEDGER))
    note = folded._note

    def dies(spark, totals, version, delivery, done):
        if done:
            raise RuntimeError("executor lost")
        note(spark, totals, version, delivery, done)

    monkeypatch.setattr(folded, "_note", dies)
    with pytest.raises(RuntimeError):
        folded.apply_delivery(cube, spark.createDataFrame([line(2), line(3, company_code="200")], LEDGER))
    monkeypatch.setattr(folded, "_note", note)
    folded.apply_delivery(cube, spark.createDataFrame([line(2), line(4)], LEDGER))
    assert sorted((r.company_code, r.lines) for r in live_tables.read_spend_cube(spark, cube).collect()) == [("100", 3), ("200", 1)]


@pytest.mark.parametrize("table, read, expected", [
    (live_tables.daily_activity, live_tables.read_daily_activity,
     {("100", DAY.date(), "invoice", 1, 1.0), ("100", DAY.date(), "receipt", 1, -4.0)}),
    (live_tables.order_item_units, live_tables.read_order_item_units, {("100", "PO1", "P1", 0.0, 0.0, 1.0), ("100", "PO2", "P1", 0.0, 4.0, 0.0)})])
def test_running_totals_take_back_older_versions(spark, tmp_path, table, read, expected):
    totals = table(str(tmp_path))
    receipt = line(2, 1, subtype="A", units=-4.0, order_no="PO2")
    for delivery in ([line(1), line(1), line(2, subtype="A", units=-3.0)], [receipt], [receipt, line(2, subtype="A", units=-9.0)]):
        folded.apply_delivery(totals, spark.createDataFrame(delivery, LEDGER))
    assert {tuple(r) for r in read(spark, totals).collect()} == expected


def test_waiting_deliveries_are_applied_one_after_the_other(spark, tmp_path):
    deliveries = [[line(1, 1), line(2), line(2)], [line(1), line(3, company_code="200")], [line(2, 1, company_code="200"), line(1, 2, amount=5.0)],
                  [line(2), line(3, 1, company_code="200", subtype="A")]]
    single, waiting = live_tables.spend_cube(str(tmp_path / "single")), live_tables.spend_cube(str(tmp_path / "waiting"))
    for delivery in deliveries:
        folded.apply_delivery(single, spark.createDataFrame(delivery, LEDGER))
    rows = spark.createDataFrame([(*row, number) for number, delivery in enumerate(deliveries, 1) for row in delivery],
                                 StructType([*LEDGER, StructField("number", LongType())]))
    folded.apply_deliveries(waiting, rows, F.col("number"), len(deliveries))
    before = files(tmp_path)
    folded.apply_deliveries(waiting, rows, F.col("number"), len(deliveries))
    assert files(tmp_path) == before
    expected = [("100", 1, 1.0, 5.0), ("200", 1, 1.0, 10.0)]
    for cube in (single, waiting):
        assert sorted(tuple(r)[:1] + tuple(r)[4:] for r in live_tables.read_spend_cube(spark, cube).collect()) == expected
