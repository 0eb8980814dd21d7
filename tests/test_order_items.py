"""The order item store: joined without a shuffle, however large or small its tables are."""

import pytest

from helpers import data_dir
from procura import jobs
from procura.plans import order_items


def test_positions_move_no_rows(spark):
    found = jobs.order_item_store(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" in plan and "Bucketed: true" in plan
    assert found.where("received_units != 0 AND invoiced_units != 0").count() > 0


@pytest.mark.parametrize("lines, bookings", [(False, False), (True, False), (False, True)])
def test_one_or_both_sides_may_be_empty(spark, tmp_path, lines, bookings):
    made_up_lines = spark.createDataFrame(
        [("1", "o", "i", 1, 2.0, 3.0, 6.0, None), ("1", None, "i", 1, 2.0, 3.0, 6.0, None)],
        "company_code string, order_no string, item string, line_no int, packs double, price double, net double, delivery_date timestamp")
    made_up_ledger = spark.createDataFrame(
        [(1, "1", "o", "i", "N", "A", "   300002", -2.0, -8.0, None), (2, "1", "o", "i", "X", "T", "   300002", 1.0, 3.0, None),
         (3, "1", "o", None, "N", "A", "   300002", -2.0, -8.0, None), (4, "1", "o", "i", "N", "A", "other", -2.0, -8.0, None)],
        "id bigint, company_code string, order_no string, item string, kind string, subtype string, account string, "
        "units double, amount double, doc_date timestamp")
    store = order_items.write_store(made_up_lines.where(str(lines)), made_up_ledger.where(str(bookings)), str(tmp_path / "store"),
                                    f"items_{lines}_{bookings}", 2)
    rows = [tuple(r)[3:10] for r in order_items.positions(spark, store).collect()]
    assert rows == ([(1, 6.0, 0.0, 0.0, 0.0, 0.0, 0.0)] if lines else [(0, 0.0, 2.0, 8.0, 1.0, 3.0, 5.0)] if bookings else [])


def test_buckets_grow_with_the_rows():
    assert [order_items.bucket_count(n) for n in (0, 10**6, 10**8, 10**12)] == [8, 8, 32, 65536]
