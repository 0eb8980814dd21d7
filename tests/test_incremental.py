"""Which lines an incremental refresh of the open receipts looks at."""

import datetime as dt

from pyspark.sql import functions as F

from procura.functions.exprs import GOODS_RECEIVED_ACCOUNT
from procura.plans.incremental import touched_lines
from procura.sources.schemas import LEDGER


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def test_a_batch_looks_only_at_the_order_items_it_touches(spark):
    versions = [(1, "A", 1, 5.0), (2, "A", 12, 6.0), (3, "B", 2, 7.0), (3, "B", 3, 8.0), (3, "B", 3, 8.0), (3, "C", 22, 8.0),
                (4, "D", 2, 9.0)]
    known = {"company_code": "100", "order_no": "1", "kind": "N", "subtype": "A", "account": GOODS_RECEIVED_ACCOUNT}
    rows = spark.createDataFrame([(i, item, day(d), units) for i, item, d, units in versions],
                                 "id bigint, item string, modified_at timestamp, units double")
    ledger = rows.select(*(F.col(c) if c in rows.columns else F.lit(known.get(c)).cast(LEDGER[c].dataType).alias(c)
                           for c in LEDGER.names))

    def found(watermark, ends):
        return sorted(tuple(r) for r in touched_lines(ledger, watermark, ends).select("batch", "item", "id", "units", "live").collect())

    second, third = [("A", 1, 5.0, True), ("A", 2, 6.0, True)], [("B", 3, 8.0, False), ("C", 3, 8.0, True)]
    first = [("A", 1, 5.0, True), ("B", 3, 8.0, True), ("D", 4, 9.0, True)]
    assert found(None, [day(10), day(20), day(30)]) == [(n, *r) for n, b in enumerate((first, second, third), 1) for r in b]
    assert found(day(10), [day(20), day(30)]) == [(n, *r) for n, b in enumerate((second, third), 1) for r in b]
