"""The ledger stored for searches: nothing lost, and most of it left out of every search."""

from collections import Counter, defaultdict

from helpers import data_dir
from procura.operators.ledger import current_ledger
from procura.plans import lookup_store
from procura.sources.tables import load_table


def test_searches_read_a_small_part_of_an_unchanged_ledger(spark, tmp_path):
    current = current_ledger(load_table(spark, data_dir("sf0.01"), "ledger"))
    lookup_store.write_lookup_store(current, str(tmp_path / "store"))
    store = spark.read.parquet(str(tmp_path / "store"))
    assert store.exceptAll(current).isEmpty() and current.exceptAll(store).isEmpty()

    count = {"creditor": Counter(), "month": Counter(), "doc_prefix": Counter()}
    rows = current.selectExpr("creditor", "date_format(doc_date, 'yyyy-MM') AS month", "doc_no").collect()
    for row in rows:
        count["creditor"][row.creditor] += 1
        count["month"][row.month] += 1
        count["doc_prefix"][row.doc_no and row.doc_no[:4]] += 1
    shares = defaultdict(list)
    for row in lookup_store.search_costs(store).collect():
        shares[row.search].append(row.read_share)
        expected = count[row.search][row.value]
        if row.search == "doc_prefix":
            expected = sum((r.doc_no or "").startswith(row.value) for r in rows)
        assert row.lines == expected and row.lines <= row.read_share * len(rows) + 1e-6
    assert {s: len(v) for s, v in shares.items()} == {s: len(set(c) - {None}) for s, c in count.items()}
    assert all(sum(v) / len(v) < 0.4 for v in shares.values())
