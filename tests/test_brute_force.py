"""Reports without an SQL statement, checked against brute-force Python
versions on the sample and odd tables."""

import itertools
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from procura import jobs
from procura.functions.text import normalise_name_value
from procura.operators.ledger import current_ledger
from procura.plans import models
from procura.sources.tables import load_table


def _within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force_clusters(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(names), 2):
        if _within_one_edit(a, b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in names:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_name_clusters_match_all_pairs(spark, dataset):
    folder = data_dir(dataset)
    raw = pq.read_table(f"{folder}/captured_invoices.parquet", columns=["creditor_name"]).column(0).to_pylist()
    names = {normalise_name_value(n) for n in raw if n is not None}
    expected = brute_force_clusters(names)
    got = {r.name: (r.cluster, r.size) for r in jobs.creditor_name_clusters(spark, folder).collect()}
    assert got == expected


def test_name_clusters_follow_long_chains(spark):
    # Made-up names: a chain a, ab, abc, ... links only neighbours.
    chain = ["z" + "x" * i for i in range(12)] + ["unrelated"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(chain)], "id long, creditor_name string")
    from procura.plans.names import creditor_name_clusters

    got = {r.name: (r.cluster, r.size) for r in creditor_name_clusters(df).collect()}
    assert got["z" + "x" * 11] == ("z", 12)
    assert got["unrelated"] == ("unrelated", 1)


def test_name_clusters_are_planned_with_real_sizes(spark, capsys):
    # Made-up names in a chain that takes several rounds; estimated sizes must not multiply from round to round.
    from pyspark.sql import functions as F

    from procura.plans.names import creditor_name_clusters

    found = creditor_name_clusters(spark.range(40).select(F.expr("repeat('x', cast(id as int) + 1)").alias("creditor_name")))
    assert [tuple(r) for r in found.select("cluster", "size").distinct().collect()] == [("x", 40)]
    found.explain(mode="cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan


def _exact_distinct_items(folder):
    import duckdb

    return {
        (c, cr): n
        for c, cr, n in duckdb.sql(f"""
        WITH cur AS (SELECT * FROM '{folder}/ledger.parquet'
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
        SELECT company_code, creditor, count(DISTINCT item) FROM cur
        WHERE kind IN ('N','X') AND subtype IN ('A','J') AND account = '   300002' AND item IS NOT NULL
        GROUP BY ALL""").fetchall()
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_items_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = _exact_distinct_items(folder)
    got = {(r.company_code, r.creditor): r.items for r in jobs.distinct_items_per_creditor(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_items_keep_no_sketch_per_creditor(spark, capsys):
    from procura.plans.approx import distinct_items_per_creditor

    # Made-up receipts: creditor c delivered the items 0 to c, each of them twice.
    rows = [("100", f"C{c}", f"P{i}") for c in range(60) for i in range(c + 1)] * 2 + [("100", None, "P1"), ("100", "C0", None)]
    receipts = spark.createDataFrame(rows, "company_code string, creditor string, item string").selectExpr(
        "*", "'N' AS kind", "'A' AS subtype", "'   300002' AS account")
    found = distinct_items_per_creditor(receipts)
    assert {r.creditor: r.items for r in found.collect()} == {None: 1.0} | {f"C{c}": c + 1.0 for c in range(60)}
    found.explain()
    assert "approx_count_distinct" not in capsys.readouterr().out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lead_time_quantiles_rank_bounds(spark, dataset):
    import duckdb

    folder = data_dir(dataset)
    rows = duckdb.sql(f"""
        WITH cur AS (SELECT * FROM '{folder}/ledger.parquet'
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
        SELECT r.company_code, r.creditor, (epoch_us(r.doc_date) - epoch_us(h.order_date)) / 86400000000.0
        FROM cur r JOIN '{folder}/order_headers.parquet' h ON h.company_code = r.company_code AND h.order_no = r.order_no
        WHERE r.kind IN ('N','X') AND r.subtype = 'A' AND r.account = '   300002'""").fetchall()
    groups = {}
    for c, cr, v in rows:
        groups.setdefault((c, cr), []).append(v)
    got = {(r.company_code, r.creditor): r for r in jobs.lead_time_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        assert got[k].receipts == n
        for q, v in ((0.5, got[k].p50_days), (0.9, got[k].p90_days)):
            assert sum(x <= v + 1e-9 for x in vals) >= (q - 0.01) * n
            assert sum(x >= v - 1e-9 for x in vals) >= (1 - q - 0.01) * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_items_bounds(spark, dataset):
    import duckdb

    folder = data_dir(dataset)
    sums = duckdb.sql(f"""
        WITH cur AS (SELECT * FROM '{folder}/ledger.parquet'
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC) = 1)
        SELECT company_code, item, sum(-units) FROM cur
        WHERE kind IN ('N','X') AND subtype = 'A' AND account = '   300002' AND -units > 0 GROUP BY ALL""").fetchall()
    total = {}
    for c, _, u in sums:
        total[c] = total.get(c, 0.0) + u
    got = {(r.company_code, r.item): r.units for r in jobs.heavy_items(spark, folder).collect()}
    for c, item, u in sums:
        share = u / total[c]
        if share >= 0.01:
            assert (c, item) in got
            assert abs(got[(c, item)] - u) <= 0.005 * total[c]
        if share < 0.005:
            assert (c, item) not in got


def test_audit_sample_is_reproducible_and_sized(spark):
    folder = data_dir("sf0.01")
    a = jobs.audit_sample_open_receipts(spark, folder).collect()
    b = jobs.audit_sample_open_receipts(spark, folder).collect()
    assert sorted(r.receipt_id for r in a) == sorted(r.receipt_id for r in b)
    per_company = {}
    for r in jobs.open_receipt_lines(spark, folder).collect():
        per_company[r.company_code] = per_company.get(r.company_code, 0) + 1
    drawn = {}
    for r in a:
        drawn[r.company_code] = drawn.get(r.company_code, 0) + 1
    assert len({r.receipt_id for r in a}) == len(a)
    assert drawn == {c: min(25, n) for c, n in per_company.items()}


def test_invoice_delay_model_held_out(spark):
    current = current_ledger(load_table(spark, data_dir("sf0.1"), "ledger"))
    err = models.held_out_error(models.invoice_delay_examples(current)).first()
    assert err.n > 100
    # These tables carry no creditor signal: the grouped model must not lose to one global median.
    assert err.model_mae <= 1.05 * err.global_mae


def test_invoice_delay_follows_creditors_and_the_wait_so_far(spark):
    import datetime as dt

    # Made-up order items: creditor C1 invoices after about 5 days, C2 after about 60.
    rows = [("900", f"P{i}", "I", "C1" if i % 2 else "C2", (5 if i % 2 else 60) + i % 3) for i in range(200)]
    first = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    examples = spark.createDataFrame([(*r, first) for r in rows],
                                     "company_code string, order_no string, item string, creditor string, days int, first_receipt timestamp")
    err = models.held_out_error(examples).first()
    assert err.model_mae < 0.5 * err.global_mae
    lines = examples.select("company_code", "creditor", F.col("first_receipt").alias("doc_date")).distinct()
    model = models.fit_invoice_delay(examples)
    for waited in (0, 30, 61, 500):
        got = {r.creditor: r for r in models.predict_invoice_delay(lines, model, first + dt.timedelta(days=waited)).collect()}
        assert all(r.predicted_days >= waited and r.remaining_days >= 0 for r in got.values())
    assert got["C2"].predicted_days == 500


def test_price_outlier_among_equal_prices_ranks_first(spark):
    import datetime as dt

    from procura.sources.schemas import LEDGER

    # Made-up ledger: 20 receipts of one price, one at 100 times it, and a pair of another item.
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    base = dict(company_code="900", kind="N", subtype="A", account="   300002", creditor="C1", order_no="P1", units=-1.0,
                doc_date=t, created_at=t, modified_at=t)
    rows = [{**base, "id": i, "item": "I1", "amount": -10.0} for i in range(20)]
    rows += [{**base, "id": 50, "item": "I1", "amount": -1000.0}]
    rows += [{**base, "id": 60 + i, "item": "I2", "amount": -5000.0} for i in range(2)]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER.fields) for r in rows], LEDGER)
    scores = {r.id: r for r in models.receipt_anomaly_scores(df).collect()}
    assert max(scores.values(), key=lambda r: r.score).id == 50
    assert scores[60].group_lines == 2 and scores[60].z_price < scores[50].z_price


def test_anomaly_scores_find_planted_outliers(spark):
    from procura.sources.schemas import LEDGER

    # Made-up ledger: 20 ordinary receipts of one item, one with 100x the units,
    # one with 100x the unit price.
    base = dict(company_code="900", kind="N", subtype="A", account="   300002", creditor="C1", order_no="P1",
                item="I1", amount=-10.0, amount_cur=-10.0, checked=0, reviewed=0)
    import datetime as dt

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(20):
        rows.append({**base, "id": i, "units": -(10.0 + i % 3), "doc_date": t, "created_at": t, "modified_at": t})
    rows.append({**base, "id": 100, "units": -1000.0, "amount": -1000.0, "doc_date": t, "created_at": t,
                 "modified_at": t})
    rows.append({**base, "id": 101, "units": -10.0, "amount": -1000.0, "doc_date": t, "created_at": t,
                 "modified_at": t})
    df = spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER.fields) for r in rows], LEDGER)
    scores = {r.id: r for r in models.receipt_anomaly_scores(df).collect()}
    top = sorted(scores.values(), key=lambda r: -(r.score or 0))[:2]
    assert {r.id for r in top} == {100, 101}
    assert scores[100].z_quantity > 5 and scores[101].z_price > 5
    assert all(math.isfinite(r.score) for r in scores.values() if r.score is not None)
