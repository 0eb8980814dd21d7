"""Forecast payment times and invoice proposals on small tables made up for the tests."""

import datetime as dt

import pytest

from procura.plans import forecast, proposals

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
TERM = "id long, company_code string, type string, creditor string, blocked int, amount double, due_date timestamp"
PAYMENT = "id long, company_code string, term_id long, amount double, paid_at timestamp"


def tables(spark, later_delay):
    """Company A pays after 10 days, B after 40; terms 1000 and up are due from 2025 on."""
    terms, payments = [], []
    for i in list(range(60)) + list(range(1000, 1020)):
        company, days = ("A", 10) if i % 2 else ("B", 40)
        due = dt.datetime(2024 if i < 1000 else 2025, 3, 1, tzinfo=UTC) + dt.timedelta(days=i % 50)
        terms.append((i, company, "W", None if i % 3 else "x", 0, 50.0, due))
        payments.append((i, company, i, 5.0, due + dt.timedelta(days=days if i < 1000 else later_delay(days))))
    terms += [(2000, None, "W", None, None, None, None), (2001, "A", "K", "x", 0, 1.0, AS_OF)]
    payments += [(2000, None, 2000, 5.0, dt.datetime(2024, 1, 1, tzinfo=UTC)), (2001, "A", 1001, -5.0, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    return spark.createDataFrame(terms, TERM), spark.createDataFrame(payments, PAYMENT)


def test_forecast_follows_each_company(spark, tmp_path):
    found = forecast.forecast_payments(*tables(spark, lambda d: d), str(tmp_path), fewest=20).collect()
    # A row without a company has no payment of its own, and a refund pays nothing.
    assert sorted(r.id for r in found) == [*range(1000, 1020), 2000]
    for r in found:
        if r.id == 2000:
            assert r.expected_at.timestamp() == AS_OF.timestamp()
        else:
            days = (r.expected_at - r.due_date).total_seconds() / 86400
            assert abs(days - (10 if r.company_code == "A" else 40)) < 5


def test_later_payments_only_measure_the_error(spark, tmp_path):
    same = forecast.forecast_payments(*tables(spark, lambda d: d), str(tmp_path / "a"))
    other = forecast.forecast_payments(*tables(spark, lambda d: 50 - d), str(tmp_path / "b"))
    assert sorted(same.collect()) == sorted(other.collect())
    with pytest.raises(forecast.PoorForecastError):
        forecast.forecast_payments(*tables(spark, lambda d: 50 - d), str(tmp_path / "c"), fewest=20)


def test_forecast_without_any_payment(spark, tmp_path):
    terms, payments = tables(spark, lambda d: d)
    found = forecast.forecast_payments(terms, payments.limit(0), str(tmp_path / "a"))
    assert found.count() == 81 and found.where("expected_at < '2025-01-01'").isEmpty()
    assert forecast.forecast_payments(terms.limit(0), payments, str(tmp_path / "b")).isEmpty()


def test_invoice_proposals(spark):
    def day(n):
        return dt.datetime(2024, 5, n, 12, tzinfo=UTC)

    lines = spark.createDataFrame([
        ("A", "1", "n1", 60.0, day(2)), ("A", "1", "n2", 40.4, day(5)),     # order worth 100.4 on day 5
        ("A", "2", "n3", 100.0, day(3)),                                     # order and delivery alike
        ("A", "3", None, 10.5, day(1)), ("A", "4", "n4", None, day(1)), ("B", "5", "n5", 60.0, day(1)),
    ], "company_code string, order_no string, doc_no string, outstanding_incl_vat double, doc_date timestamp")
    invoices = spark.createDataFrame([
        (1, "i1", 100, day(5), "e"), (2, "i2", 100, day(4), "e"), (3, "i3", 60, None, "e"), (4, "i4", 10, day(9), "e"),
        (5, "i5", 11, day(9), "e"), (6, "i6", 100, day(2), "e"), (7, "i7", 0, day(9), "e"), (8, "i8", 100, day(9), None),
    ], "id long, invoice_id string, amount long, invoice_date timestamp, employee string").selectExpr("*", "timestamp'2024-05-09' AS captured_at")
    employees = spark.createDataFrame([("e", "A"), ("e", None)], "employee string, company_code string")
    found = {r.id: (r.match, r.order_no, r.doc_no) for r in proposals.invoice_proposals(invoices, employees, lines).collect()}
    assert found == {1: ("order", "1", None), 2: ("order", "2", None), 3: ("delivery", "1", "n1"),
                     4: ("order", "3", None), 5: ("order", "3", None)}
