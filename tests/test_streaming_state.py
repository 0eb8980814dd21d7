"""The per-line state function of the streaming running totals."""

from decimal import Decimal

import pandas as pd

from procura.streaming.contributions import _change_rows


class FakeState:
    """Stands in for Spark's GroupState in a unit test."""

    def __init__(self, value=None):
        self.value = value

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


COLS = ["company_code", "order_no", "item", "received_units", "n"]
step = _change_rows(COLS, ["received_units", "n"])


def rows(*versions):
    return [pd.DataFrame([{"modified_at": pd.Timestamp(m, tz="UTC"), "company_code": "100", "order_no": po,
                           "item": "P1", "received_units": Decimal(u), "n": 1} for m, po, u in versions])]


def test_first_version_is_added():
    state = FakeState()
    out = pd.concat(list(step((1,), iter(rows(("2024-01-01", "PO1", "4"))), state)))
    assert out.to_dict("records") == [
        {"company_code": "100", "order_no": "PO1", "item": "P1", "received_units": Decimal("4"), "n": 1}]
    assert state.exists


def test_newer_version_replaces_the_old_contribution():
    state = FakeState()
    list(step((1,), iter(rows(("2024-01-01", "PO1", "4"))), state))
    out = pd.concat(list(step((1,), iter(rows(("2024-02-01", "PO2", "6"))), state)))
    assert out.to_dict("records") == [
        {"company_code": "100", "order_no": "PO1", "item": "P1", "received_units": Decimal("-4"), "n": -1},
        {"company_code": "100", "order_no": "PO2", "item": "P1", "received_units": Decimal("6"), "n": 1},
    ]


def test_repeated_or_older_versions_change_nothing():
    state = FakeState()
    list(step((1,), iter(rows(("2024-02-01", "PO1", "4"), ("2024-01-01", "PO1", "9"))), state))
    assert state.get[4] == Decimal("4")
    assert list(step((1,), iter(rows(("2024-02-01", "PO1", "4"))), state)) == []
    assert list(step((1,), iter(rows(("2023-12-01", "PO1", "7"))), state)) == []
