"""Forecast payments against those that came later, and against what must not matter."""

from __future__ import annotations

import datetime as dt

import pytest
from marginscope.operators.receipts import customer_payment_forecast
from .example import d, example_tables, m

DAY = d("2025-01-01")


def _ranking(scored: list[tuple[float, bool]]) -> float:
    """Chance that a payer scores above a customer who paid nothing."""
    yes, no = ([s for s, paid in scored if paid is which] for which in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_prompt_customers_are_expected_to_pay_sooner(spark):
    # Made up: customer 1 pays after 5 days, customer 2 after 40; both have a new order.
    orders, items, payments = [], [], []
    for i in range(60):
        customer, day = i % 2 + 1, d("2024-01-01") + dt.timedelta(5 * i)
        orders.append((i, customer, day, m(0)))
        payments.append((i, i, day + dt.timedelta(5 if customer == 1 else 40), m(100)))
    orders += [(100 + c, c, d("2024-12-31"), m(0)) for c in (1, 2)] + [(103, 3, None, m(0))]
    items = [(o[0], o[0], 1, 1) for o in orders]
    t = example_tables(spark, customer_orders=orders, order_items=items, payments=payments)
    cash = {(r[0], r[1]): r[2] for r in customer_payment_forecast(t, DAY, weeks=8).collect()}
    assert len(cash) == 16
    assert cash[1, DAY] > cash[2, DAY] > 0
    # No order was ever seen to be left unpaid after 40 days.
    assert sum(v for (c, _), v in cash.items() if c == 1) == pytest.approx(100)


def test_nothing_open_has_no_forecast(spark):
    t = example_tables(spark, customer_orders=[])
    assert customer_payment_forecast(t, DAY).collect() == []
