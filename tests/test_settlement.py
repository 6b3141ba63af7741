"""Surplus settles the oldest open orders, cent by cent."""

from __future__ import annotations

import random

import pytest

from marginscope.operators import settlement
from .example import d, example_tables, m


def _settle(orders: list[tuple]) -> list[tuple]:
    """The same by walking through (customer, date, order, balance in cents) one after the other."""
    found = []
    for customer in {row[0] for row in orders}:
        own = sorted((r for r in orders if r[0] == customer), key=lambda r: (r[1] is None, str(r[1]), r[2]))
        debts = [[r[2], r[3]] for r in own if r[3] > 0]
        for _, _, order, balance in own:
            surplus = max(0, -balance)
            while surplus and debts:
                moved = min(surplus, debts[0][1])
                found.append((customer, order, debts[0][0], moved))
                surplus -= moved
                debts[0][1] -= moved
                if not debts[0][1]:
                    debts.pop(0)
            if surplus:
                found.append((customer, order, None, surplus))
    return sorted(found, key=repr)


def _found(t) -> list[tuple]:
    rows = settlement.payment_allocation(t).collect()
    return sorted(((*tuple(r)[:3], int(r["amount"] * 100)) for r in rows), key=repr)


@pytest.mark.parametrize("part_orders", [3, 100_000])
def test_made_up_balances_settle_as_if_one_by_one(spark, monkeypatch, part_orders):
    monkeypatch.setattr(settlement, "PART_ORDERS", part_orders)
    rng = random.Random(4)
    days = [None, *(d(f"2024-{month:02}-15") for month in range(1, 13))]
    headers, items, payments, balances = [], [], [], []
    for i in range(300):
        # Customer 1 has a third of all orders; each order is worth 100.
        customer, day = rng.choice([None, 1, 1, *range(2, 8)]), rng.choice(days)
        paid = rng.choice([0, 50, 100, 100, 130.01, 250, 100])
        headers.append((i, customer, day, m(0)))
        items += [(i, i, 1, 1)] * rng.choice([1, 2])  # repeated rows count once
        payments += [(i, i, day, m(paid))] * rng.choice([1, 2])
        if customer is not None and paid != 100:
            balances.append((customer, day, i, round(100 * (100 - paid))))
    t = example_tables(spark, customer_orders=headers, order_items=items, payments=payments)
    assert _found(t) == _settle(balances)
