"""Product sets against counting every subset of every order, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import prod

import pytest

from marginscope.operators.baskets import products_bought_together

from .example import d, example_tables, m


def test_every_frequent_set_is_found(spark):
    rng = random.Random(8)
    products = [(i, f"P{i}", m(1), m(2)) for i in range(1, 9)]
    orders = [(i, 1, d("2024-01-01"), None) for i in range(1, 201)]
    items, baskets = [], {}
    for order in range(1, 221):  # the last twenty are unknown orders
        # Products 1 to 3 often come together; 9 doesn't exist.
        chosen = ({1, 2, 3} if rng.random() < 0.3 else set()) | set(rng.choices(range(1, 10), k=rng.randint(0, 3)))
        items += [(len(items) + i, order, p, None) for i, p in enumerate([*chosen, *list(chosen)[:1], None])]
        if order <= 200 and chosen - {9}:
            baskets[order] = sorted(chosen - {9})
    refunds = [(i, i % 90 + 1, None) for i in range(120)]
    share = 5 / len(baskets)

    t = example_tables(spark, products=products, customer_orders=orders, order_items=items, refunds=refunds)
    found = {tuple(r[0]): tuple(r)[1:] for r in products_bought_together(t, share).collect()}

    def count(orders) -> Counter:
        return Counter(s for o in orders for n in range(1, 9) for s in combinations(baskets[o], n))

    every, refunded = count(baskets), count({r[1] for r in refunds} & set(baskets))
    expected = {s: n for s, n in every.items() if n >= 5 and len(s) > 1}
    assert {s: row[0] for s, row in found.items()} == expected
    assert any(len(s) > 2 for s in expected) and 5 in expected.values()
    for s, (n, lift, refund_rate) in found.items():
        by_chance = prod(every[(p,)] / len(baskets) for p in s)
        assert lift == pytest.approx(n / len(baskets) / by_chance)
        assert refund_rate == pytest.approx(refunded[s] / n)


def test_no_orders_have_no_sets(spark):
    assert products_bought_together(example_tables(spark, order_items=[])).collect() == []
