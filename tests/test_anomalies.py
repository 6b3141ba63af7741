"""Rising refund shares are found by exact chances."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from marginscope.operators import anomalies
from marginscope.sources.tables import load_tables

from .conftest import data_dir
from .example import d, example_tables, m


def _chance(drawn: int, marked_drawn: int, others: int, marked_others: int) -> float:
    marked, every = marked_drawn + marked_others, drawn + others
    ways = sum(
        comb(marked, x) * comb(every - marked, drawn - x) for x in range(marked_drawn, min(drawn, marked) + 1)
    )
    return ways / comb(every, drawn)


def test_chances_equal_counted_ways(spark):
    counts = [
        (drawn, a, others, b)
        for drawn in (1, 2, 7, 40) for others in (1, 5, 90)
        for a in range(0, drawn + 1, 3) for b in range(0, others + 1, 7)
    ]
    columns = ["drawn", "marked", "others", "marked_others"]
    large = [(300_000, 4_000, 900_000, 9_000), (300_000, 1_000, 900_000, 9_000)]
    chance = anomalies.upper_tail(*map(F.col, columns))
    found = spark.createDataFrame(counts + large, columns).coalesce(1).select(chance).collect()
    assert [r[0] for r in found[: len(counts)]] == [pytest.approx(_chance(*own), rel=1e-9) for own in counts]
    assert found[-2][0] < 1e-9 and found[-1][0] == pytest.approx(1)


def test_a_faulty_batch_shows(spark):
    # Made up: eight sound orders in spring 2023, then four of five refunded in spring 2024.
    days = [*["2023-03-10"] * 4, *["2023-04-10"] * 4, "2023-08-01", *["2024-03-05"] * 2, *["2024-04-05"] * 3]
    orders = [(i, 1, d(day), m(0)) for i, day in enumerate(days)] + [(99, 1, None, m(0))]
    items = [(i, i, 1, 1) for i in [*range(len(days)), 99]] + [(0, 0, 1, 1), (50, 12, 77, 1)]
    refunds = [(i, order, None) for i, order in enumerate([9, 10, 11, 12, 12, 99])]
    t = example_tables(spark, customer_orders=orders, order_items=items, refunds=refunds)
    found = [tuple(r) for r in anomalies.product_return_anomalies(t).orderBy("order_month").collect()]
    # In March 2024 only March 2023 lies a year before.
    assert found == [
        (1, d("2024-03-01"), 2, 2, 1.0, 0.0, pytest.approx(_chance(2, 2, 4, 0)), False),
        (1, d("2024-04-01"), 5, 4, 0.8, 0.0, pytest.approx(_chance(5, 4, 8, 0)), True),
    ]
    assert anomalies.product_return_anomalies(t, max_chance=0.001).where("is_anomaly").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_all_products_by_hand(spark, dataset):
    t = load_tables(spark, data_dir(dataset))
    month = {
        r["order_id"]: r["order_date"].year * 12 + r["order_date"].month - 1
        for r in t.customer_orders.collect() if r["order_date"]
    }
    returned = {r["order_id"] for r in t.refunds.collect()}
    products = {r["product_id"] for r in t.products.collect()}
    holding: dict[int, set[int]] = {}
    for row in t.order_items.collect():
        if row["product_id"] in products and row["order_id"] in month:
            holding.setdefault(row["product_id"], set()).add(row["order_id"])
    expected = {}
    for product, own in holding.items():
        for now in {month[i] for i in own}:
            recent = {i for i in own if 0 <= now - month[i] < 3}
            earlier = {i for i in own if now - month[i] >= 12 and (now - month[i]) % 12 < 3}
            if earlier:
                counts = len(recent), len(recent & returned), len(earlier), len(earlier & returned)
                expected[product, now] = (*counts[:2], pytest.approx(_chance(*counts)))
    found = {
        (r["product_id"], r["order_month"].year * 12 + r["order_month"].month - 1):
            (r["orders"], r["refunded_orders"], r["chance"])
        for r in anomalies.product_return_anomalies(t).collect()
    }
    assert found == expected
