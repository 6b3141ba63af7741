"""A small hand-checked dataset (made up for the tests).

Customer 1 has more refunds than orders, an order paid in two parts and two
tickets; customers 1 and 3 share a name; customers 2 and 3 tie on revenue
and on net profit; customer 3 paid before ordering; customer 4 sells at a
loss and never paid; orders 106 and 107 have no lines; customer 5 has no
orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marginscope.sources.tables import Tables


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


ROWS = {
    "regions": [(1, "North"), (2, "South")],
    "customers": [
        (1, "Acme", 1, d("2023-01-01")),
        (2, "Birch", 1, d("2023-02-01")),
        (3, "Acme", 2, d("2023-03-01")),
        (4, "Dune", 2, d("2023-04-01")),
        (5, "Elm", 1, d("2023-05-01")),
        (6, "Fir", 2, d("2023-06-01")),
    ],
    "products": [(1, "Bolt", m(60), m(100)), (2, "Gear", m(150), m(200)), (3, "Promo", m(80), m(50))],
    "customer_orders": [
        (101, 1, d("2024-01-01"), m(10)),
        (102, 1, d("2024-01-10"), m(0)),
        (103, 2, d("2024-02-01"), m(20)),
        (104, 3, d("2024-02-15"), m(5)),
        (105, 4, d("2024-03-01"), m(0)),
        (106, 2, d("2024-03-05"), m(15)),
        (107, 6, d("2024-03-10"), m(0)),
    ],
    "order_items": [
        (1, 101, 1, 2), (2, 101, 2, 1), (3, 102, 1, 1), (4, 103, 1, 3),
        (5, 104, 1, 1), (6, 104, 2, 1), (7, 105, 3, 2),
    ],
    "refunds": [(1, 101, m(20)), (2, 101, m(30)), (3, 101, m(10)), (4, 104, m(15)), (5, 106, m(40))],
    "payments": [
        (1, 101, d("2024-01-11"), m(200)),
        (2, 101, d("2024-01-21"), m(160)),
        (3, 102, d("2024-01-10"), m(100)),
        (4, 103, d("2024-03-02"), m(240)),
        (5, 104, d("2024-02-10"), m(285)),
        (6, 106, d("2024-03-15"), m(100)),
    ],
    "support_tickets": [
        (1, 1, d("2024-01-15"), m(30)),
        (2, 1, d("2024-02-15"), m(70)),
        (3, 4, d("2024-03-05"), m(50)),
        (4, 5, d("2024-03-06"), m(25)),
    ],
}


def example_tables(spark, **changes) -> Tables:
    """The example, with whole tables replaced by ``changes`` (lists of rows)."""
    rows = {**ROWS, **changes}
    return Tables.from_rows(spark, rows)
