"""Episodes of support tickets, on rows made up for the test."""

from __future__ import annotations

import pytest

from marginscope.operators.support import support_episodes

from .example import d, example_tables, m

TICKETS = [
    (1, 1, d("2024-03-01"), m(10)),
    (2, 1, d("2024-03-08"), None),  # seven days later: the same episode
    (3, 1, d("2024-03-15"), m(5)),
    (4, 1, d("2024-03-23"), None),  # eight days later: a new one
    (5, 9, d("2023-12-31"), m(1)),  # no such customer, no order yet
    (6, 9, None, m(1)),
    (7, None, d("2024-03-01"), m(1)),
]
ORDERS = [
    (101, 1, d("2024-02-01"), None), (103, 1, d("2024-03-01"), None), (102, 1, d("2024-03-01"), None),
    (104, 1, d("2024-03-02"), None), (105, 1, None, None), (106, 9, d("2024-01-01"), None),
]


def test_a_longer_gap_starts_a_new_episode(spark):
    t = example_tables(spark, support_tickets=TICKETS, customer_orders=ORDERS)
    assert sorted(tuple(r) for r in support_episodes(t).collect()) == [
        (1, d("2024-03-01"), d("2024-03-15"), 3, m(15), 103),
        (1, d("2024-03-23"), d("2024-03-23"), 1, m(0), 104),
        (9, d("2023-12-31"), d("2023-12-31"), 1, m(1), None),
    ]


@pytest.mark.parametrize("gap_days, episodes", [(0, 5), (6, 5), (7, 3), (8, 2), (400, 2)])
def test_wider_gaps_join_more(spark, gap_days, episodes):
    t = example_tables(spark, support_tickets=TICKETS, customer_orders=ORDERS)
    found = support_episodes(t, gap_days).collect()
    assert len(found) == episodes and sum(r["ticket_count"] for r in found) == 5
