"""Sketch-based estimates stay inside their stated error bounds (checked
against exact answers computed by brute force in DuckDB)."""

from __future__ import annotations

import pytest

from marginscope.operators import approx
from marginscope.sources.tables import load_tables

from .conftest import data_dir, duck_views

ORDER_GROSS = """
SELECT SUM(i.quantity * p.selling_price) AS g
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN customer_orders o ON o.order_id = i.order_id
GROUP BY i.order_id HAVING SUM(i.quantity * p.selling_price) IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return load_tables(spark, folder), duck_views(folder)


def test_distinct_customers_within_five_percent(dataset):
    t, con = dataset
    exact = dict(
        (str(m), (n, c))
        for m, n, c in con.sql(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(*), COUNT(DISTINCT customer_id) "
            "FROM customer_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = approx.approx_distinct_customers_per_month(t).collect()
    assert len(got) == len(exact)
    for row in got:
        orders_n, distinct = exact[str(row["order_month"])]
        assert row["exact_orders"] == orders_n
        assert row["approx_customers"] <= orders_n
        assert abs(row["approx_customers"] - distinct) <= 0.05 * distinct


def _rank_bounds_hold(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_order_value_quantiles_within_rank_error(dataset):
    t, con = dataset
    values = [float(r[0]) for r in con.sql(ORDER_GROSS).fetchall()]
    got = approx.approx_order_value_quantiles(t).collect()
    assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
    for row in got:
        assert _rank_bounds_hold(values, row["quantile"], float(row["value"]))


def test_heavy_hitters_found_and_shares_close(dataset):
    t, con = dataset
    rows = con.sql(
        "SELECT i.product_id, COUNT(*) FROM order_items i JOIN products p ON p.product_id = i.product_id "
        "GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in rows)
    share = {pid: n / total for pid, n in rows}
    got = {r["product_id"]: r["line_share"] for r in approx.approx_heavy_hitter_products(t).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(got)
    for pid, est in got.items():
        assert share[pid] >= 0.009
        assert abs(est - share[pid]) <= 0.001


def test_payment_delay_percentiles_within_rank_error(dataset):
    t, con = dataset
    delays: dict[str, list[int]] = {}
    for month, delay in con.sql(
        "SELECT CAST(date_trunc('month', o.order_date) AS DATE), date_diff('day', o.order_date, p.payment_date) "
        "FROM payments p JOIN customer_orders o ON o.order_id = p.order_id "
        "WHERE p.payment_date IS NOT NULL AND o.order_date IS NOT NULL"
    ).fetchall():
        delays.setdefault(str(month), []).append(delay)
    got = approx.approx_payment_delay_percentiles(t).collect()
    assert len(got) == len(delays)
    for row in got:
        values = delays[str(row["order_month"])]
        assert row["payments"] == len(values)
        assert _rank_bounds_hold(values, 0.5, row["p50_delay_days"])
        assert _rank_bounds_hold(values, 0.9, row["p90_delay_days"])
