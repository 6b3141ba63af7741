"""Exact answers on the hand-checked example, and the edge cases around it."""

from __future__ import annotations

import pytest

from marginscope.operators import customers, reports, risk

from .compare import assert_rows_match
from .example import ROWS, d, example_tables, m


@pytest.fixture(scope="module")
def t(spark):
    return example_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(df, expected, keys=(0,)):
    assert_rows_match(rows(df), expected, list(keys) if keys is not None else None)


def test_customer_net_financials_and_rank(t):
    check(customers.customer_net_financials(t), [
        (1, 460, 330, 60), (2, 240, 180, 0), (3, 285, 210, 15), (4, 100, 160, 0)])
    check(customers.customer_profit_rank(t), [
        (1, 460, 330, 60, 70, 1), (2, 240, 180, 0, 60, 2), (3, 285, 210, 15, 60, 2),
        (4, 100, 160, 0, -60, 4)])


def test_customer_revenue_and_pareto(t):
    check(customers.customer_revenue(t), [(1, 500), (2, 300), (3, 300), (4, 100)])
    check(customers.revenue_pareto(t), [
        (1, 500, 500, 1200, 41.67), (2, 300, 1100, 1200, 91.67),
        (3, 300, 1100, 1200, 91.67), (4, 100, 1200, 1200, 100.0)])
    check(customers.revenue_pareto_top(t, 2), [
        (1, 500, 500, 1200, 41.67), (2, 300, 1100, 1200, 91.67)], keys=None)


def test_risk_signals(t):
    check(risk.payment_delay(t), [(1, 10.0), (2, 20.0), (3, -5.0)])
    check(risk.return_ratio(t), [(1, 1.5), (2, 0.5), (3, 1.0), (4, 0.0), (6, 0.0)])
    check(risk.support_activity(t), [(1, 2), (4, 1), (5, 1)])
    check(customers.customer_gross_financials(t), [
        (1, 500, 330), (2, 300, 180), (3, 300, 210), (4, 100, 160)])


def test_customer_risk_score_order(t):
    check(risk.riskiest_customers(t, 20), [
        (1, 500, 170, 10, 1.5, 2, 48.4), (3, 300, 90, -5, 1.0, 0, 28.5),
        (2, 300, 120, 20, 0.5, 0, 21.0), (4, 100, -60, 0, 0.0, 1, 20.2)], keys=None)


def test_dashboard_datasets(t):
    check(reports.kpi_summary(t), [(1200, 880, 320, 26.67)], keys=None)
    check(customers.gross_by_name(t), [
        ("Acme", 800, 540, 260), ("Birch", 300, 180, 120), ("Dune", 100, 160, -60)])
    check(reports.top_customers(t, 2), [("Acme", 800, 540, 260), ("Birch", 300, 180, 120)],
          keys=None)
    check(reports.bottom_customers(t, 2), [("Dune", 100, 160, -60), ("Birch", 300, 180, 120)],
          keys=None)
    check(reports.top_revenue_by_name(t, 2), [("Acme", 800), ("Birch", 300)], keys=None)
    check(reports.top_n_pareto(t, 2), [("Acme", 800, 800, 72.72727272727273),
                                       ("Birch", 300, 1100, 100.0)], keys=None)


def test_kpi_tiles(t):
    check(reports.kpi_tiles_formatted(t), [("$1,200", "$320", "$880", "26.67%")], keys=None)


def test_zero_prices_give_null_ratios(spark):
    prices = [(pid, name, cost, m(0)) for pid, name, cost, _ in ROWS["products"]]
    t = example_tables(spark, products=prices)
    assert rows(reports.kpi_summary(t))[0][3] is None
    assert all(r["cumulative_percentage"] is None for r in customers.revenue_pareto(t).collect())
    assert all(r["cumulative_percent"] is None for r in reports.top_n_pareto(t).collect())


def test_break_even_gets_no_penalty(spark):
    prices = [r if r[0] != 3 else (3, "Promo", m(80), m(80)) for r in ROWS["products"]]
    t = example_tables(spark, products=prices)
    scores = {r["customer_id"]: r["risk_score"] for r in risk.customer_risk_score(t).collect()}
    assert scores[4] == pytest.approx(0.2)


def test_null_price_sorts_last_and_breaks_running_total(spark):
    prices = [r if r[0] != 3 else (3, "Promo", m(80), None) for r in ROWS["products"]]
    t = example_tables(spark, products=prices)
    worst = rows(reports.bottom_customers(t, 2))
    assert [r[0] for r in worst] == ["Birch", "Dune"]
    pareto = {r["customer_name"]: r for r in reports.top_n_pareto(t, 20).collect()}
    assert pareto["Dune"]["cumulative_revenue"] is None


def test_unknown_customer_is_a_group_or_dropped(spark):
    changed = [r if r[0] != 105 else (105, None, d("2024-03-01"), m(0)) for r in ROWS["customer_orders"]]
    t = example_tables(spark, customer_orders=changed)
    ids = [r["customer_id"] for r in customers.customer_net_financials(t).collect()]
    assert None in ids
    assert None in [r["customer_id"] for r in customers.customer_gross_financials(t).collect()]
    assert None not in [r["customer_id"] for r in customers.customer_revenue(t).collect()]
    assert "Dune" not in [r["customer_name"] for r in customers.gross_by_name(t).collect()]
