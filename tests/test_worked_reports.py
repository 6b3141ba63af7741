"""Reports worked out by hand on the small example, and the edge cases around them."""

from __future__ import annotations

import datetime as dt

import pytest

from marginscope.operators import cash, quality, trends
from marginscope.operators.cube import profit_cube

from .compare import assert_rows_match
from .example import ROWS, d, example_tables, m

JAN, FEB, MAR = d("2024-01-01"), d("2024-02-01"), d("2024-03-01")


@pytest.fixture(scope="module")
def t(spark):
    return example_tables(spark)


def check(df, expected, keys=(0,)):
    assert_rows_match([tuple(r) for r in df.collect()], expected, list(keys))


def test_regions(t):
    check(trends.region_profitability(t), [
        (1, "North", 3, 800, 510, 700, 290), (2, "South", 2, 400, 370, 385, 30)])
    check(trends.region_monthly_running_revenue(t), [
        (1, JAN, 500, 500), (1, FEB, 300, 800), (2, FEB, 300, 300), (2, MAR, 100, 400)], (0, 1))
    check(trends.top_products_per_region(t), [
        (1, 1, 600, 1), (1, 2, 200, 2), (2, 2, 200, 1), (2, 1, 100, 2), (2, 3, 100, 2)], (0, 1))


def test_months(t):
    check(trends.monthly_profit_trend(t), [
        (JAN, 2, 500, 330, 460, 60, 170), (FEB, 2, 600, 390, 525, 15, 210),
        (MAR, 1, 100, 160, 100, 0, -60)])
    check(trends.monthly_support_cost(t), [(JAN, 1, 1, 30, 30), (FEB, 1, 1, 70, 70), (MAR, 2, 2, 75, 37.5)])


def test_audits(spark, t):
    assert quality.primary_key_violations(t).count() == quality.foreign_key_violations(t).count() == 0
    broken = example_tables(
        spark, regions=[*ROWS["regions"], (2, "West")], refunds=[(1, 999, m(1)), (2, None, m(1))]
    )
    found = quality.primary_key_violations(broken).collect()
    assert [(r["table_name"], r["key_value"]) for r in found] == [("regions", 2)]
    found = quality.foreign_key_violations(broken).collect()
    assert [(r["table_name"], r["column_name"], r["key_value"]) for r in found] == [
        ("refunds", "order_id", 999)]


def test_refunds_by_product(spark, t):
    check(cash.product_refund_exposure(t), [
        (1, "Bolt", 700, 2, 35, 0.05), (2, "Gear", 400, 2, 40, 0.1), (3, "Promo", 100, 0, 0, 0)])
    # An order whose lines are worth nothing, and one of partly unknown value.
    odd = example_tables(
        spark,
        products=[(1, "Bolt", m(1), m(2)), (2, "Gear", m(1), None)],
        order_items=[(1, 101, 1, 0), (2, 101, 2, 1), (3, 102, 1, 3), (4, 102, 2, 1)],
        refunds=[(1, 101, m(10)), (2, 102, m(7))],
    )
    found = {r["product_id"]: r for r in cash.product_refund_exposure(odd).collect()}
    assert [found[i]["allocated_refunds"] for i in (1, 2)] == [12, 5]
    assert [found[i]["refunded_orders"] for i in (1, 2)] == [2, 2]


def test_collection(spark, t):
    check(cash.customer_payment_reliability(t), [(1, 2, 2, 1), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 0, 0)])
    expected = [(JAN, 460, 0, 460, 0), (FEB, 525, 240, 985, 240 / 985 * 91), (MAR, 100, 100, 1085, 100 / 1085 * 91)]
    check(cash.days_sales_outstanding(t), expected)
    late = example_tables(
        spark,
        customer_orders=[*ROWS["customer_orders"], (108, 1, d("2024-06-02"), m(0))],
        order_items=[*ROWS["order_items"], (8, 108, 1, 1)],
    )
    quiet = [(d("2024-04-01"), 0, 100, 625, 100 / 625 * 90), (d("2024-05-01"), 0, 100, 100, 92)]
    june = (d("2024-06-01"), 100, 200, 100, 200 / 100 * 91)
    check(cash.days_sales_outstanding(late), [*expected, *quiet, june])


def test_profit_cube(t):
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in profit_cube(t).collect()}
    # Refunds of 60 on order 101 (lines of 200 each) and 15 on order 104 (lines of 100 and 200).
    assert cube[None, None, None, True, True, True] == pytest.approx((1085, m(880), 75, 130))
    assert cube[None, 2, None, True, False, True] == pytest.approx((370, m(300), 40, 30))
    assert cube[2, 2, d("2024-02-01"), False, False, False] == pytest.approx((190, m(150), 10, 30))
