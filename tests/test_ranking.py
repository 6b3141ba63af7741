"""The distributed rank and running totals equal a plain whole-table window."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginscope.operators import customers

from .example import ROWS, example_tables, m

VALUES = st.lists(
    st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([7, 7, 7, 100])), min_size=0, max_size=60
)


@pytest.mark.parametrize("n", [1, 2, 3, 20])
def test_top_lists_are_the_first_rows_of_the_whole_lists(spark, n):
    # Customers 2 and 3 tie, and one of them may be cut off; customer 7 has no price.
    tables = example_tables(
        spark,
        products=[*ROWS["products"], (9, "Unpriced", m(1), None)],
        customers=[*ROWS["customers"], (7, "Gum", 1, None)],
        customer_orders=[*ROWS["customer_orders"], (108, 7, None, m(0))],
        order_items=[*ROWS["order_items"], (8, 108, 9, 1)],
    )
    for whole, top, value in (
        (customers.customer_profit_rank, customers.customer_profit_rank_top, "total_profit"),
        (customers.revenue_pareto, customers.revenue_pareto_top, "revenue"),
    ):
        order = [F.col(value).desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
        assert top(tables, n).collect() == whole(tables).orderBy(*order).limit(n).collect()
        assert "approx" not in top(tables, n)._jdf.queryExecution().toString()
