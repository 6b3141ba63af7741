"""Why published profit changed after new data arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import EXACT, net_amount, zero_if_null
from marginscope.operators.lines import line_totals_by_order, refunds_by_order
from marginscope.sources.tables import Tables


def profit_restatement(earlier: Tables, current: Tables) -> DataFrame:
    """Customers whose profit differs between two states of the dataset, and what changed it.

    An order's profit is its net revenue less cost and refunds, unknown parts counting
    0, and 0 without priced lines.  New orders bring their whole profit; for the
    others, late or corrected lines (with prices and discounts) are told apart from
    refunds.  An order that moved to another customer is new there, and its lines and
    refunds are gone where it was.  Orders without a customer count as one customer's.
    Columns: customer_id, earlier_profit, current_profit, from_new_orders, from_lines,
    from_refunds; the last three add up to the change, and one of them isn't 0.
    """
    both = _order_parts(earlier, "earlier").unionByName(_order_parts(current, "current"), allowMissingColumns=True)
    parts = ["earlier_margin", "earlier_refunds", "current_margin", "current_refunds"]
    per_order = both.groupBy("order_id", "customer_id").agg(
        F.count("earlier_margin").alias("known"), *(zero_if_null(F.sum(p), EXACT).alias(p) for p in parts)
    )
    new = F.col("known") == 0
    margin_change = F.col("current_margin") - F.col("earlier_margin")
    refund_change = F.col("earlier_refunds") - F.col("current_refunds")
    sums = {
        "earlier_profit": F.col("earlier_margin") - F.col("earlier_refunds"),
        "current_profit": F.col("current_margin") - F.col("current_refunds"),
        "from_new_orders": F.when(new, margin_change + refund_change),
        "from_lines": F.when(~new, margin_change),
        "from_refunds": F.when(~new, refund_change),
    }
    return (
        per_order.groupBy("customer_id")
        .agg(*(zero_if_null(F.sum(amount), EXACT).alias(name) for name, amount in sums.items()))
        .where("from_new_orders != 0 or from_lines != 0 or from_refunds != 0")
    )


def _order_parts(t: Tables, state: str) -> DataFrame:
    """Every order's net revenue less cost, and its refunds; both 0 without priced lines."""
    margin = zero_if_null(net_amount("gross_revenue", "discount_percent"), EXACT) - zero_if_null("total_cost", EXACT)
    refunds = F.when(F.col("line_count").isNotNull(), F.col("total_returns"))
    return (
        t.customer_orders.select("order_id", "customer_id", "discount_percent")
        .join(line_totals_by_order(t), "order_id", "left")
        .join(refunds_by_order(t), "order_id", "left")
        .select(
            "order_id", "customer_id",
            margin.cast(EXACT).alias(f"{state}_margin"), zero_if_null(refunds, EXACT).alias(f"{state}_refunds"),
        )
    )
