"""Net profit by region, product and month, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import as_double, cents_total, month_start, net_amount
from marginscope.operators.lines import customer_regions, priced_lines, refunds_by_order
from marginscope.sources.tables import Tables

DIMENSIONS = {"region_id": "all_regions", "product_id": "all_products", "order_month": "all_months"}


def profit_cube(t: Tables) -> DataFrame:
    """Net revenue, cost, refunds and net profit for each way to keep or total three dimensions.

    ``all_regions``, ``all_products`` and ``all_months`` tell a total from an unknown
    region or month, which are both null.  An order's refunds are spread over its
    counted lines by their absolute value, or evenly if all are worth nothing.  Lines
    are added up per region, product and month before the eight totals are taken.
    Columns: region_id, product_id, order_month, all_regions, all_products,
    all_months, net_revenue, total_cost, refunds, net_profit.
    """
    orders = (
        t.customer_orders.select(
            "order_id", "customer_id", month_start("order_date").alias("order_month"), "discount_percent"
        )
        .join(customer_regions(t), "customer_id", "left")
        .drop("customer_id")
    )
    lines = priced_lines(t).withColumn("weight", F.coalesce(F.abs("value_cents"), F.lit(0)))
    order_weights = lines.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), F.count(F.lit(1)).alias("order_lines")
    )
    refunded = refunds_by_order(t).select("order_id", "total_returns").join(order_weights, "order_id")
    share = F.when(F.col("order_weight") > 0, F.col("weight") / F.col("order_weight")).otherwise(
        1 / F.col("order_lines")
    )
    cells = (
        lines.join(orders, "order_id")
        .join(refunded, "order_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum(net_amount(F.col("value_cents").cast("decimal(20,0)"), "discount_percent")).alias("net_cents"),
            F.sum("cost_cents").alias("cost_cents"),
            F.sum(as_double("total_returns") * share).alias("refunds"),
        )
    )
    totals = cells.cube(*DIMENSIONS).agg(
        *((F.grouping(column) == 1).alias(name) for column, name in DIMENSIONS.items()),
        (as_double(F.sum("net_cents")) / 100).alias("net_revenue"),
        cents_total("cost_cents").alias("total_cost"),
        F.coalesce(F.sum("refunds"), F.lit(0.0)).alias("refunds"),
    )
    profit = F.col("net_revenue") - as_double("total_cost") - F.col("refunds")
    return totals.withColumn("net_profit", profit)
