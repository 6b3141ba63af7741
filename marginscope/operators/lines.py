"""Shared building blocks: priced order lines and per-order totals.

An order line *counts* when its order_id matches an order and its product_id a
product; null or unknown keys drop it.  Line value is quantity x selling_price
and line cost quantity x cost_price, null when a factor is null.  Identical
repeated rows count each time.

Lines are aggregated to one row per order *before* they meet the order
headers, so the largest table is shuffled once, on order_id, and a customer
holding a large share of orders never sees line-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import from_cents, line_cents, net_amount
from marginscope.sources.tables import Tables


def priced_lines(t: Tables, how: str = "inner") -> DataFrame:
    """Order lines with their value and cost from the product catalogue.

    Columns: order_id, product_id, quantity, value_cents, cost_cents (64-bit
    whole cents, see ``functions.money.cents_total``).  With ``how="left"``
    lines of unknown products are kept with null value and cost.
    """
    items = t.order_items.select("order_id", "product_id", "quantity")
    prices = t.dimension("products", "product_id", "cost_price", "selling_price")
    return items.join(prices, "product_id", how).select(
        "order_id",
        "product_id",
        "quantity",
        line_cents("quantity", "selling_price").alias("value_cents"),
        line_cents("quantity", "cost_price").alias("cost_cents"),
    )


def line_totals_by_order(t: Tables) -> DataFrame:
    """Per order_id of priced lines (order not checked): gross and cost in cents
    and as DECIMAL(38,2) (gross_revenue, total_cost), and the line count."""
    return (
        priced_lines(t)
        .groupBy("order_id")
        .agg(
            F.sum("value_cents").alias("gross_cents"),
            F.sum("cost_cents").alias("cost_cents"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .withColumn("gross_revenue", from_cents("gross_cents"))
        .withColumn("total_cost", from_cents("cost_cents"))
    )


def order_totals(t: Tables) -> DataFrame:
    """One row per order with at least one counted line.

    Columns: order_id, customer_id, order_date, discount_percent,
    gross_revenue, total_cost, gross_cents, cost_cents, line_count,
    net_amount (exact DECIMAL net of the order's discount, null when the
    discount is null).  Sum ``gross_cents``/``cost_cents`` with
    ``cents_total`` when aggregating further.
    """
    def build() -> DataFrame:
        orders = t.customer_orders.select(
            "order_id", "customer_id", "order_date", "discount_percent"
        )
        return (
            line_totals_by_order(t)
            .join(orders, "order_id")
            .withColumn("net_amount", net_amount("gross_revenue", "discount_percent"))
        )

    return t.shared("order_totals", build)


def with_amounts(totals: DataFrame) -> DataFrame:
    """Add the decimal amounts of :func:`order_totals` to its cents and discounts."""
    return (
        totals.withColumn("gross_revenue", from_cents("gross_cents"))
        .withColumn("total_cost", from_cents("cost_cents"))
        .withColumn("net_amount", net_amount("gross_revenue", "discount_percent"))
    )


def returned_order_totals(t: Tables) -> DataFrame:
    """:func:`order_totals` with the order's total_returns (null if it has no refunds)."""
    return t.shared(
        "returned_order_totals",
        lambda: order_totals(t).join(refunds_by_order(t).select("order_id", "total_returns"), "order_id", "left"),
    )


def supported_order_totals(t: Tables) -> DataFrame:
    """:func:`returned_order_totals` with the customer's whole support_cost (null without tickets)."""
    # One row per customer, so the join adds a column without fanning out.
    return t.shared(
        "supported_order_totals",
        lambda: returned_order_totals(t).join(
            support_by_customer(t).select("customer_id", "support_cost"), "customer_id", "left"
        ),
    )


def refunds_by_order(t: Tables) -> DataFrame:
    """Per order_id in refunds: refund rows and the sum of non-null amounts (0 if none)."""
    return t.refunds.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refund_rows"),
        F.coalesce(F.sum("return_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_returns"),
    )


def payments_by_order(t: Tables) -> DataFrame:
    """Per order_id in payments: payment rows and the sum of non-null amounts (0 if none)."""
    return t.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(38,2)").alias("amount_paid"),
    )


def support_by_customer(t: Tables) -> DataFrame:
    """Per customer_id in support_tickets: tickets, cost summed (0 if none), last date."""
    return t.support_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.coalesce(F.sum("resolution_cost"), F.lit(0)).cast("decimal(38,2)").alias("support_cost"),
        F.max("ticket_date").alias("last_ticket_date"),
    )


def customer_regions(t: Tables) -> DataFrame:
    """customer_id -> region_id, the region kept only when it exists."""
    regions = t.dimension("regions", "region_id").withColumn("_region_known", F.lit(True))
    return (
        t.customers.select("customer_id", "region_id")
        .join(regions, "region_id", "left")
        .select(
            "customer_id",
            F.when(F.col("_region_known"), F.col("region_id")).alias("region_id"),
        )
    )


def with_region_name(df: DataFrame, t: Tables) -> DataFrame:
    """Add region_name to rows carrying region_id (null where there is none)."""
    return df.join(t.dimension("regions", "region_id", "region_name"), "region_id", "left")
