"""Cash collection and refund exposure: where receivables and refunds sit.

Three measures a finance team reads next to the profit reports: how long
cash takes to come in (days sales outstanding), which customers pay in full
on time, and which products refunded orders contained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import EXACT, as_double, cents_total, month_start, zero_if_null
from marginscope.operators.lines import order_totals, priced_lines, refunds_by_order
from marginscope.sources.tables import Tables


def product_refund_exposure(t: Tables) -> DataFrame:
    """Refunds spread over the products of each refunded order, by line value.

    An order's refunds (non-null amounts summed) are shared among its
    products in proportion to their value on the order, or evenly where the
    order's counted lines are worth nothing or of unknown value.  So all refunds
    of orders with counted lines are allocated.  Per product with a
    counted line: revenue, refunded_orders (orders with a refund that contain
    it), allocated_refunds and refund_share = allocated_refunds / revenue.

    Lines are summed per (order, product) and per order by aggregation, not by
    a window, so no order's lines need to sit in one task together.
    Columns: product_id, product_name, revenue, refunded_orders,
    allocated_refunds, refund_share.
    """
    # Dealt like the lines, so the two meet without another shuffle.
    orders = t.dealt("order_items", t.customer_orders.select("order_id"), "order_id").distinct()
    per_order_product = (
        t.dealt("order_items", priced_lines(t).where("order_id is not null"), "order_id")
        .join(orders, "order_id")
        .groupBy("order_id", "product_id")
        .agg(F.sum("value_cents").alias("value_cents"))
    )
    order_value = per_order_product.groupBy("order_id").agg(
        F.coalesce(F.sum("value_cents"), F.lit(0)).alias("order_cents"),
        F.count(F.lit(1)).alias("products"),
    )
    share = F.when(
        F.col("order_cents") != 0,
        F.coalesce("value_cents", F.lit(0)).cast("double") / F.col("order_cents").cast("double"),
    ).otherwise(1 / F.col("products"))
    refunds = refunds_by_order(t).select("order_id", "total_returns")
    allocated = (
        per_order_product.join(refunds, "order_id")
        .join(order_value, "order_id")
        .select("product_id", (as_double("total_returns") * share).alias("allocated"))
    )
    exposure = allocated.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refunded_orders"),
        F.sum("allocated").alias("allocated_refunds"),
    )
    revenue = per_order_product.groupBy("product_id").agg(cents_total("value_cents").alias("revenue"))
    names = t.dimension("products", "product_id", "product_name")
    return (
        revenue.join(exposure, "product_id", "left")
        .join(names, "product_id")
        .select(
            "product_id",
            "product_name",
            "revenue",
            F.coalesce("refunded_orders", F.lit(0)).alias("refunded_orders"),
            F.coalesce("allocated_refunds", F.lit(0.0)).alias("allocated_refunds"),
            F.try_divide(
                F.coalesce("allocated_refunds", F.lit(0.0)), as_double("revenue")
            ).alias("refund_share"),
        )
    )


def customer_payment_reliability(t: Tables, within_days: int = 30) -> DataFrame:
    """Share of each customer's orders paid in full within ``within_days``.

    Orders with a counted line, a customer and a known net revenue (after
    discount) are judged; an order is on time when payments dated no later
    than ``within_days`` after the order date sum to at least its net revenue.
    Columns: customer_id, orders, paid_on_time, reliability.
    """
    judged = order_totals(t).filter(
        F.col("customer_id").isNotNull() & F.col("net_amount").isNotNull()
    )
    payments = t.payments.select("order_id", "payment_date", "amount_paid").join(
        judged.select("order_id", "order_date"), "order_id"
    )
    in_time = (
        payments.filter(
            F.col("payment_date") <= F.date_add("order_date", within_days)
        )
        .groupBy("order_id")
        .agg(F.sum("amount_paid").alias("paid"))
    )
    # Both sides at six decimals: comparing DECIMAL(38,2) with DECIMAL(38,6)
    # directly would round the net amount to cents first.
    paid = zero_if_null("paid").cast(EXACT)
    scored = judged.join(in_time, "order_id", "left").select(
        "customer_id",
        (paid >= F.col("net_amount").cast(EXACT)).alias("on_time"),
    )
    return scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("on_time"), True)).alias("paid_on_time"),
    ).withColumn("reliability", F.col("paid_on_time").cast("double") / F.col("orders"))


def days_sales_outstanding(t: Tables, trailing_months: int = 3) -> DataFrame:
    """Days sales outstanding at each month end.

    receivables: net revenue of orders dated up to the month end, less
    payments (dated up to the month end) against those orders.  A payment
    counts from the later of its order's month and its own month.
    trailing_revenue: net revenue of orders in the last ``trailing_months``
    months up to this one.  dso_days = receivables / trailing_revenue x the
    days in those months.  Orders without a date or a known net revenue are
    left out.  Months without any order or payment have a row too.  Every table
    here has one row per month, so the running sums run over a bounded table.

    Columns: month, net_revenue, receivables, trailing_revenue, dso_days.
    """
    dated = order_totals(t).filter(
        F.col("order_date").isNotNull() & F.col("net_amount").isNotNull()
    )
    revenue = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("net_amount").alias("net_revenue")
    )
    paid = (
        t.payments.filter(F.col("payment_date").isNotNull())
        .select("order_id", "payment_date", "amount_paid")
        .join(dated.select("order_id", "order_date"), "order_id")
        .groupBy(
            F.greatest(month_start("order_date"), month_start("payment_date")).alias("month")
        )
        .agg(F.sum("amount_paid").alias("paid"))
    )
    active = revenue.select("month").union(paid.select("month"))
    every = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    months = every.join(revenue, "month", "left").join(paid, "month", "left").select(
        "month",
        F.coalesce("net_revenue", F.lit(0)).alias("net_revenue"),
        F.coalesce("paid", F.lit(0)).alias("paid"),
        (F.year("month") * 12 + F.month("month")).alias("month_index"),
    )
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("month_index").rangeBetween(-(trailing_months - 1), 0)
    window_days = F.datediff(
        F.add_months("month", 1), F.add_months("month", -(trailing_months - 1))
    )
    receivables = F.sum("net_revenue").over(to_date) - F.sum("paid").over(to_date)
    trailing_revenue = F.sum("net_revenue").over(trailing)
    return months.select(
        "month",
        as_double("net_revenue").alias("net_revenue"),
        as_double(receivables).alias("receivables"),
        as_double(trailing_revenue).alias("trailing_revenue"),
        (
            F.try_divide(as_double(receivables), as_double(trailing_revenue)) * window_days
        ).alias("dso_days"),
    )
