"""Profit by region, product, month, cohort, year and discount rate.

Wherever lines need an attribute of the order's customer (region, cohort),
they are first aggregated to one row per customer and period, so the join to
the customer table sees one row per customer, not one per line, and a
customer holding a large share of orders cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import (
    AMOUNT,
    amount_sum_or_zero,
    cents_total,
    as_double,
    discount_amount,
    month_start,
    percent_of,
)
from marginscope.operators.lines import (
    customer_regions,
    order_totals,
    priced_lines,
    refunds_by_order,
    with_region_name,
)
from marginscope.session import broadcast_max_rows
from marginscope.sources.tables import Tables


def region_profitability(t: Tables) -> DataFrame:
    """Revenue, discount, cost and gross profit per sales region.

    A line's region is its order's customer's region when both exist, else
    null (one more row).  net_revenue skips orders with a null discount.
    Columns: region_id, region_name, order_count, gross_revenue, total_cost,
    net_revenue, gross_profit.
    """
    per_customer = order_totals(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("cost_cents").alias("cost_cents"),
        F.sum("net_amount").alias("net_amount"),
    )
    per_region = (
        per_customer.join(customer_regions(t), "customer_id", "left")
        .groupBy("region_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            cents_total("gross_cents").alias("gross_revenue"),
            cents_total("cost_cents").alias("total_cost"),
            as_double(F.sum("net_amount")).alias("net_revenue"),
        )
    )
    return with_region_name(per_region, t).select(
        "region_id",
        "region_name",
        F.col("order_count").cast("long").alias("order_count"),
        "gross_revenue",
        "total_cost",
        "net_revenue",
        (F.col("gross_revenue") - F.col("total_cost")).cast(AMOUNT).alias("gross_profit"),
    )


def _counted_lines(t: Tables) -> DataFrame:
    """Priced lines whose order exists (order_id semi-joined to the headers)."""
    orders = t.customer_orders.select("order_id")
    return priced_lines(t).join(orders, "order_id", "left_semi")


def product_profitability(t: Tables) -> DataFrame:
    """Units, revenue, cost, profit and unrounded margin per product sold.

    Columns: product_id, product_name, line_count, units, revenue, cost,
    profit, margin_percent.
    """
    per_product = _counted_lines(t).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        cents_total("value_cents").alias("revenue"),
        cents_total("cost_cents").alias("cost"),
    )
    names = t.dimension("products", "product_id", "product_name")
    profit = (F.col("revenue") - F.col("cost")).cast(AMOUNT)
    return per_product.join(names, "product_id").select(
        "product_id",
        "product_name",
        "line_count",
        F.col("units").cast("long").alias("units"),
        "revenue",
        "cost",
        profit.alias("profit"),
        percent_of(profit, "revenue").alias("margin_percent"),
    )


def products_sold_below_cost(t: Tables) -> DataFrame:
    """Products priced below cost, with the units sold and the loss they caused.

    Columns: product_id, product_name, cost_price, selling_price, units_sold, loss.
    """
    below = t.products.filter(F.col("selling_price") < F.col("cost_price")).select(
        "product_id", "product_name", "cost_price", "selling_price"
    )
    below_ids = below.select("product_id")
    # Only lines of below-cost products are shuffled to check their order.
    items = t.order_items.select("order_id", "product_id", "quantity").join(
        F.broadcast(below_ids) if t.row_count("products") <= broadcast_max_rows(t.spark) else below_ids,
        "product_id",
        "left_semi",
    )
    units = (
        items.join(t.customer_orders.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    units_sold = F.coalesce("units_sold", F.lit(0)).cast("long")
    return below.join(units, "product_id", "left").select(
        "product_id",
        "product_name",
        "cost_price",
        "selling_price",
        units_sold.alias("units_sold"),
        (units_sold * (F.col("cost_price") - F.col("selling_price"))).cast(AMOUNT).alias("loss"),
    )


def monthly_profit_trend(t: Tables) -> DataFrame:
    """Revenue, discount, cost, refunds and gross profit per month of order date.

    Columns: order_month, order_count, gross_revenue, total_cost,
    net_revenue, refunds, gross_profit.
    """
    refunds = refunds_by_order(t).select("order_id", "total_returns")
    per_order = (
        order_totals(t)
        .filter(F.col("order_date").isNotNull())
        .join(refunds, "order_id", "left")
    )
    monthly = per_order.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        cents_total("gross_cents").alias("gross_revenue"),
        cents_total("cost_cents").alias("total_cost"),
        as_double(F.sum("net_amount")).alias("net_revenue"),
        amount_sum_or_zero("total_returns").alias("refunds"),
    )
    return monthly.withColumn(
        "gross_profit", (F.col("gross_revenue") - F.col("total_cost")).cast(AMOUNT)
    )


def region_month_revenue(t: Tables) -> DataFrame:
    """Revenue per (region_id, order_month) of dated orders with counted lines."""
    per_customer_month = (
        order_totals(t)
        .filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("gross_cents").alias("gross_cents"))
    )
    return (
        per_customer_month.join(customer_regions(t), "customer_id", "left")
        .groupBy("region_id", "order_month")
        .agg(cents_total("gross_cents").alias("revenue"))
    )


def region_monthly_running_revenue(t: Tables) -> DataFrame:
    """Monthly revenue per region with its running total within the region.

    The window is partitioned by region over one row per month, so each
    group is bounded by the number of months.
    Columns: region_id, order_month, revenue, running_revenue.
    """
    running = (
        Window.partitionBy("region_id")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return region_month_revenue(t).withColumn(
        "running_revenue", F.sum("revenue").over(running).cast(AMOUNT)
    )


def customer_cohort_revenue(t: Tables) -> DataFrame:
    """Revenue and active customers by join-month cohort and order month.

    Columns: cohort_month, order_month, active_customers, revenue.
    """
    per_customer_month = (
        order_totals(t)
        .filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("gross_cents").alias("gross_cents"))
    )
    cohorts = t.customers.filter(F.col("join_date").isNotNull()).select(
        "customer_id", month_start("join_date").alias("cohort_month")
    )
    return (
        per_customer_month.join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            cents_total("gross_cents").alias("revenue"),
        )
    )


def customer_revenue_yoy_growth(t: Tables) -> DataFrame:
    """Each customer's revenue per calendar year with the change from the year before.

    prev_revenue is the same customer's revenue in the immediately preceding
    year (null when that year has no row).  The window is partitioned by
    customer over one row per year, so each group is bounded by the years.
    Columns: customer_id, order_year, revenue, prev_revenue, growth_percent.
    """
    yearly = (
        order_totals(t)
        .filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(cents_total("gross_cents").alias("revenue"))
    )
    by_year = Window.partitionBy("customer_id").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_revenue = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(by_year))
    return (
        yearly.withColumn("prev_revenue", prev_revenue.cast(AMOUNT))
        .withColumn(
            "growth_percent",
            percent_of(F.col("revenue") - F.col("prev_revenue"), "prev_revenue"),
        )
        .select("customer_id", "order_year", "revenue", "prev_revenue", "growth_percent")
    )


def discount_leakage_by_rate(t: Tables) -> DataFrame:
    """Per discount rate: orders, revenue given away and how often they are refunded.

    Columns: discount_percent, order_count, gross_revenue, discount_amount,
    refunded_orders, refund_rate, refunds.
    """
    refunds = refunds_by_order(t).select("order_id", "refund_rows", "total_returns")
    per_order = order_totals(t).join(refunds, "order_id", "left")
    per_rate = per_order.groupBy("discount_percent").agg(
        F.count(F.lit(1)).alias("order_count"),
        cents_total("gross_cents").alias("gross_revenue"),
        as_double(F.sum(discount_amount("gross_revenue", "discount_percent"))).alias(
            "discount_amount"
        ),
        F.count("refund_rows").alias("refunded_orders"),
        amount_sum_or_zero("total_returns").alias("refunds"),
    )
    return per_rate.select(
        "discount_percent",
        "order_count",
        "gross_revenue",
        "discount_amount",
        "refunded_orders",
        (F.col("refunded_orders").cast("double") / F.col("order_count").cast("double")).alias(
            "refund_rate"
        ),
        "refunds",
    )


def top_products_per_region(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue in each region, ties kept.

    product_rank = 1 + products in the region with strictly greater revenue.
    Order headers get their region first, so lines are shuffled once, on
    order_id, and summed per region and product right after.  Spark limits each
    region's candidates to the top ``k`` within every partition before the last
    shuffle (window group limit), so no task holds all of a region's products.
    Columns: region_id, product_id, revenue, product_rank.
    """
    orders = (
        t.customer_orders.select("order_id", "customer_id")
        .join(customer_regions(t), "customer_id", "left")
        .select("order_id", "region_id")
    )
    per_region_product = (
        priced_lines(t)
        .join(orders, "order_id")
        .groupBy("region_id", "product_id")
        .agg(cents_total("value_cents").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    by_region = Window.partitionBy("region_id").orderBy(F.col("revenue").desc())
    return (
        per_region_product.withColumn("product_rank", F.rank().over(by_region))
        .filter(F.col("product_rank") <= k)
        .select("region_id", "product_id", "revenue", "product_rank")
    )


def monthly_support_cost(t: Tables) -> DataFrame:
    """Tickets, customers served and resolution cost per calendar month.

    Undated tickets form one row with a null month.
    Columns: ticket_month, ticket_count, customers, total_cost, avg_cost.
    """
    return t.support_tickets.groupBy(month_start("ticket_date").alias("ticket_month")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_distinct("customer_id").alias("customers"),
        amount_sum_or_zero("resolution_cost").alias("total_cost"),
        F.try_divide(as_double(F.sum("resolution_cost")), F.count("resolution_cost").cast("double"))
        .alias("avg_cost"),
    )
