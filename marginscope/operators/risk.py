"""Customer financial risk: payment delay, refund frequency, support load, losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import AMOUNT, cents_total, days_between, month_start
from marginscope.operators.lines import customer_regions, order_totals, refunds_by_order
from marginscope.sources.tables import Tables


def _paid_delays(t: Tables) -> DataFrame:
    """Payments joined to their orders: customer_id, order_date, delay_days.

    Payments of unknown orders drop out; identical repeated payment rows and
    each part of a split payment count once each.  delay_days is null when
    either date is missing.
    """
    orders = t.customer_orders.select("order_id", "customer_id", "order_date")
    return t.payments.select("order_id", "payment_date").join(orders, "order_id").select(
        "customer_id",
        "order_date",
        days_between("payment_date", "order_date").alias("delay_days"),
    )


def payment_delay(t: Tables) -> DataFrame:
    """Mean days from order to payment per customer, over payment rows.

    Negative when paid early; undated rows are skipped; amounts play no part.
    Columns: customer_id, avg_delay_days.
    """
    return _paid_delays(t).groupBy("customer_id").agg(
        F.avg("delay_days").cast("double").alias("avg_delay_days")
    )


def return_ratio(t: Tables) -> DataFrame:
    """Refund rows per distinct order for each customer on orders (may exceed 1).

    Refunds are counted per order before meeting the orders, so an order with
    many refunds adds one row to the join; order ids are unique, so counting
    order rows counts distinct orders.  Columns: customer_id, return_ratio.
    """
    refunds = refunds_by_order(t).select("order_id", "refund_rows")
    per_order = t.customer_orders.select("order_id", "customer_id").join(refunds, "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        (
            F.coalesce(F.sum("refund_rows"), F.lit(0)).cast("double")
            / F.count(F.lit(1)).cast("double")
        ).alias("return_ratio")
    )


def support_activity(t: Tables) -> DataFrame:
    """Support tickets per customer_id as recorded.  Columns: customer_id, ticket_count."""
    return t.support_tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"))


def customer_risk_score(
    t: Tables,
    delay_weight: float = 0.3,
    return_weight: float = 0.3,
    ticket_weight: float = 0.2,
    loss_penalty: float = 20.0,
    limit: int | None = None,
) -> DataFrame:
    """Risk score of every customer with a counted order line.

    risk_score = avg_delay_days x 0.3 + return_ratio x 100 x 0.3
    + ticket_count x 0.2, plus 20 when gross profit is below zero.  Missing
    signals count as 0, and so do all three for the null customer id.  The
    score is unbounded and may be negative (early payers).  ``limit`` keeps
    the highest scores, then customer_id ascending (null last).

    Columns: customer_id, revenue, gross_profit, avg_delay_days, return_ratio,
    ticket_count, risk_score.
    """
    base = order_totals(t).groupBy("customer_id").agg(
        cents_total("gross_cents").alias("revenue"),
        cents_total("cost_cents").alias("cost"),
    )
    joined = (
        base.join(payment_delay(t), "customer_id", "left")
        .join(return_ratio(t), "customer_id", "left")
        .join(support_activity(t), "customer_id", "left")
    )
    delay = F.coalesce("avg_delay_days", F.lit(0.0))
    ratio = F.coalesce("return_ratio", F.lit(0.0))
    tickets = F.coalesce("ticket_count", F.lit(0)).cast("long")
    gross_profit = (F.col("revenue") - F.col("cost")).cast(AMOUNT)
    score = (
        delay * F.lit(delay_weight)
        + ratio * F.lit(100.0) * F.lit(return_weight)
        + tickets * F.lit(ticket_weight)
        + F.when(gross_profit < 0, F.lit(loss_penalty)).otherwise(F.lit(0.0))
    )
    scored = joined.select(
        "customer_id",
        "revenue",
        gross_profit.alias("gross_profit"),
        delay.cast("double").alias("avg_delay_days"),
        ratio.cast("double").alias("return_ratio"),
        tickets.alias("ticket_count"),
        score.cast("double").alias("risk_score"),
    )
    if limit is None:
        return scored
    return scored.orderBy(
        F.col("risk_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()
    ).limit(limit)


def riskiest_customers(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` highest risk scores, then customer_id ascending (null last)."""
    return customer_risk_score(t, limit=n)


def region_risk_summary(t: Tables) -> DataFrame:
    """Risk scores summarised per sales region (null region for unknown ones).

    Columns: region_id, region_name, customers_scored, avg_risk_score,
    max_risk_score, loss_customers.
    """
    scored = customer_risk_score(t).join(customer_regions(t), "customer_id", "left")
    summary = scored.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.count(F.when(F.col("gross_profit") < 0, True)).alias("loss_customers"),
    )
    regions = t.dimension("regions", "region_id", "region_name")
    return summary.join(regions, "region_id", "left").select(
        "region_id",
        "region_name",
        "customers_scored",
        "avg_risk_score",
        "max_risk_score",
        "loss_customers",
    )


def payment_timeliness_by_month(t: Tables) -> DataFrame:
    """Payments per order month split into early, on time (0-30 days), late
    (31-90) and very late (over 90).  Rows missing either date are skipped.

    Columns: order_month, payments, early, on_time, late, very_late.
    """
    delays = _paid_delays(t).filter(F.col("delay_days").isNotNull())
    d = F.col("delay_days")
    return delays.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(d < 0, True)).alias("early"),
        F.count(F.when((d >= 0) & (d <= 30), True)).alias("on_time"),
        F.count(F.when((d >= 31) & (d <= 90), True)).alias("late"),
        F.count(F.when(d > 90, True)).alias("very_late"),
    )
