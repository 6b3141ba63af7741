"""Customer profit, revenue concentration and customer identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import (
    AMOUNT,
    amount_sum,
    amount_sum_or_zero,
    cents_total,
    as_double,
    discount_amount,
    rounded_percent_of,
    zero_if_null,
)
from marginscope.operators.lines import (
    line_totals_by_order,
    order_totals,
    payments_by_order,
    refunds_by_order,
    returned_order_totals,
    support_by_customer,
    with_region_name,
)
from marginscope.operators.ranking import rank_by, value_prefix
from marginscope.session import materialize
from marginscope.sources.tables import Tables


def _net_by_customer(t: Tables) -> DataFrame:
    """Per customer_id of orders with counted lines: exact net revenue, cost, refunds."""
    return returned_order_totals(t).groupBy("customer_id").agg(
        F.sum("net_amount").alias("net_amount"),
        cents_total("cost_cents").alias("total_cost"),
        amount_sum_or_zero("total_returns").alias("total_returns"),
    )


def customer_net_financials(t: Tables) -> DataFrame:
    """Per customer: discounted revenue, cost and refunds of orders that have lines.

    An order with a null discount adds cost and refunds but no revenue;
    refunds of orders without counted lines are not included.
    Columns: customer_id, total_revenue, total_cost, total_returns.
    """
    return _net_by_customer(t).select(
        "customer_id",
        as_double("net_amount").alias("total_revenue"),
        "total_cost",
        "total_returns",
    )


def customer_profit_rank(t: Tables, limit: int | None = None) -> DataFrame:
    """All customers ranked by net profit (revenue after discount, less cost and refunds).

    Ties share a rank and leave a gap; null profits rank last, together.
    ``limit`` keeps the best ranks (see :func:`customer_profit_rank_top`).
    Columns: customer_id, total_revenue, total_cost, total_returns,
    total_profit, profit_rank.
    """
    if limit is not None:
        return customer_profit_rank_top(t, limit)
    # The rank reads the per-customer table three times; compute it once.
    ranked = rank_by(materialize(_profit_by_customer(t)), "profit", "profit_rank", descending=True)
    return _profit_columns(ranked)


def _profit_by_customer(t: Tables) -> DataFrame:
    return _net_by_customer(t).withColumn(
        "profit", F.col("net_amount") - F.col("total_cost") - F.col("total_returns")
    )


def _profit_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "customer_id",
        as_double("net_amount").alias("total_revenue"),
        "total_cost",
        "total_returns",
        as_double("profit").alias("total_profit"),
        "profit_rank",
    )


def customer_profit_rank_top(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` best customers by net profit rank, then customer_id (null last).

    Whoever is ahead of one of them is among them, so only they are ranked.
    """
    by_profit, by_id = F.col("profit").desc_nulls_last(), F.col("customer_id").asc_nulls_last()
    best = _profit_by_customer(t).orderBy(by_profit, by_id).limit(n)
    ranked = best.withColumn("profit_rank", F.rank().over(Window.orderBy(by_profit)))
    return _profit_columns(ranked).orderBy("profit_rank", by_id)


def customer_gross_financials(t: Tables) -> DataFrame:
    """Undiscounted revenue and cost per customer_id written on orders, known or not.

    All null customer ids form one row.  Columns: customer_id, revenue, cost.
    """
    return order_totals(t).groupBy("customer_id").agg(
        cents_total("gross_cents").alias("revenue"),
        cents_total("cost_cents").alias("cost"),
    )


def _known(t: Tables, df: DataFrame) -> DataFrame:
    """Keep rows whose customer_id exists in customers."""
    return df.join(t.customers.select("customer_id"), "customer_id", "left_semi")


def customer_revenue(t: Tables) -> DataFrame:
    """Undiscounted revenue of each known customer with a counted line.

    Columns: customer_id, revenue.
    """
    per_customer = order_totals(t).groupBy("customer_id").agg(
        cents_total("gross_cents").alias("revenue")
    )
    return _known(t, per_customer)


def revenue_pareto(t: Tables, limit: int | None = None) -> DataFrame:
    """Every known customer with the running share of all revenue, largest first.

    ``limit`` keeps the highest revenues (see :func:`revenue_pareto_top`).

    cumulative_revenue sums every customer whose revenue is greater than or
    equal to this one's, so tied customers share it; a null revenue's running
    total is the grand total.  cumulative_percentage is rounded to 2 places.
    Columns: customer_id, revenue, cumulative_revenue, total_revenue,
    cumulative_percentage.
    """
    if limit is not None:
        return revenue_pareto_top(t, limit)
    revenue = materialize(customer_revenue(t))
    total = revenue.select(amount_sum("revenue")).scalar()
    running = value_prefix(revenue, "revenue", {"revenue": F.col("revenue")}, descending=True)
    return running.select(
        "customer_id",
        "revenue",
        F.col("through_revenue").cast(AMOUNT).alias("cumulative_revenue"),
        total.cast(AMOUNT).alias("total_revenue"),
        rounded_percent_of("through_revenue", total).alias("cumulative_percentage"),
    )


def revenue_pareto_top(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` highest-revenue rows of :func:`revenue_pareto` (null last, then id).

    Tied customers share their running total, so it is summed over the ``n``
    highest different revenues, with all customers that have them.
    """
    revenue = materialize(customer_revenue(t))
    total = revenue.select(amount_sum("revenue")).scalar()
    highest = F.col("revenue").desc_nulls_last()
    running = (
        revenue.groupBy("revenue")
        .agg(amount_sum("revenue").alias("held"))
        .orderBy(highest)
        .limit(n)
        .select(
            F.col("revenue").alias("_revenue"),
            F.sum("held").over(Window.orderBy(highest)).alias("through_revenue"),
        )
    )
    order = [highest, F.col("customer_id").asc_nulls_last()]
    best = revenue.orderBy(*order).limit(n)
    return (
        best.join(running, F.col("revenue").eqNullSafe(F.col("_revenue")))
        .select(
            "customer_id",
            "revenue",
            F.col("through_revenue").cast(AMOUNT).alias("cumulative_revenue"),
            total.cast(AMOUNT).alias("total_revenue"),
            rounded_percent_of("through_revenue", total).alias("cumulative_percentage"),
        )
        .orderBy(*order)
    )


def gross_by_name(t: Tables) -> DataFrame:
    """Revenue, cost and profit per exact customer name of known customers.

    Accounts that share a name merge; null names form one row.
    Columns: customer_name, revenue, cost, profit.
    """
    per_customer = order_totals(t).groupBy("customer_id").agg(
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("cost_cents").alias("cost_cents"),
    )
    named = per_customer.join(t.customers.select("customer_id", "customer_name"), "customer_id")
    return (
        named.groupBy("customer_name")
        .agg(cents_total("gross_cents").alias("revenue"), cents_total("cost_cents").alias("cost"))
        .withColumn("profit", (F.col("revenue") - F.col("cost")).cast(AMOUNT))
    )


def profit_by_name(t: Tables) -> DataFrame:
    """Gross profit per customer name, best first (see :func:`gross_by_name`)."""
    return gross_by_name(t).orderBy(
        F.col("profit").desc_nulls_last(), F.col("customer_name").asc_nulls_first()
    )


def duplicate_customer_names(t: Tables) -> DataFrame:
    """Exact customer names held by two or more accounts.

    Case, spaces and accents matter; the empty string is a name.
    Columns: customer_name, customer_count, customer_ids (ascending, distinct).
    """
    pairs = (
        t.customers.filter(F.col("customer_name").isNotNull())
        .select("customer_name", "customer_id")
        .distinct()
    )
    return (
        pairs.groupBy("customer_name")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .withColumn("customer_count", F.size("customer_ids").cast("long"))
        .filter(F.col("customer_count") >= 2)
        .select("customer_name", "customer_count", "customer_ids")
    )


def normalized_name(name: str = "customer_name"):
    """Trim white space, collapse inner runs to one space, lower-case (Unicode rules)."""
    collapsed = F.regexp_replace(F.col(name), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def customer_name_groups(t: Tables) -> DataFrame:
    """Accounts whose names match once case and spacing are ignored (accents still count).

    Null names and names that normalize to empty are skipped.
    Columns: normalized_name, customer_count, spelling_count.
    """
    named = t.customers.select(
        "customer_id", "customer_name", normalized_name().alias("normalized_name")
    ).filter(F.col("normalized_name") != "")
    return (
        named.groupBy("normalized_name")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("customer_name").alias("spelling_count"),
        )
        .filter(F.col("customer_count") >= 2)
    )


def margin_leakage_by_customer(t: Tables) -> DataFrame:
    """Where each customer's gross revenue goes: discount, cost, refunds and support.

    One row per non-null customer_id on orders.  Null discounts count as 0
    here.  margin = gross_revenue - discount_given - total_cost - refunds -
    support_cost.
    Columns: customer_id, gross_revenue, discount_given, total_cost, refunds,
    support_cost, margin.
    """
    totals = line_totals_by_order(t).select("order_id", "gross_cents", "cost_cents", "gross_revenue")
    refunds = refunds_by_order(t).select("order_id", "total_returns")
    per_order = (
        t.customer_orders.filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", "discount_percent")
        .join(totals, "order_id", "left")
        .join(refunds, "order_id", "left")
        .withColumn(
            "disc",
            discount_amount("gross_revenue", F.coalesce("discount_percent", F.lit(0))),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        zero_if_null(cents_total("gross_cents")).alias("gross_revenue"),
        F.coalesce(F.sum("disc"), F.lit(0)).alias("disc"),
        zero_if_null(cents_total("cost_cents")).alias("total_cost"),
        amount_sum_or_zero("total_returns").alias("refunds"),
    )
    support = support_by_customer(t).select("customer_id", "support_cost")
    joined = per_customer.join(support, "customer_id", "left").withColumn(
        "support_cost", zero_if_null("support_cost")
    )
    margin = (
        F.col("gross_revenue") - F.col("disc") - F.col("total_cost") - F.col("refunds")
        - F.col("support_cost")
    )
    return joined.select(
        "customer_id",
        "gross_revenue",
        as_double("disc").alias("discount_given"),
        "total_cost",
        "refunds",
        "support_cost",
        as_double(margin).alias("margin"),
    )


def customer_360(t: Tables) -> DataFrame:
    """One profile row per customer: identity, region, orders, revenue, refunds, cash, support.

    Activity is aggregated per customer before it meets the customer table, so
    a customer with a large share of orders adds one row, not many.
    Columns: customer_id, customer_name, region_name, join_date, order_count,
    first_order_date, last_order_date, gross_revenue, total_returns,
    amount_paid, ticket_count, support_cost.
    """
    gross = line_totals_by_order(t).select("order_id", "gross_cents")
    per_order = (
        t.customer_orders.select("order_id", "customer_id", "order_date")
        .join(gross, "order_id", "left")
        .join(refunds_by_order(t).select("order_id", "total_returns"), "order_id", "left")
        .join(payments_by_order(t).select("order_id", "amount_paid"), "order_id", "left")
    )
    activity = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        zero_if_null(cents_total("gross_cents")).alias("gross_revenue"),
        amount_sum_or_zero("total_returns").alias("total_returns"),
        amount_sum_or_zero("amount_paid").alias("amount_paid"),
    )
    support = support_by_customer(t).select("customer_id", "ticket_count", "support_cost")
    profiles = with_region_name(t.customers, t)
    joined = profiles.join(activity, "customer_id", "left").join(support, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "region_name",
        "join_date",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "first_order_date",
        "last_order_date",
        zero_if_null("gross_revenue").alias("gross_revenue"),
        zero_if_null("total_returns").alias("total_returns"),
        zero_if_null("amount_paid").alias("amount_paid"),
        F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
        zero_if_null("support_cost").alias("support_cost"),
    )


def support_cost_share(t: Tables) -> DataFrame:
    """Support cost as a share of each ordering customer's revenue.

    Columns: customer_id, revenue, support_cost, support_share.
    """
    revenue = (
        order_totals(t)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(cents_total("gross_cents").alias("revenue"))
    )
    support = support_by_customer(t).select("customer_id", "support_cost")
    return (
        revenue.join(support, "customer_id", "left")
        .withColumn("support_cost", zero_if_null("support_cost"))
        .withColumn("support_share", F.try_divide(as_double("support_cost"), as_double("revenue")))
    )
