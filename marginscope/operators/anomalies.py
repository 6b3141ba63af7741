"""Products that come back more often than they used to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import month_start
from marginscope.session import materialize
from marginscope.sources.tables import Tables

# Months whose orders count as recent, the current one included.
RECENT_MONTHS = 3


def product_return_anomalies(t: Tables, max_chance: float = 0.01) -> DataFrame:
    """Each product's refunded orders of the last three months against earlier years.

    Earlier orders are those of the same three months one or more years before, so
    that seasons are no anomaly.  ``chance`` is how likely at least as many refunds
    would be recent if nothing had changed: the upper tail of the hypergeometric
    distribution.  One row per product and month in which it was ordered, if it has
    earlier orders.  An order is refunded if it has a refund of any amount; orders
    without a date don't count, nor do repeated lines.
    Columns: product_id, order_month, orders, refunded_orders, refund_share,
    earlier_share, chance, is_anomaly.
    """
    by_month = materialize(_orders_by_month(t))
    last = by_month.select(F.max("month")).scalar()
    # Each month's orders count in the months after it: soon as recent ones, a year on as earlier ones.
    later = F.col("later") - F.col("month")
    recent = later < RECENT_MONTHS
    counted = (
        by_month.withColumn("last", last)
        .withColumn("later", F.explode(F.sequence("month", "last")))
        .where(later % 12 < RECENT_MONTHS)
        .groupBy("product_id", F.col("later").alias("month"))
        .agg(
            F.sum(F.when(later == 0, F.col("orders"))).alias("ordered_now"),
            *(F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).alias(f"{prefix}{name}")
              for prefix, when in (("", recent), ("earlier_", ~recent))
              for name in ("orders", "refunded")),
        )
        .where("ordered_now > 0 and earlier_orders > 0")
    )
    counts = [F.col(name) for name in ("orders", "refunded", "earlier_orders", "earlier_refunded")]
    scored = counted.withColumn("chance", upper_tail(*counts))
    return scored.select(
        "product_id",
        F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("order_month"),
        "orders",
        F.col("refunded").alias("refunded_orders"),
        (F.col("refunded") / F.col("orders")).alias("refund_share"),
        (F.col("earlier_refunded") / F.col("earlier_orders")).alias("earlier_share"),
        "chance",
        (F.col("chance") < max_chance).alias("is_anomaly"),
    )


def _orders_by_month(t: Tables) -> DataFrame:
    """Orders that hold each product, and how many of them were refunded, by month number."""
    refunded = t.refunds.select("order_id").distinct().withColumn("refunded", F.lit(1))
    orders = (
        t.customer_orders.where("order_date is not null")
        .select("order_id", month_start("order_date").alias("day"))
        .join(refunded, "order_id", "left")
    )
    held = t.order_items.join(t.dimension("products", "product_id"), "product_id", "left_semi")
    return (
        held.select("order_id", "product_id")
        .distinct()
        .join(orders, "order_id")
        .groupBy("product_id", (F.year("day") * 12 + F.month("day") - 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count("refunded").alias("refunded"))
    )


def upper_tail(drawn: Column, marked_drawn: Column, others: Column, marked_others: Column) -> Column:
    """The hypergeometric chance that at least ``marked_drawn`` of ``drawn`` are marked.

    Each outcome is weighed against the observed one, from which its weight follows
    by a product of ratios, so no factorials are needed.
    """
    marked, every = marked_drawn + marked_others, drawn + others
    least = F.greatest(F.lit(0), drawn + marked - every)
    most = F.least(drawn, marked)

    def ratio(x: Column) -> Column:
        """The weight of x + 1 marked ones, as a multiple of that of x."""
        return (marked - x).cast("double") * (drawn - x) / (
            (x + 1).cast("double") * (every - marked - drawn + x + 1)
        )

    def total(steps: Column, factor: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"))

        def add(state: Column, x: Column) -> Column:
            weight = state["weight"] * factor(x)
            return F.struct(weight.alias("weight"), (state["total"] + weight).alias("total"))

        return F.coalesce(F.aggregate(steps, start, add, lambda state: state["total"]), F.lit(0.0))

    above = 1 + total(F.when(marked_drawn < most, F.sequence(marked_drawn, most - 1)), ratio)
    below = total(
        F.when(marked_drawn > least, F.sequence(marked_drawn - 1, least)), lambda x: 1 / ratio(x)
    )
    # Too much to be a number is as good as certain.
    return F.when(above == float("inf"), 1.0).otherwise(above / (above + below))
