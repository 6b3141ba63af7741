"""Settling open orders with what their customers overpaid on others.

Overpaid and open cents of a customer each lie on a line, the oldest first, and
cents at the same place settle each other.  So every order is an interval between
two running totals, and money moves where an overpaid and an open one overlap.
That overlap begins where one of the two begins: each order only has to find the
one that covers its own start, which is a running maximum and no comparison of
pairs.  Running values of a customer are taken part by part and carried on from one
part to the next, so no task has to hold all orders of a large customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import AMOUNT, month_start, net_amount, zero_if_null
from marginscope.operators.lines import line_totals_by_order, payments_by_order
from marginscope.session import materialize
from marginscope.sources.tables import Tables

# Orders of one customer whose places are looked up by one task.
PART_ORDERS = 100_000


def payment_allocation(t: Tables) -> DataFrame:
    """What each overpaid order settles of the same customer's open ones, the oldest first.

    Identical repeated rows count once.  Balances are rounded to cents, halves away
    from zero.  Orders without a balance or a customer take no part.  Surplus that
    is left over has one row per overpaid order, with a null settled_order_id.
    Columns: customer_id, paid_order_id, settled_order_id, amount.
    """
    orders = materialize(_places(_balances(t)))
    paid, still_open = orders.where("overpaid"), orders.where("not overpaid")
    owed = still_open.groupBy("customer_id").agg(F.max("end").alias("owed"))
    left = F.col("end") - F.greatest("start", F.coalesce("owed", F.lit(0)))
    unused = paid.join(owed, "customer_id", "left").select(
        "customer_id",
        F.col("order_id").alias("paid_order_id"),
        F.lit(None).cast("long").alias("settled_order_id"),
        left.cast(AMOUNT).alias("amount"),
    )
    return _settled(orders).union(unused).where("amount > 0")


def _balances(t: Tables) -> DataFrame:
    """Orders that are overpaid or open, and by how much."""
    once = {name: t[name].distinct() for name in ("customer_orders", "order_items", "products", "payments")}
    t = Tables.from_frames(t.spark, dict(t.items()) | once)
    balance = F.round(net_amount("gross_revenue", "discount_percent") - zero_if_null("amount_paid"), 2)
    return (
        t.customer_orders.where("customer_id is not null")
        .join(line_totals_by_order(t), "order_id")
        .join(payments_by_order(t), "order_id", "left")
        .select("customer_id", "order_id", "order_date", balance.alias("balance"))
        .where("balance != 0")
        .select(
            "customer_id", "order_id", "order_date",
            (F.col("balance") < 0).alias("overpaid"), F.abs("balance").cast(AMOUNT).alias("amount"),
        )
    )


def _places(orders: DataFrame) -> DataFrame:
    """Adds ``start`` and ``end``, the running totals around each order on its side."""
    side = ["customer_id", "overpaid"]
    dated = orders.withColumn("month", month_start("order_date"))
    before = Window.partitionBy(*side).orderBy(F.col("month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    months = (
        dated.groupBy(*side, "month")
        .agg(F.sum("amount").alias("total"))
        .select(*side, F.col("month").alias("_month"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    )
    within = Window.partitionBy(*side, "month").orderBy(F.col("order_date").asc_nulls_last(), "order_id")
    end = (F.col("carried") + F.col("running")).cast(AMOUNT)
    return (
        dated.withColumn("running", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(months.withColumnsRenamed({c: f"_{c}" for c in side}),
              (F.col("customer_id") == F.col("_customer_id")) & (F.col("overpaid") == F.col("_overpaid"))
              & F.col("month").eqNullSafe(F.col("_month")))
        .select(*side, "order_id", (end - F.col("amount")).cast(AMOUNT).alias("start"), end.alias("end"))
    )


def _settled(orders: DataFrame) -> DataFrame:
    """Each pair of orders whose intervals overlap, found where the later one starts."""
    sizes = orders.groupBy("customer_id").agg(
        F.ceil(F.count(F.lit(1)) / PART_ORDERS).alias("parts"), F.max("end").alias("total")
    )
    part = F.floor(F.col("start") * F.col("parts") / F.col("total"))
    own = F.struct("start", "end", "order_id")
    placed = orders.join(sizes, "customer_id").select(
        "customer_id", "start", "overpaid", part.alias("part"),
        F.when(F.col("overpaid"), own).alias("paid"), F.when(~F.col("overpaid"), own).alias("open"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("customer_id", "part")
        .agg(F.max("paid").alias("paid"), F.max("open").alias("open"))
        .select("customer_id", "part", F.max("paid").over(earlier).alias("_paid"), F.max("open").over(earlier).alias("_open"))
    )
    # Up to this start, both sides' orders that start here included.
    here = Window.partitionBy("customer_id", "part").orderBy("start")

    def latest(name: str) -> Column:
        return F.coalesce(F.max(name).over(here), F.col(f"_{name}"))

    amount = F.least("paid.end", "open.end") - F.col("start")
    return (
        placed.join(carried, ["customer_id", "part"])
        .select("customer_id", "start", "overpaid", latest("paid").alias("paid"), latest("open").alias("open"))
        # Where both start at once, the pair is found twice.
        .where("overpaid or paid.start < start")
        .select(
            "customer_id",
            F.col("paid.order_id").alias("paid_order_id"),
            F.col("open.order_id").alias("settled_order_id"),
            amount.cast(AMOUNT).alias("amount"),
        )
        # Without a partner, or with one that ends before, nothing overlaps.
        .where("paid_order_id is not null and settled_order_id is not null")
    )
