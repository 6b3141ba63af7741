"""Products that are ordered together, and what becomes of such orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import as_double
from marginscope.session import materialize
from marginscope.sources.tables import Tables


def products_bought_together(t: Tables, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all orders hold in full.

    An order holds a product if one of its lines names it and both exist.  Orders
    without such a line don't count.  ``lift`` is how many times as often the products
    come together as they would by chance; ``refund_rate`` is the share of the set's
    orders with a refund.
    Columns: product_ids (ascending), order_count, lift, refund_rate.
    """
    held = (
        t.order_items.select("order_id", "product_id").distinct()
        .join(t.dimension("products", "product_id"), "product_id")
        .join(t.customer_orders.select("order_id"), "order_id", "left_semi")
    )
    baskets = materialize(held.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    orders = baskets.count()
    if not orders:
        return t.spark.createDataFrame(
            [], "product_ids array<bigint>, order_count bigint, lift double, refund_rate double"
        )
    # The miner rounds its threshold up in floating point, so it gets a little less.
    miner = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9))
    found = miner.fit(baskets).freqItemsets.where(F.col("freq") >= F.lit(Decimal(str(min_share))) * F.lit(orders))
    sets = materialize(found.select(F.array_sort("items").alias("product_ids"), F.col("freq").alias("order_count")))

    single = sets.where(F.size("product_ids") == 1).select(
        F.col("product_ids")[0].alias("product_id"), F.col("order_count").alias("alone")
    )
    # Every product of a frequent set is frequent itself.
    members = (
        sets.where(F.size("product_ids") > 1)
        .select("product_ids", "order_count", F.explode("product_ids").alias("product_id"))
        .join(single, "product_id")
        .groupBy("product_ids", "order_count")
        .agg(
            F.sum(F.log(as_double("alone") / orders)).alias("by_chance"),
            # Fewest orders have to be looked at for the rarest product.
            F.min_by("product_id", F.struct("alone", "product_id")).alias("rarest"),
        )
    )
    refunded = _refunded_orders(baskets, members, t)
    return members.join(refunded, "product_ids", "left").select(
        "product_ids",
        "order_count",
        (as_double("order_count") / orders / F.exp("by_chance")).alias("lift"),
        (F.coalesce("refunded", F.lit(0)) / F.col("order_count")).alias("refund_rate"),
    )


def _refunded_orders(baskets: DataFrame, sets: DataFrame, t: Tables) -> DataFrame:
    """How many refunded orders hold each set."""
    returned = baskets.join(t.refunds.select("order_id"), "order_id", "left_semi")
    return (
        returned.select("items", F.explode("items").alias("rarest"))
        .join(sets.select("product_ids", "rarest"), "rarest")
        .where(F.size(F.array_except("product_ids", "items")) == 0)
        .groupBy("product_ids")
        .agg(F.count(F.lit(1)).alias("refunded"))
    )
