"""Support tickets close in time, as one episode with its cost and likely cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import AMOUNT, amount_sum_or_zero
from marginscope.sources.tables import Tables


def support_episodes(t: Tables, gap_days: int = 7) -> DataFrame:
    """Per customer, runs of tickets with at most ``gap_days`` between one and the next.

    Each comes with the customer's latest order dated on or before its first ticket (the
    highest order_id of that day), or null.  Tickets without a customer or a date, and
    undated orders, are ignored; identical repeated rows count each time.
    Columns: customer_id, first_date, last_date, ticket_count, support_cost, order_id.
    """
    # One row per customer and day, so a large customer has no more rows than there are days.
    days = (
        t.support_tickets.where("customer_id is not null and ticket_date is not null")
        .groupBy("customer_id", "ticket_date")
        .agg(F.count(F.lit(1)).alias("tickets"), amount_sum_or_zero("resolution_cost").alias("cost"))
    )
    # Midnights in UTC; the half day keeps the last allowed day inside the gap.
    midnight = F.timestamp_seconds(F.unix_date("ticket_date") * F.lit(86400))
    episodes = days.groupBy("customer_id", F.session_window(midnight, f"{24 * gap_days + 12} hours")).agg(
        F.min("ticket_date").alias("first_date"),
        F.max("ticket_date").alias("last_date"),
        F.sum("tickets").alias("ticket_count"),
        F.sum("cost").cast(AMOUNT).alias("support_cost"),
    )
    return _with_latest_order(episodes.drop("session_window"), t)


def _with_latest_order(episodes: DataFrame, t: Tables) -> DataFrame:
    orders = (
        t.customer_orders.where("customer_id is not null and order_date is not null")
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.max("order_id").alias("order_id"))
        .withColumn("episode", F.lit(None).cast(episodes.drop("customer_id").schema))
    )
    both = orders.unionByName(
        episodes.select(
            "customer_id", F.col("first_date").alias("day"), F.lit(None).cast("long").alias("order_id"),
            F.struct(*episodes.drop("customer_id").columns).alias("episode"),
        )
    )
    # Rows of the same day see each other, whichever comes first.
    up_to_day = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("order_id").isNotNull(), F.struct("day", "order_id"))).over(up_to_day)
    return (
        both.withColumn("latest", latest)
        .where("episode is not null")
        .select("customer_id", "episode.*", F.col("latest.order_id").alias("order_id"))
    )
