"""A seeded, distributed generator of the eight tables.

Every value is derived from a hash of (seed, column, row id), so the same
seed and scale give the same rows at any partition count; rows are produced
with ``spark.range`` on the executors, never built on the driver.

Shape at scale 1 (counts grow with ``scale`` except regions): 4 regions,
500 customers, 50 products, 3,000 orders with 1-3 lines each (quantity 1-5),
500 refunds of 20-300 against random orders, one payment per order of
100-1,000 dated 0-30 days before ``as_of``, 2,000 support tickets of 10-200.
Products cost 50-500 and sell for 20-300 more; discounts are 0, 5, 10, 15 or
20 percent; orders and tickets fall in the two years before ``as_of``,
customers joined in the three years before it.

``hot_customer_share`` and ``hot_product_share`` send that share of orders to
customer 1 and of lines to product 1, to test how jobs cope with hot keys at
any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.sources.schema import SCHEMAS
from marginscope.sources.tables import Tables

REGION_NAMES = ["North", "South", "East", "West"]

# Words the generator combines into company and product names.
NAME_WORDS = ["Apex", "Birch", "Cobalt", "Delta", "Ember", "Falcon", "Granite", "Harbor",
              "Iris", "Juniper", "Keystone", "Lumen", "Meridian", "Northwind", "Onyx", "Pioneer"]
NAME_SUFFIXES = ["Ltd", "Inc", "Group", "Partners", "Holdings", "Co"]
PRODUCT_WORDS = ["anchor", "bracket", "cable", "drill", "engine", "filter", "gasket", "hinge",
                 "insulator", "jack", "kettle", "lens", "motor", "nozzle", "pump", "valve"]
DISCOUNTS = [0, 5, 10, 15, 20]


def _uniform(seed: int, column: str, low: int, high: int, key: str = "id") -> Column:
    """Deterministic integer in [low, high] from (seed, column, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col(key))
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("long")


def _pick(seed: int, column: str, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _uniform(seed, column, 1, len(values)).cast("int"))


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _hot(seed: int, column: str, share: float, key: str = "id") -> Column:
    """True for about ``share`` of rows, chosen by hash."""
    return _uniform(seed, column, 0, 999_999, key) < F.lit(int(share * 1_000_000))


def generate_dataset(spark: SparkSession, scale: float = 1.0, seed: int = 42,
                     as_of: str | dt.date = "2025-01-01", hot_customer_share: float = 0.0,
                     hot_product_share: float = 0.0) -> Tables:
    """Generate all eight tables lazily; keys are unique and every reference resolves."""
    n_customers = max(1, round(500 * scale))
    n_products = max(1, round(50 * scale))
    n_orders = max(1, round(3000 * scale))
    n_returns = max(1, round(500 * scale))
    n_tickets = max(1, round(2000 * scale))
    day0 = F.lit(as_of).cast("date")

    regions = spark.range(1, len(REGION_NAMES) + 1).select(
        F.col("id").alias("region_id"),
        F.element_at(F.array(*[F.lit(r) for r in REGION_NAMES]), F.col("id").cast("int")).alias(
            "region_name"
        ),
    )
    customers = spark.range(1, n_customers + 1).select(
        F.col("id").alias("customer_id"),
        F.concat_ws(
            " ",
            _pick(seed, "name1", NAME_WORDS),
            _pick(seed, "name2", NAME_WORDS),
            _pick(seed, "suffix", NAME_SUFFIXES),
        ).alias("customer_name"),
        _uniform(seed, "region", 1, len(REGION_NAMES)).alias("region_id"),
        F.date_sub(day0, _uniform(seed, "joined", 0, 3 * 365).cast("int")).alias("join_date"),
    )
    cost = _uniform(seed, "cost", 50, 500)
    products = spark.range(1, n_products + 1).select(
        F.col("id").alias("product_id"),
        F.concat_ws(" ", F.initcap(_pick(seed, "product", PRODUCT_WORDS)), F.col("id").cast("string"))
        .alias("product_name"),
        cost.alias("cost_price"),
        (cost + _uniform(seed, "markup", 20, 300)).alias("selling_price"),
    )
    orders = spark.range(1, n_orders + 1).select(
        F.col("id").alias("order_id"),
        F.when(_hot(seed, "hot_customer", hot_customer_share), F.lit(1).cast("long"))
        .otherwise(_uniform(seed, "customer", 1, n_customers))
        .alias("customer_id"),
        F.date_sub(day0, _uniform(seed, "ordered", 0, 2 * 365).cast("int")).alias("order_date"),
        _pick(seed, "discount", DISCOUNTS).alias("discount_percent"),
    )
    items = (
        spark.range(1, n_orders + 1)
        .select(
            F.col("id").alias("order_id"),
            F.explode(F.sequence(F.lit(1), _uniform(seed, "lines", 1, 3).cast("int"))).alias("pos"),
        )
        .withColumn("line_key", F.col("order_id") * 3 + F.col("pos"))
        .select(
            ((F.col("order_id") - 1) * 3 + F.col("pos")).alias("order_item_id"),
            "order_id",
            F.when(_hot(seed, "hot_product", hot_product_share, key="line_key"), F.lit(1).cast("long"))
            .otherwise(_uniform(seed, "item_product", 1, n_products, key="line_key"))
            .alias("product_id"),
            _uniform(seed, "quantity", 1, 5, key="line_key").alias("quantity"),
        )
    )
    refunds = spark.range(1, n_returns + 1).select(
        F.col("id").alias("return_id"),
        _uniform(seed, "refund_order", 1, n_orders).alias("order_id"),
        _uniform(seed, "refund_amount", 20, 300).alias("return_amount"),
    )
    payments = spark.range(1, n_orders + 1).select(
        F.col("id").alias("payment_id"),
        F.col("id").alias("order_id"),
        F.date_sub(day0, _uniform(seed, "paid", 0, 30).cast("int")).alias("payment_date"),
        _uniform(seed, "paid_amount", 100, 1000).alias("amount_paid"),
    )
    tickets = spark.range(1, n_tickets + 1).select(
        F.col("id").alias("ticket_id"),
        _uniform(seed, "ticket_customer", 1, n_customers).alias("customer_id"),
        F.date_sub(day0, _uniform(seed, "ticketed", 0, 2 * 365).cast("int")).alias("ticket_date"),
        _uniform(seed, "ticket_cost", 10, 200).alias("resolution_cost"),
    )
    frames = {
        "regions": regions,
        "customers": customers,
        "products": products,
        "customer_orders": orders,
        "order_items": items,
        "refunds": refunds,
        "payments": payments,
        "support_tickets": tickets,
    }
    return Tables(spark, **{name: _conform(df, name) for name, df in frames.items()})
