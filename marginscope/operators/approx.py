"""Cheap estimates with stated error bounds: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles KLL sketches, both
mergeable.  They are built in two levels: first per group and salt (a hash
of the row's key), so a group holding a third of all rows is spread over
many tasks, then the salted sketches of each group are merged.  No task ever
merges more than one sketch per salt, however many partitions produced
them; only fixed-size sketches are shuffled, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.money import days_between, from_cents, month_start
from marginscope.operators.lines import order_totals
from marginscope.sources.tables import Tables

# HyperLogLog with 2^14 slots: relative standard error about 0.8%, so a 5%
# bound is over six standard errors.
HLL_LG_K = 14
# KLL sketch size: normalized rank error about 0.3% (99% confidence), well
# inside a 1% rank bound.
KLL_K = 1000
# Salts per group in the first level of sketch building.
SALTS = 64


def _salt(*keys: str):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(SALTS))


def distinct_estimate(df: DataFrame, groups: list[str], value: str, salt_keys: list[str]) -> DataFrame:
    """Estimated distinct non-null ``value`` per group, merged from salted HLL sketches.

    Columns: the group columns, then ``estimate`` (bigint).
    """
    level1 = df.groupBy(*groups, _salt(*salt_keys).alias("_salt")).agg(
        F.hll_sketch_agg(value, HLL_LG_K).alias("_sketch")
    )
    return level1.groupBy(*groups).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("estimate")
    )


def quantile_sketch(df: DataFrame, groups: list[str], value: str, salt_keys: list[str]) -> DataFrame:
    """One merged KLL sketch of the bigint ``value`` per group (column ``sketch``)."""
    level1 = df.groupBy(*groups, _salt(*salt_keys).alias("_salt")).agg(
        F.kll_sketch_agg_bigint(value, KLL_K).alias("_sketch")
    )
    return level1.groupBy(*groups).agg(F.kll_merge_agg_bigint("_sketch").alias("sketch"))


def approx_distinct_customers_per_month(t: Tables) -> DataFrame:
    """Estimated distinct buyers per order month, from HyperLogLog sketches.

    Rows missing the order date or customer are left out.  The estimate never
    exceeds the exact number of order rows that month.
    Columns: order_month, exact_orders, approx_customers.
    """
    orders = t.customer_orders.filter(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    ).select(month_start("order_date").alias("order_month"), "order_id", "customer_id")
    exact = orders.groupBy("order_month").agg(F.count(F.lit(1)).alias("exact_orders"))
    estimate = distinct_estimate(orders, ["order_month"], "customer_id", ["customer_id"])
    return exact.join(estimate, "order_month").select(
        "order_month",
        "exact_orders",
        F.least("estimate", "exact_orders").cast("long").alias("approx_customers"),
    )


ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(
    t: Tables, quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES
) -> DataFrame:
    """Approximate quantiles of order gross revenue (rank error well under 1%).

    Gross revenue is sketched in whole cents, so each quantile is an actual
    order's revenue.  Orders with a null gross revenue are left out.
    Columns: quantile, value.
    """
    values = order_totals(t).filter(F.col("gross_cents").isNotNull())
    merged = quantile_sketch(values, [], "gross_cents", ["order_id"])
    ranks = F.array(*[F.lit(float(q)) for q in quantiles])
    cents = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    return merged.select(
        F.explode(F.arrays_zip(ranks.alias("quantile"), cents.alias("cents"))).alias("q")
    ).select(
        F.col("q.quantile").alias("quantile"),
        from_cents("q.cents").alias("value"),
    )


def approx_heavy_hitter_products(t: Tables, threshold: float = 0.01) -> DataFrame:
    """Products that each account for at least ``threshold`` of counted order lines.

    Lines are counted per product with a map-side combine, so even a product
    on a third of all lines costs one partial count per task; only then are
    the counts of known products kept.  The shares reported are exact, well
    within the 0.001 tolerance the estimate allows.
    Columns: product_id, line_share.
    """
    counts = (
        t.order_items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(t.products.select("product_id"), "product_id", "left_semi")
    )
    # The total is taken from the per-product counts, not from a second pass
    # over the lines.
    total = counts.select(F.sum("lines")).scalar()
    share = F.col("lines").cast("double") / total.cast("double")
    return counts.select("product_id", share.alias("line_share")).filter(
        F.col("line_share") >= F.lit(threshold)
    )


def approx_payment_delay_percentiles(t: Tables) -> DataFrame:
    """Approximate median and 90th-percentile payment delay per order month.

    Payments are joined to their orders; rows missing either date are left
    out.  Columns: order_month, payments, p50_delay_days, p90_delay_days.
    """
    orders = t.customer_orders.select("order_id", "order_date")
    delays = (
        t.payments.select("payment_id", "order_id", "payment_date")
        .join(orders, "order_id")
        .filter(F.col("payment_date").isNotNull() & F.col("order_date").isNotNull())
        .select(
            "payment_id",
            "order_id",
            month_start("order_date").alias("order_month"),
            days_between("payment_date", "order_date").cast("long").alias("delay"),
        )
    )
    counts = delays.groupBy("order_month").agg(F.count(F.lit(1)).alias("payments"))
    sketches = quantile_sketch(delays, ["order_month"], "delay", ["payment_id", "order_id"])
    p = F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return counts.join(sketches, "order_month").select(
        "order_month",
        "payments",
        p[0].cast("int").alias("p50_delay_days"),
        p[1].cast("int").alias("p90_delay_days"),
    )
