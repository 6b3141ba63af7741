"""Hot keys and the shuffle-join path give the same answers as broadcasts.

A generated dataset is skewed on purpose: one customer places a third of all
orders and one product is on a third of all lines.  Key queries run twice,
once with lookup tables broadcast and once with every broadcast disabled so
the joins shuffle (adaptive execution splits the hot partitions), and must
agree.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marginscope.operators import customers, quality, reports, risk, trends
from marginscope.sources import synthetic

from .compare import assert_rows_match

QUERIES = {
    "customer_profit_rank": (customers.customer_profit_rank, [0]),
    "revenue_pareto": (customers.revenue_pareto, [0]),
    "gross_by_name": (customers.gross_by_name, [0]),
    "customer_risk_score": (risk.customer_risk_score, [0]),
    "kpi_summary": (reports.kpi_summary, None),
    "top_products_per_region": (trends.top_products_per_region, [0, 1]),
    "product_profitability": (trends.product_profitability, [0]),
    "foreign_key_violations": (quality.foreign_key_violations, [0, 1, 2]),
}


@pytest.fixture(scope="module")
def skewed(spark):
    t = synthetic.generate_dataset(spark, scale=2.0, seed=5)
    orders_hot = t.customer_orders.withColumn(
        "customer_id", F.when(F.col("order_id") % 3 == 0, F.lit(1)).otherwise(F.col("customer_id"))
    )
    lines_hot = t.order_items.withColumn(
        "product_id", F.when(F.col("order_item_id") % 3 == 0, F.lit(1)).otherwise(F.col("product_id"))
    )
    return t.__class__.from_frames(
        spark, {**dict(t.items()), "customer_orders": orders_hot, "order_items": lines_hot}
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_shuffle_path_matches_broadcast_path(spark, skewed, name):
    query, keys = QUERIES[name]
    broadcast_rows = [tuple(r) for r in query(skewed).collect()]
    spark.conf.set("spark.marginscope.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    try:
        fresh = skewed.__class__.from_frames(spark, dict(skewed.items()))
        shuffled = query(fresh)
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        shuffle_rows = [tuple(r) for r in shuffled.collect()]
    finally:
        spark.conf.set("spark.marginscope.broadcastMaxRows", "2000000")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    assert "BroadcastExchange" not in plan or name in {"revenue_pareto", "customer_profit_rank"}
    assert_rows_match(shuffle_rows, broadcast_rows, keys, label=name)
