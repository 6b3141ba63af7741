"""Large tables are dealt into tasks of bounded size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marginscope.operators import quality, receipts
from marginscope.operators.cash import product_refund_exposure
from marginscope.operators.cube import profit_cube
from marginscope.session import BROADCAST_ROWS_CONF
from marginscope.sources import tables
from marginscope.sources.schema import SCHEMAS
from marginscope.sources.tables import Tables


def thousand_rows(spark) -> Tables:
    """Tables whose columns all count from 0 to 999."""
    counted = spark.range(1000)
    day = F.date_from_unix_date(F.col("id").cast("int"))
    frames = {
        name: counted.select(*((day if f.dataType.typeName() == "date" else F.col("id")).alias(f.name) for f in schema))
        for name, schema in SCHEMAS.items()
    }
    return Tables.from_frames(spark, frames)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        quality.primary_key_violations,
        product_refund_exposure,
        lambda t: receipts._spells(t, F.lit("1972-01-01").cast("date")),
    ],
)
def test_more_rows_make_more_tasks(spark, monkeypatch, query):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    assert re.search(r"hashpartitioning\(\w+#\d+L, 50\), REPARTITION_BY_NUM", plan(query(thousand_rows(spark))))


def test_cleaning_shuffles_whole_rows_once(spark):
    assert plan(quality.classify_rows(thousand_rows(spark), "regions")).count("Exchange hashpartitioning") == 1


@pytest.fixture
def broadcast_at_most(spark):
    """Set how many rows may be broadcast, until the test ends."""
    yield lambda rows: spark.conf.set(BROADCAST_ROWS_CONF, rows)
    spark.conf.unset(BROADCAST_ROWS_CONF)


def test_cleaning_leaves_most_rows_of_large_tables_in_place(spark, broadcast_at_most):
    broadcast_at_most(100)
    # Only rows with a repeated key are shuffled, and none for the orders and products they refer to.
    assert plan(quality.classify_rows(thousand_rows(spark), "order_items")).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("most", [0, 4])  # more repeated keys than may be broadcast, and fewer
def test_large_tables_are_cleaned_like_small_ones(spark, broadcast_at_most, most):
    # Made-up faults: copies, conflicting keys, rows without a key, unknown orders and products.
    lines = [(i, i % 3, 1, 1) for i in range(10)] + [
        (1, 1, 1, 1), (2, 2, 1, 1), (2, 2, 1, 1), (3, 0, 1, 9), (None, 1, 1, 1), (None, 1, 1, 1), (None, 8, 1, 1),
        (20, 8, 1, 1), (21, 1, 7, 1), (22, None, 1, 1), (23, 8, 7, 1), (23, 8, 7, 1),
    ]
    orders = [(i, None, None, None) for i in range(3)] + [(None, None, None, None)]
    t = Tables.from_rows(spark, {"order_items": lines, "customer_orders": orders, "products": [(1, "a", None, None)]})

    def found() -> list[tuple]:
        return sorted((tuple(r) for r in quality.classify_rows(t, "order_items").collect()), key=str)

    small = found()
    assert len(small) == 17 and sum(row[4] for row in small) == len(lines)
    broadcast_at_most(most)
    assert found() == small


def test_cube_adds_up_without_customers(spark):
    assert not re.search(r"hashpartitioning\(customer_id#\d+L, product_id", plan(profit_cube(thousand_rows(spark))))
