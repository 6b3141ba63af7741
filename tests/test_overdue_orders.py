"""Alerts for unpaid orders, on made-up deliveries that arrive one after the other."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from marginscope.sources.schema import SCHEMAS
from marginscope.streaming.overdue import overdue_orders_table, run_overdue_order_alerts

from .conftest import data_dir, duck_views
from .example import d, m


def _deliver(folder, name: str, number: int, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    os.makedirs(folder / f"{name}.parquet", exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet" / f"part-{number}.parquet")


def test_alerts_are_raised_once_and_withdrawn_by_late_payments(spark, tmp_path):
    source, target = tmp_path / "data", str(tmp_path / "target")

    def after(number: int, orders: list[tuple], payments: list[tuple]) -> list[int]:
        _deliver(source, "customer_orders", number, orders)
        _deliver(source, "payments", number, payments)
        run_overdue_order_alerts(spark, str(source), target)
        return sorted(r["order_id"] for r in overdue_orders_table(spark, target).collect())

    jan, paid = d("2024-01-01"), m(1)  # due on 31 January
    orders = [(i, 7, jan, None) for i in range(1, 6)] + [(6, None, None, None)]
    assert after(1, orders, [(1, 1, d("2024-01-31"), paid), (2, 9, None, paid)]) == []
    # The day after the due date has come: 2 to 5 are overdue; a payment on that day is late.
    assert after(2, [], [(3, 2, d("2024-02-01"), None)]) == [2, 3, 4, 5]
    # In time but delivered late; without a date; and a late one, which changes nothing.
    late = [(4, 3, d("2023-12-01"), paid), (5, 4, None, paid), (6, 5, d("2024-03-01"), paid)]
    assert after(3, [], late) == [2, 5]
    # Orders that arrive after their due date: 9 was paid without a date, before it came.
    assert after(4, [(8, 7, jan, None), (9, 7, jan, None)], late) == [2, 5, 8]
    assert after(5, [], []) == [2, 5, 8]

    log = spark.read.parquet(f"{target}/alerts").groupBy("order_id", "overdue").count().collect()
    assert sorted(tuple(r) for r in log) == [
        (2, True, 1), (3, False, 1), (3, True, 1), (4, False, 1), (4, True, 1), (5, True, 1), (8, True, 1),
    ]
    row = overdue_orders_table(spark, target).where("order_id = 8").first()
    assert tuple(row) == (8, 7, jan, d("2024-02-01"))


@pytest.mark.parametrize("files", [1, 3])
def test_batch_sizes_and_order_of_arrival_do_not_matter(spark, tmp_path, files):
    for name in ("customer_orders", "payments"):
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        os.makedirs(tmp_path / "data" / f"{name}.parquet")
        size = -(-table.num_rows // 4)
        for i in range(4):  # last rows first
            pq.write_table(table.slice((3 - i) * size, size), tmp_path / "data" / f"{name}.parquet" / f"part-{i}.parquet")
    run_overdue_order_alerts(spark, str(tmp_path / "data"), str(tmp_path / "target"), files)
    found = {r["order_id"] for r in overdue_orders_table(spark, str(tmp_path / "target")).collect()}
    expected = duck_views(data_dir("odd")).sql("""
        SELECT order_id FROM customer_orders o LEFT JOIN (
            SELECT order_id, min(coalesce(payment_date, DATE '1900-01-01')) AS first FROM payments GROUP BY order_id
        ) p USING (order_id)
        WHERE order_date + 30 < (SELECT max(payment_date) FROM payments) AND (first IS NULL OR first > order_date + 30)
    """).fetchall()
    assert found == {row[0] for row in expected} and found


def test_thousands_of_neighbouring_orders_share_a_state(spark, tmp_path):
    source, target, jan = tmp_path / "data", str(tmp_path / "target"), d("2024-01-01")
    _deliver(source, "customer_orders", 1, [(i, i if i % 3 else None, jan, None) for i in range(5000)])
    _deliver(source, "payments", 1, [(i, i, jan, None) for i in range(0, 5000, 2)] + [(5000, None, d("2024-03-01"), None)])
    run_overdue_order_alerts(spark, str(source), target)
    found = sorted((r["order_id"], r["customer_id"]) for r in overdue_orders_table(spark, target).collect())
    assert found == [(i, i if i % 3 else None) for i in range(1, 5000, 2)]
    # One state for the orders, one for payments without an order.
    assert spark.read.format("statestore").load(f"{target}/_checkpoint").count() == 2
