"""Merging deliveries and importing extracts change what they should and nothing else."""

from __future__ import annotations
from marginscope.sources.deliveries import import_extract, merge_delivery
from marginscope.sources.schema import SCHEMAS, TABLE_NAMES
from marginscope.sources.tables import load_tables
from marginscope.sources.versions import latest_version

from .example import ROWS, d, example_tables, m


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_inserts_replaces_and_keeps(spark, tmp_path):
    news = [(1, 101, m(20)), (2, 101, None), (2, 101, None), (9, 105, m(5))]
    delivery = {"refunds": spark.createDataFrame(news, SCHEMAS["refunds"])}
    out = str(tmp_path / "merged")
    found = {r[0]: tuple(r)[1:] for r in merge_delivery(example_tables(spark), delivery, out).collect()}
    assert found.pop("refunds") == (1, 1, 1, 6)
    assert found == {name: (0, 0, 0, len(ROWS[name])) for name in TABLE_NAMES if name != "refunds"}
    merged = load_tables(spark, out)
    kept = [row for row in ROWS["refunds"] if row[0] != 2]
    assert _rows(merged.refunds) == sorted([*kept, (2, 101, None), (9, 105, m(5))], key=repr)
    assert _rows(merged.customers) == sorted(ROWS["customers"], key=repr)

    again = {r[0]: tuple(r)[1:] for r in merge_delivery(merged, delivery, out).collect()}
    assert again["refunds"] == (0, 0, 3, 6)


def test_import_types_values_and_sets_misfits_aside(spark, tmp_path):
    example = example_tables(spark)
    tables = {name: df for name, df in example.items() if name not in ("customer_orders", "refunds")}
    tables["orders"] = spark.createDataFrame(
        [(1, 1, "2024-02-29", 33.33), (2, None, None, None), (3, 1, "2024-02-30", 0.0), (4, 1, "2024", 5.0)],
        "order_id long, customer_id long, order_date string, discount_percent double",
    )
    tables["returns"] = spark.createDataFrame(
        [(1, 1, 0.1 + 0.2), (1, 1, 0.1 + 0.2), (2, 1, 1e30), (3, 1, float("nan"))],
        "return_id long, order_id long, return_amount double",
    )
    out = str(tmp_path / "imported")
    report = {r["table_name"]: tuple(r)[1:] for r in import_extract(tables, out).collect()}
    assert report["customer_orders"] == (4, 2, 2, None, d("2024-02-29"), d("2024-02-29"))
    assert report["refunds"] == (4, 2, 2, m(0.6), None, None)
    assert report["regions"] == (2, 2, 0, None, None, None)
    loaded = load_tables(spark, out)
    assert _rows(loaded.customer_orders) == [(1, 1, d("2024-02-29"), m(33.33)), (2, None, None, None)]
    assert _rows(loaded.refunds) == [(1, 1, m(0.3))] * 2
    rejected = spark.read.parquet(f"{latest_version(spark, out)}/rejected.parquet")
    assert _rows(rejected.select("table_name", "reason")) == [
        ("customer_orders", "order_date"), ("customer_orders", "order_date"),
        ("refunds", "return_amount"), ("refunds", "return_amount"),
    ]
