"""Jobs that write: publish, quarantine, generation, dashboard refresh, report."""

from __future__ import annotations

import os
import posixpath

from marginscope.operators import customers, quality, reports, risk
from marginscope.plans import jobs
from marginscope.sources import storage, synthetic
from marginscope.sources.schema import TABLE_NAMES
from marginscope.sources.tables import load_tables
from marginscope.sources.versions import latest_version

from .compare import assert_rows_match
from .conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_generated_dataset_keeps_keys_and_ignores_partitioning(spark):
    t = synthetic.generate_dataset(spark, scale=0.5, seed=7)
    assert quality.primary_key_violations(t).count() == 0
    assert quality.foreign_key_violations(t).count() == 0
    counts = dict(_rows(quality.table_row_counts(t)))
    assert counts["regions"] == 4 and counts["customers"] == 250 and counts["customer_orders"] == 1500
    assert 1500 <= counts["order_items"] <= 4500
    first = sorted(_rows(t.order_items))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = synthetic.generate_dataset(spark, scale=0.5, seed=7)
    assert sorted(_rows(again.order_items.repartition(5))) == first
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_publish_writes_only_clean_data(spark, tmp_path):
    clean = synthetic.generate_dataset(spark, scale=0.2, seed=3)
    target = str(tmp_path / "published")
    report = _rows(storage.publish_dataset(clean, target))
    assert len(report) == 8 and all(r[4] for r in report)
    loaded = load_tables(spark, target)
    assert loaded.customer_orders.count() == clean.customer_orders.count()

    # Plain tables beside the published ones are no longer what readers get.
    clean.customer_orders.limit(1).write.parquet(f"{target}/customer_orders.parquet")
    assert load_tables(spark, target).customer_orders.count() == clean.customer_orders.count()

    broken = load_tables(spark, data_dir("odd"))
    before = latest_version(spark, target)
    report = _rows(storage.publish_dataset(broken, target))
    assert not any(r[4] for r in report)
    assert any(r[2] > 0 or r[3] > 0 for r in report)
    assert latest_version(spark, target) == before


def test_publish_refuses_its_own_source(spark):
    folder = data_dir("sf0.001")
    try:
        storage.publish_dataset(load_tables(spark, folder), folder, source=folder)
    except ValueError:
        return
    raise AssertionError("publishing over the source folder was not refused")


def test_quarantine_accounts_for_every_row(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    out = str(tmp_path / "quarantine")
    report = {r["table_name"]: r for r in storage.quarantine_bad_rows(t, out).collect()}
    version = latest_version(spark, out)
    for name in TABLE_NAMES:
        r = report[name]
        assert r["rows_read"] == t[name].count()
        assert r["rows_read"] == r["repeats_dropped"] + r["rows_kept"] + r["rows_quarantined"]
        clean = spark.read.parquet(posixpath.join(version, "clean", f"{name}.parquet"))
        assert clean.count() == r["rows_kept"]
        assert clean.groupBy(*clean.columns).count().filter("count > 1").count() == 0
    quarantined = spark.read.parquet(posixpath.join(version, "quarantine.parquet"))
    assert quarantined.count() == sum(r["rows_quarantined"] for r in report.values())
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {
        "null_key", "conflicting_key", "orphan"}


def test_dashboard_outputs_agree_with_queries(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    out = str(tmp_path / "dashboard")
    headline = jobs.refresh_dashboard(t, out)
    assert_rows_match(_rows(headline), _rows(reports.kpi_summary(t)))
    version = latest_version(spark, out)

    def stored(name):
        return _rows(spark.read.parquet(os.path.join(version, name)))

    assert_rows_match(stored("best_customers"), _rows(reports.top_customers(t, 10)))
    assert_rows_match(stored("worst_customers"), _rows(reports.bottom_customers(t, 10)))
    assert_rows_match(stored("revenue_concentration"), _rows(reports.top_n_pareto(t, 20)))
    assert_rows_match(stored("profit_by_name"), _rows(customers.gross_by_name(t)), [0, 1, 2, 3])


def test_analysis_report_writes_three_lists(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.01"))
    out = str(tmp_path / "report")
    ranking = jobs.write_analysis_report(t, out)
    assert_rows_match(_rows(ranking), _rows(customers.customer_profit_rank_top(t, 20)))
    version = latest_version(spark, out)
    risky = spark.read.parquet(os.path.join(version, "riskiest_customers"))
    assert_rows_match(
        sorted(_rows(risky), key=lambda r: (-r[6], r[0])), _rows(risk.riskiest_customers(t, 20))
    )


def test_kpi_tiles_match_python_formatting(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    figures = reports.kpi_summary(t).collect()[0]
    tiles = reports.kpi_tiles_formatted(t).collect()[0]

    def money(x):
        return "$" + f"{round(x):,}"

    assert tiles["revenue_text"] == money(figures["total_revenue"])
    assert tiles["profit_text"] == money(figures["total_profit"])
    assert tiles["cost_text"] == money(figures["total_cost"])
    assert tiles["margin_text"] == f"{figures['profit_margin']}%"


def test_publish_counts_a_doubly_orphaned_line_once(spark):
    from .example import ROWS, example_tables

    # A made-up line whose order and product both do not exist.
    items = ROWS["order_items"] + [(8, 999, 99, 1)]
    t = example_tables(spark, order_items=items)
    counts = {r["table_name"]: r for r in quality.key_violation_counts(t).collect()}
    assert counts["order_items"]["fk_violations"] == 1
    assert counts["customer_orders"]["fk_violations"] == 0
    assert counts["regions"]["fk_violations"] == 0


def test_generator_hot_keys(spark):
    t = synthetic.generate_dataset(spark, scale=1.0, seed=9, hot_customer_share=0.33,
                                   hot_product_share=0.33)
    orders_n = t.customer_orders.count()
    hot_orders = t.customer_orders.filter("customer_id = 1").count()
    lines_n = t.order_items.count()
    hot_lines = t.order_items.filter("product_id = 1").count()
    assert 0.28 <= hot_orders / orders_n <= 0.40
    assert 0.28 <= hot_lines / lines_n <= 0.40
    assert quality.foreign_key_violations(t).count() == 0
