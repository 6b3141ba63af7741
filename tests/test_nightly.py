"""The nightly run publishes all results together, from clean rows only."""

from __future__ import annotations

import pytest

from marginscope.plans import jobs
from marginscope.sources.tables import load_tables
from marginscope.sources.versions import latest_version, superseded_versions

from .conftest import data_dir
from .example import ROWS, example_tables


def _report(df) -> dict:
    return {r["result_name"]: tuple(r)[1:] for r in df.collect()}


def test_results_of_the_worked_example(spark, tmp_path):
    out = str(tmp_path / "nightly")
    report = _report(jobs.run_nightly(example_tables(spark), out))
    # Order by order: 360 + 100 + 240 + 285 + 100 after discounts, 400 + 300 + 300 + 100 before.
    assert report == {
        "order_true_profit": (5, 1085.0),
        "customer_profit_rank": (4, 1085.0),
        "revenue_pareto": (4, 1200.0),
        "customer_risk_score": (4, 1200.0),
        "profit_by_name": (3, 1200.0),
        "kpi_summary": (1, 1200.0),
    }
    ranks = jobs.latest_output(spark, out, "customer_profit_rank")
    assert ranks.where("profit_rank = 1").select("customer_id").collect() == [(1,)]


def test_broken_rows_take_no_part_and_repeats_change_nothing(spark, tmp_path):
    # Made-up faults: a line delivered twice, and two orders that share a key.
    items = [*ROWS["order_items"], ROWS["order_items"][0]]
    headers = [*ROWS["customer_orders"], (105, 1, *ROWS["customer_orders"][0][2:])]
    t = example_tables(spark, order_items=items, customer_orders=headers)
    out = str(tmp_path / "nightly")
    report = _report(jobs.run_nightly(t, out))
    assert report["order_true_profit"] == (4, 985.0)
    assert report["revenue_pareto"] == (3, 1100.0)
    # Headline figures don't look at orders.
    assert report["kpi_summary"] == (1, 1200.0)
    held = spark.read.parquet(f"{latest_version(spark, out)}/quarantine.parquet")
    assert [tuple(r) for r in held.select("table_name", "reason", "key_value").collect()] == [
        ("customer_orders", "conflicting_key", 105)
    ] * 2


def test_a_failed_run_leaves_the_earlier_results(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "nightly")
    t = example_tables(spark)
    first = _report(jobs.run_nightly(t, out))
    assert _report(jobs.run_nightly(t, out)) == first
    kept = latest_version(spark, out)
    assert len(superseded_versions(spark, out, keep=1)) == 1
    assert superseded_versions(spark, out, keep=2) == []

    def broken(tables):
        raise RuntimeError("made up for this test")

    monkeypatch.setitem(jobs.NIGHTLY_RESULTS, "kpi_summary", (broken, "total_revenue"))
    with pytest.raises(RuntimeError):
        jobs.run_nightly(t, out)
    assert latest_version(spark, out) == kept
    assert jobs.latest_output(spark, out, "kpi_summary").count() == 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_results_agree_with_each_other(spark, tmp_path, dataset):
    report = _report(jobs.run_nightly(load_tables(spark, data_dir(dataset)), str(tmp_path / "nightly")))
    revenue = {name: figures[1] for name, figures in report.items()}
    assert revenue["order_true_profit"] == pytest.approx(revenue["customer_profit_rank"])
    assert revenue["revenue_pareto"] == pytest.approx(revenue["profit_by_name"])
    assert revenue["kpi_summary"] >= revenue["revenue_pareto"]
