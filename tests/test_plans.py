"""Physical plans keep the shape the analyses are designed for."""

from __future__ import annotations

import pytest

from marginscope.operators import customers, reports
from marginscope.plans import analyses
from marginscope.sources.tables import load_tables

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
BATCH = [name for name in dir(analyses) if not name.startswith("_")
         and callable(getattr(analyses, name)) and name not in {"load_tables"}
         and getattr(getattr(analyses, name), "__module__", "") == analyses.__name__]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution(
    ).optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_in_batch_plans(spark, name):
    df = getattr(analyses, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), name


def test_small_catalogue_is_broadcast(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    text = reports.kpi_summary(t)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_large_catalogue_is_not_broadcast(spark):
    spark.conf.set("spark.marginscope.broadcastMaxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = load_tables(spark, data_dir("sf0.001"))
        text = reports.kpi_summary(t)._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastExchange" not in text
    finally:
        spark.conf.set("spark.marginscope.broadcastMaxRows", "2000000")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_global_rank_window_is_partitioned_by_bucket(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    text = customers.customer_profit_rank(t)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(__rank_bucket" in text


def test_command_line_writes_a_result(spark, tmp_path):
    from marginscope.__main__ import main

    out = str(tmp_path / "kpi")
    main(["kpi_summary", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out).collect()
    assert len(written) == 1
    assert written[0]["total_revenue"] is not None
