"""Jobs that store their results: fact tables, dashboard refresh, reports,
publish, quarantine, generation and models.

Each job writes under ``output_root(spark)/<job>/<source tag>``, where the
tag is derived from the input folder, so runs over different inputs never
collide.  Every run writes a new version there and commits it when all its
outputs are complete (see ``sources.versions``): a rerun replaces the visible
result without deleting anything.  Results are returned by reading the
written tables back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.functions.money import cents_total
from marginscope.operators import customers, models, orders, outlook, quality, reports, risk
from marginscope.operators.lines import line_totals_by_order, order_totals, supported_order_totals, with_amounts
from marginscope.session import materialize, output_root
from marginscope.sources import storage, synthetic
from marginscope.sources.tables import Tables, load_tables
from marginscope.sources.versions import commit_version, latest_version, new_version, write_version


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` run over the dataset in ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(output_root(spark), job, tag)


class Run:
    """One run of a job: outputs go into a fresh version, committed at the end."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.version = new_version(base)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write output ``name`` and return it read back from storage."""
        path = posixpath.join(self.version, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def put_all(self, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent outputs, their jobs submitted from a few threads."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            stored = pool.map(lambda item: (item[0], self.put(*item)), outputs.items())
            return dict(stored)

    def commit(self) -> None:
        commit_version(self.spark, self.version)


def latest_output(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Output ``name`` of the newest committed run under ``base``."""
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed run under {base}")
    return spark.read.parquet(posixpath.join(version, name))


def _single(name: str, df: DataFrame, out: str) -> DataFrame:
    run = Run(df.sparkSession, out)
    result = run.put(name, df)
    run.commit()
    return result


def store_order_true_profit(t: Tables, out: str) -> DataFrame:
    """Write every order's true profit as output ``order_true_profit`` of a new run."""
    return _single("order_true_profit", orders.order_true_profit(t), out)


def store_order_fact_table(t: Tables, out: str) -> DataFrame:
    """Write the wide per-order reporting table as output ``order_fact``."""
    return _single("order_fact", orders.order_fact_table(t), out)


def store_customer_360(t: Tables, out: str) -> DataFrame:
    """Write one profile row per customer as output ``customer_360``."""
    return _single("customer_360", customers.customer_360(t), out)


def refresh_dashboard(t: Tables, out: str) -> DataFrame:
    """Refresh every dashboard dataset from one read of the input.

    Order lines and products are read once into per-order totals (stored);
    the headline figures sum them, and the per-name table joins them to orders
    and customers (stored).  Best ten, worst ten and the top-twenty
    concentration series are cut from the stored per-name table, so all
    outputs agree with each other.  Returns the headline figures.
    """
    run = Run(t.spark, out)
    line_totals = run.put("order_line_totals", line_totals_by_order(t))
    headline = run.put(
        "headline", reports.headline_figures(line_totals, "gross_cents", "cost_cents")
    )
    per_customer = (
        line_totals.join(t.customer_orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("gross_cents").alias("gross_cents"), F.sum("cost_cents").alias("cost_cents"))
    )
    per_name = (
        per_customer.join(t.customers.select("customer_id", "customer_name"), "customer_id")
        .groupBy("customer_name")
        .agg(
            cents_total("gross_cents").alias("revenue"),
            cents_total("cost_cents").alias("cost"),
        )
        .withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)"))
    )
    per_name = run.put("profit_by_name", per_name)
    run.put_all(
        {
            "best_customers": reports.best_names(per_name, 10),
            "worst_customers": reports.worst_names(per_name, 10),
            "revenue_concentration": reports.running_share(
                reports.highest_revenue_names(per_name, 20)
            ),
        }
    )
    run.commit()
    return headline


def write_analysis_report(t: Tables, out: str, n: int = 20) -> DataFrame:
    """Write the three twenty-row analysis lists; return the profit ranking."""
    t.pin("order_totals", order_totals)
    run = Run(t.spark, out)
    stored = run.put_all(
        {
            "profit_rank": customers.customer_profit_rank_top(t, n),
            "revenue_concentration": customers.revenue_pareto_top(t, n),
            "riskiest_customers": risk.riskiest_customers(t, n),
        }
    )
    ranking = stored["profit_rank"]
    run.commit()
    return ranking.orderBy(
        F.col("profit_rank").asc_nulls_last(), F.col("customer_id").asc_nulls_last()
    )


# The nightly run's results, and the column that holds each one's revenue.
NIGHTLY_RESULTS = {
    "order_true_profit": (orders.order_true_profit, "net_revenue"),
    "customer_profit_rank": (customers.customer_profit_rank, "total_revenue"),
    "revenue_pareto": (customers.revenue_pareto, "revenue"),
    "customer_risk_score": (risk.customer_risk_score, "revenue"),
    "profit_by_name": (customers.profit_by_name, "revenue"),
    "kpi_summary": (reports.kpi_summary, "total_revenue"),
}


def run_nightly(t: Tables, out: str) -> DataFrame:
    """Clean the raw tables and compute every profitability result from the clean ones.

    The clean tables, the quarantined rows and all results are written into one
    new version under ``out``, committed at the end: readers see all new results
    or all old ones, and a run that fails changes nothing for them.  A result is
    read by its name with :func:`latest_output`; ``superseded_versions`` lists the
    runs that nobody needs any more.

    Returns one row per result: result_name, row_count, revenue.
    """
    run = Run(t.spark, out)
    storage.write_clean_tables(t, run.version)
    clean = load_tables(t.spark, posixpath.join(run.version, "clean"))
    # Orders meet their lines, refunds and customers once; amounts are derived from cents when read.
    totals = supported_order_totals(clean).drop("gross_revenue", "total_cost", "net_amount")
    totals = with_amounts(run.put("order_totals", totals))
    for key in ("order_totals", "returned_order_totals", "supported_order_totals"):
        clean.share(key, totals)
    stored = run.put_all({name: result(clean) for name, (result, _) in NIGHTLY_RESULTS.items()})
    run.commit()
    counts = [
        stored[name].agg(
            F.lit(name).alias("result_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(revenue).cast("double").alias("revenue"),
        )
        for name, (_, revenue) in NIGHTLY_RESULTS.items()
    ]
    return reduce(DataFrame.union, counts)


def store_expected_credit_loss(t: Tables, out: str, as_of: str = "2024-12-31") -> DataFrame:
    """Write the loss rate of each age bucket; return each customer's expected loss."""
    run = Run(t.spark, out)
    balances = run.put("open_balances", outlook.open_balances(t, as_of))
    rates = run.put("loss_rates", outlook.loss_rates(balances))
    run.commit()
    return outlook.expected_credit_loss(balances, rates)


# Runnable forms: (spark, dataset folder) -> DataFrame


def order_true_profit(spark: SparkSession, path: str) -> DataFrame:
    return store_order_true_profit(load_tables(spark, path), job_folder(spark, "order_true_profit", path))


def order_fact_table(spark: SparkSession, path: str) -> DataFrame:
    return store_order_fact_table(load_tables(spark, path), job_folder(spark, "order_fact_table", path))


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    return store_customer_360(load_tables(spark, path), job_folder(spark, "customer_360", path))


def expected_credit_loss(spark: SparkSession, path: str) -> DataFrame:
    return store_expected_credit_loss(
        load_tables(spark, path), job_folder(spark, "expected_credit_loss", path)
    )


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return refresh_dashboard(load_tables(spark, path), job_folder(spark, "dashboard_refresh", path))


def nightly_profitability_run(spark: SparkSession, path: str) -> DataFrame:
    return run_nightly(load_tables(spark, path), job_folder(spark, "nightly_profitability_run", path))


def advanced_analysis_report(spark: SparkSession, path: str) -> DataFrame:
    return write_analysis_report(
        load_tables(spark, path), job_folder(spark, "advanced_analysis_report", path)
    )


def publish_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Publish the dataset in ``path`` to this job's output folder, if its keys hold."""
    target = job_folder(spark, "publish_dataset", path)
    return storage.publish_dataset(load_tables(spark, path), target, source=path)


def quarantine_bad_rows(spark: SparkSession, path: str) -> DataFrame:
    return storage.quarantine_bad_rows(
        load_tables(spark, path), job_folder(spark, "quarantine_bad_rows", path)
    )


def generate_dataset(spark: SparkSession, path: str, seed: int = 42) -> DataFrame:
    """Generate a synthetic dataset as large as the one in ``path`` and write it.

    The scale is the number of order headers in ``path`` over the 3,000 of
    scale 1.  Returns the row count of each written table.
    """
    orders_in = load_tables(spark, path).customer_orders.count()
    scale = max(orders_in, 1) / 3000
    target = job_folder(spark, "generate_dataset", path)
    generated = synthetic.generate_dataset(spark, scale=scale, seed=seed)
    write_version({f"{name}.parquet": df for name, df in generated.items()}, target)
    return quality.table_row_counts(load_tables(spark, target))


def refund_propensity_model(spark: SparkSession, path: str) -> DataFrame:
    """Train the refund model on the dataset, save it, and score every order."""
    t = load_tables(spark, path)
    version = new_version(job_folder(spark, "refund_propensity_model", path))
    features = materialize(models.refund_features(t))
    model = models.train_refund_propensity(t, posixpath.join(version, "model"), features)
    commit_version(spark, version)
    return models.score_refund_propensity(model, t, features)


def customer_lapse_model(
    spark: SparkSession, path: str, as_of: str = "2024-10-01", horizon_days: int = 90
) -> DataFrame:
    """Train the lapse model on what was known by ``as_of``, save it, and score every customer."""
    t, day = load_tables(spark, path), dt.date.fromisoformat(as_of)
    version = new_version(job_folder(spark, "customer_lapse_model", path))
    model = models.train_lapse_model(t, day, horizon_days, posixpath.join(version, "model"))
    commit_version(spark, version)
    return models.score_lapse(model, t, day)


def customer_segments_kmeans(spark: SparkSession, path: str) -> DataFrame:
    return models.customer_segments_kmeans(load_tables(spark, path))


def monthly_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.monthly_revenue_forecast(load_tables(spark, path))
