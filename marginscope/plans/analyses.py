"""Runnable analyses: open the dataset in a folder, return the result lazily.

Each function takes a SparkSession and the folder holding the eight tables
and returns an unevaluated DataFrame; the caller collects, shows or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.operators import (
    anomalies,
    approx,
    baskets,
    cash,
    concentration,
    cube,
    customers,
    orders,
    outlook,
    quality,
    receipts,
    reports,
    risk,
    settlement,
    spelling,
    support,
    trends,
)
from marginscope.sources.tables import load_tables

# Order profitability


def order_financials(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_financials(load_tables(spark, path))


def discounted_revenue(spark: SparkSession, path: str) -> DataFrame:
    return orders.discounted_revenue(load_tables(spark, path))


def order_returns(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_returns(load_tables(spark, path))


def customer_support_costs(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_support_costs(load_tables(spark, path))


def loss_making_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.loss_making_orders(load_tables(spark, path))


def order_payment_balance(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_payment_balance(load_tables(spark, path))


def unpaid_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.unpaid_orders(load_tables(spark, path))


def receivables_aging(spark: SparkSession, path: str) -> DataFrame:
    return orders.receivables_aging(load_tables(spark, path))


# Customers and concentration


def customer_net_financials(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_net_financials(load_tables(spark, path))


def customer_profit_rank(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_profit_rank(load_tables(spark, path))


def customer_profit_rank_top20(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_profit_rank_top(load_tables(spark, path), 20)


def customer_revenue(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_revenue(load_tables(spark, path))


def revenue_pareto(spark: SparkSession, path: str) -> DataFrame:
    return customers.revenue_pareto(load_tables(spark, path))


def revenue_pareto_top20(spark: SparkSession, path: str) -> DataFrame:
    return customers.revenue_pareto_top(load_tables(spark, path), 20)


def customer_gross_financials(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_gross_financials(load_tables(spark, path))


def profit_by_name(spark: SparkSession, path: str) -> DataFrame:
    return customers.profit_by_name(load_tables(spark, path))


def duplicate_customer_names(spark: SparkSession, path: str) -> DataFrame:
    return customers.duplicate_customer_names(load_tables(spark, path))


def customer_name_groups(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_name_groups(load_tables(spark, path))


def similar_customer_names(spark: SparkSession, path: str) -> DataFrame:
    return spelling.similar_customer_names(load_tables(spark, path))


def margin_leakage_by_customer(spark: SparkSession, path: str) -> DataFrame:
    return customers.margin_leakage_by_customer(load_tables(spark, path))


def support_cost_share(spark: SparkSession, path: str) -> DataFrame:
    return customers.support_cost_share(load_tables(spark, path))


def revenue_concentration_cutoff(spark: SparkSession, path: str) -> DataFrame:
    return concentration.revenue_concentration_cutoff(load_tables(spark, path))


def revenue_gini(spark: SparkSession, path: str) -> DataFrame:
    return concentration.revenue_gini(load_tables(spark, path))


def rfm_scores(spark: SparkSession, path: str) -> DataFrame:
    return concentration.rfm_scores(load_tables(spark, path))


# Risk


def payment_delay(spark: SparkSession, path: str) -> DataFrame:
    return risk.payment_delay(load_tables(spark, path))


def return_ratio(spark: SparkSession, path: str) -> DataFrame:
    return risk.return_ratio(load_tables(spark, path))


def support_activity(spark: SparkSession, path: str) -> DataFrame:
    return risk.support_activity(load_tables(spark, path))


def customer_risk_score(spark: SparkSession, path: str) -> DataFrame:
    return risk.customer_risk_score(load_tables(spark, path))


def riskiest_customers_top20(spark: SparkSession, path: str) -> DataFrame:
    return risk.riskiest_customers(load_tables(spark, path), 20)


def region_risk_summary(spark: SparkSession, path: str) -> DataFrame:
    return risk.region_risk_summary(load_tables(spark, path))


def payment_timeliness_by_month(spark: SparkSession, path: str) -> DataFrame:
    return risk.payment_timeliness_by_month(load_tables(spark, path))


# Dashboard datasets


def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.kpi_summary(load_tables(spark, path))


def kpi_tiles_formatted(spark: SparkSession, path: str) -> DataFrame:
    return reports.kpi_tiles_formatted(load_tables(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers(load_tables(spark, path), 10)


def bottom_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.bottom_customers(load_tables(spark, path), 10)


def top_revenue_by_name(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_revenue_by_name(load_tables(spark, path), 20)


def top_n_pareto(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_n_pareto(load_tables(spark, path), 20)


# Trends


def region_profitability(spark: SparkSession, path: str) -> DataFrame:
    return trends.region_profitability(load_tables(spark, path))


def product_profitability(spark: SparkSession, path: str) -> DataFrame:
    return trends.product_profitability(load_tables(spark, path))


def products_sold_below_cost(spark: SparkSession, path: str) -> DataFrame:
    return trends.products_sold_below_cost(load_tables(spark, path))


def monthly_profit_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.monthly_profit_trend(load_tables(spark, path))


def region_monthly_running_revenue(spark: SparkSession, path: str) -> DataFrame:
    return trends.region_monthly_running_revenue(load_tables(spark, path))


def customer_cohort_revenue(spark: SparkSession, path: str) -> DataFrame:
    return trends.customer_cohort_revenue(load_tables(spark, path))


def customer_revenue_yoy_growth(spark: SparkSession, path: str) -> DataFrame:
    return trends.customer_revenue_yoy_growth(load_tables(spark, path))


def discount_leakage_by_rate(spark: SparkSession, path: str) -> DataFrame:
    return trends.discount_leakage_by_rate(load_tables(spark, path))


def top_products_per_region(spark: SparkSession, path: str) -> DataFrame:
    return trends.top_products_per_region(load_tables(spark, path), 3)


def monthly_support_cost(spark: SparkSession, path: str) -> DataFrame:
    return trends.monthly_support_cost(load_tables(spark, path))


# Data quality


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.primary_key_violations(load_tables(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.foreign_key_violations(load_tables(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_row_counts(load_tables(spark, path))


def preview_table(spark: SparkSession, path: str) -> DataFrame:
    return quality.preview_table(load_tables(spark, path), "customers", 5)


def exact_duplicate_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.exact_duplicate_rows(load_tables(spark, path))


def column_null_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.column_null_profile(load_tables(spark, path))


def value_rule_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.value_rule_violations(load_tables(spark, path))


# Estimates


def approx_distinct_customers_per_month(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_customers_per_month(load_tables(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_tables(spark, path))


def approx_heavy_hitter_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(load_tables(spark, path))


def approx_payment_delay_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_payment_delay_percentiles(load_tables(spark, path))


# Cash collection and refund exposure


def product_refund_exposure(spark: SparkSession, path: str) -> DataFrame:
    return cash.product_refund_exposure(load_tables(spark, path))


def customer_payment_reliability(spark: SparkSession, path: str) -> DataFrame:
    return cash.customer_payment_reliability(load_tables(spark, path))


def days_sales_outstanding(spark: SparkSession, path: str) -> DataFrame:
    return cash.days_sales_outstanding(load_tables(spark, path))


def payment_allocation(spark: SparkSession, path: str) -> DataFrame:
    return settlement.payment_allocation(load_tables(spark, path))


def support_episodes(spark: SparkSession, path: str, gap_days: int = 7) -> DataFrame:
    return support.support_episodes(load_tables(spark, path), gap_days)


def products_bought_together(spark: SparkSession, path: str, min_share: float = 0.001) -> DataFrame:
    return baskets.products_bought_together(load_tables(spark, path), min_share)


def profit_cube(spark: SparkSession, path: str) -> DataFrame:
    return cube.profit_cube(load_tables(spark, path))


def product_return_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return anomalies.product_return_anomalies(load_tables(spark, path))


# Outlook


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return outlook.customer_lifetime_value(load_tables(spark, path))


def discount_elasticity(spark: SparkSession, path: str) -> DataFrame:
    return outlook.discount_elasticity(load_tables(spark, path))


def customer_margin_erosion(spark: SparkSession, path: str) -> DataFrame:
    return outlook.customer_margin_erosion(load_tables(spark, path))


def customer_payment_forecast(
    spark: SparkSession, path: str, as_of: str = "2025-01-01", weeks: int = 13
) -> DataFrame:
    return receipts.customer_payment_forecast(load_tables(spark, path), as_of, weeks)
