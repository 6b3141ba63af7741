"""Executive dashboard datasets: headline figures, best and worst names, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.display import currency_text, percent_text
from marginscope.functions.money import AMOUNT, cents_total, percent_of, rounded_percent_of
from marginscope.operators.customers import gross_by_name
from marginscope.operators.lines import priced_lines
from marginscope.sources.tables import Tables


def headline_figures(lines: DataFrame, value: str = "value_cents", cost: str = "cost_cents") -> DataFrame:
    """Revenue, cost, profit and margin (rounded half up to 2 places) summed
    over ``lines`` (money in whole cents); one row, all null when empty."""
    totals = lines.agg(
        cents_total(value).alias("total_revenue"),
        cents_total(cost).alias("total_cost"),
    )
    profit = (F.col("total_revenue") - F.col("total_cost")).cast(AMOUNT)
    return totals.select(
        "total_revenue",
        "total_cost",
        profit.alias("total_profit"),
        rounded_percent_of(profit, "total_revenue").alias("profit_margin"),
    )


def kpi_summary(t: Tables, formatted: bool = False) -> DataFrame:
    """Headline revenue, cost, gross profit and margin over all order lines.

    Lines are joined to products only: a line with a null or unknown order
    still counts.  Always one row; on empty input every value is null.
    Columns: total_revenue, total_cost, total_profit, profit_margin; with
    ``formatted`` the display strings of :func:`kpi_tiles_formatted`.
    """
    if formatted:
        return kpi_tiles_formatted(t)
    return headline_figures(priced_lines(t))


def kpi_tiles_formatted(t: Tables) -> DataFrame:
    """The four headline figures as the dashboard's display strings.

    Money as '$1,447,849,638' (whole units, halves to even), margin as
    '25.93%'.  Columns: revenue_text, profit_text, cost_text, margin_text.
    """
    return kpi_summary(t).select(
        currency_text("total_revenue").alias("revenue_text"),
        currency_text("total_profit").alias("profit_text"),
        currency_text("total_cost").alias("cost_text"),
        percent_text("profit_margin").alias("margin_text"),
    )


def best_names(per_name: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows of a per-name table by profit descending (nulls last),
    then name ascending (null first)."""
    return per_name.orderBy(
        F.col("profit").desc_nulls_last(), F.col("customer_name").asc_nulls_first()
    ).limit(n)


def worst_names(per_name: DataFrame, n: int = 10) -> DataFrame:
    """Last ``n`` rows of the :func:`best_names` order, worst first.

    Names with a null profit sort last in the best-first order, so they are
    picked first; the rows are shown by profit ascending with nulls last and
    ties by name descending.
    """
    tail = per_name.orderBy(
        F.col("profit").asc_nulls_first(), F.col("customer_name").desc_nulls_last()
    ).limit(n)
    return tail.orderBy(F.col("profit").asc_nulls_last(), F.col("customer_name").desc_nulls_last())


def highest_revenue_names(per_name: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` names by revenue descending (nulls last), then name ascending."""
    return (
        per_name.select("customer_name", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_first())
        .limit(n)
    )


def running_share(top: DataFrame) -> DataFrame:
    """Running revenue and its share of the rows given (a top-n list).

    Each row adds its own revenue even when tied; a null revenue's row has a
    null running total and adds nothing later.  The denominator is the rows
    given, so the last non-null row reaches 100.  Meant for a bounded top-n
    list: the window has no partition key.
    """
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_first()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.when(
        F.col("revenue").isNotNull(), F.sum("revenue").over(running)
    ).cast(AMOUNT)
    return top.select(
        "customer_name",
        "revenue",
        cumulative.alias("cumulative_revenue"),
        percent_of(cumulative, F.sum("revenue").over(everything)).alias("cumulative_percent"),
    ).orderBy(*order)


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` most profitable customer names by gross profit.

    Columns: customer_name, revenue, cost, profit.
    """
    return best_names(gross_by_name(t), n)


def bottom_customers(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` least profitable customer names, worst first (absolute profit,
    not margin).  Columns: customer_name, revenue, cost, profit."""
    return worst_names(gross_by_name(t), n)


def top_revenue_by_name(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` customer names with the highest undiscounted revenue.

    Columns: customer_name, revenue.
    """
    return highest_revenue_names(gross_by_name(t), n)


def top_n_pareto(t: Tables, n: int = 20) -> DataFrame:
    """Running revenue share within the top ``n`` customer names.

    Columns: customer_name, revenue, cumulative_revenue, cumulative_percent.
    """
    return running_share(top_revenue_by_name(t, n))
