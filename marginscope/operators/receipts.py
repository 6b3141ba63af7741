"""Cash expected from open orders, week by week.

An order that is unpaid today may still be paid, so the share of orders paid so far
says too little.  Instead, for every age in days, the orders that were open at that
age show how much of what they owed came in a day later; orders too young to have
been seen at that age take no part in it.  Chained from an order's present age, these
daily shares give how much of its balance is still open after each coming week.

What comes next also depends on what came before: an order on which nothing was paid
often never is, a half-paid one is usually in instalments, and a small remainder is
mostly a short payment that nobody corrects.  Each of the three has its own shares.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.money import as_double, days_between
from marginscope.operators.lines import order_totals
from marginscope.session import materialize
from marginscope.sources.tables import Tables

# From this age on, an open order is expected to bring nothing.
LAST_AGE = 730
# Nothing paid, partly paid, small remainder.
STATES = 3
SMALL_REMAINDER = 0.15
# Order payments of average speed that each customer's own record is added to.
PRIOR_PAYMENTS = 5.0


def customer_payment_forecast(t: Tables, as_of: str | dt.date, weeks: int = 13) -> DataFrame:
    """Cash that each customer with an open balance will pay per week from ``as_of`` on.

    Balances are those of the day before: net revenue less payments dated up to then,
    in whole cents.  Identical repeated rows count each time; undated orders and
    payments are ignored.  A customer who used to pay faster or slower than others of
    the same order ages is expected to go on so.
    Columns: customer_id, week_start, expected_cash.
    """
    spells = materialize(_spells(t, F.date_sub(F.lit(as_of).cast("date"), 1)))
    # At most one row per age and pair of states.
    changes = _changes(spells).toPandas()
    daily = _daily_shares(changes)
    return _forecast(spells, daily, F.lit(as_of).cast("date"), weeks)


def _spells(t: Tables, last_day: Column) -> DataFrame:
    """The times between payments in which each order was open.

    Columns: customer_id; net; state; open, the share of the net amount that is open;
    from_age and to_age in days; next_state and next_open after the payment that ended
    it; current, true for the time that goes on after ``last_day``.
    """
    orders = order_totals(t).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= last_day) & (F.round("net_amount", 2) > 0)
    ).select("order_id", "customer_id", "order_date", "net_amount")
    payments = t.payments.where((F.col("payment_date") <= last_day) & F.col("order_id").isNotNull())
    # Both are dealt alike, so all that follows for an order stays in its task.
    orders = t.dealt("customer_orders", orders, "order_id")
    paid = (
        t.dealt("customer_orders", payments.select("order_id", "payment_date", "amount_paid"), "order_id")
        .groupBy("order_id", "payment_date")
        .agg(F.sum("amount_paid").alias("amount"))
    )
    # What was paid before or on the order date belongs to age 0, where every order starts.
    ages = (
        orders.join(paid, "order_id", "left")
        .withColumn("age", F.greatest(F.lit(0), F.coalesce(days_between("payment_date", "order_date"), F.lit(0))))
        .withColumn("moves", F.explode(F.array(
            F.struct("age", F.coalesce("amount", F.lit(0)).alias("amount")),
            F.struct(F.lit(0).alias("age"), F.lit(0).cast("decimal(28,2)").alias("amount")),
        )))
        .groupBy("order_id", "customer_id", "order_date", "net_amount", "moves.age")
        .agg(F.sum("moves.amount").alias("amount"))
    )
    # An order has one row per day on which it was paid.
    by_age = Window.partitionBy("order_id").orderBy("age")
    rest = F.round(F.col("net_amount") - F.sum("amount").over(by_age), 2)
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), as_double("rest") / as_double("net")))
    state = F.when(F.col("open") >= 1, 0).when(F.col("open") >= SMALL_REMAINDER, 1).otherwise(2)
    seen = days_between(last_day, "order_date")
    return (
        ages.withColumn("rest", rest)
        .withColumn("net", F.round("net_amount", 2))
        .withColumn("open", share)
        .withColumn("state", state)
        .select(
            "customer_id", "rest", "state", "open", F.col("age").alias("from_age"),
            F.coalesce(F.lead("age").over(by_age), seen).alias("to_age"),
            F.lead("state").over(by_age).alias("next_state"),
            F.least(F.lead("open").over(by_age), "open").alias("next_open"),
            F.lead("age").over(by_age).isNull().alias("current"),
        )
        .where("rest > 0")
    )


def _changes(spells: DataFrame) -> DataFrame:
    """Per age and state: open shares that begin, that end, and that a payment turned into another state.

    Columns: age, state, next_state (null for begins and ends), amount.
    """
    none = F.lit(None).cast("int")
    moves = F.array(
        F.struct(F.col("from_age").alias("age"), none.alias("next_state"), F.col("open").alias("amount")),
        F.struct(F.col("to_age").alias("age"), none.alias("next_state"), (-F.col("open")).alias("amount")),
        # A payment at one age is seen in the step that leads there.
        F.struct((F.col("to_age") - 1).alias("age"), F.col("state").alias("next_state"), (-F.col("open")).alias("amount")),
        F.struct((F.col("to_age") - 1).alias("age"), F.col("next_state"), F.col("next_open").alias("amount")),
    )
    return (
        spells.select("state", "current", F.posexplode(moves).alias("kind", "move"))
        .where("kind < 2 or not current")
        .select("state", "move.*")
        .where(F.col("age") < LAST_AGE)
        .groupBy("age", "state", "next_state")
        .agg(F.sum("amount").alias("amount"))
    )


def _daily_shares(changes) -> np.ndarray:
    """[age, state, next state]: share of what is open at an age that is open a day later."""
    begun, moved = np.zeros((LAST_AGE, STATES)), np.zeros((LAST_AGE, STATES, STATES))
    plain = changes["next_state"].isna()
    edge, move = changes[plain], changes[~plain]
    begun[edge["age"], edge["state"]] = edge["amount"]
    moved[move["age"], move["state"], move["next_state"].astype(int)] = move["amount"]
    at_risk = np.cumsum(begun, axis=0)[:, :, None]
    stays = np.broadcast_to(np.eye(STATES), moved.shape)
    shares = stays + np.divide(moved, at_risk, out=np.zeros_like(moved), where=at_risk > 1e-6)
    return np.clip(shares, 0.0, 1.0)


def _forecast(spells: DataFrame, daily: np.ndarray, as_of: Column, weeks: int) -> DataFrame:
    spark = spells.sparkSession
    # Still open after 0, 7, 14 ... days, for each age and state at the start.
    left = np.ones((LAST_AGE + 1, STATES))
    after = [left]
    for day in range(1, 7 * weeks + 1):
        left = np.vstack([np.einsum("ast,at->as", daily, left[1:]), left[-1:]])
        if day % 7 == 0:
            after.append(np.minimum(left, after[-1]))
    paid = np.vstack([np.zeros((1, STATES)), np.cumsum(1 - daily.sum(axis=2), axis=0)])
    table = spark.createDataFrame(
        [
            (age, state, float(paid[age, state]), [float(week[age, state]) for week in after])
            for age in range(LAST_AGE + 1)
            for state in range(STATES)
        ],
        "age int, state int, usual double, left array<double>",
    )

    def at(age: str, name: str) -> DataFrame:
        columns = [F.col("age").alias(f"_{name}"), "state", F.col("usual").alias(f"usual_{name}")]
        return F.broadcast(table.select(*columns, *(["left"] if name == "to" else [])))

    looked_up = (
        spells.withColumn("_from", F.least("from_age", F.lit(LAST_AGE)))
        .withColumn("_to", F.least("to_age", F.lit(LAST_AGE)))
        .join(at("from", "from"), ["_from", "state"])
        .join(at("to", "to"), ["_to", "state"])
    )
    # What the customer paid, against what is usual for orders of those ages.
    received = F.when(~F.col("current"), F.col("open") - F.col("next_open")).otherwise(0.0)
    usual = F.col("open") * (F.col("usual_to") - F.col("usual_from"))
    speed = looked_up.groupBy("customer_id").agg(
        ((F.sum(received) + PRIOR_PAYMENTS) / (F.sum(usual) + PRIOR_PAYMENTS)).alias("speed")
    )
    # Orders are added up per customer, age and state first, so a large customer has few rows.
    balances = (
        looked_up.where("current")
        .groupBy("customer_id", "_to", "state")
        .agg(as_double(F.sum("rest")).alias("balance"), F.first("left").alias("left"))
        .join(speed, "customer_id")
    )

    def still_open(week: int) -> Column:
        return F.pow(F.col("left")[week], F.col("speed"))

    cash = [
        F.sum(F.col("balance") * F.greatest(F.lit(0.0), still_open(week) - still_open(week + 1))).alias(f"week_{week}")
        for week in range(weeks)
    ]
    return (
        balances.groupBy("customer_id").agg(*cash)
        .select("customer_id", F.posexplode(F.array(*(f"week_{week}" for week in range(weeks)))).alias("week", "expected_cash"))
        .select("customer_id", F.date_add(as_of, F.col("week") * 7).alias("week_start"), "expected_cash")
    )
