"""Alerts for orders that stay unpaid, raised while orders and payments stream in.

The stream's clock is the latest payment date read so far, and each order sets a timer
for the day its payment is due.  When that day has passed, the order is reported once.
A payment in time may still arrive afterwards, however late; it withdraws the alert.
So the state of every order is kept, and no row may count as too late: the clock
reads its dates from copies of the payments, which then leave the stream.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marginscope.streaming.jobs import job_location
from marginscope.streaming.sink import run_to_end, stream_table

_ALERT = "order_id bigint, customer_id bigint, order_date date, overdue_since date, overdue boolean"
_CHANGE = "order_id bigint, customer_id bigint, has_customer boolean, due int, overdue boolean"
# Calling Python costs far more than an order's few rows, so neighbouring ids share a state.
_ORDERS_PER_STATE = 8192
_DAY_MS = 86_400_000
_UNDATED = -(10**6)
_NEVER = 2**31 - 1
# What is known of an order, the days counted from 1970.  Until it has come, only first_paid is.
_ORDER = np.dtype([
    ("order_id", "i8"), ("customer_id", "i8"), ("has_customer", "?"), ("due", "i4"), ("first_paid", "i4"), ("alerted", "?"),
])


def run_overdue_order_alerts(spark: SparkSession, source: str, target: str,
                             max_files_per_trigger: int | None = None, days: int = 30) -> None:
    """Stream orders and payments into alerts raised and alerts withdrawn.

    An order is due ``days`` after its date.  Undated orders are never overdue, and
    undated payments count as in time.
    """
    orders = stream_table(spark, source, "customer_orders", max_files_per_trigger).where("order_date is not null")
    payments = stream_table(spark, source, "payments", max_files_per_trigger)
    clock = F.timestamp_millis(F.unix_date("payment_date").cast("long") * F.lit(_DAY_MS))
    none = F.lit(None).cast("timestamp")
    events = payments.select(
        F.explode(F.array(clock, none)).alias("clock"), "order_id", F.lit(False).alias("ordered"),
        F.coalesce(F.unix_date("payment_date"), F.lit(_UNDATED)).alias("day"), F.lit(None).cast("long").alias("customer_id"),
    ).unionByName(
        orders.select(
            none.alias("clock"), "order_id", F.lit(True).alias("ordered"),
            (F.unix_date("order_date") + days).alias("day"), "customer_id",
        )
    )
    alerts = (
        events.withWatermark("clock", "0 seconds")
        # Any condition on another column would be applied before the clock is read.
        .where("clock is null")
        .select(
            F.expr(f"order_id div {_ORDERS_PER_STATE}").alias("ids"), "clock", "day", "ordered",
            # Without nulls, since pandas turns whole numbers beside them into inexact ones.
            F.coalesce("order_id", F.lit(0)).alias("order_id"), F.coalesce("customer_id", F.lit(0)).alias("customer_id"),
            F.col("customer_id").isNotNull().alias("has_customer"),
        )
        .groupBy("ids")
        .applyInPandasWithState(_follow, _CHANGE, "orders binary", "append", GroupStateTimeout.EventTimeTimeout)
        .select(
            "order_id", F.when(F.col("has_customer"), F.col("customer_id")).alias("customer_id"),
            F.date_from_unix_date(F.col("due") - days).alias("order_date"),
            F.date_from_unix_date(F.col("due") + 1).alias("overdue_since"), "overdue",
        )
    )
    run_to_end(alerts.writeStream.format("parquet").option("path", posixpath.join(target, "alerts")), target)


def _with_rows(orders: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """``orders``, by ascending id, with what ``rows`` tell of them and of new ones."""
    ids = np.union1d(orders["order_id"], rows["order_id"].to_numpy())
    known = np.zeros(len(ids), _ORDER)
    known["order_id"], known["due"], known["first_paid"] = ids, _NEVER, _NEVER
    known[np.searchsorted(ids, orders["order_id"])] = orders
    ordered = rows["ordered"].to_numpy(dtype=bool)
    headers, payments = rows[ordered], rows[~ordered]
    at = np.searchsorted(ids, headers["order_id"].to_numpy())
    for column, values in (("customer_id", "customer_id"), ("has_customer", "has_customer"), ("due", "day")):
        known[column][at] = headers[values].to_numpy()
    np.minimum.at(known["first_paid"], np.searchsorted(ids, payments["order_id"].to_numpy()), payments["day"].to_numpy())
    return known


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    orders = np.frombuffer(state.get[0], _ORDER).copy() if state.exists else np.empty(0, _ORDER)
    for rows in batches:
        if len(rows):
            orders = _with_rows(orders, rows)
    today = state.getCurrentWatermarkMs() / _DAY_MS
    come = orders["due"] != _NEVER
    late = come & (orders["first_paid"] > orders["due"])
    waiting = late & (today <= orders["due"])
    changed = come & ~waiting & (orders["alerted"] != late)
    orders["alerted"][changed] = late[changed]
    state.update((orders.tobytes(),))
    if waiting.any():
        state.setTimeoutTimestamp(int(orders["due"][waiting].min()) * _DAY_MS)
    if changed.any():
        found = orders[changed]
        alerts = pd.DataFrame({name: found[name] for name in ("order_id", "customer_id", "has_customer", "due")})
        if pd.isna(key[0]):
            alerts["order_id"] = pd.array([None] * len(alerts), "Int64")
        yield alerts.assign(overdue=found["alerted"])


def overdue_orders_table(spark: SparkSession, target: str) -> DataFrame:
    """Alerts that were not withdrawn.

    Columns: order_id, customer_id, order_date, overdue_since.
    """
    alerts = spark.read.schema(_ALERT).parquet(posixpath.join(target, "alerts"))
    # Once withdrawn, an alert never comes back.
    return (
        alerts.groupBy("order_id", "customer_id", "order_date", "overdue_since")
        .agg(F.bool_and("overdue").alias("overdue"))
        .where("overdue")
        .drop("overdue")
    )


def overdue_order_alerts(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    target = job_location(spark, f"overdue_order_alerts_{days}", path, "customer_orders", "payments")
    run_overdue_order_alerts(spark, path, target, days=days)
    return overdue_orders_table(spark, target)
