"""Bringing outside data in: merging deliveries, and importing untyped extracts."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField

from marginscope.functions.money import AMOUNT
from marginscope.sources.schema import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from marginscope.sources.tables import Tables, load_tables
from marginscope.sources.versions import write_version

# What an extract from a plain database calls the tables that are named otherwise here.
EXTRACT_NAMES = {"customer_orders": "orders", "refunds": "returns"}
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def merge_delivery(stored: Tables, delivery: dict[str, DataFrame], out: str) -> DataFrame:
    """Apply new and corrected rows to a dataset, by primary key.

    New keys are inserted, changed rows replaced, and all other stored rows
    kept.  Null is a value like any other when rows are compared.  Of different
    rows delivered for one key the greatest counts, so the result doesn't depend
    on their order.  All eight tables are written into one new version under
    ``out``, which readers see at once.

    Returns one row per table: table_name, rows_inserted, rows_updated,
    rows_unchanged (distinct delivered keys) and rows_stored.
    """
    compared = {name: _compared(stored[name], delivery.get(name), name) for name in TABLE_NAMES}
    version = write_version({f"{name}.parquet": _merged(both) for name, both in compared.items()}, out)
    merged = load_tables(stored.spark, version)
    return reduce(
        DataFrame.union, [_changes(compared[name], merged[name], name) for name in TABLE_NAMES]
    )


def _compared(old: DataFrame, new: DataFrame | None, name: str) -> DataFrame:
    """Each key's ``old`` and ``new`` row, where there is one."""
    key = PRIMARY_KEYS[name]
    row = F.struct(*SCHEMAS[name].names)
    delivered = (old.limit(0) if new is None else new).groupBy(key).agg(F.max(row).alias("new"))
    return old.select(key, row.alias("old")).join(delivered, key, "full")


def _merged(compared: DataFrame) -> DataFrame:
    return compared.select(F.coalesce("new", "old").alias("row")).select("row.*")


def _changes(compared: DataFrame, merged: DataFrame, name: str) -> DataFrame:
    there, same = F.col("old").isNotNull(), F.col("old").eqNullSafe(F.col("new"))

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, True))

    # Only delivered keys count, so Spark need not keep the stored rows without news.
    counts = compared.where("new is not null").agg(
        F.lit(name).alias("table_name"),
        count(~there).alias("rows_inserted"),
        count(there & ~same).alias("rows_updated"),
        count(same).alias("rows_unchanged"),
    )
    return counts.crossJoin(merged.agg(F.count(F.lit(1)).alias("rows_stored")))


def import_extract(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Give an extract with floating-point money and dates as text its declared types.

    ``tables`` holds the eight tables under their names in the extract.  Money and
    discounts are rounded to two places.  A row with a value that doesn't fit
    its type is set aside whole in ``rejected.parquet``, with the table's name and
    the columns to blame.  All is written into one new version under ``out``.

    Returns one row per table: table_name, rows_read, rows_loaded,
    rows_rejected, amount_total, first_date, last_date.
    """
    typed = {name: _typed(tables[EXTRACT_NAMES.get(name, name)], name) for name in TABLE_NAMES}
    outputs = {
        f"{name}.parquet": rows.where("size(misfits) = 0").select("row.*") for name, rows in typed.items()
    }
    rejected = [
        rows.where("size(misfits) > 0").select(
            F.lit(name).alias("table_name"), F.array_join("misfits", ", ").alias("reason"), "raw"
        )
        for name, rows in typed.items()
    ]
    spark = typed[TABLE_NAMES[0]].sparkSession
    version = write_version(outputs | {"rejected.parquet": reduce(DataFrame.union, rejected)}, out)
    read = reduce(
        DataFrame.union,
        [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
         for name, rows in typed.items()],
    )
    set_aside = spark.read.parquet(posixpath.join(version, "rejected.parquet")).groupBy("table_name").count()
    loaded = load_tables(spark, version)
    report = reduce(DataFrame.union, [_summary(loaded[name], name) for name in TABLE_NAMES])
    rejects = F.coalesce("count", F.lit(0))
    return report.join(read, "table_name").join(set_aside, "table_name", "left").select(
        "table_name", "rows_read", "rows_loaded",
        rejects.alias("rows_rejected"), "amount_total", "first_date", "last_date",
    )


def _typed(raw: DataFrame, name: str) -> DataFrame:
    """``row`` with the declared types, ``misfits`` (columns whose value is lost), ``raw`` as JSON."""
    fields = SCHEMAS[name].fields
    values = {f.name: _value(f) for f in fields}
    misfits = [F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in values.items()]
    return raw.select(
        F.struct(*(value.alias(c) for c, value in values.items())).alias("row"),
        F.array_compact(F.array(*misfits)).alias("misfits"),
        F.to_json(F.struct(*values)).alias("raw"),
    )


def _value(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, DecimalType):
        return F.round(column.try_cast("double"), 2).try_cast(field.dataType)
    if isinstance(field.dataType, DateType):
        text = column.cast("string")
        return F.when(text.rlike(DATE_FORM), text.try_cast("date"))
    return column.try_cast(field.dataType)


def _summary(rows: DataFrame, name: str) -> DataFrame:
    fields = SCHEMAS[name].fields
    # Discounts are decimals too, but no money.
    money = [f.name for f in fields if f.dataType == DecimalType(18, 2)]
    dates = [f.name for f in fields if isinstance(f.dataType, DateType)]
    total = sum((F.coalesce(F.sum(c), F.lit(0)) for c in money), F.lit(0)) if money else F.lit(None)
    first, last = (F.min(dates[0]), F.max(dates[0])) if dates else (F.lit(None), F.lit(None))
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_loaded"),
        total.cast(AMOUNT).alias("amount_total"),
        first.cast("date").alias("first_date"),
        last.cast("date").alias("last_date"),
    )
