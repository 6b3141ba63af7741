"""Data quality audits: keys, repeats, completeness, value rules, inventory.

Nothing in Parquet enforces keys, so these audits stand in for the
constraints a database would check on insert.  Each one is a union of small
per-table aggregates: every table is scanned once per audit and grouped by the
key being checked, so a hot key collapses in the map-side partial aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.session import broadcast_max_rows, materialize
from marginscope.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from marginscope.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(t: Tables) -> DataFrame:
    """Every primary key value that is null or held by more than one row.

    Columns: table_name, key_value, row_count.
    """
    frames = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        # Nearly every key is its own group, so adding up before the shuffle would save nothing.
        keys = t.dealt(name, t[name].select(F.col(key).alias("key_value")), "key_value")
        counts = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
        )
    return _union(frames)


def foreign_key_violations(t: Tables) -> DataFrame:
    """Every non-null foreign key value whose parent row does not exist.

    The child side is counted per key value first, so the anti join meets one
    row per distinct value, whatever the skew.  Parents are taken as read.
    Columns: table_name, column_name, key_value, row_count.
    """
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        counts = (
            t[child]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parent_keys = t[parent].select(F.col(PRIMARY_KEYS[parent]).alias("key_value"))
        frames.append(
            counts.join(parent_keys, "key_value", "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "key_value",
                "row_count",
            )
        )
    return _union(frames)


def table_row_counts(t: Tables) -> DataFrame:
    """Rows stored in each of the eight tables.  Columns: table_name, row_count."""
    return _union(
        [
            t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in TABLE_NAMES
        ]
    )


def preview_table(t: Tables, name: str = "customers", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest primary key, all columns, unchanged."""
    return t[name].orderBy(F.col(PRIMARY_KEYS[name]).asc_nulls_last()).limit(n)


def exact_duplicate_rows(t: Tables) -> DataFrame:
    """Whole rows delivered two or more times, identical in every column.

    Nulls equal nulls.  Rows that share a key but differ elsewhere are not
    duplicates of each other.  Identical rows share their primary key, so
    keys are counted first (shuffling one column, not whole rows) and only
    rows whose key repeats are grouped by every column.
    Columns: table_name, key_value, copies.
    """
    frames = []
    for name in TABLE_NAMES:
        columns = [f.name for f in SCHEMAS[name].fields]
        key = PRIMARY_KEYS[name]
        table = t[name]
        repeated = (
            table.groupBy(F.col(key).alias("_key"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
        )
        candidates = table.join(repeated, table[key].eqNullSafe(repeated["_key"]), "left_semi")
        counts = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            counts.filter(F.col("copies") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(PRIMARY_KEYS[name]).alias("key_value"),
                "copies",
            )
        )
    return _union(frames)


def column_null_profile(t: Tables) -> DataFrame:
    """Nulls in every column of every table (one scan per table).

    An empty string, zero or white space is not null.
    Columns: table_name, column_name, row_count, null_count.
    """
    frames = []
    for name in TABLE_NAMES:
        columns = [f.name for f in SCHEMAS[name].fields]
        counts = t[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(F.when(F.col(c).isNull(), True)).alias(f"null__{c}") for c in columns],
        )
        stacked = counts.select(
            "row_count",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("nulls"))
                        for c in columns
                    ]
                )
            ).alias("col"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("col.column_name").alias("column_name"),
                "row_count",
                F.col("col.nulls").alias("null_count"),
            )
        )
    return _union(frames)


# Value rules as (table, column, rule name, predicate on a non-null value).
VALUE_RULES = (
    ("order_items", "quantity", "not_positive", lambda c: c <= 0),
    ("refunds", "return_amount", "not_positive", lambda c: c <= 0),
    ("payments", "amount_paid", "not_positive", lambda c: c <= 0),
    ("products", "cost_price", "negative", lambda c: c < 0),
    ("products", "selling_price", "negative", lambda c: c < 0),
    ("support_tickets", "resolution_cost", "negative", lambda c: c < 0),
    ("customer_orders", "discount_percent", "out_of_range", lambda c: (c < 0) | (c > 100)),
)


def value_rule_violations(t: Tables) -> DataFrame:
    """Rows whose quantity, price, discount or amount is impossible.

    Nulls break no rule.  One row per table, column and primary key value.
    Columns: table_name, column_name, key_value, rule, row_count.
    """
    frames = []
    for name, column, rule, broken in VALUE_RULES:
        value = F.col(column)
        frames.append(
            t[name]
            .filter(value.isNotNull() & broken(value))
            .groupBy(F.col(PRIMARY_KEYS[name]).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "key_value",
                F.lit(rule).alias("rule"),
                "row_count",
            )
        )
    return _union(frames)


def _parent_keys(t: Tables, parent: str, column: str, flag: str) -> DataFrame:
    """Distinct non-null keys of ``parent`` named ``column``, flagged present.

    Broadcast when the parent is proven small, so a hot foreign key value (one
    product on a third of all lines) costs nothing; beyond the bound adaptive
    execution splits the skewed partition instead.
    """
    keys = (
        t[parent]
        .select(F.col(PRIMARY_KEYS[parent]).alias(column))
        .filter(F.col(column).isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    if t.row_count(parent) <= broadcast_max_rows(t.spark):
        keys = F.broadcast(keys)
    return keys


def orphan_rows(t: Tables) -> DataFrame:
    """Per table with foreign keys: rows with at least one non-null foreign key
    missing from its parent (a row orphaned twice counts once).

    Rows are first counted per combination of foreign key values, so the
    joins to the parents see one row per combination.
    Columns: table_name, fk_violations.
    """
    frames = []
    for child in TABLE_NAMES:
        links = [(column, parent) for c, column, parent in FOREIGN_KEYS if c == child]
        if not links:
            continue
        combos = t[child].groupBy(*[column for column, _ in links]).agg(
            F.count(F.lit(1)).alias("rows")
        )
        orphan = F.lit(False)
        for column, parent in links:
            flag = f"__has_{column}"
            combos = combos.join(_parent_keys(t, parent, column, flag), column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(flag).isNull())
        frames.append(
            combos.agg(F.sum(F.when(orphan, F.col("rows"))).alias("fk_violations")).select(
                F.lit(child).alias("table_name"), "fk_violations"
            )
        )
    return _union(frames)


def key_violation_counts(t: Tables) -> DataFrame:
    """Per table: rows read, rows breaking the primary key, rows with an orphan
    foreign key.  Columns: table_name, row_count, pk_violations, fk_violations.
    """
    pk = primary_key_violations(t).groupBy("table_name").agg(
        F.sum("row_count").alias("pk_violations")
    )
    fk = orphan_rows(t)
    return (
        table_row_counts(t)
        .join(pk, "table_name", "left")
        .join(fk, "table_name", "left")
        .select(
            "table_name",
            "row_count",
            F.coalesce("pk_violations", F.lit(0)).cast("long").alias("pk_violations"),
            F.coalesce("fk_violations", F.lit(0)).cast("long").alias("fk_violations"),
        )
    )


def _missing_keys(t: Tables, child: str, column: str, parent: str, flag: str) -> DataFrame:
    """Distinct non-null values of a foreign key that its parent lacks, flagged.

    Only keys are shuffled to find them.  They are few unless most rows are broken,
    so they can be broadcast where the parent's keys can't, and whole rows stay in place.
    """
    parents = t[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
    used = t[child].select(column).filter(F.col(column).isNotNull()).distinct()
    missing = materialize(used.join(parents, column, "left_anti").withColumn(flag, F.lit(True)))
    return F.broadcast(missing) if missing.count() <= broadcast_max_rows(t.spark) else missing


def _held_rows(t: Tables, name: str) -> DataFrame:
    """One table's different rows, with their ``copies`` and how many of them hold the same key.

    Of a large table only the keys are shuffled, to find repeated ones.  Rows with such
    a key, or none, are then compared as a whole, and all others stay in place.
    """
    key = PRIMARY_KEYS[name]

    def compared(rows: DataFrame) -> DataFrame:
        # Copies and conflicting rows share their key, so whole rows are shuffled once for both.
        return (
            rows.groupBy(*[f.name for f in SCHEMAS[name].fields])
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("__holders", F.count(F.lit(1)).over(Window.partitionBy(key)))
        )

    most = broadcast_max_rows(t.spark)
    if t.row_count(name) <= most:
        return compared(t.dealt(name, t[name], key))
    keys = t.dealt(name, t[name].select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = materialize(keys.filter((F.col("__rows") > 1) & F.col(key).isNotNull()).select(key))
    if repeated.count() > most:
        # Stored, since the rows are read more than once.
        return materialize(compared(t.dealt(name, t[name], key)))
    repeated = F.broadcast(repeated)
    single = t[name].filter(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    several = t[name].join(repeated, key, "left_semi").unionByName(t[name].filter(F.col(key).isNull()))
    one = F.lit(1).cast("long")
    return single.withColumn("copies", one).withColumn("__holders", one).unionByName(
        compared(several.repartition(key))
    )


QUARANTINE_REASONS = ("null_key", "conflicting_key", "orphan")


def classify_rows(t: Tables, name: str) -> DataFrame:
    """One table's rows after collapsing identical repeats, each with a reason.

    reason is 'null_key' when the primary key is null, else 'conflicting_key'
    when another remaining row has the same key, else 'orphan' when a non-null
    foreign key is missing from its parent as read, else null (a clean row).
    The extra column ``copies`` holds how many identical rows each stands for.
    """
    columns = [f.name for f in SCHEMAS[name].fields]
    key = PRIMARY_KEYS[name]
    rows = _held_rows(t, name)
    orphan = F.lit(False)
    for child, column, parent in FOREIGN_KEYS:
        if child != name:
            continue
        if t.row_count(parent) <= broadcast_max_rows(t.spark):
            flag = f"__has_{column}"
            rows = rows.join(_parent_keys(t, parent, column, flag), column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(flag).isNull())
        else:
            flag = f"__lacks_{column}"
            rows = rows.join(_missing_keys(t, name, column, parent, flag), column, "left")
            orphan = orphan | F.col(flag).isNotNull()
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("__holders") > 1, F.lit("conflicting_key"))
        .when(orphan, F.lit("orphan"))
    )
    return rows.select(*columns, "copies", reason.alias("reason"))
