"""Loading the dataset as a bundle of DataFrames."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.session import broadcast_max_rows, materialize
from marginscope.sources.schema import SCHEMAS, TABLE_NAMES
from marginscope.sources.versions import hadoop_fs, latest_version


# Rows that a task sorts or groups at once where a table is dealt out by a key.
ROWS_PER_TASK = 500_000


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a dataset folder."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


@dataclass
class Tables:
    """The eight tables of one dataset, as lazy DataFrames with declared schemas."""

    spark: SparkSession
    regions: DataFrame
    customers: DataFrame
    products: DataFrame
    customer_orders: DataFrame
    order_items: DataFrame
    refunds: DataFrame
    payments: DataFrame
    support_tickets: DataFrame
    _row_counts: dict[str, int] = field(default_factory=dict, repr=False)
    _shared: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return getattr(self, name)

    def items(self):
        return [(name, self[name]) for name in TABLE_NAMES]

    def row_count(self, name: str) -> int:
        """Rows in a table, counted once per bundle.

        For tables read from storage the count is also remembered for the
        process, keyed by the files' size and modification time, so many
        analyses over one unchanged dataset count each lookup table once.
        """
        if name not in self._row_counts:
            stamp = _storage_stamp(self.spark, table_path(self.root, name)) if self.root else None
            if stamp is not None and stamp in _COUNTED:
                self._row_counts[name] = _COUNTED[stamp]
            else:
                self._row_counts[name] = self[name].count()
                if stamp is not None:
                    _COUNTED[stamp] = self._row_counts[name]
        return self._row_counts[name]

    def dimension(self, name: str, *columns: str) -> DataFrame:
        """Project a lookup table for joining, broadcast only when proven small.

        The table's row count is checked against ``broadcastMaxRows``; within
        that bound the projected columns are broadcast so the fact side is
        never shuffled and a hot key costs nothing.  Beyond it the join stays a
        shuffle join, where adaptive execution splits skewed partitions.
        """
        df = self[name].select(*columns) if columns else self[name]
        if self.row_count(name) <= broadcast_max_rows(self.spark):
            return F.broadcast(df)
        return df

    def dealt(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """``rows``, made from each row of table ``name``, dealt by ``key`` into tasks of bounded size.

        Spark sizes tasks by compressed bytes, and ids compress so well that millions of
        rows would have to fit into one task's memory.  Small tables are left to Spark.
        """
        tasks = -(-self.row_count(name) // ROWS_PER_TASK)
        if tasks <= self.spark.sparkContext.defaultParallelism:
            return rows.repartition(key)
        return rows.repartition(tasks, key)

    def shared(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate result several analyses start from, built once per bundle."""
        if key not in self._shared:
            self._shared[key] = build()
        return self._shared[key]

    def pin(self, key: str, build: Callable[["Tables"], DataFrame]) -> None:
        """Materialize a shared intermediate result for the analyses that follow.

        A job writing several outputs from one dataset pins what they all
        start from (per-order totals), so the largest table is read once.
        """
        self.share(key, materialize(build(self)))

    def share(self, key: str, df: DataFrame) -> None:
        """Let the analyses that follow start from ``df``, which holds their shared result ``key``."""
        self._shared[key] = df

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Bundle DataFrames; missing tables are empty, all cast to the schema."""
        bundle = {}
        for name in TABLE_NAMES:
            schema = SCHEMAS[name]
            if name in frames:
                df = frames[name].select(
                    *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
                )
            else:
                df = spark.createDataFrame([], schema)
            bundle[name] = df
        return cls(spark, **bundle)

    @classmethod
    def from_rows(cls, spark: SparkSession, rows: dict[str, list[tuple]]) -> "Tables":
        """Bundle small in-memory tables, e.g. for examples and tests."""
        frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
        return cls.from_frames(spark, frames)


# Row counts of stored tables by (path, bytes, files, modification time).
_COUNTED: dict[tuple, int] = {}


def _storage_stamp(spark: SparkSession, path: str) -> tuple | None:
    """What identifies the stored state of a table: path, size, files, last change."""
    p, fs = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return (
        path,
        int(summary.getLength()),
        int(summary.getFileCount()),
        int(fs.getFileStatus(p).getModificationTime()),
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def dataset_root(spark: SparkSession, root: str) -> str:
    """The folder that holds the tables of the dataset in ``root``.

    Once a dataset was published into ``root``, that is its newest committed
    version, also where plain tables lie beside it; a publish in progress is
    never read.
    """
    return latest_version(spark, root) or root


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the dataset in folder ``root``: one Parquet table per name."""
    root = dataset_root(spark, root)
    return Tables(
        spark, **{name: read_table(spark, root, name) for name in TABLE_NAMES}, root=root
    )
