"""Reading the corpus tables, and tables that jobs write for their own later steps."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from marginscope.session import output_root
from marginscope.sources.versions import hadoop_fs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the dataset in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share, with its scheme.

    Without one, Python code on the executors would take the path for their own disk.
    """
    path, fs = hadoop_fs(spark, posixpath.join(output_root(spark), f"{name}-{uuid.uuid4().hex}"))
    return fs.makeQualified(path).toUri().toString()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage, for steps that read it several times."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
