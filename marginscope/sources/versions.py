"""Versioned output folders: replace results without deleting anything.

A job writes each run into a fresh folder ``<base>/v=<time>-<id>`` and marks
it committed only after every output in it is written.  Readers take the
newest committed version, so a rerun replaces the visible result at once, a
failed run is never seen, and nothing that a reader may still use is ever
removed.  Old versions can be pruned by whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v="


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop path and file system for ``path`` (any scheme Spark can read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(base: str) -> str:
    """Path of a fresh, not yet committed version under ``base``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(base.rstrip("/"), f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def commit_version(spark: SparkSession, version: str) -> None:
    """Make a fully written version visible to readers."""
    marker, fs = hadoop_fs(spark, posixpath.join(version, COMMIT_MARKER))
    fs.create(marker, True).close()


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest committed version under ``base``, or None."""
    return next(_committed_versions(spark, base), None)


def superseded_versions(spark: SparkSession, base: str, keep: int) -> list[str]:
    """Committed versions under ``base`` beyond the newest ``keep``, for their owner to remove."""
    return list(islice(_committed_versions(spark, base), max(1, keep), None))


def _committed_versions(spark: SparkSession, base: str) -> Iterator[str]:
    """Committed versions under ``base``, the newest first."""
    path, fs = hadoop_fs(spark, base)
    if not fs.exists(path):
        return
    names = (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    for name in sorted((n for n in names if n.startswith(VERSION_PREFIX)), reverse=True):
        marker, _ = hadoop_fs(spark, posixpath.join(base, name, COMMIT_MARKER))
        if fs.exists(marker):
            yield posixpath.join(base.rstrip("/"), name)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_version(outputs: dict[str, DataFrame], base: str) -> str:
    """Write named outputs into one new version and commit it; return its path."""
    if not outputs:
        raise ValueError("nothing to write")
    spark = next(iter(outputs.values())).sparkSession
    version = new_version(base)

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("errorifexists").parquet(posixpath.join(version, name))

    # Outputs are independent; a few threads submit their write jobs at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, outputs.items()))
    commit_version(spark, version)
    return version
