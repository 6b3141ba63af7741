"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Session settings the analyses are designed around.  Adaptive execution
# re-plans joins from real shuffle sizes, coalesces small partitions and splits
# partitions swollen by a hot key (one customer or product can hold a large
# share of all rows).  RocksDB keeps streaming state off the JVM heap so state
# can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.marginscope.outputDir"
BROADCAST_ROWS_CONF = "spark.marginscope.broadcastMaxRows"


def build_session(master: str | None = None, app_name: str = "marginscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    Settings passed in ``conf`` win over the recommended ones.  On a cluster,
    leave ``master`` unset and let spark-submit choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it.

    That is ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``.  Where neither is set, a local session uses a folder
    in its warehouse, and any other stops: its executors would write to disks
    that the others cannot read.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share"
            )
        root = posixpath.join(_warehouse(spark), "_checkpoints")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their result tables.

    ``spark.marginscope.outputDir`` if set; otherwise a folder next to the
    checkpoints, ``<checkpoint root>/marginscope-output``, which is shared
    storage on a cluster.  Production jobs should set the setting.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = posixpath.join(checkpoint_root(spark), "marginscope-output")
    return root.rstrip("/")


def broadcast_max_rows(spark: SparkSession) -> int:
    """Largest dimension, in rows, that joins may broadcast (default 2 million)."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "2000000"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a query reads an expensive intermediate result several times
    (a scalar subquery, a bucketed prefix sum, a join back): the pipeline
    behind it runs once, and a lost executor re-reads the checkpoint instead
    of recomputing the pipeline.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
