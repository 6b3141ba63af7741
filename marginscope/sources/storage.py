"""Writing datasets: a checked publish and a quarantine of broken rows."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.operators.quality import classify_rows, key_violation_counts
from marginscope.sources.schema import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from marginscope.sources.tables import Tables, table_path
from marginscope.sources.versions import commit_version, new_version, write_version


def _same_folder(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return posixpath.normpath(p.replace("file:", "", 1) if p.startswith("file:") else p)

    return norm(a) == norm(b)


# Tables processed at once by jobs that treat the eight tables separately.
TABLE_WORKERS = 4


def publish_dataset(t: Tables, target: str, source: str | None = None) -> DataFrame:
    """Replace the dataset in ``target`` with ``t``, but only if every key holds.

    Primary and foreign keys are checked first.  If any table breaks a key,
    nothing is written or removed.  Otherwise the eight tables are written
    into a new version under ``target`` that is committed only once all eight
    are complete, so readers (``load_tables(spark, target)``) switch from the
    old tables to the new ones at once.  Refuses to publish into the folder
    the tables are read from.

    Returns one row per table: table_name, row_count, pk_violations,
    fk_violations, written.
    """
    spark = t.spark
    if source is not None and _same_folder(source, target):
        raise ValueError("refusing to publish over the folder the tables are read from")
    # Eight rows, one per table: a bounded result the decision needs.
    report = key_violation_counts(t).collect()
    clean = all(r["pk_violations"] == 0 and r["fk_violations"] == 0 for r in report)
    if clean:
        write_version({f"{name}.parquet": t[name] for name in TABLE_NAMES}, target)
    rows = [
        (r["table_name"], r["row_count"], r["pk_violations"], r["fk_violations"], clean)
        for r in report
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, row_count long, pk_violations long, fk_violations long, "
        "written boolean",
    )


def write_tables(t: Tables, path: str, source: str | None = None) -> DataFrame:
    """Write a dataset to ``path`` after checking its keys (see :func:`publish_dataset`)."""
    return publish_dataset(t, path, source)


def quarantine_bad_rows(t: Tables, out: str) -> DataFrame:
    """Write clean tables and a quarantine table; report what went where.

    Both land in one new version under ``out``, committed when complete, so a
    rerun replaces the earlier outputs as a whole (see :func:`write_clean_tables`).
    """
    version = new_version(out)
    report = write_clean_tables(t, version)
    commit_version(t.spark, version)
    return report


def write_clean_tables(t: Tables, version: str) -> DataFrame:
    """Write what is clean in ``t`` to ``<version>/clean``, the rest to ``<version>/quarantine.parquet``.

    Per table, identical repeated rows collapse to one copy; remaining rows
    with a null key, a key shared by another remaining row, or a non-null
    foreign key missing from its parent are quarantined with the table's name,
    the reason and the row as JSON.  Every other row keeps its own schema.

    Returns one row per table: table_name, rows_read, repeats_dropped,
    rows_kept, rows_quarantined.
    """

    def classify_and_write(name: str) -> tuple:
        columns = [f.name for f in SCHEMAS[name].fields]
        classified = classify_rows(t, name)
        clean = table_path(posixpath.join(version, "clean"), name)
        quarantine = posixpath.join(version, "quarantine.parquet", f"table_name={name}")
        classified.where("reason is null").select(*columns).write.parquet(clean)
        classified.where("reason is not null").select(
            "reason",
            F.col(PRIMARY_KEYS[name]).alias("key_value"),
            "copies",
            F.to_json(F.struct(*columns)).alias("row_json"),
        ).write.parquet(quarantine)
        read = t.row_count(name)
        kept, broken = (t.spark.read.parquet(part).count() for part in (clean, quarantine))
        return name, read, read - kept - broken, kept, broken

    # The eight tables are independent; submitting their jobs from a few
    # threads keeps the cluster busy while small tables finish.
    with ThreadPoolExecutor(max_workers=TABLE_WORKERS) as pool:
        report = list(pool.map(classify_and_write, TABLE_NAMES))
    return t.spark.createDataFrame(
        report,
        "table_name string, rows_read long, repeats_dropped long, rows_kept long, rows_quarantined long",
    )
