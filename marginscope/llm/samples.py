"""Samples of bounded size in which copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct rows are counted to within about 2%, so some more are drawn than wanted.
COUNT_ERROR = 0.02
SURPLUS = 1.15


def distinct_sample(rows: DataFrame, most_rows: int, per: str | None = None) -> DataFrame:
    """The different rows of ``rows`` with the smallest ``draw``, slightly more than ``most_rows``.

    With ``per``, that many are drawn for each value of this column, or all it has.
    ``draw`` is a number from 0 to 1 made from a hash of the whole row, so the
    first ``most_rows`` by it are an even sample that is the same in every run.
    """
    marked = rows.withColumn("draw", F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 53)) / float(1 << 53))
    groups = marked.groupBy(per) if per else marked.groupBy()
    different = groups.agg(F.approx_count_distinct("draw", COUNT_ERROR).alias("different"))
    return (
        marked.join(F.broadcast(different), per)
        .where(F.col("draw") * F.col("different") <= SURPLUS * most_rows)
        .drop("different")
        .dropDuplicates(["draw"])
    )
