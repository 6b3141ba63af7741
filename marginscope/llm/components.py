"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component_id``.

    ``links`` has the integer columns ``a`` and ``b``.  Ids without links, and
    those linked only with themselves or null, have no row.  Rounds of two star
    steps turn every component into a star around its smallest id: first each
    id's larger neighbours move to its smallest neighbour, then its smaller
    ones do.  Their number grows with the logarithm of the largest component.
    """
    stars = materialize(_larger_first(links))
    state = _state(stars)
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
        if state == before:
            break
    smallest = stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(smallest)


def _larger_first(links: DataFrame) -> DataFrame:
    return (
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), "least")
    return moved.union(least).select("a", F.col("least").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between positions below ``size``, the smallest position that each reaches.

    Tasks use it to replace the links they find by one link per position.
    """
    roots = np.arange(size)
    while True:
        left, right = roots[a], roots[b]
        apart = left != right
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
