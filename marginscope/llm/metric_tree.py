"""Exact search for the vectors with the highest inner products, in M-trees.

An inner product is no distance.  But with one more coordinate that gives all
vectors of a tree the same length M, the squared distance from a query q is
|q|^2 + M^2 - 2 * product, so the nearest vectors have the highest products.

A tree holds its vectors in pages around routing vectors.  Every page knows its
covering radius, and every entry its distance from the page's routing vector.
The triangle inequality turns both into a bound on the products inside, and
entries whose bound is too low are passed over without computing their product.
A block of queries descends a tree together, the most promising page first.

Trees stay where they are built; blocks of queries travel to each group of trees.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.session import materialize

TREE_ROWS = 8192
PAGE_ROWS = 128
QUERY_ROWS = 2048
# Trees that one task holds in memory: about half a million vectors.
TREES_AT_ONCE = 64
# Share of the lengths by which computed distances may be off.
ROUNDING = 1e-6

BLOCKS = "size int, kind int, content binary"


def highest_products(vectors: DataFrame, queries: DataFrame, *, count: int = 5) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the highest product for each query.

    Both tables hold an integer ``vec_id`` and ``components``, integers in an
    array of doubles.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; of equal scores the smaller ``vec_id`` comes first.  A query isn't
    compared with rows of its own id, nor with vectors of another length.
    Products are exact as long as they stay below 2 ** 53.

    Rows without an id, without components, or with one that is null, not finite
    or beyond 2 ** 31 take no part.  Of queries with equal ids the one with the least
    components counts.  Repeated rows of ``vectors`` are ranked one by one.
    """
    asked = _usable(queries).groupBy("vec_id").agg(F.min("components").alias("components"))
    trees = materialize(_blocks(_usable(vectors), TREE_ROWS, kind=0))
    groups = _groups(trees)
    placed = trees.withColumn("group", F.pmod(F.xxhash64("content"), F.lit(groups)).cast("int")).union(
        _blocks(asked, QUERY_ROWS, kind=1).withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                place = (batch.column("group")[i].as_py(), batch.column("size")[i].as_py())
                if place != at:
                    held, at = [], place
                block = pickle.loads(batch.column("content")[i].as_buffer())
                if isinstance(block, MetricTree):
                    held.append(block)
                else:
                    yield _best(held, *block, count)

    found = (
        placed.repartition(groups, "group")
        .sortWithinPartitions("group", "size", "kind")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("components").cast("array<double>")
    ).where(
        "vec_id is not null and size(components) > 0"
        " and forall(components, x -> x is not null and abs(x) <= 2147483648)"
    )


def _groups(trees: DataFrame) -> int:
    """Groups of trees: as few as fit in memory, but enough for all cores."""
    built = trees.count()
    cores = trees.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-built // TREES_AT_ONCE), min(built, cores))


def _blocks(vectors: DataFrame, most_rows: int, kind: int) -> DataFrame:
    """Vectors of equal length as blocks: trees (kind 0), or ids with their components (kind 1)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(part) for part in zip(*waiting.pop(size), strict=True))
            content = pickle.dumps((ids, rows) if kind else MetricTree(ids, rows))
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array([kind], pa.int32()), pa.array([content])],
                ["size", "kind", "content"],
            )

        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            sizes = batch.column("components").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                rows = batch.column("components").take(pa.array(own)).flatten().to_numpy()
                rows = rows.reshape(len(own), size)
                for start in range(0, len(own), most_rows):
                    part = slice(start, start + most_rows)
                    held = waiting.setdefault(int(size), [])
                    if sum(len(x) for x, _ in held) + len(own[part]) > most_rows:
                        yield block(int(size))
                        held = waiting.setdefault(int(size), [])
                    held.append((ids[own[part]], _narrowed(rows[part])))
        for size in list(waiting):
            yield block(size)

    return vectors.mapInArrow(gather, BLOCKS)


def _narrowed(rows: np.ndarray) -> np.ndarray:
    """The same integers in two bytes each, if they fit."""
    small = np.abs(rows).max(initial=0) < 2**15
    return rows.astype(np.int16) if small else rows


class MetricTree:
    """Vectors in pages.

    Page p covers ``runs[p]``: rows if it is a leaf, pages below it if not.
    ``centres`` are the rows of the routing vectors, ``radii`` the covering
    radii.  ``outer`` holds each page's distance from the routing vector above
    it, and ``row_outer`` the same of each row.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        rows = vectors.astype(float)
        squares = (rows**2).sum(1)
        self.square = float(squares.max())
        lift = np.sqrt(self.square - squares)

        def distances(members: np.ndarray, centres: np.ndarray) -> np.ndarray:
            products = rows[members] @ rows[centres].T + np.outer(lift[members], lift[centres])
            return np.sqrt(np.maximum(0, 2 * self.square - 2 * products))

        everything = np.arange(len(rows))
        pages, order, runs, leaf = [everything], [], [], []
        centres, outer, row_outer, radii = [0], [0.0], [], []
        for page in pages:  # grows while it is read
            own = distances(page, np.array([centres[len(runs)]]))[:, 0]
            radii.append(own.max())
            leaf.append(len(page) <= PAGE_ROWS)
            if leaf[-1]:
                start = sum(map(len, order))
                runs.append((start, start + len(page)))
                order.append(page)
                row_outer.append(own)
                continue
            pivots = page[:: -(-len(page) // PAGE_ROWS)]
            nearest = distances(page, pivots).argmin(1)
            parts = [np.flatnonzero(nearest == i) for i in range(len(pivots))]
            if max(map(len, parts)) == len(page):
                # All alike: any cut is as good.
                parts = np.array_split(np.arange(len(page)), 2)
                pivots = np.array([page[part[0]] for part in parts])
            kept = [(part, pivot) for part, pivot in zip(parts, pivots, strict=True) if len(part)]
            runs.append((len(pages), len(pages) + len(kept)))
            pages.extend(page[part] for part, _ in kept)
            centres.extend(int(pivot) for _, pivot in kept)
            above = np.array([centres[len(runs) - 1]])
            outer.extend(distances(np.array([pivot for _, pivot in kept]), above)[:, 0])
        places = np.concatenate(order)
        self.ids, self.vectors, self.row_outer = ids[places], vectors[places], np.concatenate(row_outer)
        self.centres = np.argsort(places)[centres]
        self.runs, self.leaf = runs, leaf
        self.radii, self.outer = np.array(radii), np.array(outer)

    def search(self, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
        """Enter this tree's vectors into ``best`` where they are among a query's highest."""
        squares = (queries**2).sum(1)
        slack = ROUNDING * (np.sqrt(squares) + np.sqrt(self.square))

        def bound(asked: np.ndarray, least: np.ndarray) -> np.ndarray:
            """The highest product at a distance of ``least`` or more, per query and entry."""
            near = np.maximum(0, least - slack[asked, None])
            return (squares[asked, None] + self.square - near**2) / 2

        def distance(asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
            products = queries[asked] @ self.vectors[rows].astype(float).T
            return np.sqrt(np.maximum(0, squares[asked, None] + self.square - 2 * products))

        everyone = np.arange(len(queries))
        # Promising pages first: (-highest product, page, queries, their distances and bounds).
        start = distance(everyone, self.centres[:1])[:, 0]
        waiting = [(-np.inf, 0, everyone, start, np.full(len(queries), np.inf))]
        while waiting:
            _, page, asked, away, highest = heapq.heappop(waiting)
            open_still = highest >= best.least[asked]
            asked, away = asked[open_still], away[open_still]
            if not len(asked):
                continue
            run = np.arange(*self.runs[page])
            outer = self.row_outer[run] if self.leaf[page] else self.outer[run]
            reach = 0 if self.leaf[page] else self.radii[run]
            hopeful = bound(asked, np.abs(away[:, None] - outer) - reach) >= best.least[asked, None]
            run, hopeful = run[hopeful.any(0)], hopeful[:, hopeful.any(0)]
            asked, hopeful = asked[hopeful.any(1)], hopeful[hopeful.any(1)]
            if not len(asked):
                continue
            if self.leaf[page]:
                products = queries[asked] @ self.vectors[run].astype(float).T
                products[ids[asked, None] == self.ids[run]] = -np.inf
                best.enter(asked, products, self.ids[run])
                continue
            away = distance(asked, self.centres[run])
            highest = bound(asked, away - self.radii[run])
            for i, below in enumerate(run):
                own = np.flatnonzero(hopeful[:, i])
                heapq.heappush(
                    waiting, (-highest[own, i].max(), int(below), asked[own], away[own, i], highest[own, i])
                )


class Best:
    """The highest scores of each query so far, and whose they are; ``least`` is the last of them."""

    def __init__(self, queries: int, count: int):
        self.scores = np.full((queries, count), -np.inf)
        self.ids = np.full((queries, count), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        return self.scores[:, -1]

    def enter(self, asked: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = (scores >= self.least[asked, None]).any(1)
        asked = asked[better]
        every = np.hstack([self.scores[asked], scores[better]])
        owners = np.hstack([self.ids[asked], np.broadcast_to(ids, (len(asked), len(ids)))])
        order = np.lexsort((owners, -every))[:, : self.scores.shape[1]]
        self.scores[asked] = np.take_along_axis(every, order, 1)
        self.ids[asked] = np.take_along_axis(owners, order, 1)


def _best(trees: list[MetricTree], ids: np.ndarray, queries: np.ndarray, count: int) -> pa.RecordBatch:
    best = Best(len(ids), count)
    for tree in trees:
        tree.search(ids, queries.astype(float), best)
    query, place = np.nonzero(best.scores > -np.inf)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[query]), pa.array(best.ids[query, place]),
         pa.array(best.scores[query, place].astype(np.int64))],
        ["query_id", "vec_id", "score"],
    )
