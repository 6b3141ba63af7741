"""Ranking all documents for each of a set of queries, over a grid of terms and documents.

1. Documents are read once and kept as blocks of postings of the queries' terms.
   The blocks also give the counts that scores need from the whole corpus.
2. Each block becomes a K2-treap: a quadtree over the grid whose rows are terms
   and whose columns are documents.  Only cells with a posting exist.  A cell
   keeps the greatest impact inside it, and four bits say which quarters exist.
3. A query follows the rows of all its terms down the quadtree at once.  A range
   of documents can score no more than its terms' greatest impacts together, so
   the most promising ranges are opened first, and the search ends where no range
   can reach the scores already found.
4. The best documents of all blocks are ranked again.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginscope.llm.arrow import small_batches
from marginscope.llm.storage import stored

# Queries whose terms a task holds at once.
ITEMS_AT_ONCE = 5_000
BLOCK_DOCUMENTS = 1 << 13
BLOCK_POSTINGS = 1_000_000
# Document ranges opened together.
RANGES_AT_ONCE = 512

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_NO_ID = np.iinfo(np.int64).min
_OTHERS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLDED = bytes.maketrans(
    _OTHERS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_OTHERS) + b"abcdefghijklmnopqrstuvwxyz"
)


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in UTF-8, with A to Z in lower case; a null text has none."""
    return (text or "").encode().translate(_FOLDED).split()


def rank_documents(docs: DataFrame, items: DataFrame, *, count: int = 10) -> DataFrame:
    """The ``count`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``items`` has ``item_id``
    and ``text``; other columns are ignored.  A document scores the sum over the
    item's different terms of ``weight * impact``, in integers: the weight grows
    with the term's rarity (:func:`weight`), the impact with its count in the
    document, less so in long documents (:func:`impact`).  Documents without a
    common term, or with a score of 0, are not listed; of equal scores the
    smaller ``doc_id`` comes first.

    Items with equal ids are one item with the terms of all.  Documents without
    an id count in the corpus but are not listed; repeated rows are ranked one by
    one.  Items are taken in groups, each of which reads the documents once.
    """
    groups = items.count() // ITEMS_AT_ONCE + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    return reduce(
        DataFrame.union, (_ranked(docs, items.where(group == i), count) for i in range(groups))
    )


def weight(documents: int, holders: int) -> int:
    """What a term counts that ``holders`` of all ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much a term matters that a document holds ``times`` times.

    ``length`` is the document's, where 100 is average, and a tenth is granted to all.
    """
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def _ranked(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    spark = docs.sparkSession
    asked: dict[object, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():
        asked.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    terms = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    queries = [np.array(sorted(terms[term] for term in own), int) for own in asked.values()]

    blocks = stored(_postings(docs, terms), "postings")
    documents, words = blocks.agg(F.sum("documents"), F.sum("words")).first()
    # One row per term of the items in this group.
    holders = blocks.select(F.explode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n"))
    weights = np.zeros(len(terms), np.int64)
    for term, n in holders.collect():
        weights[term] = weight(documents, n)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for content in batch.column("content"):
                block = Postings(*pickle.loads(content.as_buffer()))
                grid = TermGrid(*block.impacts(documents, words))
                for i, own in enumerate(queries):
                    best[i] = grid.search(own, weights[own], best[i], count)
        found = [(i, doc_id, -score) for i, own in enumerate(best) for score, doc_id in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else [[]] * 3)],
            ["item", "doc_id", "score"],
        )

    names = spark.createDataFrame(list(enumerate(asked)), _numbered(items))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        blocks.select("content")
        .mapInArrow(search, "item long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= count)
        .join(names, "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def _numbered(items: DataFrame) -> StructType:
    return StructType().add("item", "long").add("item_id", items.schema["item_id"].dataType)


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Blocks of documents: how many they are, their words, each term's holders, and the postings."""
    # Numbers from 1, so that a word that no item has is left out as nothing.
    known = {term: i + 1 for term, i in terms.items()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Gathered()
        for batch in small_batches(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = terms_of(text)
                if words:
                    block.add(doc_id, len(words), list(filter(None, map(known.get, words))))
            if block.full():
                yield block.row()
                block = _Gathered()
        yield block.row()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        gather, "documents long, words long, holders map<int, long>, content binary"
    )


class _Gathered:
    """Postings of documents as they come in."""

    def __init__(self):
        self.ids, self.lengths, self.terms, self.times = [], [], [], []
        self.postings = 0

    def add(self, doc_id: int | None, length: int, found: list[int]) -> None:
        terms, times = np.unique(np.array(found, np.int32), return_counts=True)
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.lengths.append(length)
        self.terms.append(terms - 1)
        self.times.append(times.astype(np.int32))
        self.postings += len(terms)

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCUMENTS or self.postings >= BLOCK_POSTINGS

    def row(self) -> pa.RecordBatch:
        terms = np.concatenate([*self.terms, np.empty(0, np.int32)])
        times = np.concatenate([*self.times, np.empty(0, np.int32)])
        columns = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(x) for x in self.terms])
        held, n = np.unique(terms, return_counts=True)
        content = pickle.dumps((np.array(self.ids, np.int64), self.lengths, terms, columns, times))
        holders = pa.array([list(zip(held.tolist(), n.tolist(), strict=True))], pa.map_(pa.int32(), pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array([len(self.ids)]), pa.array([sum(self.lengths)]), holders, pa.array([content])],
            ["documents", "words", "holders", "content"],
        )


@dataclass
class Postings:
    """Which terms a block's documents hold, and how often; ``columns`` are places in ``ids``."""

    ids: np.ndarray
    lengths: list[int]
    terms: np.ndarray
    columns: np.ndarray
    times: np.ndarray

    def impacts(self, documents: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``ids``, and the terms, columns and impacts of the documents that have one."""
        length = np.array([10 + 90 * own * documents // words for own in self.lengths], np.int64)
        named = self.ids[self.columns] != _NO_ID
        terms, columns, times = self.terms[named], self.columns[named], self.times[named]
        return self.ids, terms, columns, impact(times.astype(np.int64), length[columns])


class TermGrid:
    """A K2-treap: the quadtree cells that hold a posting, level by level from the whole grid.

    Cell i has the greatest impact ``most[i]``.  Bit q of ``quarters[i]`` tells
    whether its quarter q exists (by term half, then document half); those that
    do follow each other from ``first[i]``.  The last cell stands for all that
    don't exist.
    """

    def __init__(self, ids: np.ndarray, terms: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.ids = ids
        self.depth = int(max(terms.max(initial=0), columns.max(initial=0))).bit_length()
        cells = _interleaved(terms) << 1 | _interleaved(columns)
        order = np.argsort(cells)
        cells, most = cells[order], impacts[order]
        levels = [(cells, most, np.zeros(len(cells), np.uint8), np.zeros(len(cells), np.int64))]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.append(True, cells[1:] >> 2 != cells[:-1] >> 2)[: len(cells)])
            bits = np.left_shift(1, cells & 3).astype(np.uint8)
            cells, most = cells[starts] >> 2, _reduced(np.maximum, most, starts)
            levels.append((cells, most, _reduced(np.bitwise_or, bits, starts), starts))
        levels.reverse()
        ends = np.cumsum([len(level[0]) for level in levels])
        self.most = np.concatenate([*(level[1] for level in levels), [0]])
        self.quarters = np.concatenate([*(level[2] for level in levels), [0]]).astype(np.uint8)
        self.first = np.concatenate([*(level[3] + end for level, end in zip(levels, ends, strict=True)), [0]])
        self.none = len(self.most) - 1

    def search(
        self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], count: int
    ) -> list[tuple[int, int]]:
        """``best``, pairs of a negative score and an id in ascending order, with this block's documents."""
        inside = terms >> self.depth == 0
        terms, weights = terms[inside], weights[inside]
        whole = np.zeros((1, len(terms)), np.int64)
        # Ranges of documents of one size, the most promising first: the most that the
        # first can score (negative), a number, the size's level, and for every range
        # the most it can score, its first document, and each term's cell.
        most = -int(self.most[0] * weights.sum())
        waiting = [(most, 0, 0, np.array([most]), np.zeros(1, int), whole)]
        pushed = 0
        while waiting:
            _, _, level, scores, starts, cells = heapq.heappop(waiting)
            least = best[-1][0] if len(best) == count else -1
            still = scores <= least
            scores, starts, cells = scores[still], starts[still], cells[still]
            if level == self.depth:
                found = zip(scores.tolist(), self.ids[starts].tolist(), strict=True)
                best = sorted([*best, *found])[:count]
                continue
            half = terms >> (self.depth - level - 1) & 1
            below = np.concatenate([self._quarter(cells, 2 * half + side) for side in (0, 1)])
            begins = np.concatenate([starts, starts + (1 << (self.depth - level - 1))])
            scores = -(self.most[below] * weights).sum(1)
            order = np.argsort(scores)[: np.count_nonzero(scores <= least)]
            for i in range(0, len(order), RANGES_AT_ONCE):
                part = order[i : i + RANGES_AT_ONCE]
                pushed += 1
                heapq.heappush(
                    waiting,
                    (int(scores[part[0]]), pushed, level + 1, scores[part], begins[part], below[part]),
                )
        return best

    def _quarter(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        quarters = self.quarters[cells]
        there = quarters >> quarter & 1 == 1
        return np.where(there, self.first[cells] + _BEFORE[quarters, quarter], self.none)


# How many of the quarters before q exist, by the four bits and q.
_BEFORE = np.array([[(bits & (1 << q) - 1).bit_count() for q in range(4)] for bits in range(16)])


def _reduced(function: np.ufunc, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return function.reduceat(values, starts) if len(starts) else values


def _interleaved(numbers: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2 ** 31 at every second place."""
    spread = numbers.astype(np.int64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        spread = (spread | spread << shift) & mask
    return spread
