"""Searches return exactly what comparing everything with everything returns."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from marginscope.llm import metric_tree, term_grid
from tests.llm.corpus import documents, frame, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _vectors(spark, rows):
    return spark.createDataFrame(
        [(i, v, "x", 1) for i, v in rows],
        "vec_id long, components array<double>, query_id string, rank int",
    )


def _highest(queries, vectors, count):
    found = []
    for i, q in queries:
        scores = [
            (-int(np.dot(q, v)), j) for j, v in vectors if j != i and len(v) == len(q)
        ]
        found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:count])]
    return sorted(found)


def test_metric_trees_find_the_highest_products(spark):
    rng = np.random.default_rng(5)
    made = rng.integers(-60, 60, (700, 6)).astype(float)
    made[100:400] = made[100]  # copies fill several pages
    made[500] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(1000, [1.0, 2.0]), (1001, [3.0, -4.0]), (1002, [3.0, -4.0]), (1002, [3.0, -4.0])]
    odd = [(None, [1.0] * 6), (2000, None), (2001, []), (2002, [None] * 6), (2003, [float("nan")] * 6),
           (2004, [float("inf")] * 6)]
    table = _vectors(spark, rows + odd)
    found = metric_tree.highest_products(table, table.where("vec_id % 50 = 0"), count=5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    asked = [(i, v) for i, v in rows if i % 50 == 0]
    assert sorted(map(tuple, found.collect())) == _highest(asked, rows, 5)


@pytest.mark.parametrize("spread", [0, 3, 2000])
def test_a_tree_of_many_levels_is_exact(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (40, 16))
    vectors = (centres[rng.integers(0, 40, 9000)] + rng.integers(-9, 9, (9000, 16))).astype(float)
    ids = rng.permutation(9000)
    queries = slice(0, 9000, 97)
    tree = metric_tree.MetricTree(ids, vectors)
    best = metric_tree.Best(len(ids[queries]), 7)
    tree.search(ids[queries], vectors[queries], best)
    products = vectors[queries] @ vectors.T
    products[ids[queries, None] == ids] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, products.shape), -products))[:, :7]
    assert (best.ids == ids[order]).all()
    assert (best.scores == np.take_along_axis(products, order, 1)).all()


def test_searches_of_empty_tables(spark):
    empty = _vectors(spark, [])
    some = _vectors(spark, [(1, [1.0])])
    assert metric_tree.highest_products(empty, some).count() == 0
    assert metric_tree.highest_products(some, empty).count() == 0

    texts, items = frame(spark, documents()), _items(spark, [(1, "one two")])
    assert term_grid.rank_documents(frame(spark, []), items).count() == 0
    assert term_grid.rank_documents(texts, _items(spark, [])).count() == 0


def _items(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "item_id long, text string, doc_id string, rank int")


def _terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lowered)


def _ranked(docs, items, count):
    """The same scores, summed document by document."""
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    counts = [(i, own) for i, own in counts if own]
    n, words = len(counts), sum(own.total() for _, own in counts)
    found = []
    for item, text in items:
        scores = []
        for i, own in counts:
            m, score = 10 + 90 * own.total() * n // words, 0
            for term in set(_terms(text)):
                df = sum(term in other for _, other in counts)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += w * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count])]
    return sorted(found)


@pytest.mark.parametrize("items_at_once", [2, 5000])
def test_ranks_equal_scores_summed_by_hand(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(term_grid, "ITEMS_AT_ONCE", items_at_once)
    docs = [*documents(), (None, "one two"), *((i, "Two words, ONE line") for i in range(5000, 5030))]
    docs += [(5001, "Two words, ONE line"), (9000, "É é one"), (9001, "x" * 50_000)]
    items = [(1, "one TWO! one"), (2, prose(99, 60)), (3, None), (4, "nothing_like it?"), (5, "é"), (6, "日本 a b c")]
    found = term_grid.rank_documents(frame(spark, docs).repartition(2), _items(spark, items), count=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 10)


@pytest.mark.parametrize("ranges_at_once", [1, 5, 512])
def test_grids_lose_no_document_whatever_is_opened_together(monkeypatch, ranges_at_once):
    monkeypatch.setattr(term_grid, "RANGES_AT_ONCE", ranges_at_once)
    rng = np.random.default_rng(2)
    table = rng.integers(0, 50, (90, 300)) * (rng.random((90, 300)) < 0.2)
    ids = np.arange(300) * 2
    terms, columns = np.nonzero(table)
    grids = [
        term_grid.TermGrid(ids, terms[own], columns[own], table[terms[own], columns[own]])
        for own in (columns < 130, columns >= 130)
    ]
    for _ in range(20):
        asked = np.sort(rng.choice(90, 8, replace=False))
        weights = rng.integers(0, 5, 8)
        best = []
        for grid in grids:
            best = grid.search(asked, weights, best, 10)
        scores = zip((-(weights @ table[asked])).tolist(), ids.tolist(), strict=True)
        assert best == sorted(pair for pair in scores if pair[0] < 0)[:10]


def test_one_term_in_one_document(spark):
    found = term_grid.rank_documents(frame(spark, [(7, "word")]), _items(spark, [(1, "Word"), (2, "other")]))
    assert [tuple(row) for row in found.collect()] == _ranked([(7, "word")], [(1, "Word"), (2, "other")], 10)
