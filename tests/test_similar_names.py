"""Similar names against comparing all names with each other, on names made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from marginscope.operators.spelling import similar_customer_names

from .example import example_tables


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(a: str, b: str) -> int | None:
    """Edits between two names, or None."""
    pairs = list(zip(a.split(" "), b.split(" "), strict=False))
    if a.count(" ") != b.count(" ") or any(5 * _distance(x, y) > max(len(x), len(y)) for x, y in pairs):
        return None
    return sum(_distance(x, y) for x, y in pairs)


def _misspelt(rng: random.Random, name: str) -> str:
    letters = list(name)
    for _ in range(rng.randint(0, 4)):
        at = rng.randrange(len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "é", "字", "😀"])
        letters = letters or ["x"]
    return "".join(letters)


def _found(spark, names: list) -> dict:
    t = example_tables(spark, customers=[(i, name, 1, None) for i, name in enumerate(names)])
    rows = similar_customer_names(t).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(3)
    seeds = [
        "acme ltd", "orchid outfitters gmbh", "international communications co", "labs", "abcd efghi", "a b c",
        "the quite extraordinarily-long-hyphenated-name holdings inc", "zephyr analytics works and more words",
    ]
    names = [" ".join(_misspelt(rng, rng.choice(seeds)).split()) for _ in range(500)]
    held = {name: names.count(name) for name in set(names) if name}
    expected = {
        (a, b): (edits, held[a], held[b])
        for a, b in combinations(sorted(held), 2)
        if (edits := _similar(a, b)) is not None
    }
    assert _found(spark, names) == expected
    assert len(expected) > 500 and max(row[0] for row in expected.values()) > 3


def test_case_and_spacing_form_no_pair_and_short_words_must_agree(spark):
    names = ["Orchid  Labs Ltd", "ORCHID LABS LTD ", "Orchyd Labs Ltd", "Orchyd Labs Ldt", "Orchid Labss Ltd", None, " ", ""]
    assert _found(spark, names) == {
        ("orchid labs ltd", "orchyd labs ltd"): (1, 2, 1),
        ("orchid labs ltd", "orchid labss ltd"): (1, 2, 1),
        ("orchid labss ltd", "orchyd labs ltd"): (2, 1, 1),
    }
