"""Repairs cost the least and are the first of the cheapest, compared with trying all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from marginscope.llm import queries, turn_repair

ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn int, role string, text string, audit string, cost string, place string, piece string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and roles left, for turns given as role initial and fault."""

    @lru_cache(None)
    def rest(i: int, said: str, inserts: int) -> tuple[int, str, str]:
        options = [(0, "", "")] if i == len(turns) and said in ("", "a") else []
        follow = "a" if said == "u" else "u"
        # More than two insertions in a row lead nowhere new.
        if inserts < 2:
            cost, edits, left = rest(i, follow, inserts + 1)
            options.append((cost + 3, "I" + edits, follow + left))
        if i < len(turns):
            role, fault = turns[i]
            more = 3 if fault == "truncated" else 0
            cost, edits, left = rest(i + 1, said, 0)
            options.append((cost + 4, "D" + edits, left))
            if fault not in ("blank", "duplicate"):
                cost, edits, left = rest(i + 1, follow, 0)
                options.append((cost + 3 + more, "R" + edits, follow + left))
                if role == follow or (role == "s" and said == ""):
                    cost, edits, left = rest(i + 1, role, 0)
                    options.append((cost + more, "K" + edits, role + left))
        return min(options, default=(10**9, "", ""))

    # From the end, so that no call goes deep.
    for i in range(len(turns), 0, -1):
        for said in ("", "s", "u", "a"):
            rest(i, said, 0)
    return rest(0, "", 0)


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(
        ((t, " " if role is None else role, " " if text is None else text) for t, role, text in turns),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]),
    )
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        if not words:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("sound" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, edits, _ = cheapest([(role[:1], fault) for (_, role, _), fault in zip(turns, faults, strict=True)])
    left, i, said = [], 0, ""
    for edit in edits:
        said_next = "a" if said == "u" else "u"
        role, text = ("", "") if edit == "I" else turns[i][1:]
        i += edit != "I"
        if edit != "D":
            role = role if edit == "K" else ROLES[said_next]
            said = role[0]
            left.append(f"{role}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        illegal, cost, edits, hashlib.sha256("\n".join(left).encode()).hexdigest(),
    )


@pytest.mark.parametrize("window", [1, 3, 64])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, window):
    monkeypatch.setattr(turn_repair, "WINDOW_TURNS", window)
    rng = random.Random(window)
    faults = ["sound", "blank", "duplicate", "truncated"]
    for size in [*range(12)] * 60:
        turns = [(rng.choice("?suuaa"), rng.choice(["sound", *faults])) for _ in range(size)]
        letters = "".join(turn_repair._letter("?sua".index(role), faults.index(fault)) for role, fault in turns)
        cost, edits, given = turn_repair.cheapest_edits(letters)
        assert (cost, edits) == cheapest(turns)[:2]
        assert len(given) == len(edits)


def made_up(seed: int, size: int) -> list[tuple]:
    """Turns made up for this test, many of them broken."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "and then", " \n", "", None, "Why? ", "x ", *(f"Turn {i}." for i in range(20))]
    numbers = [None, *range(size + 2)]
    return [(rng.choice(numbers), rng.choice(roles), rng.choice(texts)) for _ in range(size)]


def test_conversations_equal_those_repaired_one_by_one(spark):
    made = {i: made_up(i, i % 14) for i in range(60)}
    made[100] = [(0, "user", "Same.")] * 700 + [(1, "assistant", "Same.")] * 2
    made[101] = [(i, ("user", "assistant")[i % 2], f"Turn {i // 3}.") for i in range(9000)]
    rows = [(i, *turn, *["x"] * 4) for i, turns in made.items() for turn in turns]
    ids = spark.createDataFrame([(i,) for i in [*made, 0]], "conv_id long")
    found = queries.repaired_conversations(spark.createDataFrame(rows, SCHEMA), ids)
    assert found.columns == [
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256",
    ]
    got = {row["conv_id"]: tuple(row)[1:] for row in found.collect()}
    assert got.keys() == made.keys()
    for i in made:
        assert got[i] == expected(made[i]), i


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert queries.repaired_conversations(empty, empty.select("conv_id")).count() == 0
    repaired = turn_repair.repair_turns(empty)
    assert repaired.report.count() == repaired.turns.count() == 0
