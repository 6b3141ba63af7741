"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Every turn can be kept, given another role or deleted,
and empty turns can be inserted, each at a price.  The cheapest repair is a
shortest path over a lattice: one layer per turn, and in it one node for each
role that the conversation can have reached.

The path is found by auction.  Every node has a price, never more than an arc's
cost plus the price at its end.  A path from the start is extended along an arc
where both are equal; where there is none, the node's price rises until there is,
and the path contracts by a node.  The end is reached with a shortest path, and
since ties are extended by the least edit, it is the first of them by its letters.

Turns never meet as a whole: they are sorted over all tasks into pieces, and only
a letter per turn is put together for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marginscope.llm.arrow import small_batches
from marginscope.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
PIECE_TURNS = 4096
PIECE_CHARS = 4_000_000
PIECES_AT_ONCE = 256
# Turns whose path is searched at once: prices rise step by step, which takes
# time with the square of this number.
WINDOW_TURNS = 64

KEEP, INSERT, REROLE, DELETE, TRUNCATED = 0, 3, 3, 4, 3

# What a conversation's last turn can be: none at all, or one of these roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = (USER, USER, ASSISTANT, USER)
_NAMES = {"u": "user", "a": "assistant"}
_LETTERS = "?sua"
# What it takes to end a conversation after its last turn.
_ENDING = (0, 2 * INSERT, INSERT, 0)

# A turn's letter tells its role (none of the three, system, user, assistant) and its fault.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)


def _letter(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


class Repaired(NamedTuple):
    report: DataFrame
    turns: DataFrame


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> Repaired:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn`` (an integer), ``role`` and ``text``; other
    columns are ignored.  A conversation's turns are ordered by ``turn``, nulls
    first, then by role and text.  A null role or text counts as one space.
    ``conversations`` may name conversations (``conv_id``) that have no turns.

    A turn's first fault counts: it is blank, its role and text were seen before in
    the conversation, or it doesn't end in ``.``, ``!`` or ``?``.  Blank and repeated
    turns have to be deleted, and keeping a truncated one costs extra.

    ``report`` has one row per conversation: ``conv_id``; ``gaps``, the missing
    turn numbers; the number of ``blank``, ``duplicate`` and ``truncated`` turns;
    ``illegal``, neighbours whose roles can't follow each other; the repair's
    ``cost``, and ``audit``, its edits in order: D(elete), I(nsert), K(eep) and
    R(erole), the first in the alphabet of all cheapest ones.  An empty
    conversation is sound.

    ``turns`` has the repaired turns: ``conv_id``, ``place`` (ascending), ``role``
    and ``text``.
    """
    pieces = stored(_pieces(turns), "turns")
    known = pieces.select("conv_id", "piece", "letters", "first_turn", "last_turn", "different_turns")
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    own = F.struct("piece", "letters", "first_turn", "last_turn", "different_turns")
    gathered = known.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("piece").isNotNull(), own))).alias("pieces")
    )
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    planned = stored(gathered.mapInArrow(_plan, f"conv_id {conv_id}, {PLAN}"), "repairs")
    edits = planned.select(F.explode("parts").alias("part")).select("part.*")
    repaired = (
        pieces.select("conv_id", "piece", "roles", "texts")
        .join(edits, "piece")
        .mapInArrow(_apply, f"conv_id {conv_id}, place long, role string, text string")
    )
    return Repaired(planned.drop("parts"), repaired)


PLAN = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "parts array<struct<piece: long, edits: string, given: string>>"
)


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines.

    A task reads a conversation's turns one after the other and holds none of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sha = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sha is None or conv_id != at:
                    done += [] if sha is None else [(at, sha.hexdigest())]
                    at, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": i, "sha256": own} for i, own in done], schema)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": at, "sha256": sha.hexdigest()}], schema)

    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), ("sha256", pa.string())])
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "role", "text")
        .mapInArrow(digest, f"conv_id {conv_id}, sha256 string")
    )


def _pieces(turns: DataFrame) -> DataFrame:
    """All turns in order, as pieces of conversations; ``piece`` ascends within each."""
    order = ["conv_id", "turn", "role", "text"]
    read = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    different = read.groupBy(order).agg(F.count("*").alias("copies")).withColumn("digest", F.md5("text"))
    same = ["conv_id", "role", "digest"]
    # In a struct, null is the least turn.
    first = different.groupBy(same).agg(F.min(F.struct("turn")).alias("first"))
    ended = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(ended == "", BLANK)
        .when(F.struct("turn") != F.col("first"), DUPLICATE)
        .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), CUT_OFF)
        .otherwise(SOUND)
    )
    again = F.when(ended == "", BLANK).otherwise(DUPLICATE)
    return (
        different.join(first, same)
        .select(*order, "copies", _coded(fault).alias("letter"), _coded(again).alias("again"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_cut, PIECES.format(turns.schema["conv_id"].dataType.simpleString()))
    )


PIECES = (
    "conv_id {}, piece long, letters string, first_turn long, last_turn long, different_turns long, "
    "roles array<string>, texts array<string>"
)


def _coded(fault: Column) -> Column:
    role = F.left("role", F.lit(1))
    number = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(0)
    return F.char(ord("A") + 4 * number + fault)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row per conversation, or several for long ones."""
    # Ids are far enough apart to number the repaired turns of a piece from its own id.
    piece = TaskContext.get().partitionId() << 40
    done, held, at, chars = [], [], None, 0

    def close() -> None:
        nonlocal piece, held
        numbers = [turn for turn, *_ in held if turn is not None]
        letters, roles, texts = (list(column) for column in list(zip(*held, strict=True))[1:])
        done.append(
            (at, piece, "".join(letters), min(numbers, default=None), max(numbers, default=None),
             len(set(numbers)), roles, texts)
        )
        piece, held = piece + 4 * PIECE_TURNS, []

    def finished(conv_id: pa.DataType) -> pa.RecordBatch:
        text, number = pa.string(), pa.int64()
        kinds = [conv_id, number, text, number, number, number, pa.list_(text), pa.list_(text)]
        columns = zip(*done, strict=True) if done else [[]] * len(kinds)
        arrays = [pa.array(own, kind) for own, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [part.split()[0] for part in PIECES.split(", ")])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, turn, role, text, copies, letter, again in zip(
            *(c.to_pylist() for c in batch.columns), strict=True
        ):
            for copy in range(copies):
                if held and (at != conv_id or len(held) == PIECE_TURNS or chars > PIECE_CHARS):
                    close()
                    if len(done) == PIECES_AT_ONCE or chars > PIECE_CHARS:
                        yield finished(kind)
                        done, chars = [], 0
                at = conv_id
                # Copies are deleted, so their text isn't needed.
                held.append((turn, again, None, None) if copy else (turn, letter, role, text))
                chars += 0 if copy else len(text)
    if held:
        close()
        yield finished(kind)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_planned(pieces) for pieces in batch.column("pieces").to_pylist()]
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"]
        part = pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("given", pa.string())])
        kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(part)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"),
             *(pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds))],
            ["conv_id", *names],
        )


def _planned(pieces: list[dict]) -> tuple:
    letters = "".join(piece["letters"] for piece in pieces)
    numbered = [piece for piece in pieces if piece["different_turns"]]
    gaps = 0
    if numbered:
        different = sum(piece["different_turns"] for piece in numbered)
        different -= sum(a["last_turn"] == b["first_turn"] for a, b in pairwise(numbered))
        gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - different
    faults = [sum(letters.count(_letter(role, fault)) for role in range(4)) for fault in (BLANK, DUPLICATE, CUT_OFF)]
    roles = letters.translate(_ROLES)
    legal = sum(roles[i : i + 2] in ("su", "ua", "au") for i in range(len(roles) - 1))
    cost, edits, given = cheapest_edits(letters)

    parts, done = [], 0
    for piece in pieces:
        start, left = done, len(piece["letters"])
        while left:
            left -= edits[done] != "I"
            done += 1
        if piece is pieces[-1]:
            done = len(edits)
        parts.append({"piece": piece["piece"], "edits": edits[start:done], "given": given[start:done]})
    return gaps, *faults, max(0, len(roles) - 1) - legal, cost, edits, parts


_ROLES = {ord(_letter(role, fault)): _LETTERS[role] for role in range(4) for fault in range(4)}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        kept = []
        for row in batch.to_pylist():
            turns = zip(row["roles"], row["texts"], strict=True)
            for i, (edit, given) in enumerate(zip(row["edits"], row["given"], strict=True)):
                role, text = ("", "") if edit == "I" else next(turns)
                if edit != "D":
                    role = role if edit == "K" else _NAMES[given]
                    kept.append((row["conv_id"], row["piece"] + i, role, text))
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
        columns = zip(*kept, strict=True) if kept else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, kind) for own, kind in zip(columns, kinds, strict=True)],
            ["conv_id", "place", "role", "text"],
        )


def _arcs(role: int, fault: int) -> list[list[tuple[str, int, int, int]]]:
    """For each node of a layer, its edits in order: letter, cost, turns used up, role reached."""
    arcs = []
    for last in range(4):
        own = [("D", DELETE, 1, last), ("I", INSERT, 0, _AFTER[last])]
        if fault in (SOUND, CUT_OFF):
            extra = TRUNCATED if fault == CUT_OFF else 0
            if role == _AFTER[last] or (role == SYSTEM and last == NOTHING):
                own.append(("K", KEEP + extra, 1, role))
            own.append(("R", REROLE + extra, 1, _AFTER[last]))
        arcs.append(own)
    return arcs


_ARCS = {_letter(role, fault): _arcs(role, fault) for role in range(4) for fault in range(4)}


def cheapest_edits(letters: str) -> tuple[int, str, str]:
    """The least cost, the edits, and for each the role it gives (``-`` if none).

    Long conversations are searched window by window: from the last one back,
    to know what the rest costs from each role, and then forward.
    """
    starts = range(0, len(letters), WINDOW_TURNS)
    rests, known = [_ENDING], 0
    for start in reversed(starts[1:]):
        window = letters[start : start + WINDOW_TURNS]
        costs = [_auction(window, last, rests[-1])[0] for last in range(4)]
        known += min(costs)
        rests.append(tuple(cost - min(costs) for cost in costs))
    total, last, edits, given = None, NOTHING, [], []
    for start in starts:
        cost, path = _auction(letters[start : start + WINDOW_TURNS], last, rests.pop())
        total = cost + known if total is None else total
        for edit, last in path:
            edits.append(edit)
            given.append("-" if edit == "D" else _LETTERS[last])
    missing = _ENDING[last] // INSERT
    return total or 0, "".join(edits) + "I" * missing, "".join(given) + "ua"[2 - missing :]


def _auction(window: str, last: int, rest: tuple[int, ...]) -> tuple[int, list[tuple[str, int]]]:
    """A shortest path over a window's turns: its cost with the rest, its edits and roles reached.

    ``rest`` is what remains to pay after the window for each role reached by then.
    """
    prices = [[0] * 4 for _ in window] + [list(rest)]
    # Each step's edit, and the layer and role that it reaches.
    path: list[tuple[str, int, int]] = []
    layer, node = 0, last
    while layer < len(window):
        # Of equal ones the first letter is the least.
        least, *step = min(
            (cost + prices[layer + used][to], edit, layer + used, to)
            for edit, cost, used, to in _ARCS[window[layer]][node]
        )
        if prices[layer][node] == least:
            path.append(tuple(step))
        else:
            prices[layer][node] = least
            if path:
                path.pop()
        layer, node = path[-1][1:] if path else (0, last)
    return prices[0][last], [(edit, role) for edit, _, role in path]
