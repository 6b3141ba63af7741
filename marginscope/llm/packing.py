"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length decides how to pack, and a sequence
of ``capacity`` tokens allows no more than ``capacity`` different lengths.  So
the packing is planned on that small table, and the pieces are dealt into the
planned places on the executors:

1. Large lengths are sorted into groups of equal cardinality and rounded up to
   the largest length of their group.
2. With only a few sizes left, the best patterns of sizes in a sequence, and how
   often to use each, come from a linear program over the patterns.
3. The groups' actual lengths take the places of the rounded ones.
4. Sequences that are now full stay.  Everything else, small pieces mostly, goes
   where it fits most tightly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.llm.arrow import keyed, map_batches
from marginscope.llm.tokens import encode_text

# Lengths above this share of a sequence are large: at most seven fit in one.
LARGE_SHARE = 8
SIZE_GROUPS = 32
# A sequence with no more than this share of free tokens counts as full.
TIGHT_SHARE = 1024

# Pieces numbered together by one task.
PIECES_PER_BUCKET = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``.

    Each document ends with ``end_id``; a null text is empty and has one piece
    of one token.  Only documents longer than ``capacity`` are cut, so that all
    pieces but the first are full.  ``tokens`` holds the ids as little-endian
    unsigned 32-bit integers.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", "text")
    end = int(end_id).to_bytes(4, "little")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, pieces, starts, lengths, tokens = [], [], [], [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = encode_text(tokenizer_path, text) + end
            size = len(own) // 4
            places = [0, *range(size % capacity or capacity, size, capacity), size]
            for i, (start, stop) in enumerate(zip(places, places[1:], strict=False)):
                ids.append(doc_id)
                pieces.append(i)
                starts.append(start)
                lengths.append(stop - start)
                tokens.append(own[4 * start : 4 * stop])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.column("doc_id").type), pa.array(pieces, pa.int32()),
             pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(tokens, pa.binary())],
            ["doc_id", "piece", "start", "length", "tokens"],
        )

    return map_batches(
        rows, cut, keyed(rows, "piece int, start long, length long, tokens binary")
    )


def pack(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a place: adds ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with a ``length`` from 1 to ``capacity`` in
    every row, in which ``doc_id`` and ``piece`` tell rows apart; rows that are
    equal in both are told apart by their number of repeats.  Sequences are
    filled without gaps from offset 0.
    """
    key = F.xxhash64("doc_id", "piece")
    spread = pieces.select(F.count("*")).first()[0] // PIECES_PER_BUCKET + 1
    bucketed = pieces.withColumn("_bucket", F.pmod(key, F.lit(spread)))
    counts = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        "length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        bucketed.withColumn("_within", F.row_number().over(within) - 1)
        .join(firsts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_first") + F.col("_within"))
        .drop("_bucket", "_first", "_within")
    )

    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(_places(plan(histogram, capacity))), dtype="i8").reshape(-1, 4)
    names = [name for name in ranked.columns if name != "_rank"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
        # Ranks of one length are below 2**48, lengths below 2**15.
        at = np.searchsorted((places[:, 0] << 48) + places[:, 1], (length << 48) + rank, "right") - 1
        sequence = places[at, 2] + rank - places[at, 1]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in names), pa.array(sequence), pa.array(places[at, 3])],
            [*names, "sequence_id", "offset"],
        )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return map_batches(ranked, place, f"{columns}, sequence_id long, offset long")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``tokens`` (ids of all its pieces, in place order)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["tokens"])).alias("tokens")
    )


@dataclass(order=True)
class Alike:
    """``count`` sequences with pieces of the same lengths, filled up to the same place.

    Sequence i of them holds, for each (length, rank, offset) in ``held``, the
    piece with number rank + i among those of that length.
    """

    free: int
    count: int
    held: list[tuple[int, int, int]] = field(default_factory=list)

    def split(self, count: int) -> Alike:
        """Take the first ``count`` of these sequences away."""
        taken = Alike(self.free, count, self.held)
        self.held = [(length, rank + count, at) for length, rank, at in self.held]
        self.count -= count
        return taken

    def add(self, length: int, rank: int, capacity: int) -> None:
        self.held = [*self.held, (length, rank, capacity - self.free)]
        self.free -= length


def plan(histogram: dict[int, int], capacity: int) -> list[Alike]:
    """Pack ``histogram[length]`` pieces of each length into sequences of ``capacity``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    used = dict.fromkeys(histogram, 0)
    packed: list[Alike] = []
    large = sorted(x for x in histogram if capacity // LARGE_SHARE < x < capacity)
    groups = _equal_groups(large, histogram)
    sizes = np.array([group[-1] for group in groups], dtype=int)
    wanted = np.array([sum(histogram[x] for x in group) for group in groups], dtype=float)

    for pattern, times in best_patterns(sizes, wanted, capacity):
        todo = [Alike(capacity, times)] if times else []
        for group in np.repeat(np.arange(len(groups)), pattern):
            filled = []
            for alike in todo:
                # The longest documents of the group first.
                for length in reversed(groups[group]):
                    here = min(alike.count, histogram[length] - used[length])
                    if here:
                        part = alike.split(here)
                        part.add(length, used[length], capacity)
                        used[length] += here
                        filled.append(part)
                if alike.count:  # the group is used up; the place stays free
                    filled.append(alike)
            todo = filled
        packed += [alike for alike in todo if alike.held]

    # Sequences that the actual lengths leave with a gap give their pieces back.
    left = {x: [(used[x], histogram[x])] for x in histogram}
    for alike in packed:
        if alike.free > capacity // TIGHT_SHARE:
            for length, rank, _ in alike.held:
                left[length].append((rank, rank + alike.count))
    tight = [alike for alike in packed if alike.free <= capacity // TIGHT_SHARE]
    return _best_fit(tight, left, capacity)


def best_patterns(
    sizes: np.ndarray, wanted: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Patterns of sizes that fit ``capacity``, and how many whole sequences use each.

    Solves the linear relaxation of the cutting-stock problem, adding patterns
    while one would save sequences at the current prices.  Fractions are
    rounded down, so some pieces of each size are left over.
    """
    if not len(sizes):
        return
    patterns = np.diag(capacity // sizes).astype(float)
    times = wanted / np.diag(patterns)
    back = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        pattern, worth = _dearest_pattern(sizes, prices, back)
        if worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(patterns, pattern)
        steps = np.full(len(sizes), np.inf)
        np.divide(times, change, out=steps, where=change > 1e-9)
        leaves = int(np.argmin(steps))
        times = np.maximum(times - steps[leaves] * change, 0)
        times[leaves] = steps[leaves]
        patterns[:, leaves] = pattern
    for pattern, n in zip(patterns.T.astype(int), np.floor(times + 1e-6).astype(int), strict=True):
        yield pattern, int(n)


def _dearest_pattern(
    sizes: np.ndarray, prices: np.ndarray, back: np.ndarray
) -> tuple[np.ndarray, float]:
    """The pattern of the highest total price, by the number of pieces in it."""
    worth, chosen = np.zeros(back.shape[1]), []
    for _ in range(back.shape[1] // int(sizes.min())):
        options = np.where(back >= 0, worth[back] + prices[:, None], 0)
        best = options.argmax(0)
        better = options[best, np.arange(len(worth))] > worth + 1e-12
        chosen.append(np.where(better, best, -1))
        worth = np.where(better, options[best, np.arange(len(worth))], worth)
    pattern, left = np.zeros(len(sizes)), len(worth) - 1
    for step in reversed(chosen):
        if step[left] >= 0:
            pattern[step[left]] += 1
            left -= sizes[step[left]]
    return pattern, float(prices @ pattern)


def _equal_groups(lengths: list[int], histogram: dict[int, int]) -> list[list[int]]:
    """Neighbouring lengths in groups of about the same number of pieces."""
    share = sum(histogram[x] for x in lengths) / SIZE_GROUPS
    groups: list[list[int]] = []
    seen = 0
    for length in lengths:
        if not groups or seen >= share * len(groups):
            groups.append([])
        groups[-1].append(length)
        seen += histogram[length]
    return groups


def _best_fit(
    packed: list[Alike], left: dict[int, list[tuple[int, int]]], capacity: int
) -> list[Alike]:
    """Put each length's pieces, given as runs of ranks, where the least space stays free."""
    by_free: dict[int, list[Alike]] = {}
    spaces: list[int] = []

    def keep(alike: Alike) -> None:
        if alike.free not in by_free:
            by_free[alike.free] = []
            insort(spaces, alike.free)
        by_free[alike.free].append(alike)

    for alike in packed:
        keep(alike)
    for length, rank, end in ((x, *run) for x in sorted(left, reverse=True) for run in left[x]):
        while rank < end:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                alike = by_free[spaces[at]].pop()
                if not by_free[spaces[at]]:
                    del by_free[spaces.pop(at)]
            else:
                alike = Alike(capacity, -((rank - end) // (capacity // length)))
            part = alike.split(min(alike.count, end - rank))
            part.add(length, rank, capacity)
            rank += part.count
            keep(part)
            if alike.count:
                keep(alike)
    return [alike for group in by_free.values() for alike in group]


def _places(packed: list[Alike]) -> Iterator[tuple[int, int, int, int]]:
    """(length, first rank, first sequence, offset) of every run of pieces."""
    sequence = 0
    for alike in packed:
        for length, rank, at in alike.held:
            yield length, rank, sequence, at
        sequence += alike.count
