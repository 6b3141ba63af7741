"""Removing passages that a document shares with an earlier one.

Every window of consecutive words is compared with all windows of all
documents, by 64-bit hashes, without moving one row per window:

1. Documents are gathered into blocks of a few megabytes, stored compressed.
2. A block reduces its windows to distinct hashes with the first document that
   has each, so a passage that a third of all documents share is one entry per
   block.  The sorted hashes are cut by their leading bits into parts.
3. All blocks' parts with the same leading bits meet in one task, which answers
   each entry with one bit: whether an earlier document elsewhere has it.
4. The answers go back to the blocks, where the windows become word spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginscope.llm.arrow import SLICE_ROWS, small_batches
from marginscope.llm.words import covered, split_words, window_hashes, word_hashes

BLOCK_BYTES = 4 << 20
# At most 2 ** 16 documents, so that two bytes number them.
BLOCK_BATCHES = 2**16 // SLICE_ROWS
# Hashes that one task compares.
PART_WINDOWS = 1_000_000

_NO_ID = np.iinfo(np.int64).max


def remove_repeated_spans(
    docs: DataFrame, store: Callable[[DataFrame, str], DataFrame], *, window_words: int = 13
) -> DataFrame:
    """``row``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs``.

    ``row`` holds the other columns as they were.

    A word is removed if it lies in a window of ``window_words`` words that also
    starts in a document with a smaller ``doc_id``.  Windows are judged on the
    input, so spans are removed whole.  ``kept_text`` joins the other words by
    single spaces, unless nothing was removed: then it is the text as it was.
    ``store`` writes a table under a name to shared storage and reads it back.

    ``doc_id`` is an integer.  Rows with equal ids don't remove each other's
    words; rows without an id keep all words, and cause no removal.  A null text
    has no words.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.struct(*others).alias("row"))
    blocks = store(rows.mapInArrow(_gather, BLOCKS), "blocks")
    windows = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    leading_bits = max(1, int(np.ceil(np.log2(windows / PART_WINDOWS + 1))))

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in _blocks(batches):
            hashes, _, owners = block.distinct_windows(window_words)
            cuts = _cuts(hashes, leading_bits)
            for i in range(1 << leading_bits):
                part = slice(cuts[i], cuts[i + 1])
                if cuts[i] < cuts[i + 1]:
                    # Only ids that own a window here: a block's parts together stay as large as its windows.
                    own, numbers = np.unique(owners[part], return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i], pa.int64()), pa.array([name], pa.int64()),
                         pa.array([_packed(np.diff(block.ids[own], prepend=0))]),
                         pa.array([_packed(np.diff(hashes[part], prepend=np.uint64(0)))]),
                         pa.array([_packed(numbers.astype(np.uint16))])],
                        ["part", "block", "ids", "hashes", "owners"],
                    )

    answers = (
        blocks.select("block", "content")
        .mapInArrow(list_windows, "part long, block long, ids binary, hashes binary, owners binary")
        .groupBy("part")
        .applyInArrow(_answer, "part long, block long, earlier binary")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("part", "earlier"))).alias("answers"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block.unpack(batch.column("content")[i].as_py())
                answers = {a["part"]: a["earlier"] for a in batch.column("answers")[i].as_py() or []}
                yield from block.without_repeats(answers, leading_bits, window_words)

    return (
        blocks.select("block", "content")
        .join(answers, "block", "left")
        .select("content", "answers")
        .mapInArrow(remove, StructType([rows.schema["row"], *StructType.fromDDL(CHANGES)]))
    )


BLOCKS = "block long, n_words long, content binary"
CHANGES = "n_words long, n_removed long, kept_text string"


@dataclass
class Block:
    """Documents in ascending order of their ids; those without an id come last."""

    ids: np.ndarray
    texts: list[str]
    rows: pa.ChunkedArray

    def pack(self) -> bytes:
        import zstandard

        table = pa.table({"id": self.ids, "text": pa.array(self.texts, pa.string()), "row": self.rows})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return zstandard.compress(sink.getvalue(), 1)

    @classmethod
    def unpack(cls, content: bytes) -> Block:
        import zstandard

        table = pa.ipc.open_stream(zstandard.decompress(content)).read_all()
        return cls(table["id"].to_numpy(), table["text"].to_pylist(), table["row"])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """Hashes of all windows, where each document's start, and the documents' words."""
        words = [split_words(text) for text in self.texts]
        hashes = [
            window_hashes(word_hashes(own), width) if doc_id != _NO_ID else np.empty(0, np.uint64)
            for own, doc_id in zip(words, self.ids, strict=True)
        ]
        return np.concatenate(hashes), np.cumsum([0, *map(len, hashes)]), words

    def distinct_windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, the place of each among them, and the first document with each."""
        hashes, starts, _ = self.windows(width)
        return _distinct(hashes, starts)

    def without_repeats(
        self, answers: dict[int, bytes], leading_bits: int, width: int
    ) -> Iterator[pa.RecordBatch]:
        hashes, starts, words = self.windows(width)
        distinct, places, owners = _distinct(hashes, starts)
        cuts = _cuts(distinct, leading_bits)
        earlier = np.zeros(len(distinct), bool)
        for part, bits in answers.items():
            size = cuts[part + 1] - cuts[part]
            earlier[cuts[part] : cuts[part + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8))[:size]
        own = np.repeat(self.ids, np.diff(starts))
        repeated = earlier[places] | (own > self.ids[owners[places]])

        removed, kept = [], []
        for i, (text, own_words) in enumerate(zip(self.texts, words, strict=True)):
            found = repeated[starts[i] : starts[i + 1]]
            if found.any():
                gone = covered(found, width, len(own_words))
                removed.append(int(gone.sum()))
                left = [word for word, out in zip(own_words, gone.tolist(), strict=True) if not out]
                kept.append(b" ".join(left).decode())
            else:
                removed.append(0)
                kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [self.rows.combine_chunks(), pa.array([len(own) for own in words], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["row", "n_words", "n_removed", "kept_text"],
        )


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents as stored blocks."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    names = count(TaskContext.get().partitionId() << 40)

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        ids = table["id"].fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table["text"].fill_null("").take(order).to_pylist()
        content = Block(ids[order], texts, table["row"].take(order)).pack()
        n_words = sum(text.count(" ") + text.count("\n") + 1 for text in texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([next(names)]), pa.array([n_words]), pa.array([content])],
            ["block", "n_words", "content"],
        )

    for batch in small_batches(batches):
        waiting.append(batch)
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES or len(waiting) == BLOCK_BATCHES:
            yield block()
            waiting, size = [], 0
    if waiting:
        yield block()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("block")[i].as_py(), Block.unpack(batch.column("content")[i].as_py())


def _distinct(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, places, (np.searchsorted(starts, first, "right") - 1).astype(np.uint16)


def _cuts(hashes: np.ndarray, leading_bits: int) -> np.ndarray:
    """Where the parts of sorted hashes begin, and the last one ends."""
    firsts = np.arange(1 << leading_bits, dtype=np.uint64) << np.uint64(64 - leading_bits)
    return np.append(np.searchsorted(hashes, firsts), len(hashes))


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight together, of which the leading ones compress well."""
    import zstandard

    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _answer(part: pa.Table) -> pa.Table:
    """For each block's entries, one bit each: whether another block has an earlier document."""
    owners, hashes = [], []
    for ids, own, found in zip(*(part[c].to_pylist() for c in ("ids", "owners", "hashes")), strict=True):
        owners.append(np.cumsum(_unpacked(ids, np.int64))[_unpacked(own, np.uint16)])
        hashes.append(np.cumsum(_unpacked(found, np.uint64)))
    cuts = np.cumsum([0, *map(len, hashes)])
    every, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(every)
    firsts = np.flatnonzero(np.append(True, every[order[1:]] != every[order[:-1]]))
    least = np.minimum.reduceat(owner[order], firsts)
    earlier = np.empty(len(every), bool)
    earlier[order] = owner[order] > np.repeat(least, np.diff(np.append(firsts, len(every))))
    bits = [np.packbits(earlier[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table({"part": part["part"], "block": part["block"], "earlier": pa.array(bits, pa.binary())})
