"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in at most ``radius`` bits differ by no more than
that in the number of set bits, also when the numbers of the four 16-bit words
are taken apart and their differences added up.  So the distinct fingerprints
are laid out in tiles by these four counts, and only tiles whose counts are
within the radius are compared, all against all, with exclusive-or and bit
counts.  A tile is joined with 41 of about 80,000 possible tiles; no pair is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.llm.arrow import keyed, map_batches
from marginscope.llm.components import connected_components, local_roots

HASH_SEED = 42
WORDS = 4
WORD_BITS = 16
# Five bits hold a count from 0 to 16.
COUNT_BITS = 5
# Fingerprints of one tile that a task compares at once.
TILE_ROWS = 16_384
# Rows of a tile whose distances are held in memory together.
BLOCK_ROWS = 128

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text of
    fewer words than a shingle is one shingle.  A bit is set if it is set in
    more than half of the shingles' XXH64 hashes.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    seen = np.bincount((hashes.reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
    set_bits = np.einsum("pv,vb->pb", seen.reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row of ``docs``.

    Null and empty texts have fingerprint zero; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"],
        )

    return map_batches(rows, run, keyed(rows, "fingerprint long"))


def near_duplicates(prints: DataFrame, *, radius: int = 2) -> DataFrame:
    """Group documents by links of at most ``radius`` differing bits.

    ``prints`` is a stored table of ``doc_id`` (an integer) and ``fingerprint``.
    Adds ``component_id``, the smallest ``doc_id`` that a document reaches,
    itself included.  Rows without a ``doc_id`` are left out.
    """
    prints = prints.where("doc_id is not null")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(_links(distinct, radius)).withColumnRenamed("id", "first_id")
    groups = distinct.join(reached, "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between the first documents of near fingerprints: enough to connect all of them."""
    counts = [
        F.shiftleft(
            F.bit_count(F.shiftrightunsigned("fingerprint", WORD_BITS * i).bitwiseAND(0xFFFF)),
            COUNT_BITS * i,
        )
        for i in range(WORDS)
    ]
    placed = distinct.withColumn("tile", sum(counts[1:], counts[0]))
    # One row per tile, of which there are at most 17 ** 4.
    tiles = placed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("slices"))
    sliced = (
        placed.join(tiles, "tile")
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"))
        .groupBy("tile", "slice")
        .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("rows"))
        .select("tile", "slice", "rows.fingerprint", "rows.first_id")
    )

    # Of two tiles only one looks for the other.
    steps = [
        sum(change << (COUNT_BITS * i) for i, change in enumerate(changes))
        for changes in product(range(-radius, radius + 1), repeat=WORDS)
        if sum(map(abs, changes)) <= radius
    ]
    other = tiles.select(F.col("tile").alias("tile_b"), F.col("slices").alias("slices_b"))
    pairs = (
        tiles.select("*", F.explode(F.lit([step for step in steps if step >= 0])).alias("step"))
        .withColumn("tile_b", F.col("tile") + F.col("step"))
        .join(other, "tile_b")
        .select("tile", "tile_b", "slices_b", _each("slices").alias("slice"))
        .select("tile", "tile_b", "slice", _each("slices_b").alias("slice_b"))
        .where("tile != tile_b or slice <= slice_b")
    )
    right = sliced.toDF("tile_b", "slice_b", "fingerprint_b", "first_id_b")
    compared = (
        pairs.join(sliced, ["tile", "slice"])
        .join(right, ["tile_b", "slice_b"])
        .select("fingerprint", "first_id", "fingerprint_b", "first_id_b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            found = [_tile_links(*row, radius) for row in _array_rows(batch)]
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compared.mapInArrow(compare, "a long, b long")


def _each(count: str) -> Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _array_rows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Each row of a batch of lists, as numpy arrays."""
    for i in range(batch.num_rows):
        yield [column[i].values.to_numpy() for column in batch.columns]


def _tile_links(
    left: np.ndarray, left_ids: np.ndarray, right: np.ndarray, right_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the near pairs between two tiles."""
    # Of signed numbers, the bits of the absolute value would be counted.
    left, right = left.view(np.uint64), right.view(np.uint64)
    size = len(left) + len(right)
    roots = np.arange(size)
    for start in range(0, len(left), BLOCK_ROWS):
        apart = left[start : start + BLOCK_ROWS, None] ^ right[None, :]
        i, j = np.nonzero(np.bitwise_count(apart) <= radius)
        if len(i):
            linked = np.flatnonzero(roots != np.arange(size))
            roots = local_roots(
                size,
                np.concatenate([i + start, linked]),
                np.concatenate([j + len(left), roots[linked]]),
            )
    ids = np.concatenate([left_ids, right_ids])
    linked = np.flatnonzero(ids != ids[roots])
    return ids[linked].astype(np.int64), ids[roots[linked]].astype(np.int64)
