"""Exact near-duplicate vectors by cosine, with cover trees traversed in pairs.

On unit vectors a cosine is a distance, so balls can rule pairs out: if two
balls' centres are farther apart than both covering radii and the threshold
together, no vector of one is near a vector of the other.

Every vector joins the nearest of a few pivots, and each pivot's vectors are cut
into blocks of bounded size.  A block has its own tree with nested levels of
halving radii and the ball that covers it all.  Where two blocks' balls may hold
near vectors, their trees are descended together.  Vectors without any structure leave
little to rule out; the comparison is then still exact, and all pairs are made
by matrix products of blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.llm.arrow import map_batches
from marginscope.llm.components import connected_components, local_roots
from marginscope.session import materialize

BLOCK_ROWS = 4096
MOST_PIVOTS = 1024
# Trees that a task holds at once, and groups to deal them into at the least.
GROUP_BLOCKS = 8
LEAST_GROUPS = 4
LEVELS = 4
# Runs with no more pairs than this are compared at once.
DENSE_PAIRS = 1 << 20
# Node pairs whose distances are held in memory together.
SLAB_ROWS = 512
PAIRS_AT_ONCE = 1_000_000
ROUNDING = 1e-9


def near_vectors(vectors: DataFrame, *, threshold: float = 0.9) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``.

    ``n_links`` counts the other vectors whose cosine, in double precision, is at
    least ``threshold``; ``component_id`` is the smallest ``vec_id`` that links
    reach, itself included.  ``vectors`` has an integer ``vec_id``, unique where
    it is not null, and ``embedding``.  Vectors that are null, zero, or hold a
    null or non-finite component have no links, nor have vectors of different
    lengths or without an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = rows.where(
        "vec_id is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    links = materialize(_links(usable, threshold))
    counts = links.groupBy("a").agg(F.sum("n").alias("n_links"))
    reached = connected_components(links.select("a", "b")).withColumnRenamed("id", "a")
    return (
        rows.join(counts.withColumnRenamed("a", "vec_id"), "vec_id", "left")
        .join(reached.withColumnRenamed("a", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def _links(usable: DataFrame, threshold: float) -> DataFrame:
    """``a``, ``b``, ``n``: vector a has n links to other vectors, of which b keeps it connected."""
    wanted = min(MOST_PIVOTS, usable.count() // BLOCK_ROWS + 1)
    picked = usable.orderBy(F.xxhash64("vec_id")).limit(wanted).collect()
    pivots: dict[int, list[np.ndarray]] = {}
    for row in picked:
        pivots.setdefault(len(row["embedding"]), []).append(_unit(np.array([row["embedding"]]))[0])
    centres = {size: np.array(own) for size, own in pivots.items()}

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = []
        for vector in batch.column("embedding"):
            values = vector.values.to_numpy(zero_copy_only=False)
            own = centres.get(len(values))
            # Vectors of a length that no pivot has are one cell.
            cells.append(0 if own is None else int((own @ _unit(values[None])[0]).argmax()))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "embedding", "cell"]
        )

    placed = materialize(
        map_batches(usable, assign, "vec_id long, embedding array<double>, cell int")
        .withColumn("length", F.size("embedding"))
    )
    # At most one row per pivot and vector length.
    sizes = placed.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).collect()
    firsts = np.cumsum([0, *(row["blocks"] for row in sizes)]).tolist()
    spark = usable.sparkSession
    cells = spark.createDataFrame(
        [(row["length"], row["cell"], int(row["blocks"]), first)
         for row, first in zip(sizes, firsts, strict=False)],
        "length int, cell int, blocks int, first long",
    )
    numbered = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    rows = (
        placed.join(F.broadcast(cells), ["length", "cell"])
        .groupBy(numbered.alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
        .select("block", "rows.vec_id", F.flatten("rows.embedding").alias("vectors"))
    )

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, vectors = (row.column(name)[0].values.to_numpy() for name in ("vec_id", "vectors"))
                vectors = _unit(vectors.reshape(len(ids), -1))
                # Wider nodes than the threshold's distance rule out little without structure.
                tree = pickle.dumps(CoverTree(ids, vectors, _distance(threshold)))
                yield pa.RecordBatch.from_arrays(
                    [row.column("block"), pa.array([tree], pa.binary())], ["block", "tree"]
                )

    trees = materialize(rows.mapInArrow(plant, "block long, tree binary"))
    # Blocks are dealt into groups, and every two groups meet in one task: so a tree
    # travels once per group, not once per tree that it is compared with.
    groups = max(-(-firsts[-1] // GROUP_BLOCKS), min(firsts[-1], LEAST_GROUPS), 1)
    own, other = F.col("block") % groups, F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    meeting = (
        trees.select(own.cast("int").alias("own"), other.alias("other"), "block", "tree")
        .select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "block", "tree")
        .repartition(groups * (groups + 1) // 2, "a", "b")
        .sortWithinPartitions("a", "b", "own", "block")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for a, b, own, content in zip(
                *(batch.column(name) for name in ("a", "b", "own", "tree")), strict=True
            ):
                a, b, own, tree = a.as_py(), b.as_py(), own.as_py(), pickle.loads(content.as_buffer())
                if (a, b) != at:
                    at, held = (a, b), []
                # Trees of the first group wait for those of the second.
                if own == a:
                    held.append(tree)
                for earlier in held if own == b else []:
                    if earlier.may_meet(tree, threshold):
                        found = _block_links(earlier, tree, threshold)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b", "n"])

    return meeting.mapInArrow(compare, "a long, b long, n long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CoverTree:
    """Nested levels over unit vectors; a node is a run of vectors around the first of them.

    ``levels[k]`` holds the runs' starts, with the end of the last, at radius
    ``radius / 2 ** k``; every run of a level lies inside one of the level above.
    ``radii[k]`` are the true covering radii.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float):
        near = vectors @ vectors.T
        # Vectors with no other one within the first radius are nodes of their own on all levels.
        crowded = (near >= 1 - radius**2 / 2 - ROUNDING).sum(1) > 1
        order, alone = [np.flatnonzero(crowded)], np.flatnonzero(~crowded)
        self.levels, self.radii = [], []
        for level in range(LEVELS):
            least = 1 - (radius / 2**level) ** 2 / 2
            order = [node for parent in order for node in _split(parent, near, least)]
            sizes = np.array([*map(len, order), *np.ones(len(alone), int)], int)
            self.levels.append(np.concatenate([[0], np.cumsum(sizes)]))
            farthest = np.array([near[node[0], node].min() for node in order])
            self.radii.append(np.concatenate([_distance(farthest), np.zeros(len(alone))]))
        places = np.concatenate([*order, alone])
        self.ids = ids[places]
        self.vectors = vectors[places]
        self.centre = vectors.mean(0)
        self.reach = np.linalg.norm(vectors - self.centre, axis=1).max()

    def may_meet(self, other: CoverTree, threshold: float) -> bool:
        """Whether a vector of each could be near one of the other's."""
        return len(self.centre) == len(other.centre) and np.linalg.norm(self.centre - other.centre) <= (
            self.reach + other.reach + _distance(threshold) + ROUNDING
        )

    def children(self, start: int, end: int, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and radii of the nodes of ``level`` inside a run."""
        runs = self.levels[level]
        first, last = np.searchsorted(runs, [start, end])
        return runs[first:last], runs[first + 1 : last + 1], self.radii[level][first:last]


def _split(members: np.ndarray, near: np.ndarray, least: float) -> Iterator[np.ndarray]:
    while len(members):
        inside = near[members[0], members] >= least
        inside[0] = True
        yield members[inside]
        members = members[~inside]


def near_pairs(
    a: CoverTree,
    b: CoverTree,
    threshold: float,
    run_a: tuple[int, int],
    run_b: tuple[int, int],
    level: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in both trees, within two runs, of the pairs with a cosine of ``threshold``."""
    if level == LEVELS or level and (run_a[1] - run_a[0]) * (run_b[1] - run_b[0]) <= DENSE_PAIRS:
        near = a.vectors[slice(*run_a)] @ b.vectors[slice(*run_b)].T >= threshold
        i, j = np.nonzero(near)
        yield i + run_a[0], j + run_b[0]
        return
    starts, ends, radii = a.children(*run_a, level)
    starts_b, ends_b, radii_b = b.children(*run_b, level)
    for k in range(0, len(starts), SLAB_ROWS):
        part = slice(k, k + SLAB_ROWS)
        near = a.vectors[starts[part]] @ b.vectors[starts_b].T
        bound = radii_b[None, :] + _distance(threshold)
        if radii[part].any():
            bound = bound + radii[part, None]
        i, j = np.nonzero(near >= 1 - bound**2 / 2 - ROUNDING)
        cosine = near[i, j]
        i += k
        single = (ends[i] - starts[i] == 1) & (ends_b[j] - starts_b[j] == 1)
        linked = single & (cosine >= threshold)
        yield starts[i[linked]], starts_b[j[linked]]
        for m, n in zip(i[~single], j[~single], strict=True):
            yield from near_pairs(
                a, b, threshold, (starts[m], ends[m]), (starts_b[n], ends_b[n]), level + 1
            )


def _block_links(
    a: CoverTree, b: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every vector with links between two blocks: its id, one it is connected to, their number."""
    same = np.array_equal(a.ids, b.ids)
    every = a.ids if same else np.concatenate([a.ids, b.ids])
    shift = 0 if same else len(a.ids)
    counts, roots = np.zeros(len(every), np.int64), np.arange(len(every))

    def count(found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        j = j + shift
        i, j = i[i != j], j[i != j]
        np.add.at(counts, i, 1)
        if not same:
            np.add.at(counts, j, 1)
        linked = np.flatnonzero(roots != np.arange(len(every)))
        return local_roots(
            len(every), np.concatenate([i, linked]), np.concatenate([j, roots[linked]])
        )

    found, size = [], 0
    for pairs in near_pairs(a, b, threshold, (0, len(a.ids)), (0, len(b.ids))):
        found.append(pairs)
        size += len(pairs[0])
        if size > PAIRS_AT_ONCE:
            roots = count(found)
            found, size = [], 0
    if found:
        roots = count(found)
    linked = np.flatnonzero(counts)
    return every[linked], every[roots[linked]], counts[linked]


def _distance(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))
