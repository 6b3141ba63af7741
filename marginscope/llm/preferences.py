"""A quality score learned from preferences between pairs of documents.

In the Bradley-Terry model the chance that one document is preferred to another
is the logistic function of the difference of their scores.  Scores are linear
in features of the text, so fitting them is logistic regression on feature
differences.  The documents labelled as good are preferred to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.llm.arrow import keyed, map_batches, small_batches
from marginscope.llm.words import repeated_words, split_words, word_hashes
from marginscope.session import materialize

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_MARKS = np.frombuffer(MARKS.encode(), np.uint8)
_DIGITS, _UPPER, _LOWER = (np.arange(ord(a), ord(b) + 1) for a, b in ("09", "AZ", "az"))
BLOCK_ROWS = 512
# Rows of each label that a block holds on average, at least.
LEAST_OF_LABEL = 16
# Keeps weights finite where the labels can be told apart without error.
RIDGE = 1e-3
MOST_STEPS = 25


def text_features(text: str | None) -> np.ndarray:
    """How a text is written, as roots of shares, and its length; zeros for an empty text.

    The shares are those of each ASCII mark, of digits and capitals among the
    bytes, and of words that repeat the word before, that lie in repeated
    windows of eight, or that occur more than once.
    """
    words = split_words(text)
    if not words:
        return np.zeros(len(MARKS) + 7)
    seen = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    hashes = word_hashes(words)
    shares = [
        *seen[_MARKS] / seen.sum(),
        seen[_DIGITS].sum() / seen.sum(),
        seen[_UPPER].sum() / max(1, seen[_UPPER].sum() + seen[_LOWER].sum()),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        repeated_words(hashes, 8) / len(words),
        1 - len(set(words)) / len(words),
    ]
    return np.array([*np.sqrt(shares), np.log1p(len(words)), np.log1p(seen.sum() / len(words))])


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row of ``docs``; other columns are ignored."""
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_features(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"]
        )

    return map_batches(rows, run, keyed(rows, "features array<double>"))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the score below which the share of bad documents lies."""

    weights: np.ndarray
    cut: float


def train(labelled: DataFrame) -> QualityModel:
    """Fit a model on all different rows of ``features`` and ``good``.

    Rows without a label are left out, and copies count once.  Rows are dealt into
    blocks, and in each block every good document is compared with every bad one.
    The cut is the quantile of all scores at the share of bad documents.  Without both
    kinds of labels, all documents score alike.
    """
    labelled = labelled.where("good is not null and features is not null")
    different = materialize(labelled.select("features", "good").dropDuplicates())
    counts = {row["good"]: row["count"] for row in different.groupBy("good").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(len(text_features(None))), 0.0)
    weights = _fit(materialize(_blocks(different, counts)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_features(batch) @ weights)], ["score"])

    bad = counts[False] / sum(counts.values())
    scores = map_batches(different.select("features"), run, "score double")
    return QualityModel(weights, scores.agg(F.percentile_approx("score", bad, 100_000)).first()[0])


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _blocks(rows: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """Blocks of about ``BLOCK_ROWS`` rows with both labels; rows of a rare label lie in several."""
    blocks = -(-sum(counts.values()) // BLOCK_ROWS)
    copies = {good: min(blocks, -(-LEAST_OF_LABEL * blocks // count)) for good, count in counts.items()}
    places = F.sequence(F.lit(0), F.when(F.col("good"), copies[True] - 1).otherwise(copies[False] - 1))
    return (
        rows.withColumn("place", F.explode(places))
        .groupBy(F.pmod(F.pmod(F.xxhash64("features"), F.lit(blocks)) + F.col("place"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("good").alias("good"), F.collect_list("features").alias("features"))
    )


def _fit(blocks: DataFrame) -> np.ndarray:
    """The weights under which the preferences are likeliest, by Newton's method."""
    weights = start = np.zeros(len(text_features(None)))
    ridge, least = None, np.inf
    for _ in range(MOST_STEPS):
        loss, slope, curve = _preference_sums(blocks, weights)
        if ridge is None:
            ridge = RIDGE * (np.diag(curve) + 1e-6)
        loss += ridge @ weights**2 / 2
        if loss > least:
            weights = (start + weights) / 2
            continue
        start, least = weights, loss
        slope = slope + ridge * weights
        step = np.linalg.solve(curve + np.diag(ridge), slope)
        if slope @ step < 1e-9:
            break
        weights = weights - step
    return start


def _preference_sums(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad document in a block, its slope and its curvature."""
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + size + size * size)
        for block in small_batches(batches, 1):
            x = block.column("features").flatten().flatten().to_numpy().reshape(-1, size)
            good = block.column("good").flatten().to_numpy(zero_copy_only=False)
            better, worse = x[good], x[~good]
            ahead = np.subtract.outer(better @ weights, worse @ weights)
            doubt = np.exp(-np.logaddexp(0, ahead))
            unsure = doubt * (1 - doubt)
            across = better.T @ unsure @ worse
            curve = (better.T * unsure.sum(1)) @ better + (worse.T * unsure.sum(0)) @ worse - across - across.T
            slope = doubt.sum(0) @ worse - doubt.sum(1) @ better
            total += np.array([ahead.size, np.logaddexp(0, -ahead).sum(), *slope, *curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    # One row per task.
    sums = np.sum([row["sums"] for row in blocks.mapInArrow(run, "sums array<double>").collect()], axis=0)
    loss, slope, curve = np.split(sums[1:] / max(1, sums[0]), [1, 1 + size])
    return float(loss[0]), slope, curve.reshape(size, size)


def score(featured: DataFrame, model: QualityModel, *, at_cut: float = 0.3) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``doc_id`` and ``features``.

    A document right at the model's cut scores ``at_cut``; better ones score more.
    """
    rows = featured.select("doc_id", "features")
    shift = np.log(at_cut / (1 - at_cut)) - model.cut

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = 1 / (1 + np.exp(-np.clip(_features(batch) @ model.weights + shift, -30, 30)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return map_batches(rows, run, keyed(rows, "score double"))
