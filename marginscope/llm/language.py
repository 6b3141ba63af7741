"""Language identification by averaged embeddings of hashed letter sequences.

Each text is the average of the embeddings of its letter triples, word ends
included, and a linear softmax over that average gives the language.  Both are
trained together by stochastic gradient descent.  As all of it is linear up to
the softmax, a trained model is one small table of scores per triple.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginscope.llm.arrow import keyed, map_batches
from marginscope.llm.samples import distinct_sample

BUCKETS = 4096
DIMENSIONS = 16
UNKNOWN = "und"

_LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])


def triple_counts(text: str | None) -> np.ndarray | None:
    """How many of a text's letter triples fall into each bucket; None without letters."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), dtype=np.uint32)
    letters = _LETTERS[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
    mixed += codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    inside = letters[:-2] | letters[1:-1] | letters[2:]
    return np.bincount(mixed[inside] >> np.uint32(20), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each bucket per language, and the least probability to be believed."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = triple_counts(text)
        if counts is None:
            return UNKNOWN, 0.0
        chances = _softmax((counts / counts.sum()) @ self.scores + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(labelled: DataFrame, *, most_rows: int = 2000, seed: int = 7) -> LanguageModel:
    """Fit a model on at most ``most_rows`` different texts of each language, evenly drawn.

    ``labelled`` has ``text`` and ``lang``.  A rare language is learned from all
    its texts, however many others there are.  Where there are more than ten
    languages, each gets an equal share of ``10 * most_rows`` texts.
    Rows without a language or without letters are left out.  The texts are
    counted on the executors, so the driver gets a few kilobytes for each.  A
    fifth of the sample sets the temperature of the probabilities, and the
    threshold below which a prediction is rejected: one in a thousand right
    predictions, and never one that is likelier right than wrong.
    """
    labelled = labelled.where("lang is not null").select("text", "lang")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [triple_counts(text) for text in batch.column("text").to_pylist()]
        buckets = [None if c is None else np.flatnonzero(c).astype("<u2").tobytes() for c in counts]
        shares = [None if c is None else (c[c > 0] / c.sum()).astype("<f4").tobytes() for c in counts]
        return pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("draw"), *(pa.array(x, pa.binary()) for x in (buckets, shares))],
            ["lang", "draw", "buckets", "shares"],
        )

    most_rows = max(1, min(most_rows, 10 * most_rows // max(1, labelled.select("lang").distinct().count())))
    drawn = distinct_sample(labelled, most_rows, per="lang")
    rows = map_batches(drawn, count, "lang string, draw double, buckets binary, shares binary")
    found = sorted(rows.where("shares is not null").collect(), key=lambda r: (r["lang"], r["draw"]))
    sample = [r for _, own in groupby(found, key=lambda r: r["lang"]) for r in islice(own, most_rows)]
    if not sample:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 0.0)
    languages = sorted({r["lang"] for r in sample})
    x = [(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4")) for r in sample]
    y = np.array([languages.index(r["lang"]) for r in sample])
    order = np.random.default_rng(seed).permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    scores, bias = _descend(x, y, used, len(languages), seed)
    if not len(held):
        held = used
    parts = np.array_split(held, len(held) // 256 + 1)
    logits, truth = np.concatenate([_dense(x, part) @ scores for part in parts]) + bias, y[held]
    heat = min(
        np.geomspace(0.25, 8, 41),
        key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean(),
    )
    chances = _softmax(logits / heat)
    right = chances.max(1)[chances.argmax(1) == truth]
    least = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return LanguageModel(languages, scores / heat, bias / heat, least)


def _dense(x: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Some texts' shares of all buckets, of which ``x`` has only those that occur."""
    shares = np.zeros((len(rows), BUCKETS), np.float32)
    for own, row in zip(shares, rows, strict=True):
        own[x[row][0]] = x[row][1]
    return shares


def _descend(
    x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, rows: np.ndarray, classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times softmax weights, and the softmax bias, after gradient descent."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    epochs, size = max(30, 60_000 // max(1, len(rows))), 64
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for start in range(0, len(rows), size):
            batch = random.choice(rows, min(size, len(rows)), replace=False) if start else rows[:size]
            shares = _dense(x, batch)
            hidden = shares @ embeddings
            wrong = _softmax(hidden @ weights + bias)
            wrong[np.arange(len(batch)), y[batch]] -= 1
            wrong /= len(batch)
            # Shares of triples are small numbers, so their embeddings take larger steps.
            step = shares.T @ (wrong @ weights.T)
            weights -= rate * 0.5 * hidden.T @ wrong
            bias -= rate * 0.1 * wrong.sum(0)
            embeddings -= rate * 100 * step
    return (embeddings @ weights).astype(float), bias.astype(float)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    Otherwise the score is the probability of the predicted language, and a
    prediction below the model's threshold is rejected.  Other columns are
    ignored.
    """
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [model.predict(text) for text in batch.column("text").to_pylist()]
        names, scores = [lang for lang, _ in found], [score for _, score in found]
        rejected = [score == 0 or score < model.least for _, score in found]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array(rejected, pa.bool_())],
            ["doc_id", "lang_pred", "score", "rejected"],
        )

    return map_batches(rows, run, keyed(rows, "lang_pred string, score double, rejected boolean"))
