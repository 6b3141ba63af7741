"""Near-duplicate groups and shared passages equal what comparing everything with everything gives."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from marginscope.llm import embeddings, repeated_spans, simhash
from marginscope.llm.components import connected_components
from marginscope.llm.storage import stored
from tests.llm.corpus import documents, frame, prose, roots, words


def test_components_reach_the_smallest_id(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((rng.randrange(90), rng.randrange(90)) for _ in range(60)), (7, 7), (3, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    known = [(a, b) for a, b in links if b is not None and a != b]
    expected = roots(sorted({i for link in known for i in link}), known)
    assert {r["id"]: r["component_id"] for r in found} == expected and len(found) == len(expected)


def plain_fingerprint(text: str | None) -> int:
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = [*documents(), (500, "ONE two"), (501, prose(7, 400).upper()), (None, "no id")]
    prints = stored(simhash.fingerprints(frame(spark, rows)), "prints")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(prints, radius=2).collect()}
    plain = {i: plain_fingerprint(text) for i, text in rows if i is not None}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == plain
    ids = sorted(plain)
    links = [(a, b) for a in ids for b in ids if a < b and (plain[a] ^ plain[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == roots(ids, links)
    assert len(links) > 10


def test_fingerprints_at_every_distance_link_within_the_radius(spark):
    rng = random.Random(8)
    near = [rng.getrandbits(64) for _ in range(30)]
    near += [value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for value in near]
    near += [value ^ 7 << rng.randrange(60) for value in near[:30]]
    rows = list(enumerate(near))
    signed = [(i, value - 2**64 if value >= 2**63 else value) for i, value in rows]
    prints = stored(spark.createDataFrame(signed, "doc_id long, fingerprint long"), "prints")
    found = simhash.near_duplicates(prints, radius=2).collect()
    links = [(i, j) for i, a in rows for j, b in rows if i < j and (a ^ b).bit_count() <= 2]
    assert {r["doc_id"]: r["component_id"] for r in found} == roots([i for i, _ in rows], links)


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate(
        [centres, *(centres[:20] + rng.normal(scale=s, size=(20, 16)) for s in (0.1, 0.2, 0.4)),
         centres[0] + rng.normal(scale=0.05, size=(150, 16)), 1e200 * centres[:2]]
    )
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15],
           [float("inf"), *[1.0] * 15]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, [1.0, 0.0]), (2001, [2.0, 0.1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cell string")
    found = {r["vec_id"]: r for r in embeddings.near_vectors(table, threshold=0.9).collect()}

    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = [*zip(*(x.tolist() for x in np.nonzero(near)), strict=True), (2000, 2001)]
    counts = dict(enumerate(near.sum(1).tolist())) | {2000: 1, 2001: 1}
    assert {i: r["n_links"] for i, r in found.items()} == {i: counts.get(i, 0) for i, _ in rows}
    assert {i: r["component_id"] for i, r in found.items()} == roots([i for i, _ in rows], links)


def test_the_driver_lists_cells_not_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embeddings, "MOST_PIVOTS", 1)
    angles = np.arange(320) * 2 * np.pi / 320
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    listed, create = [], type(spark).createDataFrame
    monkeypatch.setattr(
        type(spark), "createDataFrame", lambda own, data, *more: listed.append(len(data)) or create(own, data, *more)
    )
    # A twentieth of a turn holds 16 steps, so each vector has 16 near ones on both sides.
    found = embeddings.near_vectors(table, threshold=float(np.cos(2 * np.pi * 16.5 / 320))).collect()
    assert {r["n_links"] for r in found} == {32} and {r["component_id"] for r in found} == {0}
    assert max(listed) == 1


def plain_removal(rows: list[tuple[int, str | None]], width: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        own = words(text)
        for i in range(len(own) - width + 1):
            first.setdefault(tuple(own[i : i + width]), doc_id)
    found = []
    for doc_id, text in rows:
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - width + 1):
            if first[tuple(own[i : i + width])] < doc_id:
                gone[i : i + width] = [True] * width
        left = [word for word, out in zip(own, gone, strict=True) if not out]
        found.append((doc_id, len(own), sum(gone), left))
    return sorted(found)


def test_shared_passages_stay_in_the_first_document_only(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "PART_WINDOWS", 500)
    rows = [*documents(), documents()[-1]]
    docs = frame(spark, rows).repartition(6)
    found = repeated_spans.remove_repeated_spans(docs, stored, window_words=13).collect()
    got = sorted((r["row"]["doc_id"], r["n_words"], r["n_removed"], words(r["kept_text"])) for r in found)
    assert got == plain_removal(rows, 13)
    assert sum(removed for _, _, removed, _ in got) > 1000


def test_documents_without_an_id_lose_nothing(spark):
    rows = [(None, prose(1, 50)), (None, prose(1, 50)), (9, prose(1, 50))]
    found = repeated_spans.remove_repeated_spans(frame(spark, rows), stored).collect()
    assert [r["n_removed"] for r in found] == [0, 0, 0]


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert simhash.near_duplicates(stored(simhash.fingerprints(empty), "prints")).count() == 0
    assert repeated_spans.remove_repeated_spans(empty, stored).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_vectors(vectors).count() == 0
