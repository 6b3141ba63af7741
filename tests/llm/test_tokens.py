"""Encoding, token files and packing give what the tokenizer libraries give for whole texts."""

from __future__ import annotations

import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginscope.llm import byte_pairs, packing, token_files
from marginscope.llm.storage import new_folder, stored
from marginscope.llm.tokens import (
    RANKS_FILE,
    TOKENIZER_FILE,
    encode_text,
    rank_encoding,
    tokenizer_path,
)
from tests.llm.corpus import documents, frame

RANKS = tokenizer_path(RANKS_FILE)
TOKENIZER = tokenizer_path(TOKENIZER_FILE)


def expected(text: str | None) -> list[int]:
    return rank_encoding(RANKS).encode_ordinary(text or "")


def as_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizers_library(library):
    for text in [*(text for _, text in documents()), " " * 1_200_000, "a" + "\n " * 90_000 + "b"]:
        assert as_ids(encode_text(TOKENIZER, text)) == library(text)


@given(st.text(st.sampled_from("ab1é日!'s \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\0"), max_size=40) | st.text(max_size=40))
def test_any_text_has_the_ids_of_the_tokenizers_library(library, text):
    assert as_ids(encode_text(TOKENIZER, text)) == library(text)


def test_a_vocabulary_with_another_order_of_merges_is_refused(tmp_path):
    file = tmp_path / "own.json"
    model = {"vocab": {"a": 0, "b": 1, "ab": 2, "ba": 3}, "merges": ["b a", "a b"]}
    file.write_text(json.dumps({"model": model}))
    with pytest.raises(ValueError):
        encode_text(str(file), "ab")


@pytest.mark.parametrize("chunk_chars", [60, 100_000])
def test_chunks_are_stitched_without_a_trace(spark, chunk_chars):
    rows = [*documents(), documents()[-1], (None, "no id"), (None, "no id " * 50)]
    encoded = byte_pairs.encode_documents(
        frame(spark, rows), RANKS, chunk_chars=chunk_chars, overlap_chars=20
    )
    found = byte_pairs.decode_documents(encoded, RANKS).collect()
    got = sorted((r["doc_id"] or -1, r["token_ids"], bytes(r["decoded"]).decode()) for r in found)
    assert got == sorted((i or -1, expected(text), text or "") for i, text in rows)


def test_token_files_hold_all_documents_in_order(spark):
    rows = documents()
    folder = new_folder(spark, "tokens")
    manifest = token_files.write_token_files(frame(spark, rows[::-1]), folder, TOKENIZER)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for doc_id, text in rows:
        ids = [*expected(text), 0]
        assert (found[doc_id]["start"], as_ids(found[doc_id]["tokens"])) == (start, ids)
        start += len(ids)

    path = manifest.first()["path"]
    doc_id = manifest.first()["last_id"]
    assert [as_ids(x) for x in token_files.read_document(path, doc_id)] == [
        [*expected(dict(rows)[doc_id]), 0]
    ]
    assert token_files.read_document(path, -5) == []


def test_a_damaged_frame_is_noticed(tmp_path):
    path = str(tmp_path / "one.tokens.zst")
    token_files.write_frames(path, [b"abcdefgh" * 9], [4])
    assert [x for x in token_files.read_frames(path)] == [(4, b"abcdefgh" * 9)]
    content = bytearray((tmp_path / "one.tokens.zst").read_bytes())
    content[12] ^= 1
    (tmp_path / "one.tokens.zst").write_bytes(content)
    with pytest.raises(Exception):
        list(token_files.read_frames(path))


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = [*documents(), documents()[3]]
    pieces = stored(packing.token_pieces(frame(spark, rows), TOKENIZER, capacity=64), "pieces")
    placed = packing.pack(pieces, capacity=64)
    found = placed.collect()
    by_sequence: dict[int, list] = {}
    by_document: dict[int, list[int]] = {}
    for row in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for own in by_sequence.values():
        ends = np.cumsum([0, *(r["length"] for r in own)])
        assert [r["offset"] for r in own] == ends[:-1].tolist() and ends[-1] <= 64
    for row in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        by_document.setdefault(row["doc_id"], []).extend(as_ids(row["tokens"]))
    repeated = rows[-1][0]
    for doc_id, text in rows:
        assert by_document[doc_id] == [*expected(text), 0] * (2 if doc_id == repeated else 1)

    tokens = {r["sequence_id"]: as_ids(r["tokens"]) for r in packing.sequences(placed).collect()}
    for sequence, own in by_sequence.items():
        assert tokens[sequence] == [i for r in own for i in as_ids(r["tokens"])]


@pytest.mark.parametrize("spread", [0.5, 1.2])
def test_packing_comes_close_to_the_least_number_of_sequences(spread):
    rng = np.random.default_rng(3)
    lengths = np.clip(rng.lognormal(6.2, spread, 20_000), 1, 2048).astype(int)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    packed = packing.plan(histogram, 2048)
    used: dict[int, int] = {}
    for alike in packed:
        for length, _, _ in alike.held:
            used[length] = used.get(length, 0) + alike.count
    assert used == histogram
    assert sum(alike.count for alike in packed) <= 1.01 * lengths.sum() / 2048 + 1


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert byte_pairs.encode_documents(empty, RANKS).count() == 0
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(empty, folder, TOKENIZER)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack(stored(packing.token_pieces(empty, TOKENIZER), "pieces")).count() == 0
