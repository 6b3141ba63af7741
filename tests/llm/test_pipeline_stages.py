"""Each stage of the document pipeline, on odd and repeated rows with columns of clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marginscope.llm.storage import stored
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `row.x` string"
SHARED = prose(900, 60)


def _rows() -> list[tuple]:
    texts = {
        1: prose(1, 200), 2: prose(1, 200), 3: prose(3, 150), 4: None, 5: "", 6: " \n\t ",
        7: prose(7, 60_000, vocabulary=5000), 8: f"{prose(8, 100)} {SHARED} {prose(80, 100)}",
        9: f"{prose(9, 100)} {SHARED} {prose(90, 100)}", 10: "12 34 !!",
    }
    rows = [(i, text, "en", "web", None if text is None else len(text), "x", "y") for i, text in texts.items()]
    return [*rows, rows[2], (None, prose(11, 120), "en", "web", 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return stored(spark.createDataFrame(_rows(), SCHEMA), "documents")


def _kept(spark, docs, name: str) -> list[tuple]:
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.columns == docs.columns
    return sorted(map(tuple, result.collect()), key=repr)


def test_texts_without_letters_have_no_language(spark, docs):
    kept = _kept(spark, docs, "language identification")
    assert kept == sorted((r for r in _rows() if r[0] not in (4, 5, 6, 10)), key=repr)


def test_rules_keep_prose_and_reject_what_is_no_text(spark, docs):
    kept = {row[0] for row in _kept(spark, docs, "quality rules")}
    assert kept == {1, 2, 3, 7, 8, 9, None}


def test_one_document_of_each_group_stays(spark, docs):
    kept = _kept(spark, docs, "near-duplicates")
    # Texts without words are copies of each other; so are the rows that document 3 has twice.
    assert kept == sorted((r for r in _rows() if r[0] not in (2, 5, 6)), key=repr)


def test_shared_passages_stay_in_the_first_document_only(spark, docs):
    kept = {row[0]: row for row in _kept(spark, docs, "shared passages")}
    assert len(kept) == 11
    assert kept[8][1] == dict(r[:2] for r in _rows())[8]
    assert kept[9][1] == f"{prose(9, 100)} {prose(90, 100)}".replace("\n", " ")
    assert kept[9][4] == len(kept[9][1])
    assert not kept[2][1] and kept[4][1] in (None, "")


def test_every_row_is_packed(spark, docs):
    placed = dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").collect()
    assert {row["doc_id"] for row in placed} == {row[0] for row in _rows()}
    assert sum(row["doc_id"] == 3 for row in placed) == 2
    assert [row["length"] for row in placed if row["doc_id"] in (4, 5)] == [1, 1]


def test_no_documents(spark):
    empty = stored(spark.createDataFrame([], SCHEMA), "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
