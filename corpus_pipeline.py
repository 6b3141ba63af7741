"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept.  All but the last return the
columns of their input; ``run`` stores each stage's result before the next one
reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.llm import language, line_rules, packing, repeated_spans, simhash
from marginscope.llm.arrow import as_key
from marginscope.llm.storage import stored, table
from marginscope.llm.tokens import TOKENIZER_FILE, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those whose language the model can't tell.

    The model is fitted on the documents' own ``lang``, where it is given.
    """
    model = language.train(docs)
    return language.identify(as_key(docs), model).where("not rejected").select("doc_id.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are no text, and documents of which too little is left.

    Null and empty texts have nothing left; of repeated rows each is judged by itself.
    """
    cleaned = line_rules.clean_documents(as_key(docs)).where("kept")
    return _with_text(cleaned.select("doc_id.*", F.col("clean_text").alias("_new_text")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id are kept; rows with the same id count as one document.
    """
    prints = stored(simhash.fingerprints(docs, shingle_words=3), "fingerprints")
    groups = simhash.near_duplicates(prints, radius=2)
    surplus = stored(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(surplus, "doc_id", "left_anti").select([F.col(f"`{name}`") for name in docs.columns])


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that a document with a smaller id has; all documents stay.

    Null and empty texts have none.  Rows with the same id, or without one, keep theirs.
    """
    cleaned = repeated_spans.remove_repeated_spans(docs, stored, window_words=13)
    return _with_text(cleaned.select("row.*", F.col("kept_text").alias("_new_text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens.

    Null and empty texts are packed as their end token; repeated rows are packed each.
    """
    pieces = packing.token_pieces(docs, tokenizer_path(TOKENIZER_FILE), capacity=2048)
    return packing.pack(stored(pieces.drop("tokens"), "pieces"), capacity=2048)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("shared passages", remove_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text in ``_new_text``, and its length where there is one."""
    new = {"text": F.col("_new_text"), "n_chars": F.length("_new_text").cast("long")}
    return changed.select([new.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns])
