"""Byte-level BPE encoding and decoding of whole documents.

A document up to ``chunk_chars`` long is encoded as it is.  A longer one is
cut into overlapping chunks that separate tasks split into words.  Where the
splits of two neighbouring chunks agree on the start of a word, the chunks are
stitched: everything before that place belongs to the left piece, everything
after it to the right one.  The pieces are then encoded in parallel and their
ids joined in order.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.llm.arrow import id_lists, keyed, map_batches
from marginscope.llm.tokens import SPLIT_PATTERN, encode_text, rank_encoding


def encode_documents(
    docs: DataFrame, ranks_path: str, *, chunk_chars: int = 65_536, overlap_chars: int = 1_024
) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``token_ids`` (array of int).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  There is
    one result row per input row, repeated rows included.  A null or empty text
    has no tokens, and special tokens in a text are ordinary text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = _encode(rows.where(F.length("text") <= chunk_chars), "doc_id", ranks_path)

    long = rows.where(F.length("text") > chunk_chars).withColumn("digest", F.sha2("text", 256))
    pieces = _stitched_pieces(long, chunk_chars, overlap_chars)
    encoded = (
        _encode(pieces.repartition("digest", "piece"), "struct(digest, piece)", ranks_path)
        .groupBy("doc_id.digest")
        .agg(F.array_sort(F.collect_list(F.struct("doc_id.piece", "token_ids"))).alias("pieces"))
        .select("digest", F.flatten("pieces.token_ids").alias("token_ids"))
    )
    return short.unionByName(
        long.select("doc_id", "digest").join(encoded, "digest").select("doc_id", "token_ids")
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``: the bytes that each document's ``token_ids`` stand for, joined.

    Null ``token_ids`` decode to no bytes.
    """

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        to_bytes = rank_encoding(ranks_path).decode_bytes
        ids = batch.column("token_ids")
        decoded = pa.array([to_bytes(row or []) for row in ids.to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ids, decoded], ["doc_id", "token_ids", "decoded"]
        )

    return map_batches(
        encoded.select("doc_id", "token_ids"),
        decode,
        keyed(encoded, "token_ids array<int>, decoded binary"),
    )


def _encode(texts: DataFrame, key: str, ranks_path: str) -> DataFrame:
    """Ids of each row's text beside its key, which is called ``doc_id``."""
    rows = texts.select(F.expr(key).alias("doc_id"), "text")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [encode_text(ranks_path, text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), id_lists(ids)], ["doc_id", "token_ids"]
        )

    return map_batches(rows, encode, keyed(rows, "token_ids array<int>"))


def _stitched_pieces(long: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``digest``, ``piece``, ``text``: each distinct long text cut where words surely start."""
    chunks = (
        long.select(
            "digest",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars)),
                    lambda i: F.substring(
                        "text", i.cast("int") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)
                    ),
                )
            ).alias("chunk", "text"),
        )
        .dropDuplicates(["digest", "chunk"])
    )

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = [_word_starts(text, chunk_chars) for text in batch.column("text").to_pylist()]
        offsets = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                *batch.columns,
                pa.array([[p for p in own if p < overlap_chars] for own in starts], offsets),
                pa.array([[p - chunk_chars for p in own if p >= chunk_chars] for own in starts], offsets),
            ],
            ["digest", "chunk", "text", "head", "tail"],
        )

    in_order = Window.partitionBy("digest").orderBy("chunk")
    part = F.expr(
        f"substring(text, coalesce(cut, 0) + 1, {chunk_chars} + coalesce(next_cut, 0) - coalesce(cut, 0))"
    )
    return (
        map_batches(
            chunks, split, "digest string, chunk int, text string, head array<int>, tail array<int>"
        )
        .withColumn("cut", F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))))
        .withColumn("next_cut", F.lead("cut").over(in_order))
        # Chunks whose splits never agree in the overlap stay in one piece.
        .withColumn("piece", F.count("cut").over(in_order))
        .groupBy("digest", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", part.alias("part")))).alias("parts"))
        .select("digest", "piece", F.array_join("parts.part", "").alias("text"))
    )


def _word_starts(text: str, chunk_chars: int) -> list[int]:
    """Where the text's words start that begin with white space after a visible character.

    The last match may be cut short by the chunk's end and is left out.
    """
    starts = [match.start() for match in regex.finditer(SPLIT_PATTERN, text)][:-1]
    return [p for p in starts if p and text[p].isspace() and not text[p - 1].isspace()]
