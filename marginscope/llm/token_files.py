"""Token files: one zstandard frame per document, with a seek table at the end.

A file holds, in ascending ``doc_id`` order, one independent frame per
document with its ids as little-endian unsigned 32-bit integers, then two
skippable frames: the documents' ids, and a seek table in the public zstandard
seekable format with each frame's sizes and checksum.  Any zstandard tool can
decompress a whole file; ``read_document`` fetches a single frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginscope.llm.arrow import small_batches
from marginscope.llm.tokens import encode_text

SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_HEADER = struct.Struct("<II")
_NULL_ID = np.iinfo(np.int64).min


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int = 0
) -> DataFrame:
    """Encode all documents, end each with ``end_id``, and write them under ``folder``.

    ``folder`` is a new folder that all executors share.  Returns the manifest,
    one row per file, which is also stored in the folder.  A task that is run
    again writes new files; only those of the attempt that succeeded are in the
    manifest.  A null text is an empty document; rows with equal ids keep their
    own frames, ordered by text; rows without an id come first.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = struct.pack("<I", end_id)
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.tokens.zst"
        ids, sizes = [], []

        def frames() -> Iterator[bytes]:
            for batch in small_batches(batches):
                ids.extend(batch.column("doc_id").to_pylist())
                for text in batch.column("text").to_pylist():
                    tokens = encode_text(tokenizer_path, text) + end
                    sizes.append(len(tokens) // 4)
                    yield tokens

        write_frames(path, frames(), ids)
        if ids:
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_id": ids[:1], "last_id": ids[-1:],
                 "n_documents": [len(ids)], "n_tokens": [sum(sizes)]},
                schema=pa.schema([("path", pa.string()), ("first_id", pa.int64()),
                                  ("last_id", pa.int64()), ("n_documents", pa.int64()),
                                  ("n_tokens", pa.int64())]),
            )

    manifest = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "path string, first_id long, last_id long, n_documents long, n_tokens long")
    )
    manifest.write.parquet(f"{folder.rstrip('/')}/manifest")
    return spark.read.parquet(f"{folder.rstrip('/')}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start``, ``tokens``.

    ``start`` counts the ids of all documents before it, ``tokens`` holds its
    ids as little-endian unsigned 32-bit integers.  Each frame's checksum is
    verified.
    """
    # One row per file: a small table, whatever the number of documents.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "last_id", "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    files = manifest.select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    ).repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for ids, tokens in _slices(read_frames(path)):
                    sizes = [len(x) // 4 for x in tokens]
                    starts = start + np.cumsum([0, *sizes])
                    start = int(starts[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(starts[:-1], pa.int64()),
                         pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "tokens"],
                    )

    return files.mapInArrow(read, "doc_id long, start long, tokens binary")


def write_frames(path: str, frames: Iterable[bytes], ids: list[int | None]) -> None:
    """Write one frame per item of ``frames``; ``ids`` is complete once they are consumed."""
    import xxhash
    import zstandard

    entries = []
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    system, place = _system(path)
    with system.open_output_stream(place, compression=None) as out:
        for frame in frames:
            stored = compress(frame)
            checksum = xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF
            entries.append((len(stored), len(frame), checksum))
            out.write(stored)
        keys = np.array([_NULL_ID if i is None else i for i in ids], dtype="<i8").tobytes()
        out.write(_HEADER.pack(SKIPPABLE_MAGIC, len(keys)) + keys)
        entries.append((_HEADER.size + len(keys), 0, 0))
        table = np.array(entries, dtype=_ENTRY).tobytes()
        out.write(_HEADER.pack(SEEK_TABLE_MAGIC, len(table) + _FOOTER.size) + table)
        out.write(_FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))


def read_frames(path: str) -> Iterator[tuple[int | None, bytes]]:
    """Every document of a file in order: its id and its ids' bytes."""
    system, place = _system(path)
    with system.open_input_file(place) as file:
        ids, table = _seek_table(file)
        file.seek(0)
        for doc_id, entry in zip(ids, table, strict=True):
            yield (None if doc_id == _NULL_ID else int(doc_id)), _frame(file, entry)


def read_document(path: str, doc_id: int) -> list[bytes]:
    """The ids' bytes of the documents called ``doc_id``; other frames are not read."""
    system, place = _system(path)
    with system.open_input_file(place) as file:
        ids, table = _seek_table(file)
        places = np.cumsum(np.concatenate([[0], table["stored"].astype("i8")]))
        found = []
        for i in np.flatnonzero(ids == doc_id):
            file.seek(int(places[i]))
            found.append(_frame(file, table[i]))
        return found


def _system(path: str):
    """The file system of a path or URI, and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _seek_table(file) -> tuple[np.ndarray, np.ndarray]:
    size = file.size()
    file.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    table_at = size - _FOOTER.size - count * _ENTRY.itemsize
    file.seek(table_at)
    table = np.frombuffer(file.read(count * _ENTRY.itemsize), dtype=_ENTRY)
    keys = int(table[-1]["stored"]) - _HEADER.size
    file.seek(table_at - _HEADER.size - keys)
    return np.frombuffer(file.read(keys), dtype="<i8"), table[:-1]


@lru_cache(maxsize=1)
def _decompressor():
    import zstandard

    return zstandard.ZstdDecompressor()


def _frame(file, entry: np.void) -> bytes:
    import xxhash

    frame = _decompressor().decompress(file.read(int(entry["stored"])))
    if xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF != entry["checksum"]:
        raise ValueError("a frame does not match its checksum")
    return frame


def _slices(
    documents: Iterator[tuple[int | None, bytes]], most_bytes: int = 16 << 20
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    ids, tokens, size = [], [], 0
    for doc_id, frame in documents:
        ids.append(doc_id)
        tokens.append(frame)
        size += len(frame)
        if size >= most_bytes:
            yield ids, tokens
            ids, tokens, size = [], [], 0
    if ids:
        yield ids, tokens
