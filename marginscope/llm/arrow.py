"""Moving texts and binary results between Spark rows and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows handled at once, so that a batch of long texts stays small in memory.
SLICE_ROWS = 256


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to every small batch of ``df``; its columns follow ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield function(batch)

    return df.mapInArrow(run, schema)


def id_lists(blocks: list[bytes]) -> pa.ListArray:
    """Token ids stored as unsigned 32-bit integers, as one list of ints per block."""
    ends = np.cumsum([0, *map(len, blocks)]) // 4
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(blocks), dtype="<i4"))
    )


def as_key(docs: DataFrame) -> DataFrame:
    """``text``, and all columns of ``docs`` in ``doc_id``: what keeps a row whole through an operator."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc_id"), "text")


def keyed(rows: DataFrame, columns: str) -> StructType:
    """Schema of results beside the ``doc_id`` of ``rows``."""
    own = StructType().add("doc_id", rows.schema["doc_id"].dataType)
    return StructType([*own, *StructType.fromDDL(columns)])
