"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.sinks import work_dir

SLICE_BYTES = 4 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(stored_table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a stored table for broadcast if it is known to be small; Spark decides otherwise."""
    return F.broadcast(stored_table) if stored_table.count() <= max_rows else stored_table


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text) of the documents, NULL texts as empty ones."""
    return docs.select(
        docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )


def same_id(left: Column, right: Column) -> Column:
    """Equality of ids in which NULL equals NULL."""
    return left.eqNullSafe(right)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one slice holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(column: pa.Array, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array followed by ``padding`` zeros, and each text's end in it."""
    texts = column.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(int(offsets[-1] - offsets[0]) + padding, np.uint8)
    if offsets[-1] > offsets[0]:
        data[: offsets[-1] - offsets[0]] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:] - offsets[0]


def merge_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with their summed counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[first], np.add.reduceat(counts, first)
