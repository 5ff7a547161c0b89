"""Exact deduplication with counting quotient filters.

Every partition of the corpus builds a counting quotient filter over the
64-bit fingerprints of its texts: a fingerprint's high bits (the quotient)
name a run, the rest (the remainder) is kept sorted inside the run next to
its count.  Filters of different partitions merge without loss by merging
the sorted remainders of equal runs and adding their counts.  A fingerprint
counted once belongs to a unique text; texts whose fingerprint has a higher
count are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import merge_counts, same_id, texts_of

#: Fingerprints that one merged run of a filter holds on average.
RUN_LENGTH = 1 << 17


def quotient_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One counting quotient filter per partition, as rows (quotient, remainders, counts).

    ``fingerprints`` has one long column; both binary columns hold
    little-endian 64-bit integers, ``remainders`` sorted and distinct.
    """
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            seen, counts = merge_counts(np.concatenate([seen, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        if not len(seen):
            return
        quotients = seen >> shift if quotient_bits else np.zeros(len(seen), np.uint64)
        remainders = seen - (quotients << shift) if quotient_bits else seen
        starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
        ends = np.r_[starts[1:], len(seen)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[starts].astype(np.int64)),
                pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    return fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the filters; return the fingerprints counted more than once (fingerprint, n)."""
    shift = 64 - quotient_bits

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge_counts(
            np.concatenate([np.frombuffer(x, np.uint64) for x in runs["remainders"]]),
            np.concatenate([np.frombuffer(x, np.int64) for x in runs["counts"]]),
        )
        high = np.uint64((int(runs["quotient"].iloc[0]) << shift) % (1 << 64)) if quotient_bits else np.uint64(0)
        often = counts > 1
        return pd.DataFrame({"fingerprint": (remainders[often] + high).view(np.int64), "n": counts[often]})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, n long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group equal texts: (doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Of equal texts the row with the largest id stays; a NULL id counts as
    the smallest.  Rows that repeat the id that stays are the same document
    and stay with it.
    """
    texts = texts_of(docs, id_column, text_column)
    runs = max(1, docs.count() // RUN_LENGTH)
    bits = (runs - 1).bit_length()
    repeated = repeated_fingerprints(quotient_filters(texts.select(F.xxhash64("text")), bits), bits)
    candidates = texts.withColumn("fingerprint", F.xxhash64("text")).join(repeated, "fingerprint", "left_semi")
    groups = (
        candidates.groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    hashed = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    found = hashed.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        same_id(F.col("doc_id"), keep_id).alias("kept"),
        "text_sha256",
    )
