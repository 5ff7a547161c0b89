"""Near-duplicate groups by SimHash.

A document's fingerprint takes the majority, bit by bit, over the hashes of
its word shingles.  Fingerprints that differ in few bits belong together.
They are found by multi-index hashing: the fingerprint is cut into segments,
and each table holds all fingerprints by the segments left when one is taken
out.  For every fingerprint the codes within a small Hamming ball of these
segments are enumerated and looked up, and what the table returns is
verified by its complete distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import same_id, slices, stored, texts_of
from funnelworks.operators.graph import connected_components

HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
#: Shingles whose bits are counted at once, so a long text needs no more memory.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: ASCII letters in lower case, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) for rows (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary())
            codes = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), codes], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {doc_id}, fingerprint long")


def signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def lookups(max_bits: int) -> list[tuple[int, int, int]]:
    """What to look up for a fingerprint: (segment left out, bits kept by that segment's table, bits to flip).

    Two fingerprints are found in the table without the segment in which they
    differ most, the first such if several are.  The other segments then
    share few differing bits, and only these small balls are enumerated.
    """
    found = []
    for out in range(SEGMENTS):
        inside = range(out * SEGMENT_BITS, (out + 1) * SEGMENT_BITS)
        others = [b for b in range(64) if b not in inside]
        for flips in range(max_bits + 1):
            left = max_bits - flips  # differing bits that the segment left out can still have
            for bits in combinations(others, flips) if left or not flips else ():
                per_segment = Counter(b // SEGMENT_BITS for b in bits)
                if all(n + (segment < out) <= left for segment, n in per_segment.items()):
                    found.append((out, signed(sum(1 << b for b in others)), signed(sum(1 << b for b in bits))))
    return found


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst), both directions, between all fingerprints within ``max_bits`` of each other.

    ``codes`` has one row per distinct fingerprint.  An entry of a table holds
    fingerprints that agree in three of four segments.
    """
    found = lookups(max_bits)
    tables = dict((out, kept) for out, kept, _ in found)
    table = codes.select(
        F.col("fingerprint").alias("dst"), F.posexplode(F.array(*[F.lit(kept).cast("long") for kept in tables.values()])).alias("segment", "kept")
    ).select("dst", "segment", F.col("dst").bitwiseAND(F.col("kept")).alias("entry"))
    wanted = F.array(*[
        F.struct(F.lit(out).alias("segment"), F.lit(kept).cast("long").alias("kept"), F.lit(flip).cast("long").alias("flip"))
        for out, kept, flip in found
    ])
    own = F.col("src").bitwiseAND(F.col("kept"))
    # Of two fingerprints in different entries, the one in the lower entry looks up the other.
    looked_up = codes.select(F.col("fingerprint").alias("src"), F.inline(wanted)).withColumn(
        "entry", own.bitwiseXOR(F.col("flip"))
    ).where((F.col("entry") > own) | (F.col("flip") == 0)).select("src", "segment", "entry")
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    # Spark sizes both sides by ``codes`` and not by the many rows made of each, so it would broadcast far too much.
    links = looked_up.join(table.hint("merge"), ["segment", "entry"]).where((F.col("src") != F.col("dst")) & (distance <= max_bits))
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.select(F.inline(both)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group near copies: (doc_id, fingerprint, component_id), one row per document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over
    links, NULL only if the whole group has no id.  Texts shorter than a
    shingle are hashed whole; texts without words have fingerprint 0.
    """
    prints = stored(fingerprints(texts_of(docs, id_column, text_column), shingle_words))
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(near_links(codes, max_bits)).select(
        F.col("node").alias("fingerprint"), "label"
    )
    # Stored fingerprints take little space on disk but much in a broadcast, and there are as many as documents.
    labelled = stored(codes.hint("merge").join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    ))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_code = labelled.hint("merge").join(groups, "label").select("fingerprint", "component_id")
    return prints.hint("merge").join(of_code, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_survivors(groups: DataFrame) -> DataFrame:
    """Mark the document that stays of each group: the one with the smallest id."""
    return groups.withColumn("kept", same_id(F.col("doc_id"), F.col("component_id")))
