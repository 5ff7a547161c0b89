"""Removal of repeated passages by suffix buckets.

A passage of ``length`` bytes that starts at more than one place is removed
wherever it stands.  The places are found the way a suffix array sorts
suffixes by bucket-pointer refinement.  Suffixes first fall into buckets by
their leading eight bytes.  A bucket is refined by the buckets that its
members' suffixes have further on: the identifier of 16 bytes is made of two
identifiers of 8, that of 32 of two of 16, and so on, each level using what
the one before has updated.  Identifiers are hashes of content, so equal
strings get equal ones on every executor without a global numbering.

Sorting every suffix of a large corpus would move many times its size.  Two
observations keep what is shuffled small:

* Each window of ``length`` bytes is represented by the suffix with the
  smallest leading bucket inside it, which is the same in every copy.
  Neighbouring windows mostly share it; they form a cell, and a cell is
  settled as a whole: nothing in it repeats if the bytes common to its
  windows (the core) are unique, everything does if the bytes spanned by
  them (the hull) repeat.
* Only cells that are neither, those at the ends of repeated passages, are
  refined down to single windows.

Identifiers have 64 bits and take part in comparisons together with a second
one where cells are settled, so an accidental match is not to be expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.frames import joined_bytes, same_id, slices, stored, texts_of

#: Bytes of a leading bucket.
GRAM = 8
#: Offsets between a window and its representative that one cell covers.
CELL = 64

_ODD, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of strings from those of their beginnings and of a later offset."""
    x = (first ^ (first >> np.uint64(31))) * _ODD + later
    x = (x ^ (x >> np.uint64(29))) * _STIR
    return x ^ (x >> np.uint64(32))


def leading_buckets(data: np.ndarray) -> np.ndarray:
    """Identifier of the eight bytes at every position that has so many."""
    codes = data.astype(np.uint64)
    for step in (1, 2, 4):
        codes = codes[:-step] | codes[step:] << np.uint64(8 * step)
    return refine(codes, np.uint64(GRAM))


def buckets(leading: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the ``length`` bytes at positions ``at``; the two halves may overlap."""
    if length == GRAM:
        return leading[at]
    half = GRAM
    while half * 2 < length:
        half *= 2
    return refine(buckets(leading, at, half), buckets(leading, at + (length - half), half))


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: len(keys) - width + 1], from_left[width - 1 : len(keys)])


def cells_of(data: np.ndarray, ends: np.ndarray, text_ids: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Cells of the windows of several texts that lie one after the other.

    ``data`` needs ``2 * length`` bytes of padding.  Returns for each cell
    the number of its text, its first and last window (positions in the
    text), and the identifiers of its core and hull.  A hull that leaves the
    text is only like that of the same cell in an equal text.
    """
    starts, total = np.r_[0, ends[:-1]], int(ends[-1])
    leading = leading_buckets(data)
    keys = leading & np.uint64(0xFFFFFFFF00000000) | np.arange(len(leading), dtype=np.uint64)
    chosen = (_smallest(keys, length - GRAM + 1)[:total] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    window = np.arange(total)
    text = np.repeat(np.arange(len(ends)), ends - starts)
    whole = ends[text] - window >= length
    cell = chosen * length + (chosen - window) // CELL
    first = np.flatnonzero(whole & np.r_[True, (cell[1:] != cell[:-1]) | ~whole[:-1]])
    size = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
    text, anchor = text[first], chosen[first]
    low = (anchor - first) // CELL * CELL
    high = np.minimum(low + CELL - 1, length - GRAM)
    core, hull = np.empty(len(first), np.uint64), np.empty(len(first), np.uint64)
    for end in np.unique(high):  # one for each cell of a representative
        here = high == end
        begin = int(low[here][0])
        at, reach = anchor[here] - end, length + int(end) - begin
        inside = (at >= starts[text[here]]) & (at + reach <= ends[text[here]])
        core[here] = buckets(leading, anchor[here] - begin, length - int(end) + begin)
        alone = refine(text_ids[text[here]], (first[here] - starts[text[here]]).astype(np.uint64))
        hull[here] = np.where(inside, buckets(leading, np.where(inside, at, 0), reach), alone)
    offset = starts[text]
    return {"text": text, "first": first - offset, "last": first + size - 1 - offset, "core": core, "hull": hull}


def windows_of(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the windows that start at the given positions."""
    return buckets(leading_buckets(data), at, length)


def _runs(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of window starts that follow each other without a gap."""
    if not len(text):
        return text, first, last
    new = np.r_[True, (text[1:] != text[:-1]) | (first[1:] != last[:-1] + 1)]
    return text[new], first[new], last[np.r_[new[1:], True]]


def _with_known(text: np.ndarray, first: np.ndarray, last: np.ndarray, ids: np.ndarray, hulls: np.ndarray,
                text_ids: np.ndarray) -> list[np.ndarray]:
    """Settle what repeats within a slice before anything is shuffled.

    One of several equal strings goes on to be compared with other slices,
    already known to repeat; the others only leave the span they cover.  So
    a string that a large share of all texts has is sent once per slice.
    """
    order = np.lexsort((hulls, ids))
    same = np.r_[False, (ids[order][1:] == ids[order][:-1]) & (hulls[order][1:] == hulls[order][:-1])]
    again = np.zeros(len(ids), bool)
    again[order] = same
    known = np.zeros(len(ids), bool)
    known[order] = same | np.r_[same[1:], False]
    spans = _runs(text[again], first[again], last[again])
    filler = refine(text_ids[spans[0]], spans[1].astype(np.uint64))
    stay = ~again
    join = lambda a, b: np.concatenate([a[stay], b])
    return [
        join(text, spans[0]), join(first, spans[1]), join(last, spans[2]), join(ids, filler), join(hulls, filler),
        join(known, np.ones(len(filler), bool)),
    ]


def _rows(part: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
    text, first, last, ids, hulls, known = found
    take = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id").take(take), part.column("text_key").take(take), pa.array(first.astype(np.int32)),
            pa.array(last.astype(np.int32)), pa.array(ids.view(np.int64)), pa.array(hulls.view(np.int64)), pa.array(known),
        ],
        ["doc_id", "text_key", "first", "last", "core", "hull", "known"],
    )


CANDIDATES = "text_key long, first int, last int, core long, hull long, known boolean"


def _cells(texts: DataFrame, length: int, doc_id: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, ends = joined_bytes(part.column("text"), 2 * length)
            text_ids = part.column("text_key").to_numpy().view(np.uint64)
            c = cells_of(data, ends, text_ids, length)
            yield _rows(part, _with_known(c["text"], c["first"], c["last"], c["core"], c["hull"], text_ids))

    return texts.mapInArrow(cut, f"doc_id {doc_id}, {CANDIDATES}")


def _single_windows(texts: DataFrame, length: int, doc_id: str) -> DataFrame:
    """Windows of the spans in ``open``, each a candidate of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, ends = joined_bytes(part.column("text"), 2 * length)
            starts = np.r_[0, ends[:-1]]
            text_ids = part.column("text_key").to_numpy().view(np.uint64)
            spans = part.column("open")
            counts = spans.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(counts)), counts)
            first, last = (spans.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            n = last - first + 1
            text, at = np.repeat(text, n), np.arange(n.sum()) + np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n)
            ids = windows_of(data, at + starts[text], length)
            yield _rows(part, _with_known(text, at, at, ids, ids, text_ids))

    return texts.mapInArrow(cut, f"doc_id {doc_id}, {CANDIDATES}")


def _settled(candidates: DataFrame) -> DataFrame:
    """Compare candidates: ``repeats`` if the whole hull does, ``open`` if only its core does for certain.

    Where the hulls of a bucket differ, one candidate of each hull stays
    open, whether it repeats or not, so that every string of the bucket takes
    part in the next refinement.
    """
    bucket = Window.partitionBy("core")
    ordered = bucket.orderBy("hull")
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    like_before = F.coalesce(F.lag("hull").over(ordered) == F.col("hull"), F.lit(False))
    like_after = F.coalesce(F.lead("hull").over(ordered) == F.col("hull"), F.lit(False))
    return (
        candidates.withColumn("like_before", like_before)
        .withColumn("like_after", like_after)
        .withColumn("mixed", F.first("hull").over(everyone) != F.last("hull").over(everyone))
        .select(
            "doc_id", "text_key", "first", "last",
            (F.col("known") | F.col("like_before") | F.col("like_after")).alias("repeats"),
            (F.col("mixed") & ~F.col("like_before")).alias("open"),
        )
        .where("repeats or open")
    )


def _spans_by_text(settled: DataFrame, *flags: str) -> DataFrame:
    """Spans of window starts of each document, one array per flag."""
    span = F.struct("first", "last")
    return settled.groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key")).agg(
        *(F.collect_list(F.when(F.col(f), span)).alias(f) for f in flags)
    )


def _of_text(spans: DataFrame):
    return (F.col("text_key") == spans["span_key"]) & same_id(F.col("doc_id"), spans["span_id"])


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take repeated passages out of every text: (doc_id, n_bytes, kept, begins, ends).

    Texts are compared as UTF-8 bytes.  A byte goes if it lies in a string of
    ``length`` bytes that also starts anywhere else, in the same or another
    text; all occurrences go, and overlapping ones count.  ``kept`` is what
    remains, as bytes since a cut can fall inside a character; ``begins`` and
    ``ends`` are the removed runs.  Texts shorter than ``length`` stay whole.
    ``length`` must be at least 137, so that a cell's core holds a bucket.
    """
    if length < 2 * CELL + GRAM + 1:
        raise ValueError(f"length must be at least {2 * CELL + GRAM + 1}")
    texts = texts_of(docs, id_column, text_column).withColumn("text_key", F.xxhash64("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    by_cell = stored(_spans_by_text(_settled(_cells(texts, length, doc_id)), "repeats", "open"))
    unsettled = by_cell.where(F.size("open") > 0).select("span_id", "span_key", "open")
    refined = texts.join(unsettled, _of_text(unsettled)).select("doc_id", "text", "text_key", "open")
    by_window = _settled(_single_windows(refined, length, doc_id)).where("repeats")
    spans = stored(
        by_cell.select("span_id", "span_key", "repeats").unionByName(_spans_by_text(by_window, "repeats"))
        .groupBy("span_id", "span_key").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, found in zip(part.column("text").cast(pa.large_binary()).to_pylist(), part.column("repeats")):
                data = np.frombuffer(text, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid and len(found):
                    np.add.at(edges, found.values.field(0).to_numpy(), 1)
                    np.add.at(edges, found.values.field(1).to_numpy() + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                change = np.diff(np.r_[0, gone.astype(np.int8), 0])
                rows.append((len(text), data[~gone].tobytes(), np.flatnonzero(change > 0), np.flatnonzero(change < 0)))
            size, kept, begins, ends = zip(*rows)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(begins, longs), pa.array(ends, longs)],
                ["doc_id", "n_bytes", "kept", "begins", "ends"],
            )

    return texts.join(spans, _of_text(spans), "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, f"doc_id {doc_id}, n_bytes long, kept binary, begins array<long>, ends array<long>"
    )
