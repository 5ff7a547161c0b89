"""Benchmark decontamination with a stored positional inverted index.

Documents are indexed in segments.  A segment holds the postings of its own
documents: for every term the sorted positions at which it occurs.  The index
is written once and then searched for any number of test items.

Phrases of the test items are filed under the term that is rarest among the
items.  A segment looks up the terms it shares with the items and tries only
the phrases filed under them: starting with the shortest list of postings,
positions are shifted by each term's place in the phrase and intersected, for
many phrases at a time.  The same walk finds proximity matches, in which words
stand a few places off.

Items are searched in blocks of bounded size, so what a task holds of them
does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import slices, stored, texts_of

WINDOW_WORDS = 10
#: Places a word may be off in a proximity match.
TOLERANCE = 2
#: Bytes of text in one segment of the index.
SEGMENT_BYTES = 4 << 20
#: Bytes of item texts searched in one pass over the index.
BLOCK_BYTES = 4 << 20
#: Places compared at a time while postings are intersected.
MAX_PLACES = 1 << 20
#: A word is a run of digits, letters a to z and bytes beyond ASCII, in lower case; all else parts words.
LEVELLED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def word_count(text: Column) -> Column:
    """Number of words as :func:`words_of` finds them."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LEVELLED).split()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for each i."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Phrases:
    """Distinct phrases of a block of test items, as numbers of terms."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window = window
        self.terms: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        numbers = {name: number for number, name in enumerate(self.names)}
        words, at = [np.empty(0, np.int32)], 0
        phrases: dict[bytes, int] = {}
        starts, sizes, owners = [], [], set()
        for name, text in items:
            own = np.array([self.terms.setdefault(w, len(self.terms)) for w in words_of(text.encode())], np.int32)
            for start in range(max(1, len(own) - window + 1) if len(own) else 0):
                phrase = own[start : start + window]
                number = phrases.setdefault(phrase.tobytes(), len(phrases))
                if number == len(starts):
                    starts.append(at + start)
                    sizes.append(len(phrase))
                owners.add((number, numbers[name]))
            words.append(own)
            at += len(own)
        self.words = np.concatenate(words)
        self.starts, self.sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
        owned = np.array(sorted(owners), np.int64).reshape(-1, 2)
        self.owners, self.owner_bounds = owned[:, 1], np.searchsorted(owned[:, 0], np.arange(len(starts) + 1))
        terms = self.words[self.starts[:, None] + self.places(np.arange(len(starts)))]
        uses = np.bincount(self.words, minlength=len(self.terms))
        rarest = np.take_along_axis(terms, uses[terms].argmin(axis=1)[:, None], axis=1)[:, 0]
        self.filed = np.argsort(rarest, kind="stable")
        self.filed_bounds = np.searchsorted(rarest[self.filed], np.arange(len(self.terms) + 1))

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """Places of the words of each phrase; short phrases repeat their last place."""
        return np.minimum(np.arange(self.window), self.sizes[chosen, None] - 1)


class Segment:
    """Postings of one segment for the terms of some phrases, with a gap between its documents."""

    def __init__(self, terms: bytes, counts: bytes, steps: bytes, n_words: np.ndarray, phrases: Phrases, slack: int) -> None:
        self.phrases = phrases
        gap = phrases.window + 2 * slack
        ends = np.cumsum(n_words)
        self.starts = ends - n_words + gap * np.arange(1, len(n_words) + 1)
        self.length = int(ends[-1]) + gap * (len(n_words) + 1)
        known = np.array([phrases.terms.get(term, -1) for term in terms.split()], np.int64)
        counts = np.frombuffer(counts, np.int32).astype(np.int64)
        shared = known >= 0
        positions = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)
        positions = positions[ranges((np.cumsum(counts) - counts)[shared], counts[shared])]
        positions += gap * (np.searchsorted(ends, positions, side="right") + 1)
        self.sizes = np.zeros(len(phrases.terms), np.int64)
        self.sizes[known[shared]] = counts[shared]
        self.first = np.cumsum(self.sizes) - self.sizes
        # One sorted list for all terms; its last entry is beyond any posting.
        postings = np.sort(np.repeat(known[shared], counts[shared]) * self.length + positions)
        self.postings = np.append(postings, np.iinfo(np.int64).max)

    def candidates(self) -> Iterator[np.ndarray]:
        """Phrases all of whose terms occur, in portions with a bounded number of places to compare."""
        bounds, present = self.phrases.filed_bounds, np.flatnonzero(self.sizes)
        chosen = self.phrases.filed[ranges(bounds[present], bounds[present + 1] - bounds[present])]
        for part in np.array_split(chosen, len(chosen) * self.phrases.window // MAX_PLACES + 1):
            sizes = self.sizes[self.phrases.words[self.phrases.starts[part, None] + self.phrases.places(part)]]
            fewest = sizes.min(axis=1, initial=np.iinfo(np.int64).max)
            part, fewest = part[fewest > 0], fewest[fewest > 0]
            cuts = np.flatnonzero(np.diff(np.cumsum(fewest) // MAX_PLACES)) + 1
            yield from (p for p in np.split(part, cuts) if len(p))

    def agree(self, terms: np.ndarray, places: np.ndarray, rows: np.ndarray, begins: np.ndarray,
              slack: int) -> tuple[np.ndarray, np.ndarray]:
        """The (row, begin) pairs whose words all stand at most ``slack`` off their places."""
        for column in range(terms.shape[1]):
            lowest = terms[rows, column] * self.length + begins + places[rows, column] - slack
            stands = self.postings[np.searchsorted(self.postings, lowest)] <= lowest + 2 * slack
            rows, begins = rows[stands], begins[stands]
        return rows, begins

    def find(self, tolerance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(phrases, begins) of exact matches, then of matches with words up to ``tolerance`` off."""
        for chosen in self.candidates():
            places = self.phrases.places(chosen)
            terms = self.phrases.words[self.phrases.starts[chosen, None] + places].astype(np.int64)
            order = np.argsort(self.sizes[terms], axis=1, kind="stable")
            terms, places = np.take_along_axis(terms, order, axis=1), np.take_along_axis(places, order, axis=1)
            counts = self.sizes[terms[:, 0]]
            rows = np.repeat(np.arange(len(chosen)), counts)
            begins = self.postings[ranges(self.first[terms[:, 0]], counts)] % self.length - places[rows, 0]
            # The word looked up first may itself be off, so others may be twice as far from it.
            rows, begins = self.agree(terms, places, rows, begins, 2 * tolerance)
            exact, exact_begins = self.agree(terms, places, rows, begins, 0)
            shifted = [self.agree(terms, places, rows, begins + by, tolerance) for by in range(-tolerance, tolerance + 1)]
            near, near_begins = (np.concatenate(x) for x in zip(*shifted))
            yield chosen[exact], exact_begins, chosen[near], near_begins

    def items(self, phrases: np.ndarray, begins: np.ndarray, tolerance: int = 0) -> np.ndarray:
        """Distinct items of the matched phrases per document, as document * number of items + item."""
        # A proximity match may begin up to the tolerance before its document.
        docs = np.searchsorted(self.starts, begins + tolerance, side="right") - 1
        matches = np.unique(docs * len(self.phrases.starts) + phrases)
        docs, phrases = np.divmod(matches, len(self.phrases.starts))
        bounds = self.phrases.owner_bounds
        counts = bounds[phrases + 1] - bounds[phrases]
        return np.unique(np.repeat(docs, counts) * len(self.phrases.names) + self.phrases.owners[ranges(bounds[phrases], counts)])


def index_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write the positional index of all words of the documents and return it, one row per segment.

    ``docs`` and ``n_words`` are the ids of the segment's documents and their
    numbers of words.  ``terms`` are its distinct words, ``counts`` the number
    of postings of each, and ``steps`` the postings of one term after the
    other, each as its distance from the one before (32-bit numbers).
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=segment_bytes):
            words, n_words = [], []
            for text in part.column("text").cast(pa.large_binary()).to_pylist():
                found = words_of(text)
                words += found
                n_words.append(len(found))
            encoded = pa.array(words, pa.large_binary()).dictionary_encode()
            numbers = encoded.indices.to_numpy()
            positions = np.argsort(numbers, kind="stable")
            one_row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([
                one_row(part.column("doc_id")), one_row(pa.array(n_words, pa.int64())),
                pa.array([b" ".join(encoded.dictionary.to_pylist())], pa.binary()),
                pa.array([np.bincount(numbers, minlength=len(encoded.dictionary)).astype(np.int32).tobytes()], pa.binary()),
                pa.array([np.diff(positions, prepend=0).astype(np.int32).tobytes()], pa.binary()),
            ], ["docs", "n_words", "terms", "counts", "steps"])

    texts = texts_of(docs, id_column, text_column)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    segments = texts.mapInArrow(index, f"docs array<{doc_id}>, n_words array<long>, terms binary, counts binary, steps binary")
    return stored(segments.withColumn("segment", F.monotonically_increasing_id()))


def search_index(index: DataFrame, phrases: Phrases, tolerance: int) -> DataFrame:
    """Matches of one block of items in every indexed document: (segment, place, doc_id, ...)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            docs, n_words = row.column("docs")[0].values, row.column("n_words")[0].values.to_numpy()
            segment = Segment(*(row.column(c)[0].as_py() for c in ("terms", "counts", "steps")), n_words, phrases, tolerance)
            cover, exact, near = np.zeros(segment.length + 1, np.int64), [], []
            for found, begins, around, near_begins in segment.find(tolerance):
                np.add.at(cover, begins, 1)
                np.add.at(cover, begins + phrases.sizes[found], -1)
                exact.append(segment.items(found, begins))
                near.append(segment.items(around, near_begins, tolerance))
            edges = np.diff(np.r_[0, np.cumsum(cover) > 0].astype(np.int8))
            begins, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
            of_doc = np.searchsorted(segment.starts, begins, side="right") - 1

            def lists(docs_of: np.ndarray, values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.searchsorted(docs_of, np.arange(len(docs) + 1)), pa.int32()), values)

            def names(matches: list[np.ndarray]) -> pa.Array:
                doc, item = np.divmod(np.unique(np.concatenate([np.empty(0, np.int64), *matches])), max(1, len(phrases.names)))
                return lists(doc, pa.array([phrases.names[i] for i in item], pa.string()))

            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(docs), row.column("segment")[0].as_py()), pa.int64()), pa.array(np.arange(len(docs)), pa.int64()),
                docs, pa.array(n_words, pa.int64()),
                lists(of_doc, pa.array(begins - segment.starts[of_doc], pa.int64())),
                lists(of_doc, pa.array(ends - segment.starts[of_doc], pa.int64())),
                names(exact), names(near),
            ], ["segment", "place", "doc_id", "n_words", "begins", "ends", "items", "near_items"])

    doc_id = index.schema["docs"].dataType.elementType.simpleString()
    return index.mapInArrow(search, f"segment long, place long, doc_id {doc_id}, n_words long, begins array<long>, "
                                    "ends array<long>, items array<string>, near_items array<string>")


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Test items in blocks of about ``block_bytes`` of text, read one after the other; one empty block if there are none."""
    block, size, first = [], 0, True
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_bytes:
            yield block
            block, size, first = [], 0, False
    if block or first:
        yield block


def merged_blocks(found: DataFrame) -> DataFrame:
    """One row per document from the matches of several blocks, with overlapping spans joined."""
    together = lambda c: F.flatten(F.collect_list(c))
    spans = F.array_sort(F.arrays_zip(together("begins").alias("begins"), together("ends").alias("ends")))
    rows = found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), spans.alias("spans"),
        *(F.array_sort(F.array_distinct(together(c))).alias(c) for c in ("items", "near_items")),
    )

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for spans in batch.column("spans").to_pylist():
                begin = np.array([s["begins"] for s in spans], np.int64)
                reach = np.maximum.accumulate(np.array([s["ends"] for s in spans], np.int64))
                apart = begin[1:] > reach[:-1]
                begins.append(begin[np.r_[True, apart][: len(begin)]])
                ends.append(reach[np.r_[apart, True][: len(begin)]])
            longs = pa.list_(pa.int64())
            columns = [batch.column(c) for c in ("doc_id", "n_words")] + [pa.array(begins, longs), pa.array(ends, longs)]
            yield pa.RecordBatch.from_arrays(columns + [batch.column(c) for c in ("items", "near_items")],
                                             ["doc_id", "n_words", "begins", "ends", "items", "near_items"])

    return rows.mapInArrow(join_spans, found.drop("segment", "place").schema)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, tolerance: int = TOLERANCE,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Test passages in each document: (doc_id, n_words, n_hit, begins, ends, items, near_items).

    A phrase is any ``window`` consecutive words of an item, or all words of a
    shorter one; items without words match nothing.  ``begins`` and ``ends``
    are the word spans that exact matches cover, ``n_hit`` their words;
    ``items`` and ``near_items`` are the sorted ids, as texts, of the items
    with exact matches and with matches whose words are up to ``tolerance``
    places off.  An item with a NULL id is searched and named ''.
    """
    tests = items.select(
        F.coalesce(items[item_column].cast("string"), F.lit("")).alias("item_id"),
        F.coalesce(items[item_text_column], F.lit("")).alias("text"),
    )
    index = index_documents(docs, id_column, text_column)
    search = lambda block: search_index(index, Phrases(block, window), tolerance)
    blocks = item_blocks(tests, block_bytes)
    found = search(next(blocks))
    # Matches of further blocks are written one by one, so that only one block is held at a time.
    further = [stored(search(block)) for block in blocks]
    if further:
        found = merged_blocks(reduce(DataFrame.unionByName, further, found))
    hit = F.aggregate(F.zip_with("ends", "begins", lambda e, b: e - b), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "begins", "ends", "items", "near_items")
