"""Groups spelling variants: words one edit apart, led by the far more frequent one.

The vocabulary is composed with itself through a transducer that makes one
edit: an acceptor reads one word, the transducer inserts or replaces a
letter, and an acceptor reads the other word.  Paths that both accept are the
pairs.

Two words that differ by one edit agree in the first or in the second half of
the shorter one.  Each partition therefore composes the words that start from
one state, the half they share, and only their other half is spelled out.
Where many words share a half, the rest is halved again in the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import slices, small_side, stored, texts_of

#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 19
#: Words of one state that a task composes at once; larger groups are halved again.
STATE_WORDS = 20_000


def count_words(docs: DataFrame, word_pattern: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(word, n): how often each match of ``word_pattern`` occurs, A-Z read as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(word_pattern).findall, Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})
        for batch in slices(batches):
            for text in batch.column("text"):
                # Bytes are lower-cased in the ASCII range only.
                seen.update(find(text.as_py().encode().lower().decode()))
            if len(seen) > COUNTED_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    counts = texts_of(docs, id_column, text_column).select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acceptor of word lists: states that accept the same endings are one.

    ``arcs[state]`` maps a letter to (next state, words that branch off
    before it), so the numbers along a word's path add up to its place in its
    list.  ``sizes[state]`` counts a state's endings.  State 0 is the end.
    """

    def __init__(self) -> None:
        self.arcs, self.sizes, self.known = [{}], [1], {(): 0}

    def add(self, words: Iterable[str]) -> int:
        """Add sorted, distinct words of one length; return their start state."""
        path, last = [[]], ""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), 0)
            self._settle(path, last, same)
            path.extend([] for _ in range(same, len(word)))
            last = word
        self._settle(path, last, 0)
        return self._state(path[0])

    def _settle(self, path: list[list[tuple[str, int]]], word: str, depth: int) -> None:
        """Settle the open states on a word's path that lie deeper than ``depth``."""
        while len(path) > depth + 1:
            state = self._state(path.pop())
            path[-1].append((word[len(path) - 1], state))

    def _state(self, found: list[tuple[str, int]]) -> int:
        key = tuple(found)
        if key not in self.known:
            arcs, before = {}, 0
            for letter, state in found:
                arcs[letter] = (state, before)
                before += self.sizes[state]
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.sizes.append(before)
        return self.known[key]


def compose(short: list[str], long: list[str], at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart, as numbers in ``short + long``.

    ``short`` and ``long`` are sorted; the words of ``long`` have one letter
    more.  Found are words of ``short`` that differ in one letter, and words
    of ``long`` with one letter inserted, after the last one only if
    ``at_end``.
    """
    words = Acceptor()
    arcs, sizes = words.arcs, words.sizes
    start, start_long = words.add(short), words.add(long) if long else 0
    runs = []  # (place of the first pair, how many pairs follow in the same order)
    same = [(start, 0, start_long, len(short))] if short else []
    while same:
        # Both words are the same up to here; the edit is still to come.
        a, i, b, j = same.pop()
        edited = []
        ahead, ahead_long = list(arcs[a].items()), arcs[b]
        for k, (letter, (s, x)) in enumerate(ahead):
            edited.extend((s, i + x, t, i + y) for _, (t, y) in ahead[k + 1:])
            t, y = ahead_long.get(letter, (0, 0))
            same.append((s, i + x, t, j + y))
        for inserted, (t, y) in ahead_long.items():
            if not ahead:
                if at_end:
                    runs.append((i, j + y, 1))
                continue
            after = arcs[t]
            for letter, (s, x) in ahead:
                if letter != inserted and letter in after:
                    u, z = after[letter]
                    edited.append((s, i + x, u, j + y + z))
        while edited:
            # The edit is made; both words must go on alike.
            s, x, t, y = edited.pop()
            if s == t:
                runs.append((x, y, sizes[s]))
                continue
            other = arcs[t]
            for letter, (u, z) in arcs[s].items():
                if letter in other:
                    v, w = other[letter]
                    edited.append((u, x + z, v, y + w))
    if not runs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first, second, length = np.array(runs, np.int64).T
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first, length) + step, np.repeat(second, length) + step


def near_words(states: DataFrame) -> DataFrame:
    """Compose the words of each state: (word, n_near, best_n, best), in parts that add up.

    ``states`` has (short, head, tail, word, n) as made by :func:`split_states`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (length, head, tail), group in groupby(rows, key=itemgetter(0, 1, 2)):
            group = [(row[3], row[4]) for row in group]
            if len(group) < 2:
                continue
            # Sorted by length first, since heads are equal and tails too.
            group.sort(key=lambda w: (len(w[0]), w[0]))
            middles = [word[len(head):len(word) - len(tail)] for word, _ in group]
            split = sum(len(word) == length for word, _ in group)
            left, right = compose(middles[:split], middles[split:], at_end=not tail)
            if not len(left):
                continue
            one, other = np.concatenate([left, right]), np.concatenate([right, left])
            order = sorted(range(len(group)), key=lambda k: (-group[k][1], group[k][0]))
            rank = np.empty(len(group), np.int64)
            rank[order] = np.arange(len(group))
            best = np.full(len(group), len(group))
            np.minimum.at(best, one, rank[other])
            found = np.bincount(one, minlength=len(group))
            hit = np.flatnonzero(found)
            leader = [group[order[k]] for k in best[hit]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group[k][0] for k in hit], pa.string()), pa.array(found[hit]),
                 pa.array([n for _, n in leader], pa.int64()), pa.array([word for word, _ in leader], pa.string())],
                ["word", "n_near", "best_n", "best"],
            )

    return states.select("short", "head", "tail", "word", "n").mapInArrow(run, "word string, n_near long, best_n long, best string")


def _halved(states: DataFrame) -> DataFrame:
    """Split states: the words of a pair also agree in one half of what is left between head and tail."""
    rest = F.col("short") - F.length("head") - F.length("tail")
    half = F.floor(rest / 2).cast("int")
    halves = F.array(
        F.struct(F.left("word", F.length("head") + half).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), F.right("word", (F.length("tail") + rest - half).cast("int")).alias("tail")),
    )
    return states.withColumn("to", F.explode(halves)).select("short", "to.head", "to.tail", "word", "n")


def split_states(words: DataFrame, most: int) -> DataFrame:
    """Words by the state they are composed from: (short, head, tail, word, n).

    ``short`` is the length of a pair's shorter word, so each word comes as
    the shorter and as the longer one.  ``head`` and ``tail`` are the letters
    that the words of a state share.
    """
    lengths = F.array(F.length("word"), F.length("word") - 1)
    states = words.select(F.explode(lengths).alias("short"), F.lit("").alias("head"), F.lit("").alias("tail"), "word", "n")
    states, done = stored(_halved(states.where("short > 1"))), None
    while True:
        large = stored(
            states.where("short - length(head) - length(tail) > 1").groupBy("short", "head", "tail").count()
            .where(F.col("count") > most).drop("count")
        )
        if large.isEmpty():
            return states if done is None else done.unionByName(states)
        kept = states.join(small_side(large), ["short", "head", "tail"], "left_anti")
        done = kept if done is None else done.unionByName(kept)
        states = stored(_halved(states.join(small_side(large), ["short", "head", "tail"], "left_semi")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root) for rows (word, form).  Every pass doubles the steps made."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, lead: int = 5, state_words: int = STATE_WORDS) -> DataFrame:
    """Give each word the form it is likely a variant of: (word, n, n_near, form, form_n, root).

    ``words`` has distinct words and their counts ``n``.  ``n_near`` counts the words
    at one inserted, deleted or replaced code point.  The most frequent of
    them, the smallest if several are, is the word's ``form`` if it occurs
    ``lead`` times as often.  ``root`` is reached by following forms, and is
    the word itself where there is none.  A word without near words has
    ``n_near`` 0.
    """
    words = stored(words.select("word", "n"))
    states = split_states(words, state_words)
    keys = ["short", "head", "tail"]
    parts = near_words(states.repartition(*keys).sortWithinPartitions(*keys))
    near = stored(parts.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    ).select(F.col("word").alias("of"), "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n")))
    leads = F.col("best_n") >= lead * F.col("n")
    formed = stored(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best")).alias("form"), F.when(leads, F.col("best_n")).alias("form_n"),
    ))
    roots = _roots(formed.where("form IS NOT NULL")).select(F.col("word").alias("of"), "root")
    return formed.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
